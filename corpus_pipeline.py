"""Turn raw documents into training tokens, stage by stage.

    from corpus_pipeline import run
    tokens = run(spark, "/data/tables")

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the one
before has kept, and returns the columns of ``documents``; the last returns
token ids. Results between stages are Parquet tables in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.llm import decontamination, jaccard_join, quality_rules, secrets, sentencepieces
from cobble.session import checkpointed, run_folder
from cobble.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

# Lists of document ids are broadcast below this number (8 bytes each).
BROADCAST_IDS = 5_000_000


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``ids``; NULL ids stay."""
    ids = ids.select("doc_id").distinct()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality model learned from ``labels``."""
    model = quality_rules.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.probability(F.col("text")) >= quality_rules.PASS_SCORE)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = jaccard_join.near_duplicates(docs, percent=SIMILAR_PERCENT, n=SHINGLE_WORDS)
    return without(docs, checkpointed(groups.filter("doc_id <> component_id").select("doc_id")))


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    quotes = decontamination.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, checkpointed(quotes.select("doc_id")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted anew."""
    masked = secrets.mask_secrets(docs, secrets.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)``: each document's token ids, packed in four bytes each."""
    encoded = sentencepieces.encode_texts(docs, sentencepieces.default_model(), decode=False)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark passages", keep_unseen),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
