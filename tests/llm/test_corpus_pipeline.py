"""Each stage of the pipeline on small tables made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    """Rows of ``documents`` with one more column, named like a score."""
    rows = [(i, t, None, "s", len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("own"))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int(i % 4 > 0), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, prose(7000, 40)), (2, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def kept(df):
    return sorted(r.doc_id for r in df.collect())


def test_quality_stage_keeps_good_documents_as_they_are(spark, tables):
    docs = documents(spark, [(i, prose(i, 80) if i % 4 else prose(i, 80).replace(" ", "### ")) for i in range(400)])
    got = corpus_pipeline.keep_good(spark, docs, tables)
    assert got.columns == docs.columns and {r.score for r in got.collect()} == {"own"}
    assert kept(got) == [i for i in range(400) if i % 4]


def test_one_of_each_group_of_near_duplicates_stays(spark, tables):
    near = prose(1, 200).split()
    near[100] = "changed"
    docs = documents(spark, [(5, prose(1, 200)), (3, " ".join(near)), (9, prose(1, 200)), (4, prose(2, 200)), (6, None), (7, ""), (8, "")])
    assert kept(corpus_pipeline.keep_distinct(spark, docs, tables)) == [3, 4, 6, 7, 8]


def test_documents_that_quote_the_benchmark_go(spark, tables):
    docs = documents(spark, [(1, f"{prose(3, 50)} {prose(7000, 40)} {prose(4, 50)}"), (2, prose(5, 100)), (3, None)])
    assert kept(corpus_pipeline.keep_unseen(spark, docs, tables)) == [2, 3]


def test_secrets_are_masked_and_characters_counted_anew(spark, tables):
    # An invented password.
    docs = documents(spark, [(1, f"{prose(3, 20)} password=0123456789abcdef0123 end"), (2, prose(5, 20)), (3, None)])
    got = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, tables).collect()}
    assert got[1].text == f"{prose(3, 20)} [secret] end" and got[1].n_chars == len(got[1].text)
    assert got[2].text == prose(5, 20) and got[3].text is None


def test_tokens_of_every_document_and_of_none(spark, tables):
    docs = documents(spark, [(1, "some words"), (2, ""), (3, None)])
    got = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, tables).collect()}
    assert got[2].n_tokens == got[3].n_tokens == 2 < got[1].n_tokens and len(got[1].ids) == 4 * got[1].n_tokens
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
