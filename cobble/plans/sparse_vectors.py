"""Sparse labelled vectors from LIBSVM text lines, and models on them.

The parse job reads the lines with array expressions (split, transform). The
models stage the lines as text and read them with Spark's LIBSVM source, which
builds sparse vectors in the JVM; MLlib then fits on those rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.functions.hashing import bound_for_fraction, hash_prefix_below
from cobble.models.metrics import roc_auc
from cobble.session import run_folder
from cobble.sources.files import read_libsvm
from cobble.sources.tables import read_table

# Declared number of features of the sparse sample lines.
NUM_FEATURES = 500


def parse_libsvm_lines(lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``label index:value ...`` lines to label, size, zero-based indices, values.

    Surrounding spaces are ignored; the line text is kept as ``value``. Text
    that is not a number gives NULL rather than failing the job.
    """
    parts = F.split(F.trim(F.col("value")), " ", -1)
    pairs = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: F.split(p, ":", 2))
    return lines.select(
        "value", F.get(parts, 0).try_cast("double").alias("label"), F.lit(num_features).alias("size"),
        F.transform(pairs, lambda kv: (F.get(kv, 0).try_cast("int") - 1)).alias("indices"),
        F.transform(pairs, lambda kv: F.get(kv, 1).try_cast("double")).alias("values"))


def libsvm_parse(spark: SparkSession, base: str) -> DataFrame:
    """One row per LIBSVM line: label, size, zero-based indices and values."""
    return parse_libsvm_lines(read_table(spark, base, "sparse_lines")).drop("value")


def sparse_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Each vector divided by its Euclidean norm (unchanged when the norm is 0)."""
    return unit_length(libsvm_parse(spark, base))


def unit_length(v: DataFrame) -> DataFrame:
    """``label, indices, values`` with ``values`` divided by their Euclidean norm."""
    squares = F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x)
    # Bound to a variable, the norm is computed once a vector, not once an entry.
    scaled = F.transform(F.array(F.sqrt(squares)), lambda norm: F.when(norm > 0, F.transform("values", lambda x: x / norm)).otherwise(F.col("values")))[0]
    return v.select("label", "indices", scaled.alias("values"))


def staged_vectors(spark: SparkSession, lines: DataFrame, path: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Stage LIBSVM lines as text files and read them with Spark's LIBSVM
    source: ``label double, features`` as sparse vectors, built in the JVM.

    Sparse rows keep memory proportional to the non-zero entries (about 35 of
    500 here) when the models cache their training data.
    """
    lines.select("value").write.mode("overwrite").text(path)
    return read_libsvm(spark, path, num_features)


def sparse_elastic_net(spark: SparkSession, base: str, reg: float = 0.3, mix: float = 0.8,
                       iterations: int = 10) -> DataFrame:
    """Elastic-net logistic regression on a 70/30 split keyed by the line text;
    held-out AUC and the number of non-zero weights.

    The split is decided on the line text (equal lines share a side) before
    the two parts are staged and read as sparse vectors.
    """
    folder = run_folder(spark, "sparse_elastic_net")
    lines = read_table(spark, base, "sparse_lines")
    # 70% of lines train: hash prefixes below 'b333'.
    flag = hash_prefix_below(42, "value", bound_for_fraction(0.7))
    train = staged_vectors(spark, lines.filter(flag), f"{folder}/train").persist()
    test = staged_vectors(spark, lines.filter(~flag), f"{folder}/test")
    model = LogisticRegression(maxIter=iterations, regParam=reg, elasticNetParam=mix).fit(train)
    scored = model.transform(test).select("label", "probability").persist()
    test_rows = scored.count()
    auc = roc_auc(scored, "label", "probability")
    nonzero = int(model.coefficients.numNonzeros())
    scored.unpersist()
    train.unpersist()
    return spark.createDataFrame([(test_rows, auc, nonzero)], "test_rows long, auc double, nonzero_weights int")


def sparse_kmeans(spark: SparkSession, base: str, k: int = 5, seed: int = 1) -> DataFrame:
    """K-means (Euclidean) with k clusters, run until the centres stop moving.

    Returns rows per cluster and each centre recomputed as the exact mean of
    its members (over all 500 coordinates, absent entries as 0), so
    reassigning every row to its nearest centre reproduces the counts.
    """
    folder = run_folder(spark, "sparse_kmeans")
    rows = staged_vectors(spark, read_table(spark, base, "sparse_lines"), f"{folder}/all").persist()
    model = KMeans(k=k, seed=seed, maxIter=2**31 - 1, tol=0.0).fit(rows)
    assigned = model.transform(rows)
    out = assigned.groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count("*").alias("rows"), Summarizer.mean(F.col("features")).alias("c"))
    result = out.select("cluster", "rows", vector_to_array("c").alias("center"))
    final = spark.createDataFrame(result.collect(), result.schema)
    rows.unpersist()
    return final
