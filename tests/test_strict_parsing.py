"""Lines and numbers that only look right at first sight. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cobble.functions.parsing import lenient_double, lenient_int
from cobble.operators.stats import equal_width_histogram
from cobble.plans import fares, sparse_vectors, text_lines


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("4.5\n",), ("3\r",), (" 3 ",)], "t string")
    assert [tuple(r) for r in df.select(lenient_double("t"), lenient_int("t")).collect()] == [(None, None), (None, None), (3.0, 3)]


def test_invalid_lines_are_set_aside(spark, tmp_path):
    base = table(spark, tmp_path, "candy_lines", [("MA,Teal,42",), ("MA,Teal,42\r",), ("MA,Teal,NA",)], "value string")
    aside = str(tmp_path / "aside")
    assert [tuple(r) for r in text_lines.candy_state_totals(spark, base, aside).collect()] == [("MA", 42, 1)]
    assert sum(f.stat().st_size for f in (tmp_path / "aside").glob("part*")) > 0


def test_long_ids_are_valid(spark):
    lines = spark.createDataFrame([("1" * 23 + ",soup,food,7,",)], "value string")
    assert text_lines.parse_reviews(lines).first()["valid"]


def test_histogram_values_lie_within_their_edges(spark):
    values = [round(1 + i / 10, 1) for i in range(41)]
    bins = equal_width_histogram(spark.createDataFrame([(v,) for v in values], "x double"), "x", 20).collect()
    for b in bins:
        inside = [v for v in values if b.bin_lo <= v < b.bin_hi or (b.bin == 20 and v == b.bin_hi)]
        assert b.rows == len(inside)


def test_long_vectors_are_scaled_in_linear_time(spark):
    v = spark.range(200).select(F.lit(1.0).alias("label"), F.sequence(F.lit(0), F.lit(3999)).alias("indices"),
                                F.transform(F.sequence(F.lit(1), F.lit(4000)), lambda x: x.cast("double")).alias("values"))
    norms = sparse_vectors.unit_length(v).select(F.aggregate("values", F.lit(0.0), lambda a, x: a + x * x).alias("n")).collect()
    assert all(r.n == pytest.approx(1) for r in norms)
