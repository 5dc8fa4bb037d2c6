"""Folds in order against a plain loop."""

import os
import random

import pytest

from cobble.operators.folds import running_fold
from cobble.plans import ratings
from tests.conftest import assert_matches_sql, data_root


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_product_rating_trend_matches_sql(spark, name):
    base = os.path.join(data_root(), name)
    assert_matches_sql(ratings.product_rating_trend(spark, base), base, ratings.PRODUCT_RATING_TREND_SQL)


@pytest.mark.parametrize("keep, add, start", [(0.9, 0.1, None), (0.5, 1.0, 0.0), (1.0, 1.0, 10.0), (0.0, 2.0, None)])
def test_equals_a_loop_with_one_group_holding_half_the_rows(spark, keep, add, start):
    r = random.Random(1)
    rows = [(None if g == 7 else str(g), i, r.random()) for i, g in enumerate(r.choice([0] * 10 + [*range(1, 11)]) for _ in range(3000))]
    expected, acc = {}, {}
    for g, i, x in rows:
        before = acc.get(g, start)
        acc[g] = expected[i] = x if before is None else keep * before + add * x
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "user string, at long, x double").repartition(7)
        got = running_fold(df, "user", ["at"], "x", keep, add, start, "total")
        assert got.rdd.getNumPartitions() > 4 and got.columns == ["user", "at", "x", "total"]
        found = {row.at: row.total for row in got.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == pytest.approx(expected, rel=1e-12)
    assert running_fold(df.limit(0), "user", ["at"], "x", keep, add).count() == 0
