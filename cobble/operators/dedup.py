"""Deduplication: latest row per key, one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest ``order``.

    Written as ``max(struct(order, *values))`` so it is an ordinary aggregate:
    each task keeps one partial row per key before the shuffle, so a key with a
    third of all rows costs no more than any other. Rows tied on ``order`` are
    settled by the remaining fields, which makes the choice deterministic;
    exact repeats collapse.
    """
    best = F.max(F.struct(F.col(order), *[F.col(v) for v in values])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order, *values]])


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose rows with equal keys are copies."""
    return df.dropDuplicates([key])
