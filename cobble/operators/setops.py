"""Set operations and pair joins with explicit duplicate and NULL rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    return a.unionByName(b)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both."""
    return a.intersect(b)


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` with no equal row in ``b``; duplicates in ``a`` are kept
    and NULL equals NULL (a null-safe anti join)."""
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in a.columns])
    return a.join(b, cond, "left_anti")


def pair_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` giving ``(key, left struct, right struct)``; NULL keys match."""
    lk, rk = left[key], right[key]
    joined = left.join(right, lk.eqNullSafe(rk), how)
    return joined.select(F.coalesce(lk, rk).alias(key),
                         F.struct(*[left[c] for c in left.columns if c != key]).alias("left"),
                         F.struct(*[right[c] for c in right.columns if c != key]).alias("right"))
