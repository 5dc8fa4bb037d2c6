"""Keyed samples and splits that do not depend on data layout."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobble.functions.hashing import hash_prefix_below, hash_unit


def keyed_sample(df: DataFrame, key, fraction: float, seed) -> DataFrame:
    """Rows whose seeded hash unit of ``key`` is below ``fraction``."""
    return df.filter(hash_unit(seed, key) < F.lit(fraction))


def poisson_cdf(mean: float, eps: float = 1e-17) -> list[float]:
    """Cumulative Poisson probabilities F(0), F(1), ... until F(k) reaches 1 - eps."""
    out, term, total, k = [], math.exp(-mean), 0.0, 0
    while True:
        total += term
        out.append(min(total, 1.0))
        if total >= 1.0 - eps or k > 1000:
            return out
        k += 1
        term *= mean / k


def poisson_copies(df: DataFrame, key, fraction: float, seed, copy: str = "copy") -> DataFrame:
    """Each row repeated k times, k Poisson with mean ``fraction``.

    k is the smallest value with F(k) > u, u the seeded hash unit of the key,
    so a row's copy count is fixed by its key. The CDF is a short literal table
    (its length depends only on ``fraction``); rows with k = 0 vanish.
    """
    cdf = poisson_cdf(fraction)
    u = F.col("_u")
    # The smallest k with F(k) > u, as one CASE expression over the short
    # CDF table, so it stays in generated code.
    k = F.when(u < F.lit(cdf[0]), F.lit(0))
    for i, bound in enumerate(cdf[1:], start=1):
        k = k.when(u < F.lit(bound), F.lit(i))
    k = k.otherwise(F.lit(len(cdf)))
    with_k = df.withColumn("_u", hash_unit(seed, key)).withColumn("_k", k).drop("_u")
    return (with_k.filter(F.col("_k") > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("_k"))))
            .drop("_k"))


def keyed_split(df: DataFrame, keys, seed, bound_hex: str, part: str = "part",
                first: str = "train", second: str = "test") -> DataFrame:
    """Label each row ``first`` when the hash prefix of its keys is below ``bound_hex``."""
    return df.withColumn(part, F.when(hash_prefix_below(seed, keys, bound_hex), F.lit(first))
                         .otherwise(F.lit(second)))
