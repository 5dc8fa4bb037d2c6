"""Statistics computed in one or two aggregation passes.

Only bounded results (a handful of scalars, or one row per bin) ever reach the
Spark driver; everything that grows with the input stays in aggregates, which
combine partial results in each task before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unpivot_structs(agg_row: DataFrame, structs: list) -> DataFrame:
    """Turn one aggregated row of per-item structs into one row per item."""
    return agg_row.select(F.inline(F.array(*structs)))


def describe_measures(df: DataFrame, measures: list[str]) -> DataFrame:
    """Per measure: count, mean, sample deviation, minimum and maximum.

    One aggregation pass over all measures; values are doubles. The deviation is
    NULL for fewer than two values; everything is NULL when there are none.
    """
    aggs = []
    for m in measures:
        x = F.col(m).cast("double")
        aggs += [F.count(x).alias(f"{m}__n"), F.avg(x).alias(f"{m}__mean"),
                 F.stddev_samp(x).alias(f"{m}__sd"), F.min(x).alias(f"{m}__min"),
                 F.max(x).alias(f"{m}__max")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(m).alias("measure"), F.col(f"{m}__n").cast("long").alias("count"),
                        F.col(f"{m}__mean").alias("mean"),
                        F.when(F.col(f"{m}__n") >= 2, F.col(f"{m}__sd")).alias("stddev"),
                        F.col(f"{m}__min").alias("min"), F.col(f"{m}__max").alias("max"))
               for m in measures]
    return _unpivot_structs(row, structs)


def pairwise_correlation(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Pearson correlation per column pair over rows where both are non-NULL.

    One aggregation pass. ``corr`` is NULL when fewer than two rows qualify or
    either side is constant (instead of the NaN a bare division gives).
    """
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(xa, xb).alias(f"c{i}"),
                 F.var_pop(xa).alias(f"va{i}"), F.var_pop(xb).alias(f"vb{i}")]
    row = df.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        ok = (F.col(f"n{i}") >= 2) & (F.col(f"va{i}") > 0) & (F.col(f"vb{i}") > 0)
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                F.col(f"n{i}").cast("long").alias("n"),
                                F.when(ok, F.col(f"c{i}")).alias("corr")))
    return _unpivot_structs(row, structs)


def equal_width_histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from the minimum to the maximum of ``col``.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum.
    Every bin is reported, empty ones with 0 rows. A constant column gives one
    bin; no values give no rows. The bounds are two scalars brought to the Spark
    driver; the counting is one aggregation with at most ``bins`` groups.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    values = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    schema = "bin int, bin_lo double, bin_hi double, rows long"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        return values.agg(F.lit(1).alias("bin"), F.lit(lo).alias("bin_lo"), F.lit(hi).alias("bin_hi"),
                          F.count("*").alias("rows"))
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    # Division rounds; the reported edges decide.
    b = (F.when((b > 1) & (F.col("x") < F.lit(lo) + (b - 1) * F.lit(width)), b - 1)
         .when((b < bins) & (F.col("x") >= F.lit(lo) + b * F.lit(width)), b + 1).otherwise(b))
    counts = values.groupBy(b.alias("bin")).agg(F.count("*").alias("rows"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = frame.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
                         F.when(F.col("bin") == bins, F.lit(hi))
                         .otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"))
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", "bin_lo", "bin_hi", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def gaussian_density(df: DataFrame, col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of ``col`` on an even grid from minimum to maximum.

    Bandwidth is Scott's rule, h = s * n^(-1/5) with s the sample deviation.
    Values are first counted per distinct value, so each task evaluates the
    kernel once per distinct value and grid point and forwards at most
    ``points`` partial sums. No rows when n < 2 or s = 0.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    values = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    n, s, lo, hi = values.agg(F.count("x"), F.stddev_samp("x"), F.min("x"), F.max("x")).first()
    if n is None or n < 2 or not s:
        return spark.createDataFrame([], "point int, x double, density double")
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    grid = F.array(*[F.struct(F.lit(i).alias("point"), F.lit(lo + i * step if i < points - 1 else hi).alias("gx"))
                     for i in range(points)])
    distinct = values.groupBy("x").agg(F.count("*").alias("w"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    z = (F.col("g.gx") - F.col("x")) / F.lit(h)
    return (distinct.select("x", "w", F.explode(grid).alias("g"))
            .groupBy(F.col("g.point").alias("point"), F.col("g.gx").alias("x"))
            .agg((F.sum(F.col("w") * F.exp(-z * z / 2)) * F.lit(norm)).alias("density")))


def approx_quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles: each value is an input value whose rank lies within
    n / ``accuracy`` of the exact rank. One aggregation pass with mergeable
    sketches; one row per probability."""
    q = F.percentile_approx(F.col(col), F.array(*[F.lit(p) for p in probs]), accuracy)
    row = df.agg(q.alias("q"))
    return row.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                                            F.col("q").alias("value"))))


def min_max_scaled(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``<col>_scaled`` = (value - min) / (max - min) for each of ``cols``.

    NULL stays NULL and counts for neither bound; where all values are equal
    they become 0.5. ``df`` is read twice, for the bounds and for the values.
    """
    bounds = df.agg(*(f(c).cast("double").alias(f"{c}_{n}") for c in cols for n, f in (("low", F.min), ("high", F.max)))).first()

    def scaled(c: str):
        low, high = bounds[f"{c}_low"], bounds[f"{c}_high"]
        if low is None or low == high:
            return F.when(F.col(c).isNotNull(), 0.5)
        return (F.col(c) - F.lit(low)) / F.lit(high - low)

    return df.withColumns({f"{c}_scaled": scaled(c) for c in cols})


def missing_profile(df: DataFrame) -> DataFrame:
    """NULL count per column, NaN counted as missing in floating columns."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        miss = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f.name))
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("column"), F.col(f"`{f.name}`").cast("long").alias("missing"))
               for f in df.schema.fields]
    return _unpivot_structs(row, structs)


def bucket_skew_profile(df: DataFrame, bucket, heavy_factor: float = 2.0) -> DataFrame:
    """Rows per bucket, each bucket's share, and whether it is overloaded.

    A bucket is heavy when it holds more than ``heavy_factor`` times the mean
    rows of non-empty buckets. The per-bucket counts are the only rows that
    meet in one place, and there is one per bucket.
    """
    counts = df.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("rows"))
    total, buckets = counts.agg(F.sum("rows"), F.count("*")).first()
    if not buckets:
        return counts.select("bucket", "rows", F.lit(None).cast("double").alias("share"),
                             F.lit(None).cast("boolean").alias("heavy"))
    mean = total / buckets
    return counts.select("bucket", "rows", (F.col("rows") / F.lit(float(total))).alias("share"),
                         (F.col("rows") > F.lit(heavy_factor * mean)).alias("heavy"))
