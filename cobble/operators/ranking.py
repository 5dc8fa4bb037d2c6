"""Ordering, numbering and top-k."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobble.session import checkpointed

_LOW_BITS = (1 << 33) - 1


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in a ``rank`` column.

    ``orderBy().limit()`` plans as a take-ordered scan: each task keeps its own
    best ``k`` and only those meet in one place, so no full sort happens. The
    numbering window then sees at most ``k`` rows. ``order`` must be total (end
    with a unique key) for the result to be repeatable.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Spark plans the ``rank <= k`` filter over ``row_number`` as a group limit
    that also runs before the shuffle, so each task forwards at most ``k`` rows
    per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def by_range(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort by ``order``. Without an explicit partition
    count, adaptive execution may merge small ranges (keeping their order)."""
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order)


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them to one task.

    Rows are range-partitioned and sorted by ``order``; a monotonically
    increasing id then carries each row's partition and position. Counting rows
    per partition gives offsets (one number per partition, so a bounded list on
    the Spark driver), and the number is offset + position + 1. The ranged rows
    are checkpointed so that both passes read the same rows. ``order`` must be
    total for the numbering to be repeatable.
    """
    ranged = by_range(df, order, partitions)
    ranged = checkpointed(ranged.withColumn("_rid", F.monotonically_increasing_id()))
    counts = dict(map(tuple, ranged.groupBy(F.shiftright("_rid", 33).alias("p")).count().collect()))
    if not counts:
        return ranged.drop("_rid").withColumn(name, F.lit(None).cast("long"))
    before = accumulate((counts.get(p, 0) for p in range(max(counts))), initial=0)
    offsets = F.array(*(F.lit(n).cast("long") for n in before))
    number = F.get(offsets, F.shiftright("_rid", 33).cast("int")) + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return ranged.withColumn(name, number.cast("long")).drop("_rid")


def dense_ids(df: DataFrame, key: str, index: str) -> DataFrame:
    """Map each distinct ``key`` to a dense index 0..d-1, in ascending key order."""
    ids = df.select(key).distinct()
    numbered = global_row_number(ids, [F.col(key).asc()], name="_n")
    return numbered.select(key, (F.col("_n") - 1).cast("int").alias(index))


def group_positions(df: DataFrame, group: str, order: list[Column], name: str = "position",
                    partitions: int | None = None, mostly_small: bool = False) -> DataFrame:
    """Add each row's 0-based position within its ``group`` in ``order``.

    No group is ever held in one task, however large: rows are
    range-partitioned and sorted by (group, order), which cuts a large group
    into consecutive runs over several partitions; a monotonically increasing
    id gives each row its place within its partition. One row per (partition,
    group) run records the run's size and first id, and a window over those
    runs (at most one per partition for any group) gives the rows of the group
    in earlier partitions. Position = earlier rows + place within the run. The
    ranged rows are checkpointed so every pass reads the same rows. ``order``
    must be total within a group.

    Rows whose group is NULL are left out.

    With ``mostly_small``, groups of up to an even share of a shuffle partition
    are numbered by a window, for which rows are shuffled once; only larger
    groups go the way above.
    """
    if mostly_small:
        df = checkpointed(df.filter(F.col(group).isNotNull()))
        shares = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows, top = df.agg(F.count("*"), F.call_function("approx_top_k", group, F.lit(min(shares, 10_000)))).first()
        # Fewer groups than partitions can have more than an even share.
        large = [t["item"] for t in top or [] if t["count"] * shares > rows]
        by_group = Window.partitionBy(group).orderBy(*order)
        small = df.filter(~F.col(group).isin(large)).withColumn(name, (F.row_number().over(by_group) - 1).cast("long"))
        return small.unionByName(group_positions(df.filter(F.col(group).isin(large)), group, order, name, partitions)) if large else small
    keys = [F.col(group).asc_nulls_first(), *order]
    ranged = checkpointed(by_range(df, keys, partitions).withColumn("_rid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_pid", F.shiftright("_rid", 33))
    runs = ranged.groupBy("_pid", group).agg(F.count("*").alias("_n"), F.min("_rid").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    placed = ranged.join(runs.select("_pid", group, "_first", "_before"), ["_pid", group])
    position = F.col("_before") + F.col("_rid") - F.col("_first")
    return placed.withColumn(name, position.cast("long")).drop("_rid", "_pid", "_first", "_before")
