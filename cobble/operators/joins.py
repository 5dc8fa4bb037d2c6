"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobble.session import checkpointed

# Largest side, in rows, that joins broadcast after counting it.
BROADCAST_ROWS = 1_000_000

# Bits of the filter that ``split_by_match`` broadcasts, and words of 64 bits in each
# of its rows: 4 MB in 16,384 rows, however many keys there are.
FILTER_BITS = 1 << 25
ROW_WORDS = 32


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, materialize: bool = True) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Counting first gives the proof of size; a join with a broadcast side sends
    the small side to every executor and never shuffles the other one, so a
    key holding a large share of the other side costs nothing extra. A larger
    ``df`` is returned unmarked and joins by shuffle, where adaptive execution
    splits skewed partitions. With ``materialize`` the rows are checkpointed
    first so the count and the join read them once; pass False when ``df`` is
    cheap to compute again (for example an aggregate of a checkpointed table).
    """
    if materialize:
        df = checkpointed(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def split_by_match(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` may be in ``keys``, and those whose ``key`` surely is not.

    Only the first part has to be shuffled to meet ``keys``; the second stays
    where it was read. Each key sets one bit of a filter of fixed size (a Bloom
    filter with one hash), and only the filter is broadcast. The fuller it is,
    the more rows without a match are in the first part; a row with a match
    always is. NULL counts as a key like any other.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    row, word, bit = F.floor(place / (64 * ROW_WORDS)), (F.shiftright(place, 6) % ROW_WORDS).cast("int"), (place % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bits = keys.groupBy(row.alias("_row")).agg(F.array(*(F.bit_or(F.when(word == i, mask)) for i in range(ROW_WORDS))).alias("_words"))
    may_match = F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False))
    marked = df.withColumn("_row", row).join(F.broadcast(bits), "_row", "left").withColumn("_may_match", may_match)
    return tuple(marked.filter(c).select(*df.columns) for c in (F.col("_may_match"), ~F.col("_may_match")))
