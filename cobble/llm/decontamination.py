"""Find documents that quote a benchmark, verbatim or nearly so.

A window as long as a benchmark item slides over each document. Windows and
items get 64-bit SimHash fingerprints of their word shingles. Fingerprints that
differ in at most RADIUS bits agree, up to a few bits, in one of five blocks; an
index of all such block values therefore finds every pair within the radius.
Shingle by shingle comparison then settles each candidate.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# At similarity 0.8 fingerprints differ in 10 bits on average, in 19 or fewer
# nearly always. 19 differences over 5 blocks leave 3 or fewer in one of them.
RADIUS = 19
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
FLIPS = RADIUS // len(BLOCKS)

# Item shingles are sent to every task, this many at most (16 bytes each);
# larger benchmarks take one pass over the documents for each such part.
BROADCAST_SHINGLES = 2_000_000

# Places of a document that share a row while windows are looked for.
PART = 64

# For each of 32 bit positions, one sum counts a bit and the one 32 above it.
FINGERPRINT = """
aggregate(
  transform(sequence(0, 31), j -> aggregate(shingles, 0L, (n, h) -> n + (shiftrightunsigned(h, j) & 4294967297L))),
  named_struct('bits', 0L, 'j', 0),
  (a, n) -> named_struct(
    'bits', a.bits | shiftleft(if(2 * (n & 4294967295L) > size(shingles), 1L, 0L), a.j)
                   | shiftleft(if(2 * shiftrightunsigned(n, 32) > size(shingles), 1L, 0L), a.j + 32),
    'j', a.j + 1),
  a -> a.bits)
"""


def shingled(texts: DataFrame, width: int) -> DataFrame:
    """``texts`` with ``shingles``, hashes of every ``width`` neighbouring words, in place of ``text``.

    Words are runs of letters and digits in lower case. With fewer words
    ``shingles`` is NULL.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    hashed = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(width))))
    # The words are bound to a variable: were they a column, the optimizer might
    # copy their expression into filters that evaluate it for every shingle.
    return texts.withColumn("shingles", F.transform(F.array(words), lambda w: F.when(F.size(w) >= width, hashed(w)))[0]).drop("text")


# Where runs of equal values start in a sorted array, and its size; then each run's values with their number.
NUMBERED = """
transform(array(sort_array({0})), s ->
  transform(array(filter(sequence(0, size(s)), i -> i = 0 or i = size(s) or get(s, i) <> get(s, i - 1))), starts ->
    flatten(transform(slice(starts, 1, size(starts) - 1), (at, run) ->
      transform(sequence(0, get(starts, run + 1) - at - 1), n -> xxhash64(get(s, at), n)))))[0])[0]
"""


def numbered(shingles: str):
    """Shingles as a set in which the second, third ... occurrence of one stands for itself."""
    return F.expr(NUMBERED.format(shingles))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text",
                            min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``(id_col, item_col, similarity, at)`` for each document and item it quotes.

    A document quotes an item if one of its windows of at most the item's
    length shares ``min_similarity`` of their joint shingles, repeated ones
    weighted by their occurrences. ``at`` is the first word (from 0) of the most
    similar window. Items below five words are compared as one shingle. NULL,
    empty and wordless texts on either side match nothing; equal ids give one
    row; documents with NULL ids are reported under NULL.
    """
    own = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    texts = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    found = [passages_by_width(own, texts, width, min_similarity) for width in range(1, SHINGLE_WORDS + 1)]
    found = [f for f in found if f is not None]
    if not found:
        found = [own.join(texts, F.lit(False)).select("doc", "item", F.lit(0.0).alias("similarity"), F.lit(0).alias("at"))]
    best = F.max(F.struct("similarity", (-F.col("at")).alias("before")))
    return (reduce(DataFrame.unionByName, found).groupBy("doc", "item").agg(best.alias("best"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "best.similarity", (-F.col("best.before")).alias("at")))


def passages_by_width(docs: DataFrame, items: DataFrame, width: int, min_similarity: float) -> DataFrame | None:
    """Quotes of the items whose shingles are ``width`` words wide; None without such items."""
    items = shingled(items, width).filter("shingles is not null")
    if width < SHINGLE_WORDS:
        items = items.filter(F.size("shingles") == 1)
    items = items.withColumn("size", F.size("shingles")).withColumn("print", F.expr(FINGERPRINT))

    # A window can only match if one of its shingles occurs in an item of its
    # size, and the best such window starts with one; all others are skipped.
    starts = items.select("size", F.explode("shingles").alias("shingle")).distinct()
    n = starts.count()
    if not n:
        return None
    blocks = -(-n // BROADCAST_SHINGLES)
    # Documents are cut into overlapping parts first, so that the rows of single
    # places carry little more than a window, however long the document is.
    longest = items.agg(F.max("size")).first()[0]
    part = f"transform(sequence(0, size(shingles) - 1, {PART}), p -> struct(p as start, slice(shingles, p + 1, {PART + longest - 1}) as part))"
    # Outer, or else a filter on the arrays' sizes would compute them twice.
    cut = shingled(docs, width).select("doc", F.explode_outer(F.when(F.size("shingles") > 0, F.expr(part))).alias("p")).select("doc", "p.*")
    places = cut.select("doc", "start", "part", F.posexplode_outer(F.slice("part", 1, PART)).alias("offset", "shingle"))
    windows = reduce(DataFrame.unionByName, (
        places.join(F.broadcast(starts.filter(F.pmod("shingle", F.lit(blocks)) == i)), "shingle")
        .select("doc", (F.col("start") + F.col("offset")).alias("at"), "size", F.expr("slice(part, offset + 1, size)").alias("shingles"))
        for i in range(blocks)))
    windows = windows.withColumn("print", F.expr(FINGERPRINT))

    flips = [sum(1 << b for b in bits) for n in range(FLIPS + 1) for bits in combinations(range(13), n)]
    block = lambda at, size: F.shiftrightunsigned("print", at).bitwiseAND(F.lit((1 << size) - 1))
    values = F.array(*(F.struct(F.lit(i).alias("block"), block(*b).alias("value")) for i, b in enumerate(BLOCKS)))
    index = (items.select("item", "size", F.col("print").alias("item_print"), F.inline(values))
             .select("item", "size", "item_print", "block", "value", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
             .select("item", "size", "item_print", "block", F.col("value").bitwiseXOR(F.col("flip")).alias("value")))
    near = (windows.select("*", F.inline(values)).join(index, ["size", "block", "value"])
            .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("doc", "at", "item", "shingles"))
    pairs = near.join(items.select("item", F.col("shingles").alias("others")), "item")
    common = F.size(F.array_intersect(numbered("shingles"), numbered("others")))
    similarity = common / (F.size("shingles") + F.size("others") - common)
    return pairs.select("doc", "item", "at", similarity.alias("similarity")).filter(F.col("similarity") >= min_similarity)


def document_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that quote benchmark items, with the place and similarity of the quote."""
    return find_benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
