"""Near-duplicate classes by the exact Jaccard similarity of word n-gram sets.

1. Equal sets are found by hash; one document stands for each.
2. A set is cut into more segments than two similar sets can have differences,
   so similar sets share a whole segment. Segments of small sets would be short and
   common by chance; these sets share one of their rarest n-grams instead. Either gives
   candidate clusters.
3. Within a cluster the sets, in one global order of their n-grams, form a
   prefix tree. Walking it with one set counts shared prefixes once and leaves
   subtrees whose lengths rule out enough overlap.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.llm.components import component_of
from cobble.llm.texts import LOWER_ASCII, map_texts, words_of
from cobble.session import checkpointed
from cobble.sources.tables import read_table

N = 3
PERCENT = 90

# Sets of size classes up to this one are matched by their rarest n-grams.
SMALL = 140

# Larger clusters are dealt over several tasks, each comparing two parts.
PART_NGRAMS = 4_000_000

# Documents of clusters are looked up by broadcast below this number (16 bytes each).
BROADCAST_DOCUMENTS = 2_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def ngram_set(text: str | None, n: int = N) -> np.ndarray:
    """Hashes of the distinct word n-grams of ``text``, A-Z in lower case, sorted.

    With fewer words the whole sequence is the only member; without words there is none.
    """
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in words_of((text or "").encode().translate(LOWER_ASCII).decode())], np.uint64)
    if not len(words):
        return words
    size = min(n, len(words))
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        grams = mixed(grams + words[i : len(words) - size + 1 + i])
    return np.unique(grams)


def size_classes(n: int, percent: int = PERCENT) -> list[int]:
    """Ends of the size classes in which a set of ``n`` members meets sets that may be alike but not equal.

    Sets are alike only if their sizes are, so a set belongs to its own class and,
    if it may be alike to larger sets, to the next.
    """
    high = 2
    while high <= n:
        high = -(-high * 3 // 2)
    return [top for top in [high] + [-(-high * 3 // 2)] * (100 * n >= percent * high) if differences(top, percent)]


def differences(top: int, percent: int) -> int:
    """Most members that only one of two similar sets smaller than ``top`` has."""
    # a + b - 2c <= (100 - p) / (100 + p) * (a + b) for sizes a, b and overlap c
    return 2 * (top - 1) * (100 - percent) // (100 + percent)


def segment_hashes(grams: np.ndarray, percent: int = PERCENT) -> list[int]:
    """Hashes of which two sets share one if their similarity reaches ``percent``, for size classes above ``SMALL``.

    A set is cut as each of its size classes demands. Small segments are left out: they
    are common by chance, and similar sets share over a third of all segments.
    """
    hashes = []
    for top in size_classes(len(grams), percent):
        if top <= SMALL:
            continue
        segment = (mixed(grams) >> np.uint64(20)) % np.uint64(max(8, differences(top, percent) + 1))
        order = np.argsort(segment, kind="stable")
        at, starts, sizes = np.unique(segment[order], return_index=True, return_counts=True)
        sums = np.add.reduceat(mixed(grams[order] + np.uint64(top)), starts)
        hashes += mixed(sums + at)[sizes >= 3].view(np.int64).tolist()
    return hashes


def rare_grams(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``(id, segment)``: for each small set ``(id, n_shingles, grams)`` n-grams of which similar sets share one.

    Of two sets with c common members, in any order of all members, the first n - c + 1 of
    each have one in common. With the rarest first, hardly any other sets share them.
    Members that no other set has take up places but match nothing.
    """
    each = sets.select("id", "n_shingles", F.explode("grams").alias("gram"))
    times = each.groupBy("gram").agg(F.count("*").alias("times")).filter("times > 1")
    shared = each.join(times, "gram").groupBy("id", "n_shingles").agg(F.array_sort(F.collect_list(F.struct("times", "gram"))).alias("shared"))
    first = F.size("shared") + 1 - F.ceil(F.col("n_shingles") * percent / 100).cast("int")
    tops = F.get(F.lit([[top for top in size_classes(n, percent) if top <= SMALL] or [0] for n in range(SMALL)]), F.col("n_shingles").cast("int"))
    rare = shared.filter(first > 0).select("id", F.explode(tops).alias("top"), F.slice("shared", F.lit(1), first).alias("rare"))
    return rare.select("id", "top", F.explode("rare.gram").alias("gram")).select("id", F.xxhash64("top", "gram").alias("segment"))


class PrefixTree:
    """Sets of numbers as paths of a tree; each set owns the part of its path that no earlier set has."""

    def __init__(self, sets: list[np.ndarray]):
        counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Most frequent first: the more sets share a member, the nearer it is to the root.
        rank = np.empty(len(counts[0]), np.int64)
        rank[np.argsort(-counts[2], kind="stable")] = np.arange(len(rank))
        ends = np.cumsum([len(s) for s in sets])
        paths = [np.sort(p) for p in np.split(rank[counts[1]], ends[:-1])]
        self.order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
        self.paths, self.members = paths, len(rank)
        n = len(sets)
        self.size = np.array([len(paths[i]) for i in self.order])
        self.depth, self.parent, level = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n, np.int64)
        open_ = []
        for j in range(n):
            if j:
                a, b = paths[self.order[j - 1]], paths[self.order[j]]
                both = min(len(a), len(b))
                differ = np.flatnonzero(a[:both] != b[:both])
                self.depth[j] = differ[0] if len(differ) else both
            while open_ and self.depth[open_[-1]] >= self.depth[j]:
                open_.pop()
            if open_ and self.depth[j]:
                self.parent[j] = open_[-1]
                level[j] = level[open_[-1]] + 1
            open_.append(j)
        self.shortest, self.longest = self.size.copy(), self.size.copy()
        for j in range(n - 1, 0, -1):
            if (p := self.parent[j]) >= 0:
                self.shortest[p] = min(self.shortest[p], self.shortest[j])
                self.longest[p] = max(self.longest[p], self.longest[j])
        own = [paths[i][d:] for i, d in zip(self.order, self.depth)]
        self.labels = np.concatenate(own)
        self.at = np.concatenate([[0], np.cumsum([len(x) for x in own])])
        self.levels = [np.flatnonzero(level == k) for k in range(level.max() + 1)]

    def alike(self, i: int, percent: int) -> np.ndarray:
        """Which sets have at least ``percent`` similarity to set ``i``, itself included."""
        mine = np.zeros(self.members, np.int32)
        mine[self.paths[i]] = 1
        size, n = len(self.paths[i]), len(self.order)
        shared, entered = np.zeros(n, np.int64), np.zeros(n, bool)
        counted = np.zeros(len(self.labels) + 1, np.int64)  # shared members of each set's own part so far
        found = []
        for level in self.levels:
            p, depth = self.parent[level], self.depth[level]
            inside = p >= 0
            before = np.where(inside, shared[p] + counted[np.where(inside, self.at[p] + depth - self.depth[p] - 1, 0)], 0)
            most = before + np.minimum(size - before, self.longest[level] - depth)
            fits = (~inside | entered[p]) & (most * (100 + percent) >= percent * (size + self.shortest[level]))
            level, before = level[fits], before[fits]
            if not len(level):
                continue
            entered[level], shared[level] = True, before
            lengths = self.at[level + 1] - self.at[level]
            ends = np.cumsum(lengths)
            places = np.arange(ends[-1]) + np.repeat(self.at[level] - ends + lengths, lengths)
            sums = np.concatenate([[0], np.cumsum(mine[self.labels[places]])])
            counted[places] = sums[1:] - np.repeat(sums[ends - lengths], lengths)
            overlap = before + sums[ends] - sums[ends - lengths]
            found.append(level[overlap * (100 + percent) >= percent * (size + self.size[level])])
        return np.array(self.order)[np.concatenate(found)] if found else np.array([i])


def linked_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """A number for each set, equal for sets that links connect.

    A link between two components has an end outside the largest, so only the
    sets outside it need to search the tree.
    """
    tree, label = PrefixTree(sets), np.arange(len(sets))
    searched, at = np.zeros(len(sets), bool), len(sets) // 2
    while True:
        joined = np.unique(label[tree.alike(at, percent)])
        label[np.isin(label, joined)] = joined[0]
        searched[at] = True
        left = np.flatnonzero((label != np.bincount(label).argmax()) & ~searched)
        if not len(left):
            return label
        at = left[0]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT, n: int = N) -> DataFrame:
    """``(id_col, n_shingles, component_id)`` for each row of ``docs``.

    Two documents link when their n-gram sets have ``percent`` of their joint
    members in common; ``component_id`` is the smallest id that links lead to.
    Ids are whole numbers.
    NULL, empty and wordless texts have no n-grams and link with nothing. Rows
    with equal ids count as one document in links; rows with NULL ids get the
    component of their text's copies, or NULL. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sets_of():
        def work(rows):
            sets = [ngram_set(t, n) for t in rows["text"]]
            keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            small = [s.view(np.int64) if min(size_classes(len(s), percent), default=SMALL + 1) <= SMALL else [] for s in sets]
            return rows["id"], [len(s) for s in sets], keys, [segment_hashes(s, percent) for s in sets], small

        return work

    sets = checkpointed(map_texts(rows, "id long, n_shingles long, key binary, segments array<long>, grams array<long>", sets_of))
    first = sets.filter("key is not null and id is not null").groupBy("key").agg(F.min("id").alias("first"))
    first = checkpointed(first)
    distinct = sets.join(first.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    segments = distinct.select("id", F.explode("segments").alias("segment")).unionByName(checkpointed(rare_grams(distinct, percent)))
    shared = segments.groupBy("segment").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
    clusters = component_of(segments.join(shared.select("segment", "least"), "segment").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct())

    clusters = checkpointed(clusters.join(sets.groupBy(F.col("id").alias("node")).agg(F.max("n_shingles").alias("size")), "node"))
    parts = clusters.groupBy("component").agg(F.ceil(F.sum("size") / PART_NGRAMS).alias("parts"))
    members = clusters.join(parts, "component").select(F.col("node").alias("id"), "component", "parts")
    members = F.broadcast(members) if clusters.count() <= BROADCAST_DOCUMENTS else members

    def grams_of():
        return lambda rows: (rows["id"], rows["component"], rows["parts"], [ngram_set(t, n).tobytes() for t in rows["text"]])

    grams = map_texts(rows.join(members, "id"), "id long, component long, parts long, grams binary", grams_of)
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    pair = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))

    def link(group):
        label = linked_sets([np.frombuffer(g, np.uint64) for g in group["grams"]], percent)
        group["b"] = group["id"].groupby(label).transform("min")
        return group[["id", "b"]].rename(columns={"id": "a"})

    links = (grams.select("id", "component", "grams", F.inline(pair)).groupBy("component", "low", "high")
             .applyInPandas(link, "a long, b long").filter("a <> b"))
    components = component_of(links).select(F.col("node").alias("first"), "component")
    classes = first.join(components, "first", "left").select("key", F.coalesce("component", "first").alias("component_id"))
    return sets.join(classes, "key", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its number of shingles and its class of near duplicates."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
