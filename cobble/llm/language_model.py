"""A language model of words, pairs and triples in compact sorted levels, and the texts' probabilities under it.

All levels of the trie hold ascending numbers in Elias-Fano form: the upper
halves as steps between buckets, the lower halves as 32-bit remainders. The
first level holds the words' hashes, the second each word's successors, the
third each pair's, numbered relative to what they follow. Every level has the
counts of all its entries; those of pairs and triples take two bytes. Tasks map
the files into memory and share their pages, in the shared folder itself where
that is mounted.
"""

from __future__ import annotations

import os
import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.llm.repeated_passages import word_hashes
from cobble.llm.texts import LOWER_ASCII, ROWS_AT_A_TIME, held_out
from cobble.session import checkpointed, run_folder
from cobble.sources.tables import read_table

END = 0  # hash of the end token, and of the context before the first word

# What each count of a pair or triple gives up for words not seen in its place.
DISCOUNT = 0.75

# Counts in two bytes: exact below EXACT, then in steps of a 600th of a doubling.
EXACT, STEPS = 2**15, 600

NO_KEY = np.uint64(2**63 - 1)

WORDS_AT_A_TIME = 2_000_000

# Keys that a task sorts at once, and the sample that decides where their ranges end:
# about so many tokens, of which every 50th key is looked at.
RANGE_KEYS = 1_000_000
SAMPLE_TOKENS, SAMPLED = 2_000_000, 50


class Level:
    """Ascending 64-bit keys in Elias-Fano form, searchable for many keys at once."""

    def __init__(self, lows: np.ndarray, steps: np.ndarray, shift: int):
        self.lows, self.shift = lows, np.uint64(shift)
        # The i-th bucket's keys are lows[starts[i]:starts[i + 1]].
        self.starts = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)]).astype(np.uint32 if len(lows) < 2**32 else np.int64)

    def search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many numbers are below each of ``keys``, and whether the next is the key: successor search within its bucket."""
        if not len(self.lows):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        bucket = np.minimum((keys >> self.shift).astype(np.int64), len(self.starts) - 2)
        low = (keys & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(np.uint32)
        at, end = self.starts[bucket].astype(np.int64), self.starts[bucket + 1].astype(np.int64)
        stop = end.copy()
        while (open_ := np.flatnonzero(at < end)).size:
            middle = (at[open_] + end[open_]) >> 1
            less = self.lows[middle] < low[open_]
            at[open_] = np.where(less, middle + 1, at[open_])
            end[open_] = np.where(less, end[open_], middle)
        return at, (at < stop) & (self.lows[np.minimum(at, len(self.lows) - 1)] == low)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of ``keys``, -1 for those that are not there."""
        at, found = self.search(keys)
        return np.where(found, at, -1)


def level_shift(universe_bits: int, n: int) -> int:
    """Bits in the lower half of a key, 32 at most, for some 16 keys a bucket."""
    return max(0, min(32, universe_bits - max(0, n.bit_length() - 5)))


def short_counts(n: np.ndarray) -> np.ndarray:
    """Counts in two bytes each."""
    return np.where(n < EXACT, n, EXACT + np.rint(STEPS * np.log2(np.maximum(n, EXACT) / EXACT))).astype(np.uint16)


def long_counts(codes: np.ndarray) -> np.ndarray:
    """The counts that ``short_counts`` has packed."""
    codes = codes.astype(np.float64)
    return np.where(codes < EXACT, codes, EXACT * 2 ** (np.maximum(codes - EXACT, 0) / STEPS))


PARTS = ["lows", "buckets", "sizes", "payload", "contexts", "words"]


def packed(key: np.ndarray, value: np.ndarray, shift: int, kind: str, distinct: int | None = None) -> pa.RecordBatch:
    """Distinct ascending keys and their counts, packed for a level's files.

    Of keys ``context * distinct + word`` it also says how many words follow each context.
    """
    bucket, sizes = np.unique(key >> np.uint64(shift), return_counts=True)
    low = (key & np.uint64((1 << shift) - 1)).astype(np.uint32)
    contexts, words = np.unique(key // np.uint64(distinct), return_counts=True) if distinct else (key[:0], sizes[:0])
    numbers = [low, bucket.astype(np.uint64), sizes.astype(np.uint32), short_counts(value) if kind == "uint16" else value.astype(kind), contexts.astype(np.uint64), words.astype(np.uint32)]
    return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in numbers], PARTS)


def write_level(ranges: DataFrame, buckets: int, path: str, before: int = 0) -> None:
    """Write packed ranges of keys, in ascending order, as files under ``path``.

    Tasks have sorted and packed the keys; the planner only appends their ranges.
    ``before`` is the number of contexts.
    """
    steps = np.zeros(buckets, np.uint32)
    files, path = opened(path)
    files.create_dir(os.path.dirname(path))
    # The context that the ranges have come to, and its followers so far.
    at, so_far = 0, 0
    with (files.open_output_stream(f"{path}.lows") as lows, files.open_output_stream(f"{path}.payload") as values,
          files.open_output_stream(f"{path}.followers") as followers):
        for part in ranges.toLocalIterator():
            lows.write(part["lows"])
            values.write(part["payload"])
            # A bucket or context may go on in the next range, but is only once in each.
            steps[np.frombuffer(part["buckets"], np.uint64).astype(np.int64)] += np.frombuffer(part["sizes"], np.uint32)
            contexts = np.frombuffer(part["contexts"], np.uint64).astype(np.int64)
            if len(contexts):
                numbers = np.zeros(contexts[-1] - at + 1, np.uint32)
                numbers[0] = so_far
                numbers[contexts - at] += np.frombuffer(part["words"], np.uint32)
                followers.write(short_counts(numbers[:-1]).tobytes())
                at, so_far = int(contexts[-1]), numbers[-1]
        if before:
            followers.write(short_counts(np.array([so_far])).tobytes() + bytes(2 * (before - at - 1)))
    with files.open_output_stream(f"{path}.steps") as out:
        out.write(steps.tobytes())


def sorted_words(words: DataFrame, spread: int) -> DataFrame:
    """The words' counts in packed ranges, in order of their hashes."""
    def pack(batches):
        for batch in batches:
            key, value = (c.to_numpy() for c in batch.columns)
            yield packed(key.view(np.uint64), value, 32, "int64")

    # Cut hashes have no sign; equal ones are one word.
    cut = words.groupBy(F.shiftrightunsigned("key", spread).alias("key")).agg(F.sum("n").alias("n"))
    return cut.orderBy("key").mapInArrow(pack, ", ".join(f"{p} binary" for p in PARTS))


def sorted_keys(texts: DataFrame, keys_of, shift: int, distinct: int, tokens: int) -> DataFrame:
    """Packed ranges of all keys that ``keys_of()`` finds in the texts' tokens, with their counts.

    Each task counts its own texts and cuts the keys at common edges. A key's counts then
    meet in the task of its range, which holds about ``RANGE_KEYS`` keys. The edges come from a sample of the texts.
    """
    def draw(batches):
        find = keys_of()
        for block in token_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(find(block)[::SAMPLED].view(np.int64))], ["key"])

    drawn = texts.sample(min(1.0, SAMPLE_TOKENS / max(tokens, 1)), seed=1).mapInArrow(draw, "key long").toPandas()["key"].to_numpy().astype(np.uint64)
    ranges = 1 + tokens // RANGE_KEYS
    edges = np.unique(np.quantile(drawn, np.arange(1, ranges) / ranges, method="lower")) if len(drawn) else drawn

    def count(batches):
        find = keys_of()
        for block in token_blocks(batches):
            key, n = np.unique(find(block), return_counts=True)
            cuts = np.searchsorted(key, edges)
            rows = [(i, np.diff(k, prepend=k[:1]).astype("<u8" if k[-1] - k[0] >> np.uint64(32) else "<u4").tobytes(), int(k[0]), m.astype("<u4").tobytes())
                    for i, (k, m) in enumerate(zip(np.split(key, cuts), np.split(n, cuts))) if len(k)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.int64(), pa.binary()))], ["range", "steps", "first", "n"])

    def merge(batches):
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for steps, first, n in zip(*(c.to_pylist() for c in batch.columns[1:])):
                counts.append(np.frombuffer(n, "<u4").astype(np.int64))
                keys.append(np.cumsum(np.frombuffer(steps, f"<u{len(steps) // len(counts[-1])}"), dtype=np.uint64) + np.uint64(first))
        key, at = np.unique(np.concatenate(keys), return_inverse=True)
        if len(key):
            yield packed(key, np.bincount(at, np.concatenate(counts)).astype(np.int64), shift, "uint16", distinct)

    counted = texts.mapInArrow(count, "range int, steps binary, first long, n binary")
    return counted.repartitionById(len(edges) + 1, "range").mapInArrow(merge, ", ".join(f"{p} binary" for p in PARTS))


def mapped(path: str, kind) -> np.ndarray:
    """A file's numbers, mapped into memory."""
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)


class Trie:
    """The levels of a model that was trained with ``train``, as tasks read them."""

    def __init__(self, name: str, meta: dict, levels: int = 3):
        file = lambda part: f"{name}.{part}" if os.path.isabs(name) else SparkFiles.get(f"{name}.{part}")
        level = lambda part: Level(mapped(file(f"{part}.lows"), np.uint32), mapped(file(f"{part}.steps"), np.uint32), meta[f"{part}_shift"])
        self.total, self.distinct = meta["total"], meta["distinct"]
        self.words, self.counts = level("words"), mapped(file("words.payload"), np.int64)
        self.end = self.words.find(np.array([END], np.uint64))
        if levels > 1:
            self.pairs, self.pair_counts = level("pairs"), mapped(file("pairs.payload"), np.uint16)
            self.word_followers = mapped(file("pairs.followers"), np.uint16)
        if levels > 2:
            self.triples, self.triple_counts = level("triples"), mapped(file("triples.payload"), np.uint16)
            self.pair_followers = mapped(file("triples.followers"), np.uint16)

    def keys(self, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """``before * distinct + word``, or NO_KEY where either is unknown."""
        keys = before.astype(np.uint64) * np.uint64(self.distinct) + words.astype(np.uint64)
        return np.where((before >= 0) & (words >= 0), keys, NO_KEY)

    def words_before(self, words: np.ndarray) -> np.ndarray:
        """The word before each one; the end token before a text's first."""
        return np.concatenate([self.end, words[:-1]])

    def pairs_before(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """The pair before each word; none (-1) before a text's first."""
        return np.where(self.words_before(words) == self.end, -1, np.concatenate([[-1], pairs[:-1]]))

    def follow(self, level: Level, counts: np.ndarray, followers: np.ndarray, before: np.ndarray, seen: np.ndarray, words: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``level`` of ``words`` behind ``before``, which occurred ``seen`` times, and their probabilities there.

        What the discount takes from all successors is dealt out by the probabilities ``lower``.
        """
        at = level.find(self.keys(before, words))
        n = long_counts(counts[np.maximum(at, 0)]) * (at >= 0) if len(counts) else np.zeros(len(at))
        successors = long_counts(followers[np.maximum(before, 0)]) if len(followers) else np.zeros(len(at))
        p = (np.maximum(n - DISCOUNT, 0) + DISCOUNT * successors * lower) / np.maximum(seen, 1)
        return at, np.where((before >= 0) & (successors > 0), p, lower)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each token; -1 and 0 for unknown ones."""
        words = self.words.find(tokens)
        return words, np.where(words >= 0, self.counts[np.maximum(words, 0)] if len(self.counts) else 0, 0)


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``texts``, A-Z in lower case, an end token behind each text, and the texts' numbers of tokens."""
    encoded = [(t or "").encode() for t in texts]
    words, starts = word_hashes(b"\n".join(encoded).translate(LOWER_ASCII))
    ends = np.searchsorted(starts, np.cumsum([len(e) + 1 for e in encoded]))
    return np.insert(words, ends, END), np.diff(ends, prepend=0) + 1


def token_blocks(batches, column: str = "text"):
    """Token hashes of the texts, about WORDS_AT_A_TIME at once."""
    held = []
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
            held.append(tokens_of(batch.column(column).slice(at, ROWS_AT_A_TIME).to_pylist())[0])
            if sum(map(len, held)) >= WORDS_AT_A_TIME:
                yield np.concatenate(held)
                held = []
    if held:
        yield np.concatenate(held)


def counted(keys: np.ndarray) -> pa.RecordBatch:
    """Distinct keys with their counts."""
    key, n = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])


def opened(uri: str) -> tuple[FileSystem, str]:
    """The file system of a path and the path in it."""
    return FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))


def train(texts: DataFrame, text_col: str = "text") -> tuple[str, dict]:
    """Count all of ``texts`` and store the model; returns its name and sizes.

    The files go to a new folder in the shared checkpoint folder. Tasks read them
    there if it is a mounted folder; else Spark copies them to every executor. They take
    about 18 bytes a distinct word, 9 a distinct pair and 7 a distinct triple.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col(text_col).alias("text"))
    words = checkpointed(texts.mapInArrow(lambda b: map(counted, token_blocks(b)), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    size = words.agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()
    meta = {"distinct": size["distinct"], "total": size["total"]}
    # Remainders have 32 bits, so hashes are cut to what buckets and remainders hold.
    spread = max(1, 64 - 32 - max(8, meta["distinct"].bit_length()))
    meta |= {"spread": spread, "words_shift": 32}
    folder = run_folder(spark, "language-model")
    files, inside = opened(folder)
    mounted = isinstance(files, LocalFileSystem)
    name = f"{inside}/model" if mounted else f"model-{uuid.uuid4().hex}"

    def store(level, ranges, buckets, before=0):
        path = f"{folder}/{os.path.basename(name)}.{level}"
        write_level(ranges, buckets, path, before)
        for part in () if mounted else ("lows", "steps", "payload", "followers"):
            spark.sparkContext.addFile(f"{path}.{part}")

    store("words", sorted_words(words, spread), 1 << (32 - spread))

    def keys_of(levels):
        def start():
            trie = Trie(name, meta, levels)

            def find(block):
                words, _ = trie.look_up(block >> np.uint64(spread))
                keys = trie.keys(trie.words_before(words), words)
                if levels == 2:
                    keys = trie.keys(trie.pairs_before(words, trie.pairs.find(keys)), words)
                return keys[keys < NO_KEY]

            return find

        return start

    # There are no more pairs or triples than tokens.
    before, tokens = meta["distinct"], meta["total"]
    for levels, level in ((1, "pairs"), (2, "triples")):
        universe = before.bit_length() + meta["distinct"].bit_length()
        meta[f"{level}_shift"] = shift = level_shift(universe, tokens)
        store(level, sorted_keys(texts, keys_of(levels), shift, meta["distinct"], tokens), (1 << (universe - shift)) + 1, before)
        # Two bytes for each.
        before = files.get_file_info(f"{inside}/{os.path.basename(name)}.{level}.payload").size // 2
    return name, meta


def score_texts(docs: DataFrame, model: tuple[str, dict], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, n_known, train_tokens, base_score, score)`` for each row of ``docs``.

    Scores are log10 probabilities of the whole text and its end: ``base_score``
    by single tokens with one added to each count, ``score`` by the two words
    before each one, mixed with pairs and single tokens. NULL and empty texts have one token, the end; repeated
    rows and NULL keys give one row each; other columns are ignored.
    """
    name, meta = model

    def run(batches):
        trie = Trie(name, meta)
        share = float(meta["total"] + meta["distinct"] + 1)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                rows = batch.slice(start, ROWS_AT_A_TIME)
                tokens, sizes = tokens_of(rows.column(1).to_pylist())
                first = np.cumsum(sizes) - sizes
                words, counts = trie.look_up(tokens >> np.uint64(meta["spread"]))
                single = (counts + 1.0) / share
                before = trie.words_before(words)
                seen = trie.counts[np.maximum(before, 0)] if len(trie.counts) else before
                pairs, double = trie.follow(trie.pairs, trie.pair_counts, trie.word_followers, before, seen, words, single)
                before = trie.pairs_before(words, pairs)
                seen = long_counts(trie.pair_counts[np.maximum(before, 0)]) if len(trie.pair_counts) else before
                _, triple = trie.follow(trie.triples, trie.triple_counts, trie.pair_followers, before, seen, words, double)
                add = lambda x: pa.array(np.add.reduceat(x, first))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes), add((counts > 0).astype(np.int64)), pa.array(np.full(len(sizes), meta["total"])), add(np.log10(single)), add(np.log10(triple))],
                    [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    key = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {key}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of all but the held-out seventh."""
    docs = read_table(spark, sf_dir, "documents")
    out = held_out(F.col("doc_id"), 7, 2)
    scores = score_texts(docs, train(docs.filter(~out)))
    return scores.select("doc_id", out.alias("held_out"), *scores.columns[1:])
