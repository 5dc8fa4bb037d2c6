"""Passages that several documents share, kept in the first of them and removed from all others.

Two documents share a passage when they share a window of ``size`` consecutive
words. Only windows that a count-min sketch of the corpus estimates to be in two
documents or more are grouped, so most windows never leave their task.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.sources.tables import read_table

WINDOW_WORDS = 50

# Counters of the sketch: 2 rows of 2^27. Each becomes one bit for the tasks, 32 MB in
# all. A fuller sketch lets more windows through to the exact pass, never fewer.
ROW_BITS = 27
ROWS = 2
BLOCK = 1 << 20

# Text hashed at a time, and sketch entries held before they are handed on.
CHUNK_BYTES = 1 << 20
HELD = 1 << 21

# White space that separates words.
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_KEYS = np.where(BLANK, 0, np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit number spread evenly over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of ``data`` and the byte that it starts at."""
    codes, hashes, places, at = np.frombuffer(data, np.uint8), [], [], 0
    while at < len(codes):
        # Cut behind a blank, so that no word is cut.
        end = at + CHUNK_BYTES
        while end < len(codes) and not (blank := BLANK[codes[end:end + CHUNK_BYTES]]).any():
            end += CHUNK_BYTES
        end = end + int(blank.argmax()) + 1 if end < len(codes) else len(codes)
        part = codes[at:end]
        word = ~BLANK[part]
        starts = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
        if len(starts):
            part = part[starts[0]:]
            sizes = np.diff(starts, append=starts[0] + len(part))
            powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
            inside = np.arange(len(part)) - np.repeat(starts - starts[0], sizes)
            hashes.append(np.add.reduceat(BYTE_KEYS[part] * powers[inside], starts - starts[0]))
            places.append(starts + at)
        at = end
    return (mixed(np.concatenate(hashes)), np.concatenate(places)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def run_hashes(words: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
    """For each of ``sizes``, a hash of the run of so many words that starts at each word.

    Runs of 1, 2, 4, ... words are put together from halves, and others from those.
    """
    done, step, runs = [None] * len(sizes), 1, words
    taken = [0] * len(sizes)
    while step <= max(sizes):
        for i, size in enumerate(sizes):
            if size & step:
                rest = runs[taken[i]:]
                done[i] = rest if done[i] is None else mixed(done[i][:len(rest)] * np.uint64(5) + rest[:len(done[i])])
                taken[i] += step
        runs = mixed(runs[:-step or None][:max(0, len(runs) - step)] * np.uint64(3) + runs[step:])
        step *= 2
    return [d[:max(0, len(words) - size + 1)] for d, size in zip(done, sizes)]


class Windows:
    """The windows of some texts: their hashes, and keys under which a sketch counts them.

    A window's key is the least hash of the shorter runs in it. Equal windows have
    equal keys, and neighbours mostly share theirs, so there are few keys to count.
    """

    def __init__(self, texts: list[str | None], size: int):
        encoded = [(t or "").encode() for t in texts]
        self.words, starts = word_hashes(b"\n".join(encoded))
        # Each text's first word, and behind the last.
        self.first = np.searchsorted(starts, np.cumsum([0] + [len(e) + 1 for e in encoded]))
        self.size, short = size, max(1, size * 2 // 5)
        (runs,) = run_hashes(self.words, [short])
        text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.at = np.flatnonzero(np.arange(len(text)) + size <= self.first[text + 1]) if len(text) else np.zeros(0, int)
        self.text = text[self.at]
        least, span, covered = runs, size - short + 1, 1
        while covered < span:
            step = min(covered, span - covered)
            least = np.minimum(least[:len(least) - step], least[step:]) if len(least) > step else least[:0]
            covered += step
        keys = least[self.at]
        # Neighbours with the same key are counted and looked up once.
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (self.text[1:] != self.text[:-1])
        self.runs, self.key, self.key_text = np.diff(np.flatnonzero(new), append=len(keys)), keys[new], self.text[new]

    def hashes(self, chosen: np.ndarray, lane: int) -> np.ndarray:
        """64-bit hashes of the chosen windows. Two lanes make 128 bits."""
        (runs,) = run_hashes(mixed(self.words + np.uint64(lane)), [self.size])
        return runs[self.at[chosen]].view(np.int64)


def cells(keys: np.ndarray) -> np.ndarray:
    """The counter of each key in every row of the sketch."""
    return np.concatenate([(mixed(keys + np.uint64(r + 1)) >> np.uint64(64 - ROW_BITS)) + np.uint64(r << ROW_BITS) for r in range(ROWS)])


def pieces(batches, size: int):
    """Rows of Arrow batches, some at a time, with the windows of their texts."""
    for batch in batches:
        texts, at = batch.column("text"), 0
        lengths = np.diff(np.frombuffer(texts.buffers()[1], np.int32 if texts.type == pa.string() else np.int64)[texts.offset:texts.offset + len(texts) + 1])
        ends = np.cumsum(lengths, dtype=np.int64)
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK_BYTES)))
            rows = batch.slice(at, end - at)
            yield rows, Windows(rows.column("text").to_pylist(), size)
            at = end


def sketch(docs: DataFrame, size: int) -> np.ndarray:
    """One bit for each counter of the sketch: whether it stands at two or more.

    Every task counts its own documents; equal blocks of all tasks' sketches are
    then added up. A document counts a key once.
    """

    def count(batches):
        def blocks(held):
            at, n = np.unique(np.concatenate(held), return_counts=True)
            cuts = np.flatnonzero(np.diff(at // BLOCK, prepend=-1))
            for a, n in zip(np.split(at, cuts[1:]), np.split(n, cuts[1:])):
                yield int(a[0] // BLOCK), (a % BLOCK).astype("<u4").tobytes(), np.minimum(n, 2).astype(np.uint8).tobytes()

        def rows(held):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*blocks(held)), (pa.int32(), pa.binary(), pa.binary()))], ["block", "at", "n"])

        held = []
        for _, windows in pieces(batches, size):
            if len(windows.key):
                once = np.unique(np.stack([windows.key_text.astype(np.uint64), windows.key]), axis=1)[1]
                held.append(cells(once).astype(np.int64))
            if sum(map(len, held)) > HELD:
                yield rows(held)
                held = []
        if held:
            yield rows(held)

    def add(batches):
        total = {}
        for batch in batches:
            for block, at, n in zip(*(c.to_pylist() for c in batch.columns)):
                counts = total.setdefault(block, np.zeros(BLOCK, np.uint8))
                at = np.frombuffer(at, "<u4")
                counts[at] = np.minimum(counts[at] + np.frombuffer(n, np.uint8), 2)
        for block, counts in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())], ["block", "bits"])

    counted = docs.select("text").mapInArrow(count, "block int, at binary, n binary")
    bits = np.zeros((ROWS << ROW_BITS) // 8, np.uint8)
    for block, part in counted.repartition("block").mapInArrow(add, "block int, bits binary").collect():
        bits[block * BLOCK // 8:(block + 1) * BLOCK // 8] = np.frombuffer(part, np.uint8)
    return bits


def repeated(windows: Windows, bits: np.ndarray) -> np.ndarray:
    """The windows that the sketch estimates to be in two documents or more."""
    at = cells(windows.key).astype(np.int64)
    often = (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).reshape(ROWS, -1).all(axis=0)
    return np.flatnonzero(np.repeat(often, windows.runs))


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, n_removed, text_col)`` for each row of ``docs``.

    A word is removed when it lies in a window of ``size`` words that also occurs in
    a row with a smaller id. Windows are judged on the texts as given. The words
    that are left are joined by single spaces.

    The smallest id that has a window owns it. A document gets the list of
    windows that it owns and removes all others found repeated, so however many
    documents share a window, it is never joined with them. Equality is that of
    128-bit hashes.

    NULL and empty texts have no words. Rows with a NULL id lose nothing and take
    nothing from others; neither do rows with the same id among each other. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = rows.filter("id IS NOT NULL")
    bits = docs.sparkSession.sparkContext.broadcast(sketch(known, size))
    key = docs.schema[id_col].dataType.simpleString()

    def find(batches):
        for batch, windows in pieces(batches, size):
            chosen = repeated(windows, bits.value)
            if len(chosen):
                ids = batch.column("id").take(pa.array(windows.text[chosen]))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(windows.hashes(chosen, lane)) for lane in (0, 1))], ["id", "a", "b"])

    owners = known.mapInArrow(find, f"id {key}, a long, b long").groupBy("a", "b").agg(F.min("id").alias("owner"))
    owned = owners.groupBy("owner").agg(F.collect_list("a").alias("owned"))

    def cut(batches):
        for batch, windows in pieces(batches, size):
            chosen = repeated(windows, bits.value)
            found, texts = windows.hashes(chosen, 0), windows.text[chosen]
            out, ids, owned = [], batch.column("id"), batch.column("owned")
            for i, text in enumerate(batch.column("text").to_pylist()):
                words, removed = (text or "").encode().split(), 0
                low, high = np.searchsorted(texts, [i, i + 1])
                if high > low and ids[i].is_valid:
                    own = owned[i].values
                    foreign = ~np.isin(found[low:high], own.to_numpy() if own is not None else [])
                    starts = windows.at[chosen[low:high][foreign]] - windows.first[i]
                    # Windows that begin and end at each word, added up: how many cover it.
                    ends = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + size, minlength=len(words) + 1)
                    left = np.cumsum(ends)[:len(words)] == 0
                    removed, words = int(len(left) - left.sum()), [*compress(words, left)]
                out.append((len(words) + removed, removed, b" ".join(words).decode()))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string())))], names)

    names = [id_col, "n_words", "n_removed", text_col]
    joined = rows.join(owned, rows.id == owned.owner, "left").select("id", "text", "owned")
    return joined.mapInArrow(cut, f"`{id_col}` {key}, n_words long, n_removed long, `{text_col}` string")


def document_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, how many were removed as repeated, and a hash of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
