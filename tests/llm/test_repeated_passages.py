"""Repeated passages against brute force, on texts made up for the tests."""

import random

from pyspark.sql import functions as F

from cobble.llm import repeated_passages
from cobble.llm.repeated_passages import remove_repeated_passages


def brute(rows, size):
    """What is left of each text, by comparing all windows."""
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for at in range(len(words) - size + 1) if i is not None else ():
            window = tuple(words[at:at + size])
            first[window] = min(first.get(window, i), i)
    out = []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = {at + k for at in range(len(words) - size + 1) if i is not None and first[tuple(words[at:at + size])] < i for k in range(size)}
        out.append((i, len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()))
    return out


def order(rows):
    return sorted(map(tuple, rows), key=repr)


def check(spark, rows, size, partitions=5):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    # Columns whose names the operator uses itself.
    docs = docs.withColumns({"id": F.lit(1), "owner": F.lit("x"), "owned": F.lit(None).cast("string")})
    got = remove_repeated_passages(docs, size)
    assert got.columns == ["doc_id", "n_words", "n_removed", "text"]
    assert order(got.collect()) == order(brute(rows, size))


def test_equals_brute_force(spark):
    r = random.Random(1)
    passages = [" ".join(r.choice("ab cde é 안 xyz fgh i".split()) for _ in range(r.randrange(3, 40))) for _ in range(12)]
    blanks = [" ", "\n", "\t ", "\x0b\x0c\r", " "]
    rows = [(i, r.choice(blanks).join(r.choice(passages) for _ in range(r.randrange(6)))) for i in range(300)]
    rows += [(3, rows[5][1]), (3, rows[9][1]), (7, None), (None, rows[5][1]), (None, None), (900, ""), (901, " \n"), (902, "one two")]
    for size in (1, 2, 7, 20):
        check(spark, rows, size)


def test_many_copies_and_long_texts(spark):
    r = random.Random(2)
    licence = " ".join(str(r.randrange(50)) for _ in range(60))
    own = [" ".join(str(r.randrange(10**6)) for _ in range(30)) for _ in range(400)]
    rows = [(i, f"{text} {licence} {text[::-1]}") for i, text in enumerate(own)] + [(i, licence) for i in range(500, 900)]
    rows += [(1000, "word " * 30_000), (1001, "word " * 60), (1002, "y" * 3_000_000 + " end")]
    check(spark, rows, 50)


def test_a_full_sketch_loses_nothing(spark, monkeypatch):
    r = random.Random(3)
    texts = [" ".join(r.choice("abcdefgh") for _ in range(40)) for _ in range(100)]
    rows = [(i, f"{r.choice(texts)} {r.choice(texts)}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # All bits set: every window goes to the exact pass.
    monkeypatch.setattr(repeated_passages, "sketch", lambda docs, size: (~repeated_passages.np.zeros(repeated_passages.ROWS << repeated_passages.ROW_BITS - 3, "u1")))
    assert order(remove_repeated_passages(docs, 10).collect()) == order(brute(rows, 10))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
