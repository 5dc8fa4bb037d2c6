"""Merkle manifests against a plain version."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cobble.llm import manifest
from cobble.llm.manifest import folded, merkle_manifest, record_digest


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def value(x):
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


def climb(nodes):
    """Root of ``nodes``, and for each of them the hashes beside its way."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            other = nodes[i ^ 1] if i ^ 1 < len(nodes) else None
            way.append(("L" if i % 2 else "R") + other if other else "")
        nodes, at = [H(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], ways


def brute(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, H(*map(value, row)), row[0]))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([x[2] for x in sorted(groups[g], key=lambda x: x[:3])]) for g in order]
    root, tops = climb([t[0] for t in trees])
    return {(x[3], x[2], subroot, root, tuple(way + top)) for g, (subroot, ways), top in zip(order, trees, tops)
            for x, way in zip(sorted(groups[g], key=lambda x: x[:3]), ways)}


@pytest.mark.parametrize("sizes, levels, limit", [([1], 8, 10**9), ([2, 1], 8, 0), ([1, 1, 1], 8, 10**9), ([700, 5, 1, 33], 8, 0), ([37, 64, 1, 2, 3, 9], 2, 10**9), ([130], 3, 0)])
def test_equals_plain_version(spark, monkeypatch, sizes, levels, limit):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BROADCAST_BYTES", limit)
    r = random.Random(1)
    names = [None, "de", "é", "z", "한", "a"]
    rows = [(r.randrange(10**12), names[k], r.choice([None, "", "x y", "é한"])) for k, n in enumerate(sizes) for _ in range(n)]
    rows += [rows[0], (None, names[0], "no id")] if len(sizes) > 3 else []
    r.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    leaf = record_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    # Columns whose names the operator uses itself.
    got = merkle_manifest(docs.withColumns({"tree": F.lit("x"), "at": F.lit(1), "row": F.lit(2)}), leaf, "lang", "doc_id")
    found = got.withColumns({"same": folded("leaf", "proof") == F.col("root"), "other": folded(F.sha2("leaf", 256), "proof") == F.col("root")}).collect()
    assert {(x.doc_id, x.leaf, x.subroot, x.root, tuple(x.proof)) for x in found} == brute(rows)
    assert len(found) == len(rows) and all(x.same and not x.other for x in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string")
    assert merkle_manifest(docs, record_digest(F.col("doc_id")), "lang", "doc_id").count() == 0
