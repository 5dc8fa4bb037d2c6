"""Approximate nearest neighbours of dense vectors by trees of random projections.

A tree halves the vectors again and again at the median of a random projection, until
its leaves hold about ``LEAF`` of them. Near vectors mostly share a leaf in one of
several trees, and inside a leaf all are compared. The cuts are learned from a
sample of at most ``SAMPLE`` vectors; every vector is indexed and searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobble.functions.hashing import seeded_md5
from cobble.operators.ranking import top_k_per_group

SAMPLE = 20_000
LEAF = 1_000
TREES = 12

# Vectors compared with a leaf's others at once.
BLOCK = 512


class Tree:
    """Cuts at medians of random projections, numbered like a heap from 1."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        r = np.random.default_rng(seed)
        self.depth = depth
        self.directions = r.standard_normal((1 << depth, sample.shape[1]))
        self.cuts = np.zeros(1 << depth)
        at = np.ones(len(sample), int)
        for _ in range(depth):
            values = np.einsum("ij,ij->i", sample, self.directions[at])
            for node in np.unique(at):
                self.cuts[node] = np.median(values[at == node])
            at = 2 * at + (values > self.cuts[at])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        at = np.ones(len(vectors), int)
        for _ in range(self.depth):
            at = 2 * at + (np.einsum("ij,ij->i", vectors, self.directions[at]) > self.cuts[at])
        return at


def matrix(column: pa.ListArray) -> np.ndarray:
    """An array column whose arrays have one length, as unit vectors; zeros stay zeros."""
    out = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return out / np.maximum(np.linalg.norm(out, axis=1), 1e-300)[:, None]


def nearest(vectors: DataFrame, k: int, trees: int = TREES, leaf: int = LEAF) -> DataFrame:
    """``(id, other, similarity)``: for each vector the ``k`` others found with the greatest cosine similarity.

    ``vectors`` is ``(id long, vector array<double>)`` of one length, materialized by
    the caller and without repeats: equal vectors can't be told apart by any cut,
    so they would meet in one leaf.
    """
    n = vectors.count()
    sample = [r.vector for r in vectors.orderBy(seeded_md5(0, "id")).limit(SAMPLE).select("vector").collect()] if n else [[0.0]]
    sample = np.array(sample, float)
    sample /= np.maximum(np.linalg.norm(sample, axis=1), 1e-300)[:, None]
    middle = sample.mean(axis=0)
    depth = max(0, (n - 1) // leaf).bit_length()
    forest = vectors.sparkSession.sparkContext.broadcast([Tree(sample - middle, depth, t) for t in range(trees if depth else 1)])

    def place(batches):
        for batch in batches:
            units = matrix(batch.column("vector")) - middle
            for t, tree in enumerate(forest.value):
                yield pa.RecordBatch.from_arrays([pa.array(tree.leaves(units) * len(forest.value) + t), *batch.columns], ["leaf", "id", "vector"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, units = table.column("id").to_numpy(), matrix(table.column("vector").combine_chunks())
        out, most = [], min(k, len(ids) - 1)
        for at in range(0, len(ids) if most else 0, BLOCK):
            found = units[at:at + BLOCK] @ units.T
            found[np.arange(len(found)), at + np.arange(len(found))] = -2
            best = np.argpartition(-found, most - 1, axis=1)[:, :most]
            out.append((np.repeat(ids[at:at + BLOCK], most), ids[best].ravel(), np.take_along_axis(found, best, axis=1).ravel()))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(("id", "other", "similarity"), columns)))

    placed = vectors.select("id", "vector").mapInArrow(place, "leaf long, id long, vector array<double>")
    found = placed.groupBy("leaf").applyInArrow(compare, "id long, other long, similarity double")
    distinct = found.groupBy("id", "other").agg(F.max("similarity").alias("similarity"))
    return top_k_per_group(distinct, ["id"], [F.col("similarity").desc(), F.col("other")], k).drop("rank")
