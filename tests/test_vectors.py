"""Learned vectors: factors of the ratings, and the nearest titles."""

import os

import numpy as np
import pytest
from cobble.operators.nearest import nearest
from cobble.plans.ratings import current


def test_recall_of_the_trees(spark):
    # Clustered vectors made up for the test, in leaves far smaller than the table.
    r = np.random.default_rng(1)
    points = r.standard_normal((60, 16))[r.integers(0, 60, 6000)] + 0.3 * r.standard_normal((6000, 16))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    got = {(x.id, x.other) for x in nearest(df, 10, leaf=500).collect()}
    units = points / np.linalg.norm(points, axis=1)[:, None]
    similar = units @ units.T
    np.fill_diagonal(similar, -2)
    best = np.argsort(-similar, axis=1)[:, :10]
    assert len(got) == 60_000 and sum((i, o) in got for i, row in enumerate(best.tolist()) for o in row) >= 0.9 * 60_000
    assert nearest(df.limit(0), 10).count() == 0 and nearest(df.limit(1), 10).count() == 0
