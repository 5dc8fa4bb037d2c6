import hashlib
import math

import numpy as np

from cobble.plans import fares as M
from cobble.plans import sparse_vectors as S
from cobble.plans.text_lines import word_counts
from cobble.streaming.word_count import log_word_count_stream
from tests.conftest import rows_of


def _lines(spark, base):
    return [r.value for r in spark.read.parquet(f"{base}/sparse_lines.parquet").collect()]


def _parse(line):
    parts = line.strip().split(" ")
    pairs = [p.split(":") for p in parts[1:]]
    return float(parts[0]), [int(i) - 1 for i, _ in pairs], [float(v) for _, v in pairs]


def test_libsvm_parse_brute_force(spark, odd):
    expected = sorted((lab, 500, idx, val) for lab, idx, val in map(_parse, _lines(spark, odd)))
    got = sorted((r.label, r.size, list(r.indices), list(r["values"])) for r in S.libsvm_parse(spark, odd).collect())
    assert got == expected


def test_normalize_gives_unit_rows(spark, odd):
    for r in S.sparse_normalize(spark, odd).collect():
        total = sum(v * v for v in r["values"])
        assert math.isclose(total, 1.0, rel_tol=1e-9) or total == 0.0


def test_elastic_net_laws(spark, odd):
    row = S.sparse_elastic_net(spark, odd).first()
    lines = _lines(spark, odd)
    test_rows = sum(1 for v in lines if hashlib.md5(f"42:{v}".encode()).hexdigest()[:4] >= "b333")
    assert row.test_rows == test_rows
    assert 0 <= row.auc <= 1 and 0 <= row.nonzero_weights <= 500


def test_kmeans_laws(spark, odd):
    rows = S.sparse_kmeans(spark, odd).collect()
    lines = [_parse(v) for v in _lines(spark, odd)]
    x = np.zeros((len(lines), 500))
    for n, (_, idx, val) in enumerate(lines):
        x[n, idx] = val
    centers = np.array([r.center for r in sorted(rows, key=lambda r: r.cluster)])
    assert sorted(r.cluster for r in rows) == [0, 1, 2, 3, 4]
    assert sum(r.rows for r in rows) == len(lines)
    nearest = np.argmin(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    counts = {r.cluster: r.rows for r in rows}
    for c in range(5):
        members = x[nearest == c]
        assert len(members) == counts[c]
        if len(members):
            assert np.allclose(members.mean(axis=0), centers[c], atol=1e-4)
    cost = ((x - centers[nearest]) ** 2).sum()
    assert cost <= ((x - x.mean(axis=0)) ** 2).sum()


def test_stream_equals_batch(spark, odd):
    streamed = sorted(rows_of(log_word_count_stream(spark, odd)))
    batch = sorted(rows_of(word_counts(spark.read.parquet(f"{odd}/log_lines.parquet"))))
    assert streamed == batch


def test_ensemble_laws(spark, odd):
    train, test = M._prepared(spark, odd)
    lo, hi = train.agg({"total_amount": "min"}).first()[0], train.agg({"total_amount": "max"}).first()[0]
    for kind in ("forest", "boosted"):
        out = {r.split: r for r in M.fare_ensemble_regression(spark, odd, kind).collect()}
        assert out["train"].rows == train.count() and out["test"].rows == test.count()
        assert out["test"].rmse >= 0 and out["test"].r2 <= 1
    preds = [r.prediction for r in M.fit_fare_ensemble(train).transform(test).select("prediction").collect()]
    assert all(lo - 1e-9 <= p <= hi + 1e-9 for p in preds)


def test_single_tree_predictions_stay_in_label_range(spark, odd):
    train, test = M._prepared(spark, odd)
    lo, hi = train.agg({"total_amount": "min"}).first()[0], train.agg({"total_amount": "max"}).first()[0]
    preds = [r.prediction for r in M.fit_fare_ensemble(train, "tree").transform(test).select("prediction").collect()]
    assert preds and all(lo - 1e-9 <= p <= hi + 1e-9 for p in preds)
