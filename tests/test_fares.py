import math

import pandas as pd

from cobble.plans import fares as M
from tests.conftest import assert_matches_sql, rows_of


def test_simple_regression_matches_sql(spark, sf01):
    assert_matches_sql(M.fare_simple_regression(spark, sf01), sf01, M.FARE_SIMPLE_REGRESSION_SQL)


def test_feature_vectors_brute_force(spark, odd):
    train, test = M._prepared(spark, odd)
    tr = pd.DataFrame(rows_of(train), columns=train.columns)
    te = pd.DataFrame(rows_of(test), columns=test.columns)
    blocks = []
    for c in M.CATEGORICAL:
        counts = tr[c].astype(str).value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v))
        blocks.append({v: i for i, v in enumerate(order)})
    sds = [tr[c].std(ddof=1) for c in M.NUMERIC]
    expected = {}
    for _, r in te.iterrows():
        vec = []
        for c, idx in zip(M.CATEGORICAL, blocks):
            slot = [0.0] * len(idx)
            key = str(r[c])
            if key in idx:
                slot[idx[key]] = 1.0
            vec += slot
        vec += [(r[c] / s if s else 0.0) for c, s in zip(M.NUMERIC, sds)]
        expected[r["trip_id"]] = vec
    got = {r.trip_id: r.features for r in M.fare_feature_vectors(spark, odd).collect()}
    assert got.keys() == expected.keys()
    for k, v in got.items():
        assert len(v) == len(expected[k])
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(v, expected[k]))


def test_fare_regression_laws(spark, sf01):
    out = {r.split: r for r in M.fare_regression(spark, sf01).collect()}
    train, test = M._prepared(spark, sf01)
    assert out["train"].rows == train.count() and out["test"].rows == test.count()
    assert out["test"].r2 > 0.5 and out["train"].rmse >= 0


def test_boosted_predictions_stay_in_the_label_range(spark, odd):
    train, test = M._prepared(spark, odd)
    low, high = train.selectExpr(f"min({M.LABEL})", f"max({M.LABEL})").first()
    scored = M.fit_fare_ensemble(train, "boosted").transform(test.unionByName(train))
    assert scored.filter(~scored.prediction.between(low, high)).count() == 0


def test_tuned_regression_picks_lowest_cv_error(spark, odd):
    rows = M.fare_tuned_regression(spark, odd, grid_points=((0.0, 0.0), (1.0, 0.5)), folds=2).collect()
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0].cv_rmse == min(r.cv_rmse for r in rows)
    assert best[0].test_rmse is not None and best[0].test_rmse >= 0
    assert all(r.test_rmse is None for r in rows if not r.best)
