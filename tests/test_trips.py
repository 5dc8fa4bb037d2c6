import hashlib
import math

import pytest

from cobble.operators.sampling import poisson_cdf
from cobble.plans import trips as T
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (T.trips_clean_features, T.TRIPS_CLEAN_FEATURES_SQL),
    (T.trips_per_day, T.TRIPS_PER_DAY_SQL),
    (T.trips_zone_share, T.TRIPS_ZONE_SHARE_SQL),
    (T.trips_zone_pair_totals, T.TRIPS_ZONE_PAIR_TOTALS_SQL),
    (T.trips_amount_summary, T.TRIPS_AMOUNT_SUMMARY_SQL),
    (T.trips_month_payment_slice, T.TRIPS_MONTH_PAYMENT_SLICE_SQL),
    (T.trip_derived_columns, T.TRIP_DERIVED_COLUMNS_SQL),
    (T.trips_skew_profile, T.TRIPS_SKEW_PROFILE_SQL),
    (T.trips_train_test_split, T.TRIPS_TRAIN_TEST_SPLIT_SQL),
    (T.trips_sample, T.TRIPS_SAMPLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql)


def _unit(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 16 ** 8


def test_poisson_copies_brute_force(spark, odd):
    cdf = poisson_cdf(0.5)
    ids = {r.trip_id: r.total_amount for r in T.distinct_trips(spark, odd).collect()}
    expected = []
    for tid, amt in ids.items():
        u = _unit(42, tid)
        k = next(i for i, f in enumerate(cdf) if f > u)
        expected += [(tid, c, amt) for c in range(1, k + 1)]
    got = rows_of(T.trips_sample_with_replacement(spark, odd))
    assert sorted(got) == sorted(expected)


def test_quantiles_within_rank_error(spark, sf01):
    values = sorted(r.total_amount for r in T.distinct_trips(spark, sf01).collect())
    n = len(values)
    got = rows_of(T.trips_fare_quantiles(spark, sf01))
    prev = -math.inf
    for p, v in got:
        target = math.ceil(p * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
        assert v >= prev
        prev = v


@pytest.mark.parametrize("job", [T.trips_csv_round_trip, T.trips_avro_round_trip])
def test_round_trips_keep_rows(spark, odd, job):
    back = job(spark, odd)
    assert back.schema.simpleString() == T.trips(spark, odd).schema.simpleString()
    assert sorted(rows_of(back), key=repr) == sorted(rows_of(T.trips(spark, odd)), key=repr)


@pytest.mark.parametrize("job,sql", [(T.trips_hourly_profile, T.TRIPS_HOURLY_PROFILE_SQL),
                                     (T.trips_zone_set_ops, T.TRIPS_ZONE_SET_OPS_SQL)],
                         ids=["trips_hourly_profile", "trips_zone_set_ops"])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_added_jobs_match_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql)
