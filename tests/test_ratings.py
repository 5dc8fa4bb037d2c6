import pytest

from cobble.plans import ratings as R
from tests.conftest import assert_matches_sql

CASES = [
    (R.ratings_current, R.RATINGS_CURRENT_SQL),
    (R.product_rating_report, R.PRODUCT_RATING_REPORT_SQL),
    (R.ratings_orphans, R.RATINGS_ORPHANS_SQL),
    (R.popular_products_high_ratings, R.POPULAR_PRODUCTS_HIGH_RATINGS_SQL),
    (R.items_rated_both_years, R.ITEMS_RATED_BOTH_YEARS_SQL),
    (R.user_history, R.USER_HISTORY_SQL),
    (R.user_ordered_fold, R.USER_ORDERED_FOLD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql)


def test_fold_equals_sequential_recurrence(spark, tmp_path):
    import datetime as dt
    rows = []
    # Made-up ratings: one user across several days with same-second ties.
    t0 = dt.datetime(2024, 1, 1, 10, 0, 0)
    for i, (day, item, r) in enumerate([(0, 5, 1.0), (0, 3, 2.0), (1, 9, 3.0), (1, 1, 4.0), (3, 2, 5.0)]):
        rows.append((7, item, r, t0 + dt.timedelta(days=day)))
    rows.append((8, 1, 3.0, t0))
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at timestamp_ntz")
    df.write.parquet(str(tmp_path / "ratings.parquet"))
    got = {r.user_id: (r.n, r.value) for r in R.user_ordered_fold(spark, str(tmp_path)).collect()}
    acc = 0.0
    for x in [2.0, 1.0, 4.0, 3.0, 5.0]:
        acc = 2 * acc + x
    assert got == {7: (5, acc), 8: (1, 3.0)}
