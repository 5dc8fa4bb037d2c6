import pytest

from cobble.plans import listings as L
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (L.listings_clean, L.LISTINGS_CLEAN_SQL),
    (L.listings_categorize, L.LISTINGS_CATEGORIZE_SQL),
    (L.listings_category_report, L.LISTINGS_CATEGORY_REPORT_SQL),
    (L.listings_unrated_by_category, L.LISTINGS_UNRATED_BY_CATEGORY_SQL),
    (L.listings_top_sold, L.LISTINGS_TOP_SOLD_SQL),
    (L.listings_top_wished, L.LISTINGS_TOP_WISHED_SQL),
    (L.listings_describe, L.LISTINGS_DESCRIBE_SQL),
    (L.listings_rating_reliability, L.LISTINGS_RATING_RELIABILITY_SQL),
    (L.listings_rating_histogram, L.LISTINGS_RATING_HISTOGRAM_SQL),
    (L.listings_rating_density, L.LISTINGS_RATING_DENSITY_SQL),
    (L.listings_correlation, L.LISTINGS_CORRELATION_SQL),
    (L.listings_wished_not_sold, L.LISTINGS_WISHED_NOT_SOLD_SQL),
    (L.listings_title_like, L.LISTINGS_TITLE_LIKE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql)


def test_csv_ingest_round_trip(spark, odd):
    back = L.listings_csv_ingest(spark, odd)
    src = spark.read.parquet(f"{odd}/listings.parquet")

    def norm(rows):
        return sorted((tuple(None if v == "" else v for v in r) for r in rows), key=repr)

    assert norm(back.collect()) == norm(src.collect())


def test_popularity_label_rank_error(spark, sf01):
    import math

    rows = rows_of(L.popularity_label(spark, sf01))
    positive = sorted(r[1] for r in rows if r[1] > 0)
    m = len(positive)
    threshold = {r[2] for r in rows}
    assert len(threshold) == 1
    t = threshold.pop()
    ranks = [i + 1 for i, v in enumerate(positive) if v == t]
    assert ranks and min(abs(r - math.ceil(0.75 * m)) for r in ranks) <= 0.01 * m
    assert all(r[3] == (1 if r[1] >= t else 0) for r in rows)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_recrawl_growth_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches_sql(L.listings_recrawl_growth(spark, base), base, L.LISTINGS_RECRAWL_GROWTH_SQL)
