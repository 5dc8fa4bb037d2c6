"""Category shares, scaled measures, ratings beside listings, typical amounts and recommender tests."""

import pytest

from cobble.plans import listings, ratings, trips
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("job, sql", [
    (listings.listings_category_shares, listings.LISTINGS_CATEGORY_SHARES_SQL),
    (listings.listings_minmax_features, listings.LISTINGS_MINMAX_FEATURES_SQL),
    (ratings.category_user_ratings, ratings.CATEGORY_USER_RATINGS_SQL),
    (trips.trips_typical_amount, trips.TRIPS_TYPICAL_AMOUNT_SQL),
])
def test_jobs_match_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_ratings_beside_listings_match_sql(spark, odd):
    pairs = ratings.ratings_listing_pair_join(spark, odd)
    assert pairs.columns == ["product_id", "rating", "listing"]
    assert_matches_sql(pairs.select("product_id", "rating.*", "listing.*"), odd, ratings.RATINGS_LISTING_PAIRS_SQL)
