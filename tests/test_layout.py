"""Results do not depend on how the input is laid out in files and partitions."""

import pytest

from cobble.plans import listings, ratings, text_lines, trips
from tests.conftest import diff_rows, rows_of

JOBS = [trips.trips_zone_pair_totals, trips.trips_sample, trips.trips_sample_with_replacement,
        trips.trips_train_test_split, trips.trips_zone_share, ratings.user_ordered_fold, ratings.user_history,
        ratings.ratings_current, listings.listings_clean, listings.listings_top_sold,
        text_lines.student_country_counts, text_lines.candy_state_totals]


@pytest.fixture(scope="module")
def reshuffled(spark, odd, tmp_path_factory):
    """The odd tables rewritten as many small files in a shuffled order."""
    from pyspark.sql import functions as F

    out = tmp_path_factory.mktemp("reshuffled")
    for name in ("trips", "ratings", "listings", "student_lines", "candy_lines"):
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        df.orderBy(F.rand(7)).repartition(7).write.parquet(str(out / f"{name}.parquet"))
    return str(out)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_for_another_layout(spark, odd, reshuffled, job):
    problem = diff_rows(rows_of(job(spark, reshuffled)), rows_of(job(spark, odd)))
    assert problem is None, problem
