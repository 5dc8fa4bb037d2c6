"""Physical-plan checks: pushdown, pruning, partial aggregation, bounded top-k
and no Python in the hot path."""

import re

import pytest

from cobble.plans import listings, ratings, text_lines, trips
from cobble.plans.listings import cleaned
from cobble.operators.ranking import top_k
from pyspark.sql import functions as F


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_trip_filters_reach_the_scan(spark, sf01):
    plan = plan_of(trips.trips_clean_features(spark, sf01))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [" in scan and "GreaterThan(total_amount,0.0)" in scan
    assert "LessThan(passenger_count,4)" in scan
    assert "fare_amount" not in scan and "payment_type" not in scan


def test_zone_totals_read_only_needed_columns(spark, sf01):
    plan = plan_of(trips.trips_zone_pair_totals(spark, sf01))
    schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    schema = schema[schema.index("ReadSchema"):]
    for col in ("trip_id", "pu_location_id", "do_location_id", "total_amount", "fare_amount"):
        assert col in schema
    for col in ("tip_amount", "tpep_pickup_datetime", "vendor_id"):
        assert col not in schema


@pytest.mark.parametrize("job", [text_lines.candy_state_totals, listings.listings_category_report,
                                 ratings.current, trips.trips_zone_pair_totals])
def test_aggregations_combine_before_the_shuffle(spark, sf01, job):
    plan = plan_of(job(spark, sf01))
    assert "partial_" in plan


@pytest.mark.parametrize("job", [text_lines.candy_state_totals, listings.listings_category_report,
                                 ratings.user_ordered_fold, trips.trips_sample_with_replacement,
                                 ])
def test_no_python_in_native_jobs(spark, sf01, job):
    plan = plan_of(job(spark, sf01))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_does_not_sort_everything(spark, sf01):
    plan = plan_of(top_k(cleaned(spark, sf01), [F.col("sales").desc(), F.col("product_id")], 10))
    assert "TakeOrderedAndProject" in plan


def test_no_window_without_partitions(spark, sf01):
    for job in (text_lines.student_country_counts, trips.trips_zone_share, ratings.user_history):
        plan = plan_of(job(spark, sf01))
        for line in plan.splitlines():
            if line.strip().startswith(("+- Window ", "Window ")) and "windowspecdefinition(" in line:
                assert "windowspecdefinition(specifiedwindowframe" not in line


@pytest.mark.parametrize("job,absent", [(listings.listings_rating_reliability, ["title", "quantity", "wished_count"]),
                                        (listings.popularity_label, ["title", "average_star", "quantity"]),
                                        (listings.listings_title_like, ["trade_amount", "average_star"])])
def test_listing_reports_read_only_their_columns(spark, sf01, job, absent):
    plan = plan_of(job(spark, sf01))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "listings.parquet" in line:
            schema = line[line.index("ReadSchema"):]
            for col in absent:
                assert f"{col}:" not in schema, (col, schema)


def test_fold_of_small_groups_shuffles_rows_once(spark, sf01):
    # After the current ratings are found, rows go to their user and stay there.
    plan = plan_of(ratings.user_ordered_fold(spark, sf01))
    assert plan.count("Exchange") == 1 and "Join" not in plan
