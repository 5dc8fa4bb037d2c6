"""Histories against SQL, forecasts and drivers against their laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cobble.models.metrics import roc_auc, roc_auc_by
from cobble.plans import demand, listings_history
from cobble.sources.tables import read_table
from tests.conftest import assert_matches_sql, data_root, diff_rows, rows_of


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_history_matches_sql(spark, name):
    base = os.path.join(data_root(), name)
    assert_matches_sql(listings_history.listings_history(spark, base), base, listings_history.LISTINGS_HISTORY_SQL)


def test_history_does_not_depend_on_the_order_of_loads(spark, tmp_path):
    # Crawls made up for the test: one product changes its title and changes it back.
    crawls = [(1, t, "4.0", "5 sold", dt.datetime(2023, 11, d)) for d, t in enumerate(["a", "a", "b", "a", None, None], 1)] + [(2, "x", None, None, dt.datetime(2023, 11, 9))]
    df = spark.createDataFrame(crawls, "product_id long, title string, average_star string, trade_amount string, crawled_at timestamp_ntz")
    results = []
    for i, days in enumerate([[[1, 2, 3, 4, 5, 6, 9]], [[1, 2, 4, 6], [5], [9, 3], [3, 1]]]):
        loads = 0
        for part in days:
            loads = listings_history.load_crawls(spark, f"{tmp_path}/{i}", loads, df.filter(F.dayofmonth("crawled_at").isin(part)))
        results.append(rows_of(listings_history.stored(spark, f"{tmp_path}/{i}", loads).select(*listings_history.HISTORY)))
    assert diff_rows(*results) is None
    assert sorted((r[0], r[1], r[4].day, r[5]) for r in results[0]) == [(1, 1, 2, "a"), (1, 2, 3, "b"), (1, 3, 4, "a"), (1, 4, 6, None), (2, 1, 9, "x")]


def test_forecast_sees_nothing_from_july_on(spark, sf01, tmp_path):
    trips = read_table(spark, sf01, "trips")
    trips.filter("tpep_pickup_datetime < '2021-07-01'").write.parquet(f"{tmp_path}/trips.parquet")
    got = demand.trips_demand_forecast(spark, sf01)
    errors = demand.forecast_errors(got).first()
    assert errors.predicted_rmse < errors.week_before_rmse
    zones = trips.filter("tpep_pickup_datetime >= '2021-01-01' AND tpep_pickup_datetime < '2021-07-01'").select("pu_location_id").distinct().count()
    assert got.count() == 744 * zones and got.filter("predicted < 0 OR predicted IS NULL OR isnan(predicted)").count() == 0
    counted = got.agg(F.sum("trips"), F.sum("week_before")).first()
    known = trips.filter("tpep_pickup_datetime >= '2021-06-24' AND tpep_pickup_datetime < '2021-07-25'").select("trip_id").distinct().count()
    assert 0.97 * known <= counted[1] <= known and counted[0] > 0
    blind = demand.trips_demand_forecast(spark, str(tmp_path))
    key = ["pu_location_id", "hour_start", "predicted"]
    assert diff_rows(rows_of(got.select(*key)), rows_of(blind.select(*key))) is None


def test_auc_by_group(spark):
    df = spark.range(400).select((F.col("id") % 3).alias("g"), (F.xxhash64("id") % 2 == 0).cast("int").alias("y"), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(20)) / 20).alias("s"))
    for r in roc_auc_by(df, ["g"], "y", "s").collect():
        assert r.auc == pytest.approx(roc_auc(df.filter(F.col("g") == r.g), "y", "s"))
