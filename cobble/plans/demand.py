"""Forecast of taxi trips per pickup zone and hour from the months before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.models.features import save_model
from cobble.session import checkpointed, run_folder
from cobble.sources.tables import read_table

# The demand that the model looks back on, in weeks; 0 stands for all weeks.
LOOKS = [1, 4, 12, 0]
HOUR = "hour_start"


def hourly_trips(trips: DataFrame) -> DataFrame:
    """Distinct trips per pickup zone and clock hour that has any."""
    hour = F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz")
    return trips.groupBy("pu_location_id", hour.alias(HOUR)).agg(F.count_distinct("trip_id").alias("trips"))


def calendar(zones: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Each zone with every hour from ``start`` up to ``end``."""
    hours = F.sequence(F.lit(start).cast("timestamp_ntz"), F.lit(end - dt.timedelta(hours=1)).cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR"))
    return zones.select("pu_location_id", F.explode(hours).alias(HOUR))


def hour_of_week() -> list:
    return [F.dayofweek(HOUR).alias("day"), F.hour(HOUR).alias("hour")]


def with_history(rows: DataFrame, demand: DataFrame, first: dt.datetime, now: dt.datetime) -> DataFrame:
    """``rows`` with the mean demand of their zone at the same hour of the week, and at all
    hours, over the last weeks before ``now``. Nothing from ``now`` on is looked at."""
    past = demand.filter((F.col(HOUR) >= F.lit(first)) & (F.col(HOUR) < F.lit(now)))
    weeks = {n: min(float(n), (now - first).days / 7) if n else (now - first).days / 7 for n in LOOKS}

    def means(hours: int, name: str) -> list:
        return [(F.sum(F.when(F.col(HOUR) >= F.lit(now - dt.timedelta(weeks=w)), F.col("trips")).otherwise(0)) / (w * hours)).alias(f"{name}_{n}") for n, w in weeks.items()]

    same = past.groupBy("pu_location_id", *hour_of_week()).agg(*means(1, "same"))
    zone = past.groupBy("pu_location_id").agg(*means(168, "zone"))
    rows = rows.withColumns({"day": F.dayofweek(HOUR), "hour": F.hour(HOUR)})
    return rows.join(same, ["pu_location_id", "day", "hour"], "left").join(zone, "pu_location_id", "left").fillna(0.0)


def trips_demand_forecast(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Trips of each zone and hour of July 2021: counted, a week before, and as forecast.

    A linear model learns June from the months before it, then forecasts July from January
    to June. It is saved under ``model_path``. ``forecast_errors`` compares both forecasts.
    """
    first, june, july, august = (dt.datetime(2021, m, 1) for m in (1, 6, 7, 8))
    demand = checkpointed(hourly_trips(read_table(spark, base, "trips").filter(
        (F.col("tpep_pickup_datetime") >= F.lit(first)) & (F.col("tpep_pickup_datetime") < F.lit(august)))))
    zones = checkpointed(demand.filter(F.col(HOUR) < F.lit(july)).select("pu_location_id").distinct())
    names = [f"{kind}_{n}" for kind in ("same", "zone") for n in LOOKS]
    known = with_history(calendar(zones, june, july), demand, first, june).join(demand, ["pu_location_id", HOUR], "left").fillna(0, ["trips"])
    rows = with_history(calendar(zones, july, august), demand, first, july)
    if zones.isEmpty():
        return rows.select("pu_location_id", HOUR, F.lit(0).cast("long").alias("trips"), F.lit(0).cast("long").alias("week_before"), F.lit(0.0).alias("predicted"))
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), LinearRegression(labelCol="trips", regParam=1e-3)]).fit(known)
    save_model(model, model_path or run_folder(spark, "trips_demand_forecast"))
    before = demand.select("pu_location_id", (F.col(HOUR) + F.expr("INTERVAL 7 DAYS")).alias(HOUR), F.col("trips").alias("week_before"))
    out = model.transform(rows).select("pu_location_id", HOUR, F.greatest("prediction", F.lit(0.0)).alias("predicted"))
    out = out.join(demand, ["pu_location_id", HOUR], "left").join(before, ["pu_location_id", HOUR], "left").fillna(0, ["trips", "week_before"])
    return out.select("pu_location_id", HOUR, "trips", "week_before", "predicted")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Root mean squared error of the forecast and of repeating the week before."""
    def error(c: str):
        return F.sqrt(F.avg((F.col(c) - F.col("trips")) * (F.col(c) - F.col("trips")))).alias(f"{c}_rmse")

    return forecast.agg(error("predicted"), error("week_before"))
