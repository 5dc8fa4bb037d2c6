"""Taxi trips: cleaning, per-day and per-zone reports, keyed samples and
splits, derived measures, exact money totals and file round trips.

Rows with equal trip_id are copies, so "distinct trips" is one row per trip_id.
Where a job filters, the filter runs before the deduplication: copies agree on
every column, so the result is the same, and the predicates reach the Parquet
scan instead of waiting behind a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.functions.hashing import bound_for_fraction
from cobble.functions.parsing import percent_half_up
from cobble.operators.dedup import one_per_key
from cobble.operators.sampling import keyed_sample, keyed_split, poisson_copies
from cobble.operators.stats import approx_quantiles, bucket_skew_profile
from cobble.operators.user_functions import custom_aggregate
from cobble.session import checkpointed, run_folder
from cobble.sources.files import read_avro, write_avro
from cobble.sources.tables import read_table

TRIP_SCHEMA = ("trip_id long, vendor_id int, tpep_pickup_datetime timestamp_ntz, "
               "tpep_dropoff_datetime timestamp_ntz, passenger_count int, trip_distance double, "
               "pu_location_id int, do_location_id int, payment_type int, fare_amount double, "
               "tip_amount double, total_amount double")
MONEY = "decimal(22,2)"


def trips(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trips")


def distinct_trips(spark: SparkSession, base: str) -> DataFrame:
    return one_per_key(trips(spark, base), "trip_id")


# ---------------------------------------------------------------- cleaning

def clean_trip_rows(raw: DataFrame, start: str = "2021-01-01", end: str = "2021-08-01") -> DataFrame:
    """Plausible trips in [start, end): positive amounts under 5,000, distance
    in (0, 500), fewer than 4 passengers; with pickup hour and weekday."""
    pickup = F.col("tpep_pickup_datetime")
    kept = raw.filter((F.col("total_amount") > 0) & (F.col("total_amount") < 5000)
                      & (F.col("trip_distance") > 0) & (F.col("trip_distance") < 500)
                      & (F.col("passenger_count") < 4)
                      & (pickup >= F.lit(start).cast("timestamp_ntz")) & (pickup < F.lit(end).cast("timestamp_ntz")))
    return one_per_key(kept, "trip_id").select(
        "trip_id", "passenger_count", F.col("pu_location_id").alias("pickup_location_id"),
        F.col("do_location_id").alias("dropoff_location_id"), "trip_distance",
        F.hour(pickup).alias("pickup_time"), F.date_format(pickup, "EEEE").alias("day_of_week"), "total_amount")


def trips_clean_features(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned Jan-Jul 2021 trips with the regression inputs."""
    return clean_trip_rows(trips(spark, base))


TRIPS_CLEAN_FEATURES_SQL = """
SELECT DISTINCT ON (trip_id) trip_id, passenger_count, pu_location_id AS pickup_location_id,
       do_location_id AS dropoff_location_id, trip_distance, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_time,
       dayname(tpep_pickup_datetime) AS day_of_week, total_amount
FROM trips
WHERE total_amount > 0 AND total_amount < 5000 AND trip_distance > 0 AND trip_distance < 500
  AND passenger_count < 4 AND tpep_pickup_datetime >= TIMESTAMP '2021-01-01'
  AND tpep_pickup_datetime < TIMESTAMP '2021-08-01'
"""


# ---------------------------------------------------------------- reports

def trips_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Distinct trips per pickup calendar date, all dates included.

    Written as SQL over the trips DataFrame, grouping by a select alias; it
    plans to the same partial aggregate, shuffle and final aggregate as the
    DataFrame spelling.
    """
    return spark.sql("""
        SELECT to_date(tpep_pickup_datetime) AS pickup_date, count(DISTINCT trip_id) AS trips
        FROM {t} GROUP BY pickup_date""", t=trips(spark, base))


TRIPS_PER_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(DISTINCT trip_id) AS trips FROM trips GROUP BY 1
"""


def trips_zone_share(spark: SparkSession, base: str) -> DataFrame:
    """Distinct trips per pickup zone and the zone's percentage of all trips,
    rounded half up to 2 decimals with exact integer arithmetic."""
    counts = (trips(spark, base).groupBy("pu_location_id")
              .agg(F.count_distinct("trip_id").alias("trips")))
    total = counts.agg(F.sum("trips")).first()[0] or 0
    share = percent_half_up("trips", total)
    return counts.select("pu_location_id", "trips", share.alias("share_pct"))


TRIPS_ZONE_SHARE_SQL = """
WITH c AS (SELECT pu_location_id, count(DISTINCT trip_id) AS trips FROM trips GROUP BY 1)
SELECT pu_location_id, trips, ((trips * 20000 + sum(trips) OVER ()) // (2 * sum(trips) OVER ())) / 100.0 AS share_pct
FROM c
"""


# An accumulator for typical amounts: how many, and the sum of their base-10
# logarithms in steps of 2^-50. Whole steps add up the same in any order.
LOG_STEPS = 2**50
LOG_PRODUCT = {
    "zero": lambda: (0, 0),
    "seq_op": lambda state, amount: (state[0] + 1, state[1] + round(math.log10(amount) * LOG_STEPS)),
    "comb_op": lambda a, b: (a[0] + b[0], a[1] + b[1]),
    "finish": lambda state: (state[0], state[1] / LOG_STEPS, 10 ** (state[1] / LOG_STEPS / state[0])),
}


def trips_typical_amount(spark: SparkSession, base: str, accumulator: dict = LOG_PRODUCT) -> DataFrame:
    """Trips, logarithm of the product of their amounts and geometric mean
    amount per pickup zone, and over all cleaned trips (NULL zone).

    ``accumulator`` holds the functions of a mergeable aggregate: start value,
    adding a value, merging two states, final values.
    """
    clean = checkpointed(clean_trip_rows(trips(spark, base)).select("pickup_location_id", "total_amount"))
    schema = "trips long, log10_product double, geometric_mean double"
    zones = custom_aggregate(clean.filter("pickup_location_id IS NOT NULL"), ["pickup_location_id"], "total_amount", schema=schema, **accumulator)
    every = custom_aggregate(clean.withColumn("every", F.lit(1)), ["every"], "total_amount", schema=schema, **accumulator)
    return zones.unionByName(every.withColumn("pickup_location_id", F.lit(None).cast("int")).drop("every"))


TRIPS_TYPICAL_AMOUNT_SQL = f"""WITH c AS ({TRIPS_CLEAN_FEATURES_SQL})
SELECT pickup_location_id, count(*) AS trips, sum(log10(total_amount)) AS log10_product, pow(10, avg(log10(total_amount))) AS geometric_mean
FROM c GROUP BY GROUPING SETS ((pickup_location_id), ())"""


def trips_zone_pair_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per (pickup zone, dropoff zone): trips and exact two-decimal money sums."""
    d = distinct_trips(spark, base)
    return d.groupBy("pu_location_id", "do_location_id").agg(
        F.count("*").alias("trips"),
        F.sum(F.col("total_amount").cast(MONEY)).cast(MONEY).alias("total_amount_sum"),
        F.sum(F.col("fare_amount").cast(MONEY)).cast(MONEY).alias("fare_amount_sum"))


TRIPS_ZONE_PAIR_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT ON (trip_id) * FROM trips)
SELECT pu_location_id, do_location_id, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS total_amount_sum,
       CAST(sum(CAST(fare_amount AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS fare_amount_sum
FROM d GROUP BY 1, 2
"""


def trips_amount_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, exact sum, mean, maximum floored at 0 and minimum of total amount."""
    d = distinct_trips(spark, base)
    row = d.agg(F.count("*").alias("trips"), F.sum(F.col("total_amount").cast(MONEY)).cast(MONEY).alias("total"),
                F.max("total_amount").alias("_max"), F.min("total_amount").alias("min_amount"))
    return row.select("trips", F.coalesce("total", F.lit(0).cast(MONEY)).alias("total"),
                      F.try_divide(F.col("total").cast("double"), F.col("trips").cast("double")).alias("mean"),
                      F.greatest(F.coalesce("_max", F.lit(0.0)), F.lit(0.0)).alias("max_or_zero"), "min_amount")


TRIPS_AMOUNT_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (trip_id) * FROM trips)
SELECT count(*) AS trips, CAST(coalesce(sum(CAST(total_amount AS DECIMAL(22,2))), 0) AS DECIMAL(22,2)) AS total,
       CAST(sum(CAST(total_amount AS DECIMAL(22,2))) AS DOUBLE) / count(*) AS mean,
       greatest(coalesce(max(total_amount), 0), 0) AS max_or_zero, min(total_amount) AS min_amount
FROM d
"""


def trips_fare_quantiles(spark: SparkSession, base: str,
                         probs: tuple = (0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of total amount over distinct trips (rank error
    at most 1/10,000 of the rows, well inside 1%)."""
    return approx_quantiles(distinct_trips(spark, base), "total_amount", list(probs))


def trips_month_payment_slice(spark: SparkSession, base: str) -> DataFrame:
    """Spring trips (months 3-5 of any year) paid by card or cash (codes 1, 2)."""
    t = trips(spark, base).filter(F.month("tpep_pickup_datetime").between(3, 5) & F.col("payment_type").isin(1, 2))
    return one_per_key(t, "trip_id").select(
        "trip_id", F.month("tpep_pickup_datetime").alias("pickup_month"), "payment_type", "total_amount")


TRIPS_MONTH_PAYMENT_SLICE_SQL = """
SELECT DISTINCT ON (trip_id) trip_id, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, payment_type, total_amount
FROM trips WHERE month(tpep_pickup_datetime) BETWEEN 3 AND 5 AND payment_type IN (1, 2)
"""


def trip_derived_columns(spark: SparkSession, base: str) -> DataFrame:
    """Duration, speed, fare per mile, tip share, pickup hour, weekday and zone
    parity per trip; every division is guarded, none fails."""
    d = distinct_trips(spark, base)
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    dur = F.timestamp_diff("SECOND", pickup, dropoff)
    return d.select(
        "trip_id", dur.cast("long").alias("duration_s"),
        F.when(dur > 0, F.col("trip_distance") / (dur / F.lit(3600.0))).alias("speed_mph"),
        F.when(F.col("trip_distance") != 0, F.col("fare_amount") / F.col("trip_distance")).alias("fare_per_mile"),
        F.when(F.col("fare_amount") != 0, F.col("tip_amount") / F.col("fare_amount")).alias("tip_share"),
        F.hour(pickup).alias("pickup_hour"), F.date_format(pickup, "EEEE").alias("weekday"),
        F.pmod(F.col("pu_location_id"), F.lit(2)).alias("odd_zone"))


TRIP_DERIVED_COLUMNS_SQL = """
WITH d AS (SELECT DISTINCT ON (trip_id) * FROM trips),
e AS (SELECT *, CAST(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime) AS BIGINT) AS duration_s FROM d)
SELECT trip_id, duration_s,
       CASE WHEN duration_s > 0 THEN trip_distance / (duration_s / 3600.0) END AS speed_mph,
       CASE WHEN trip_distance <> 0 THEN fare_amount / trip_distance END AS fare_per_mile,
       CASE WHEN fare_amount <> 0 THEN tip_amount / fare_amount END AS tip_share,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, dayname(tpep_pickup_datetime) AS weekday,
       CAST(((pu_location_id % 2) + 2) % 2 AS INTEGER) AS odd_zone
FROM e
"""


def trips_skew_profile(spark: SparkSession, base: str, buckets: int = 32) -> DataFrame:
    """Rows per pickup-zone bucket (zone mod 32), share, and overload flag."""
    t = trips(spark, base)
    return bucket_skew_profile(t, F.pmod(F.col("pu_location_id"), F.lit(buckets)))


TRIPS_SKEW_PROFILE_SQL = """
WITH c AS (SELECT CAST(((pu_location_id % 32) + 32) % 32 AS INTEGER) AS bucket, count(*) AS rows FROM trips GROUP BY 1)
SELECT bucket, rows, rows / sum(rows) OVER () AS share, rows > 2 * avg(rows) OVER () AS heavy FROM c
"""


# ---------------------------------------------------------------- samples and splits

def trips_sample(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """About ``fraction`` of distinct trips, chosen by a seeded hash of trip_id."""
    return keyed_sample(distinct_trips(spark, base), "trip_id", fraction, seed)


def trips_sample_with_replacement(spark: SparkSession, base: str, fraction: float = 0.5,
                                  seed: int = 42) -> DataFrame:
    """Each distinct trip repeated a Poisson(fraction) number of times, fixed by
    a seeded hash of trip_id."""
    d = distinct_trips(spark, base).select("trip_id", "total_amount")
    return poisson_copies(d, "trip_id", fraction, seed).select("trip_id", F.col("copy").cast("int"), "total_amount")


def trips_train_test_split(spark: SparkSession, base: str, seed: int = 1, fraction: float = 0.8) -> DataFrame:
    """Every distinct trip labelled 'train' (``fraction``; 0.8 means hash
    prefixes below 'cccd') or 'test' by a seeded hash of trip_id."""
    ids = trips(spark, base).select("trip_id").distinct()
    return keyed_split(ids, "trip_id", seed, bound_for_fraction(fraction))


TRIPS_TRAIN_TEST_SPLIT_SQL = """
SELECT DISTINCT trip_id, CASE WHEN substring(md5('1:' || trip_id), 1, 4) < 'cccd' THEN 'train' ELSE 'test' END AS part
FROM trips
"""

TRIPS_SAMPLE_SQL = """
SELECT DISTINCT ON (trip_id) * FROM trips WHERE substring(md5('42:' || trip_id), 1, 8) < '1999999a'
"""


# ---------------------------------------------------------------- file round trips

def trips_csv_round_trip(spark: SparkSession, base: str, out: str | None = None, min_files: int = 8) -> DataFrame:
    """Write all trips rows as a folder of headed CSV files and read the whole
    folder back with the declared trips schema.

    Each task writes its own file, so large inputs give many files in
    parallel; a small input with fewer than ``min_files`` partitions is spread
    over ``min_files`` files so the folder still holds several.
    """
    path = out or run_folder(spark, "trips_csv_round_trip")
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    t = trips(spark, base)
    if t.rdd.getNumPartitions() < min_files:
        t = t.repartition(min_files)
    (t.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", fmt).csv(path))
    return (spark.read.schema(TRIP_SCHEMA).option("header", True).option("timestampNTZFormat", fmt)
            .option("mode", "FAILFAST").csv(path))


def trips_avro_round_trip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write all trips rows as Avro files and read them back."""
    path = out or run_folder(spark, "trips_avro_round_trip")
    write_avro(trips(spark, base), path)
    return read_avro(spark, path)


def trips_hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per weekday and pickup hour over the cleaned trips: trips, mean total
    amount and mean distance (the demand profile behind the fare features)."""
    clean = clean_trip_rows(trips(spark, base))
    return clean.groupBy("day_of_week", "pickup_time").agg(
        F.count("*").alias("trips"), F.avg("total_amount").alias("mean_total_amount"),
        F.avg("trip_distance").alias("mean_trip_distance"))


TRIPS_HOURLY_PROFILE_SQL = f"""
SELECT day_of_week, pickup_time, count(*) AS trips, avg(total_amount) AS mean_total_amount,
       avg(trip_distance) AS mean_trip_distance
FROM ({TRIPS_CLEAN_FEATURES_SQL}) GROUP BY 1, 2
"""


def trips_zone_set_ops(spark: SparkSession, base: str) -> DataFrame:
    """Zones by role: where trips both start and end, only start, or only end.

    Built from set operations on the distinct pickup and dropoff zones:
    intersection for 'both' and duplicate-keeping, NULL-safe subtraction for
    the one-sided zones; the union of the three covers every zone once.
    """
    from cobble.operators.setops import intersect_distinct, subtract_rows, union_all

    t = trips(spark, base)
    pick = t.select(F.col("pu_location_id").alias("zone")).distinct()
    drop = t.select(F.col("do_location_id").alias("zone")).distinct()
    both = intersect_distinct(pick, drop).withColumn("role", F.lit("both"))
    only_pick = subtract_rows(pick, drop).withColumn("role", F.lit("pickup_only"))
    only_drop = subtract_rows(drop, pick).withColumn("role", F.lit("dropoff_only"))
    return union_all(union_all(both, only_pick), only_drop)


TRIPS_ZONE_SET_OPS_SQL = """
WITH p AS (SELECT DISTINCT pu_location_id AS zone FROM trips), d AS (SELECT DISTINCT do_location_id AS zone FROM trips)
SELECT zone, 'both' AS role FROM (SELECT zone FROM p INTERSECT SELECT zone FROM d)
UNION ALL SELECT zone, 'pickup_only' FROM (SELECT zone FROM p EXCEPT SELECT zone FROM d)
UNION ALL SELECT zone, 'dropoff_only' FROM (SELECT zone FROM d EXCEPT SELECT zone FROM p)
"""
