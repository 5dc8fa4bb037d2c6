"""Arriving and departing passengers of each country, kept up to date while flight lines arrive.

Running totals live in Spark's state store under the query's checkpoint. Each
batch writes the totals that it changed to a folder named by its id, which a replayed batch
replaces. Lines that are not JSON objects go to a quarantine by a second query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.plans.flights import FLIGHT_ROUTES_PARSE_SQL, parse_flight_lines
from cobble.session import run_folder
from cobble.sources.line_stream import ParquetLines

TOTALS = ["arriving", "departing", "domestic"]


def country_passengers(routes: DataFrame) -> DataFrame:
    """One row for each country that a route touches, with its passengers as each of the totals."""
    count, none = F.coalesce("count", F.lit(0).cast("long")), F.lit(0).cast("long")
    inside = F.when(F.col("dest_country") == F.col("origin_country"), count).otherwise(none)
    ends = F.array(F.struct(F.col("dest_country").alias("country"), count.alias("arriving"), none.alias("departing"), inside.alias("domestic")),
                   F.struct(F.col("origin_country").alias("country"), none.alias("arriving"), count.alias("departing"), none.alias("domestic")))
    return routes.select(F.inline(ends)).filter("country IS NOT NULL")


def take_flights(spark: SparkSession, source: str, options: dict, folder: str) -> None:
    """Bring the totals and the quarantine under ``folder`` up to date with a stream of lines.

    ``source`` is the name of a streaming format with a column ``value``, opened
    with ``options``. Returns when no input is left; started again with the same ``folder``
    it goes on where it stopped.
    """
    def start(name: str, lines: DataFrame, write, mode: str):
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            write(batch.write.mode("overwrite"), f"{folder}/{name}/batch={batch_id}")

        return (lines.writeStream.outputMode(mode).foreachBatch(write_batch).option("checkpointLocation", f"{folder}/checkpoint/{name}")
                .trigger(availableNow=True).start())

    parsed = parse_flight_lines(spark.readStream.format(source).options(**options).load())
    totals = country_passengers(parsed.filter("is_object")).groupBy("country").agg(*(F.sum(c).alias(c) for c in TOTALS))
    queries = [start("totals", totals, lambda w, path: w.parquet(path), "update"),
               start("quarantine", parsed.filter(~F.col("is_object")).select("value"), lambda w, path: w.text(path), "append")]
    for query in queries:
        query.awaitTermination()


def traffic_totals(spark: SparkSession, folder: str, batch: int | None = None) -> DataFrame:
    """Each country's totals after ``batch``, by default the last one."""
    rows = spark.read.schema("country string, " + ", ".join(f"{c} long" for c in TOTALS) + ", batch long").parquet(f"{folder}/totals")
    rows = rows.filter(F.col("batch") <= batch) if batch is not None else rows
    return rows.groupBy("country").agg(F.max_by(F.struct(*TOTALS), "batch").alias("t")).select("country", "t.*")


def flight_traffic_stream(spark: SparkSession, base: str, source: str = "parquet_lines", options: dict | None = None, stops: int = 3) -> DataFrame:
    """Each country's passengers after all of ``flight_lines`` has been read as a stream.

    By default the stream is stopped after each of ``stops`` equal parts of the table and started again.
    """
    folder = run_folder(spark, "flight_traffic_stream")
    if options is not None:
        take_flights(spark, source, options, folder)
        return traffic_totals(spark, folder)
    spark.dataSource.register(ParquetLines)
    path = f"{base.rstrip('/')}/flight_lines.parquet"
    lines = spark.read.parquet(path).count()
    for stop in range(1, stops + 1):
        take_flights(spark, source, {"path": path, "until": lines * stop // stops}, folder)
    return traffic_totals(spark, folder)


FLIGHT_TRAFFIC_STREAM_SQL = f"""
WITH r AS ({FLIGHT_ROUTES_PARSE_SQL}),
c AS (SELECT dest_country AS country, count AS arriving, 0 AS departing, CASE WHEN dest_country = origin_country THEN count END AS domestic FROM r
      UNION ALL SELECT origin_country, 0, count, 0 FROM r)
SELECT country, CAST(coalesce(sum(arriving), 0) AS BIGINT) AS arriving, CAST(coalesce(sum(departing), 0) AS BIGINT) AS departing,
       CAST(coalesce(sum(domestic), 0) AS BIGINT) AS domestic
FROM c WHERE country IS NOT NULL GROUP BY 1"""
