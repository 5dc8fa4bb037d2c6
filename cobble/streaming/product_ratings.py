"""Ratings and mean rating of each product, kept up to date while ratings arrive.

Each micro-batch is reduced to its latest rating per user and product and
written to a folder named by the batch id, which a replayed batch replaces. The
latest of those latest ratings count, so neither the order of arrival nor the
batches' sizes matter, and no rating is too late. Source offsets live in the
checkpoint: a query started again goes on with the first batch not committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.plans.ratings import _CURRENT_SQL, current_ratings
from cobble.session import run_folder

RATING_SCHEMA = "user_id long, item_id long, rating double, rated_at timestamp_ntz"


def take_ratings(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Bring ``sink`` up to date with the Parquet files matching ``source``.

    Returns when no input is left. A batch takes all files there are, or at most
    ``files_per_batch``.
    """
    reader = spark.readStream.schema(RATING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        current_ratings(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    query = (reader.parquet(source).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def product_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Ratings, mean rating and time of the latest one for each product in ``sink``."""
    latest = current_ratings(spark.read.schema(RATING_SCHEMA).parquet(sink))
    return latest.groupBy("item_id").agg(F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"),
                                         F.max("rated_at").alias("last_rated_at"))


def product_ratings_stream(spark: SparkSession, base: str) -> DataFrame:
    """Totals of each product after all of ``ratings`` has been read as a stream.

    The query is started twice: the second start goes on from the first one's
    checkpoint and takes only files that have arrived since.
    """
    root = run_folder(spark, "product_ratings_stream")
    # A pattern, since a stream's plain path must be a folder and the table may be one file.
    source = f"{base.rstrip('/')}/{{ratings.parquet}}"
    for _ in range(2):
        take_ratings(spark, source, f"{root}/latest", f"{root}/checkpoint")
    return product_totals(spark, f"{root}/latest")


PRODUCT_RATINGS_STREAM_SQL = f"""WITH {_CURRENT_SQL}
SELECT item_id, count(*) AS ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at FROM current GROUP BY item_id"""
