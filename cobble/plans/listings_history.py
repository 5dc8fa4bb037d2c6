"""A stored history of each product: every version of its title, rating and sales, and when it held.

The history is a table that grows by loads. A load writes only the products that it
touches, whole, and the latest load of a product counts. Each version keeps the
times at which crawls saw it, so a late crawl can still split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobble.functions.hashing import hash_bucket
from cobble.operators.joins import broadcast_if_small
from cobble.plans.listings import MEASURES
from cobble.session import checkpointed, run_folder
from cobble.sources.tables import read_table

VALUES = ["title", "average_star", "sales"]
HISTORY = ["product_id", "version", "valid_from", "valid_to", "last_seen", *VALUES]
STORED = ("product_id long, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, last_seen timestamp_ntz, "
          "title string, average_star double, sales long, seen array<timestamp_ntz>, load int")


def versions(crawls: DataFrame) -> DataFrame:
    """Versions of ``crawls`` ``(product_id, crawled_at, title, average_star, sales)``, one row a crawl."""
    by_time = Window.partitionBy("product_id").orderBy("crawled_at")
    values = F.struct(*VALUES)
    first = F.row_number().over(by_time) == 1
    rows = crawls.withColumn("new", first | ~values.eqNullSafe(F.lag(values).over(by_time)))
    rows = rows.withColumn("version", F.sum(F.col("new").cast("int")).over(by_time).cast("int"))
    out = rows.groupBy("product_id", "version", *VALUES).agg(F.min("crawled_at").alias("valid_from"), F.max("crawled_at").alias("last_seen"),
                                                             F.array_sort(F.collect_list("crawled_at")).alias("seen"))
    after = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("version"))
    return out.withColumn("valid_to", after).select(*HISTORY, "seen")


def stored(spark: SparkSession, folder: str, loads: int) -> DataFrame:
    """The rows that count after so many loads: of each product those of the latest load with it."""
    rows = spark.read.schema(STORED).parquet(*(f"{folder}/load={i}" for i in range(loads))) if loads else spark.createDataFrame([], STORED)
    # Partition values are not read when folders are named one by one.
    return rows.withColumn("latest", F.max("load").over(Window.partitionBy("product_id"))).filter("load = latest").drop("latest")


def load_crawls(spark: SparkSession, folder: str, loads: int, raw: DataFrame) -> int:
    """Bring crawled listings into the history under ``folder``, which has had ``loads`` loads; returns their new number.

    Crawls may come late or repeatedly. A load that failed half-way is simply done again.
    """
    new = raw.select("product_id", "crawled_at", *(MEASURES[v][1](MEASURES[v][0]).alias(v) for v in VALUES))
    new = checkpointed(new.dropDuplicates(["product_id", "crawled_at"]))
    touched = broadcast_if_small(new.select("product_id").distinct(), materialize=False)
    old = stored(spark, folder, loads).join(touched, "product_id", "left_semi").select("product_id", F.explode("seen").alias("crawled_at"), *VALUES)
    crawls = old.unionByName(new).dropDuplicates(["product_id", "crawled_at"])
    versions(crawls).withColumn("load", F.lit(loads)).write.mode("overwrite").parquet(f"{folder}/load={loads}")
    return loads + 1


def listings_history(spark: SparkSession, base: str, parts: int = 3) -> DataFrame:
    """Every version of every product, from crawls loaded in ``parts`` arrivals.

    The order of arrival is not that of the crawls: each goes to an arrival by a hash, so
    most products get late crawls.
    """
    folder, raw, loads = run_folder(spark, "listings_history"), read_table(spark, base, "listings"), 0
    arrival = hash_bucket("arrival", ["product_id", "crawled_at"], parts)
    for part in range(parts):
        loads = load_crawls(spark, folder, loads, raw.filter(arrival == part))
    return stored(spark, folder, loads).select(*HISTORY)


LISTINGS_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT ON (product_id, crawled_at) product_id, crawled_at, title,
         CASE WHEN regexp_full_match(trim(average_star), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim(average_star) AS DOUBLE) END AS average_star,
         coalesce(TRY_CAST(regexp_extract(replace(trade_amount, ',', ''), '([0-9]+)', 1) AS BIGINT), 0) AS sales FROM listings),
b AS (SELECT *, row_number() OVER w AS n, lag(title) OVER w AS t, lag(average_star) OVER w AS a, lag(sales) OVER w AS s FROM c
      WINDOW w AS (PARTITION BY product_id ORDER BY crawled_at)),
v AS (SELECT *, CAST(sum(CASE WHEN n = 1 OR title IS DISTINCT FROM t OR average_star IS DISTINCT FROM a OR sales IS DISTINCT FROM s THEN 1 ELSE 0 END)
                     OVER (PARTITION BY product_id ORDER BY crawled_at) AS INTEGER) AS version FROM b),
g AS (SELECT product_id, version, min(crawled_at) AS valid_from, max(crawled_at) AS last_seen, any_value(title) AS title,
             any_value(average_star) AS average_star, any_value(sales) AS sales FROM v GROUP BY 1, 2)
SELECT product_id, version, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) AS valid_to, last_seen, title, average_star, sales FROM g"""
