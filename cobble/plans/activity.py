"""What happened when: users' periods of activity, and crawls beside the ratings until then."""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobble.functions.parsing import lenient_double
from cobble.operators.joins import broadcast_if_small
from cobble.operators.user_functions import apply_in_order, apply_to_buckets
from cobble.sources.tables import read_table

PERIOD_SCHEMA = "user_id long, period int, started_at timestamp_ntz, ended_at timestamp_ntz, ratings long, products long, away_days long"


class Periods:
    """Cuts a user's ratings, given in order of time, where they pause for over ``PAUSE``."""

    PAUSE = timedelta(days=30)

    def __init__(self):
        self.period, self.start, self.last, self.away = 0, None, None, None

    def eval(self, row):
        if self.last is None or row["rated_at"] - self.last > self.PAUSE:
            yield from self.terminate()
            self.away = None if self.last is None else (row["rated_at"] - self.last).days
            self.user, self.start = row["user_id"], row["rated_at"]
            self.period, self.ratings, self.items = self.period + 1, 0, set()
        self.last = row["rated_at"]
        self.ratings += 1
        self.items.add(row["item_id"])

    def terminate(self):
        if self.start is not None:
            yield self.user, self.period, self.start, self.last, self.ratings, len(self.items), self.away


def user_active_periods(spark: SparkSession, base: str, periods: type = Periods) -> DataFrame:
    """Each user's ratings cut into periods of activity, wherever they pause for more than 30 days.

    ``periods`` is the table function that turns a user's rows, in order of time, into
    rows of ``PERIOD_SCHEMA``; a caller may pass another.
    """
    rows = read_table(spark, base, "ratings").select("user_id", "item_id", "rated_at").distinct()
    return apply_in_order(rows, periods, ["user_id"], ["rated_at"], PERIOD_SCHEMA)


USER_ACTIVE_PERIODS_SQL = """
WITH d AS (SELECT DISTINCT user_id, item_id, rated_at FROM ratings),
g AS (SELECT *, lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS before FROM d),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR epoch_us(rated_at) - epoch_us(before) > 30 * 86400000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY rated_at) AS period FROM g),
p AS (SELECT user_id, CAST(period AS INTEGER) AS period, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS ratings,
             count(DISTINCT item_id) AS products FROM n GROUP BY 1, 2)
SELECT *, (epoch_us(started_at) - epoch_us(lag(ended_at) OVER (PARTITION BY user_id ORDER BY period))) // 86400000000 AS away_days FROM p"""


def running_sums(crawls: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """What the ratings until each crawl add up to. A product has one row a crawl in both frames, at most."""
    rows = crawls.merge(changes, how="left", on=["product_id", "crawl"]).sort_values(["product_id", "crawl"])
    rows[["users", "sum", "new"]] = rows[["users", "sum", "new"]].fillna(0)
    totals = rows.groupby("product_id")[["users", "sum"]].cumsum()
    return pd.DataFrame({"product_id": rows["product_id"], "crawled_at": rows["crawled_at"], "shown_star": rows["shown_star"], "ratings": totals["users"].astype("int64"),
                         "user_mean": (totals["sum"] / totals["users"]).where(totals["users"] > 0), "new_ratings": rows["new"].astype("int64")})


def listing_star_check(spark: SparkSession, base: str) -> DataFrame:
    """The star rating that each crawl of a product showed, beside the number and mean of
    what users had rated it until then.

    Ratings are first reduced to each user's last one before each crawl, and
    these to what changes from crawl to crawl. So a popular product has a
    few rows when crawls and ratings meet, however many ratings it has.
    """
    star = lenient_double("average_star")
    crawls = read_table(spark, base, "listings").groupBy("product_id", "crawled_at").agg(F.max(F.when(star != 0, star)).alias("shown_star"))
    crawls = crawls.withColumn("crawl", F.row_number().over(Window.partitionBy("product_id").orderBy("crawled_at")))
    times = crawls.groupBy(F.col("product_id").alias("item_id")).agg(F.array_sort(F.collect_list("crawled_at")).alias("times"))
    rated = read_table(spark, base, "ratings").filter("rating IS NOT NULL").join(broadcast_if_small(times), "item_id")
    # The first crawl at or after the rating; later ratings concern none.
    crawl = F.size(F.filter("times", lambda t: t < F.col("rated_at"))) + 1
    rated = rated.select(F.col("item_id").alias("product_id"), "user_id", crawl.alias("crawl"), "rated_at", "rating", F.size("times").alias("crawls"))
    rated = rated.filter("crawl <= crawls").groupBy("product_id", "user_id", "crawl").agg(
        F.max(F.struct("rated_at", "rating"))["rating"].alias("rating"), F.count_distinct("rated_at").alias("new"))
    before = F.lag("rating").over(Window.partitionBy("product_id", "user_id").orderBy("crawl"))
    changes = rated.withColumn("before", before).groupBy("product_id", "crawl").agg(
        F.count_if(F.col("before").isNull()).alias("users"), F.sum(F.col("rating") - F.coalesce("before", F.lit(0.0))).alias("sum"), F.sum("new").alias("new"))
    return apply_to_buckets(crawls, changes, "product_id", lambda a, b: running_sums(a.drop(columns="_bucket"), b.drop(columns="_bucket")),
                            "product_id long, crawled_at timestamp_ntz, shown_star double, ratings long, user_mean double, new_ratings long")


LISTING_STAR_CHECK_SQL = """
WITH c AS (SELECT product_id, crawled_at, max(CASE WHEN regexp_full_match(trim(average_star), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                                                    THEN nullif(CAST(trim(average_star) AS DOUBLE), 0) END) AS shown_star FROM listings GROUP BY 1, 2),
b AS (SELECT *, lag(crawled_at) OVER (PARTITION BY product_id ORDER BY crawled_at) AS before FROM c),
r AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL),
j AS (SELECT b.*, r.* FROM b JOIN r ON item_id = product_id AND rated_at <= crawled_at),
u AS (SELECT product_id, crawled_at, user_id, arg_max(rating, rated_at) AS latest, count(*) FILTER (WHERE before IS NULL OR rated_at > before) AS fresh FROM j GROUP BY 1, 2, 3),
s AS (SELECT product_id, crawled_at, count(*) AS ratings, avg(latest) AS user_mean, CAST(sum(fresh) AS BIGINT) AS new_ratings FROM u GROUP BY 1, 2)
SELECT product_id, crawled_at, shown_star, coalesce(ratings, 0) AS ratings, user_mean, coalesce(new_ratings, 0) AS new_ratings
FROM c LEFT JOIN s USING (product_id, crawled_at)"""
