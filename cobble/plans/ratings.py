"""User ratings of listed products: current ratings, reports against the
listings, per-user histories and folds, item similarity, matrix
factorization and singular values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.operators.dedup import latest_per_key
from cobble.operators.joins import broadcast_if_small
from cobble.operators.folds import doubling_fold, ordered_list, running_fold
from cobble.operators.setops import pair_join
from cobble.plans.listings import LISTINGS_CATEGORIZE_SQL, LISTINGS_CLEAN_SQL, categorize, cleaned
from cobble.session import run_folder
from cobble.sources.tables import read_table

CURRENT_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]


def current_ratings(raw: DataFrame) -> DataFrame:
    """Each user's latest non-NULL rating of each item (exact repeats once).

    An aggregate of ``max(struct(rated_at, rating))`` per pair, so each task
    pre-reduces before the shuffle and a popular item or a heavy user costs no
    more than its distinct pairs.
    """
    rated = raw.filter(F.col("rating").isNotNull())
    return latest_per_key(rated, ["user_id", "item_id"], "rated_at", ["rating"]).select(*CURRENT_COLUMNS)


def current(spark: SparkSession, base: str) -> DataFrame:
    return current_ratings(read_table(spark, base, "ratings"))


def ratings_current(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current ratings, written as a Parquet table and returned as read back."""
    path = out or run_folder(spark, "ratings_current")
    current(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_CURRENT_SQL = """current AS (
  SELECT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC) = 1)"""

RATINGS_CURRENT_SQL = f"WITH {_CURRENT_SQL} SELECT * FROM current"


def product_rating_report(spark: SparkSession, base: str) -> DataFrame:
    """Every listed product with its number of current ratings (0 if none) and
    their mean. Ratings are reduced to one row per item before the join."""
    per_item = current(spark, base).groupBy("item_id").agg(F.count("*").alias("ratings"),
                                                           F.avg("rating").alias("mean_rating"))
    products = cleaned(spark, base, ["title"]).select("product_id", "title")
    joined = products.join(per_item, products.product_id == per_item.item_id, "left")
    return joined.select("product_id", "title", F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings"),
                         "mean_rating")


_LISTED_SQL = """listed AS (SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY crawled_at DESC) = 1)"""

PRODUCT_RATING_REPORT_SQL = f"""WITH {_CURRENT_SQL}, {_LISTED_SQL},
per_item AS (SELECT item_id, count(*) AS n, avg(rating) AS m FROM current GROUP BY 1)
SELECT product_id, title, coalesce(n, 0) AS ratings, m AS mean_rating
FROM listed LEFT JOIN per_item ON product_id = item_id"""


def ratings_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Current ratings of items that appear in no listing crawl.

    The orphan items are found first on one row per item (distinct rated
    items minus listed products); the ratings are then kept by a semi join
    with that set. The set is broadcast when counting proves it small, so the
    ratings need not be shuffled by item (where a popular item would land in
    one task); a large set joins by shuffle with adaptive skew handling.
    """
    raw = read_table(spark, base, "ratings")
    listed = read_table(spark, base, "listings").select(F.col("product_id").alias("item_id")).distinct()
    rated = raw.filter(F.col("rating").isNotNull()).select("item_id").distinct()
    orphans = broadcast_if_small(rated.join(listed, "item_id", "left_anti"))
    return current_ratings(raw).join(orphans, "item_id", "left_semi").select(*CURRENT_COLUMNS)


RATINGS_ORPHANS_SQL = f"""WITH {_CURRENT_SQL}
SELECT * FROM current WHERE item_id NOT IN (SELECT product_id FROM listings WHERE product_id IS NOT NULL)"""


def category_user_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Current ratings, distinct users and products, and mean rating per product
    category; ratings of products that are not listed form the NULL category.

    A right outer join keeps every rating. The categories, one row a product,
    are broadcast when counting proves them small.
    """
    categories = broadcast_if_small(categorize(cleaned(spark, base, ["title"])).select(F.col("product_id").alias("item_id"), "category"))
    rated = categories.join(current(spark, base), "item_id", "right")
    return rated.groupBy("category").agg(
        F.count("*").alias("ratings"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("products"), F.avg("rating").alias("mean_rating"))


CATEGORY_USER_RATINGS_SQL = f"""{LISTINGS_CATEGORIZE_SQL.replace("WITH", f"WITH {_CURRENT_SQL},", 1).replace("SELECT product_id, title, category FROM cat", "")}
SELECT category, count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS products, avg(rating) AS mean_rating
FROM current LEFT JOIN cat ON product_id = item_id GROUP BY 1"""


def ratings_listing_pair_join(spark: SparkSession, base: str) -> DataFrame:
    """Every current rating of a listed product beside the product's latest
    listing, each side whole as a struct under the common key."""
    rated = current(spark, base).withColumnRenamed("item_id", "product_id")
    return pair_join(rated, cleaned(spark, base), "product_id").withColumnsRenamed({"left": "rating", "right": "listing"})


# The fields of both structs, side by side.
RATINGS_LISTING_PAIRS_SQL = f"""{LISTINGS_CLEAN_SQL.replace("WITH", f"WITH {_CURRENT_SQL},", 1).replace("SELECT * FROM clean", "")}
SELECT product_id, user_id, rating, rated_at, title, average_star, quantity, sales, wished_count, crawled_at
FROM current JOIN clean ON product_id = item_id"""


def popular_products_high_ratings(spark: SparkSession, base: str, min_sales: int = 1000,
                                  min_rating: float = 4.0) -> DataFrame:
    """Products selling ``min_sales`` or more, with their count of current
    ratings of ``min_rating`` or higher (products without any are left out)."""
    high = (current(spark, base).filter(F.col("rating") >= min_rating)
            .groupBy("item_id").agg(F.count("*").alias("high_ratings")))
    products = cleaned(spark, base, ["title", "sales"]).filter(F.col("sales") >= min_sales).select(
        "product_id", "title", "sales")
    return products.join(high, products.product_id == high.item_id).select(
        "product_id", "title", "sales", "high_ratings")


POPULAR_PRODUCTS_HIGH_RATINGS_SQL = f"""WITH {_CURRENT_SQL}, {_LISTED_SQL.replace('listed AS', 'latest AS')},
clean AS (SELECT product_id, title,
                 coalesce(TRY_CAST(regexp_extract(replace(trade_amount, ',', ''), '([0-9]+)', 1) AS BIGINT), 0) AS sales
          FROM latest)
SELECT product_id, title, sales, count(*) AS high_ratings
FROM clean JOIN current ON product_id = item_id
WHERE sales >= 1000 AND rating >= 4 GROUP BY 1, 2, 3"""


def items_rated_both_years(spark: SparkSession, base: str, first: int = 2023, second: int = 2024) -> DataFrame:
    """Items with a non-NULL rating in ``first`` and another in ``second``."""
    r = read_table(spark, base, "ratings").filter(F.col("rating").isNotNull())
    y = F.year("rated_at")
    per_item = r.groupBy("item_id").agg(F.max(y == first).alias("a"), F.max(y == second).alias("b"))
    return per_item.filter("a AND b").select("item_id")


ITEMS_RATED_BOTH_YEARS_SQL = """
SELECT item_id FROM ratings WHERE rating IS NOT NULL GROUP BY 1
HAVING bool_or(year(rated_at) = 2023) AND bool_or(year(rated_at) = 2024)
"""


def user_history(spark: SparkSession, base: str) -> DataFrame:
    """Each user's current ratings as items in time order (ties by item) and as
    numbered text ``1:<item> 2:<item> ...``."""
    return ordered_list(current(spark, base), "user_id", ["rated_at", "item_id"], "item_id")


USER_HISTORY_SQL = f"""WITH {_CURRENT_SQL}
SELECT user_id, count(*) AS n, list(item_id ORDER BY rated_at, item_id) AS items,
       string_agg(r || ':' || item_id, ' ' ORDER BY r) AS numbered
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, item_id) AS r FROM current)
GROUP BY 1"""


def user_ordered_fold(spark: SparkSession, base: str) -> DataFrame:
    """Per user: acc = 2 * acc + rating over current ratings in time order
    (ties by item), from 0, as a double. Each rating is weighted by 2 to the
    number of the user's later ratings, found by a distributed positioning,
    which spreads the ratings of a very active user over several tasks."""
    return doubling_fold(current(spark, base), "user_id", ["rated_at", "item_id"], "rating").select(
        "user_id", "n", "value")


USER_ORDERED_FOLD_SQL = f"""WITH {_CURRENT_SQL},
o AS (SELECT *, count(*) OVER (PARTITION BY user_id) - row_number() OVER (PARTITION BY user_id ORDER BY rated_at, item_id) AS after
      FROM current)
SELECT user_id, count(*) AS n, sum(rating * pow(2.0, after)) AS value FROM o GROUP BY 1"""


def product_rating_trend(spark: SparkSession, base: str, keep: float = 0.9, add: float = 0.1) -> DataFrame:
    """Which products get better or worse: per product a running rating in which
    recent ratings weigh more, its lowest and highest value so far, and the plain mean.

    The running rating starts with the first rating; each later one moves it to
    ``keep`` * running + ``add`` * rating. Ratings are taken by time, then user.
    """
    rated = running_fold(current(spark, base), "item_id", ["rated_at", "user_id"], "rating", keep, add)
    return rated.groupBy("item_id").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("mean_rating"), F.max_by("running", F.struct("rated_at", "user_id")).alias("running_rating"),
        F.min("running").alias("lowest"), F.max("running").alias("highest"))


PRODUCT_RATING_TREND_SQL = f"""WITH {_CURRENT_SQL},
l AS (SELECT item_id, avg(rating) AS mean_rating, list(rating ORDER BY rated_at, user_id) AS r FROM current GROUP BY 1),
s AS (SELECT item_id, mean_rating, list_transform(range(1, len(r) + 1), lambda i: list_reduce(r[1:i], lambda a, x: 0.9 * a + 0.1 * x)) AS s FROM l)
SELECT item_id, len(s) AS ratings, mean_rating, CAST(s[-1] AS DOUBLE) AS running_rating, list_min(s) AS lowest, list_max(s) AS highest FROM s"""
