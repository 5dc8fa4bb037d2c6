"""Pet-supply product listings: cleaning, categories and reports.

The crawled table holds every measure as text and repeats products across
crawls. ``clean_listings`` turns it into one typed row per product (the latest
crawl) with built-in expressions only; every report starts from that plan, so
Catalyst prunes the columns each report does not use down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.functions.categories import CATEGORY_RULES, DEFAULT_CATEGORY, display_label, keyword_category
from cobble.functions.parsing import leading_count, lenient_double, lenient_int, percent_half_up
from cobble.operators.dedup import latest_per_key
from cobble.operators.ranking import top_k
from cobble.operators.stats import (describe_measures, equal_width_histogram, gaussian_density, min_max_scaled,
                                    pairwise_correlation)
from cobble.session import checkpointed, run_folder
from cobble.sources.files import read_csv, write_csv
from cobble.sources.tables import read_table

RAW_MEASURES = ["title", "average_star", "quantity", "trade_amount", "wished_count"]
CLEAN_COLUMNS = ["product_id", "title", "average_star", "quantity", "sales", "wished_count", "crawled_at"]


# Each cleaned measure: the crawled text column it comes from and how it is read.
MEASURES = {
    "title": ("title", lambda c: F.col(c)),
    "average_star": ("average_star", lenient_double),
    "quantity": ("quantity", lenient_int),
    "sales": ("trade_amount", leading_count),
    "wished_count": ("wished_count", lenient_int),
}


def clean_listings(raw: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """One typed row per product from its latest crawl.

    sales: commas dropped, first ASCII digit run, else 0. average_star: trimmed
    decimal text, else NULL. quantity and wished_count: trimmed whole numbers,
    else NULL. The title is kept as crawled. ``measures`` limits the output to
    the measures a report uses, so the scan reads only their text columns
    (titles are the widest column and many reports never need them).
    """
    measures = list(MEASURES) if measures is None else measures
    source = [MEASURES[m][0] for m in measures]
    latest = latest_per_key(raw, ["product_id"], "crawled_at", source)
    return latest.select("product_id", *[MEASURES[m][1](MEASURES[m][0]).alias(m) for m in measures], "crawled_at")


def cleaned(spark: SparkSession, base: str, measures: list[str] | None = None) -> DataFrame:
    return clean_listings(read_table(spark, base, "listings"), measures)


def listings_clean(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean the listings, write the cleaned table (Parquet) and return it as
    read back, so later steps start from the written table."""
    path = out or run_folder(spark, "listings_clean")
    cleaned(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_LATEST_SQL = """
latest AS (SELECT * FROM listings
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY crawled_at DESC) = 1),
clean AS (
  SELECT product_id, title,
         CASE WHEN regexp_full_match(trim(average_star), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(trim(average_star) AS DOUBLE) END AS average_star,
         CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END
              AS quantity,
         coalesce(TRY_CAST(regexp_extract(replace(trade_amount, ',', ''), '([0-9]+)', 1) AS BIGINT), 0) AS sales,
         CASE WHEN regexp_full_match(trim(wished_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(wished_count) AS INTEGER) END
              AS wished_count,
         crawled_at
  FROM latest)"""

LISTINGS_CLEAN_SQL = f"WITH {_LATEST_SQL} SELECT * FROM clean"


def categorize(clean: DataFrame, rules=CATEGORY_RULES, default: str = DEFAULT_CATEGORY) -> DataFrame:
    """Add ``category`` from ordered keyword rules on the title."""
    return clean.withColumn("category", keyword_category("title", rules, default))


def listings_categorize(spark: SparkSession, base: str) -> DataFrame:
    """Each product with its title and keyword category."""
    return categorize(cleaned(spark, base, ["title"])).select("product_id", "title", "category")


def _category_case_sql(rules=CATEGORY_RULES, default=DEFAULT_CATEGORY) -> str:
    arms = []
    for label, words in rules:
        cond = " OR ".join(f"contains(lower(title), '{w}')" for w in words)
        arms.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(arms) + f" ELSE '{default}' END"


_CATEGORIZED_SQL = f"{_LATEST_SQL}, cat AS (SELECT *, {_category_case_sql()} AS category FROM clean)"

LISTINGS_CATEGORIZE_SQL = f"WITH {_CATEGORIZED_SQL} SELECT product_id, title, category FROM cat"


def listings_category_shares(spark: SparkSession, base: str) -> DataFrame:
    """Products per category and the category's percentage of all products,
    rounded half up to 2 decimals from the exact quotient."""
    counts = checkpointed(categorize(cleaned(spark, base, ["title"])).groupBy("category").agg(F.count("*").alias("products")))
    total = counts.agg(F.sum("products")).first()[0] or 0
    return counts.select("category", "products", percent_half_up("products", total).alias("share_pct"))


LISTINGS_CATEGORY_SHARES_SQL = f"""WITH {_CATEGORIZED_SQL},
c AS (SELECT category, count(*) AS products FROM cat GROUP BY 1)
SELECT category, products, ((products * 20000 + sum(products) OVER ()) // (2 * sum(products) OVER ())) / 100.0 AS share_pct
FROM c"""


def listings_category_report(spark: SparkSession, base: str) -> DataFrame:
    """Per category: products, total sales, mean positive rating, total wishes."""
    cat = categorize(cleaned(spark, base, ["title", "average_star", "sales", "wished_count"]))
    return cat.groupBy("category").agg(
        F.count("*").alias("products"), F.sum("sales").cast("long").alias("total_sales"),
        F.avg(F.when(F.col("average_star") > 0, F.col("average_star"))).alias("mean_positive_rating"),
        F.coalesce(F.sum("wished_count"), F.lit(0)).cast("long").alias("total_wishes"))


LISTINGS_CATEGORY_REPORT_SQL = f"""WITH {_CATEGORIZED_SQL}
SELECT category, count(*) AS products, CAST(sum(sales) AS BIGINT) AS total_sales,
       avg(average_star) FILTER (WHERE average_star > 0) AS mean_positive_rating,
       CAST(coalesce(sum(wished_count), 0) AS BIGINT) AS total_wishes
FROM cat GROUP BY 1"""


def listings_unrated_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Per category: products, those rated exactly 0 (not yet reviewed), share."""
    cat = categorize(cleaned(spark, base, ["title", "average_star"]))
    out = cat.groupBy("category").agg(F.count("*").alias("products"),
                                      F.count_if(F.col("average_star") == 0.0).alias("unrated"))
    return out.withColumn("unrated_share", F.col("unrated") / F.col("products"))


LISTINGS_UNRATED_BY_CATEGORY_SQL = f"""WITH {_CATEGORIZED_SQL}
SELECT category, count(*) AS products, count(*) FILTER (WHERE average_star = 0) AS unrated,
       (count(*) FILTER (WHERE average_star = 0)) / count(*) AS unrated_share
FROM cat GROUP BY 1"""


def _ranked(clean: DataFrame, order, k: int, columns: list[str]) -> DataFrame:
    best = top_k(clean, order, k)
    return best.select(F.col("rank").cast("int"), *columns, display_label("rank", "title").alias("label"))


def listings_top_sold(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Ten best sellers, ties broken by wishes then id, with display labels."""
    order = [F.col("sales").desc(), F.col("wished_count").desc_nulls_last(), F.col("product_id").asc()]
    return _ranked(cleaned(spark, base, ["title", "sales", "wished_count"]), order, k,
                   ["product_id", "title", "sales", "wished_count"])


LISTINGS_TOP_SOLD_SQL = f"""WITH {_LATEST_SQL},
r AS (SELECT *, row_number() OVER (ORDER BY sales DESC, wished_count DESC NULLS LAST, product_id) AS rank FROM clean)
SELECT CAST(rank AS INTEGER) AS rank, product_id, title, sales, wished_count,
       '#' || rank || ': ' || coalesce(substring(title, 1, 50), '') || '...' AS label
FROM r WHERE rank <= 10"""


def listings_top_wished(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Ten most wished-for products with display labels."""
    order = [F.col("wished_count").desc_nulls_last(), F.col("product_id").asc()]
    return _ranked(cleaned(spark, base, ["title", "sales", "wished_count"]), order, k,
                   ["product_id", "title", "wished_count", "sales"])


LISTINGS_TOP_WISHED_SQL = f"""WITH {_LATEST_SQL},
r AS (SELECT *, row_number() OVER (ORDER BY wished_count DESC NULLS LAST, product_id) AS rank FROM clean)
SELECT CAST(rank AS INTEGER) AS rank, product_id, title, wished_count, sales,
       '#' || rank || ': ' || coalesce(substring(title, 1, 50), '') || '...' AS label
FROM r WHERE rank <= 10"""


def listings_describe(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each measure."""
    measures = ["average_star", "sales", "wished_count", "quantity"]
    return describe_measures(cleaned(spark, base, measures), measures)


LISTINGS_DESCRIBE_SQL = f"WITH {_LATEST_SQL} " + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, count({m}) AS count, avg({m}) AS mean, "
    f"CASE WHEN count({m}) >= 2 THEN stddev_samp({m}) END AS stddev, "
    f"CAST(min({m}) AS DOUBLE) AS min, CAST(max({m}) AS DOUBLE) AS max FROM clean"
    for m in ["average_star", "sales", "wished_count", "quantity"])


SCALED_MEASURES = ["average_star", "quantity", "sales", "wished_count"]


def listings_minmax_features(spark: SparkSession, base: str) -> DataFrame:
    """Each product's rating, stock, sales and wishes brought to the range 0 to 1."""
    clean = checkpointed(cleaned(spark, base, SCALED_MEASURES).drop("crawled_at"))
    return min_max_scaled(clean, SCALED_MEASURES).select("product_id", *(f"{m}_scaled" for m in SCALED_MEASURES))


LISTINGS_MINMAX_FEATURES_SQL = f"WITH {_LATEST_SQL} SELECT product_id, " + ", ".join(
    f"CASE WHEN {m} IS NULL THEN NULL WHEN max({m}) OVER () = min({m}) OVER () THEN 0.5 "
    f"ELSE ({m} - min({m}) OVER ()) / (max({m}) OVER () - min({m}) OVER ()) END AS {m}_scaled"
    for m in SCALED_MEASURES) + " FROM clean"


def _selling(spark: SparkSession, base: str, min_sales: int = 100) -> DataFrame:
    clean = cleaned(spark, base, ["average_star", "sales"])
    return clean.filter((F.col("sales") >= min_sales) & (F.col("average_star") > 0))


def listings_rating_reliability(spark: SparkSession, base: str, min_sales: int = 100) -> DataFrame:
    """Products with real sales: how many, mean rating, share rated 4.5+."""
    kept = _selling(spark, base, min_sales)
    return kept.agg(F.count("*").alias("products"), F.avg("average_star").alias("mean_rating"),
                    F.avg(F.when(F.col("average_star") >= 4.5, 1.0).otherwise(0.0)).alias("share_high"))


LISTINGS_RATING_RELIABILITY_SQL = f"""WITH {_LATEST_SQL}
SELECT count(*) AS products, avg(average_star) AS mean_rating,
       avg(CASE WHEN average_star >= 4.5 THEN 1.0 ELSE 0.0 END) AS share_high
FROM clean WHERE sales >= 100 AND average_star > 0"""


def listings_rating_histogram(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Ratings of products with 100+ sales in equal-width bins."""
    return equal_width_histogram(_selling(spark, base), "average_star", bins)


LISTINGS_RATING_HISTOGRAM_SQL = f"""WITH {_LATEST_SQL},
v AS (SELECT average_star AS x FROM clean WHERE sales >= 100 AND average_star > 0),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i)),
c AS (SELECT least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 20) AS bin, count(*) AS rows
      FROM v, b WHERE hi > lo GROUP BY 1)
SELECT bins.bin, lo + (bins.bin - 1) * w AS bin_lo, CASE WHEN bins.bin = 20 THEN hi ELSE lo + bins.bin * w END AS bin_hi,
       coalesce(c.rows, 0) AS rows
FROM bins CROSS JOIN b LEFT JOIN c ON bins.bin = c.bin WHERE hi > lo
UNION ALL
SELECT 1, lo, hi, (SELECT count(*) FROM v) FROM b WHERE hi = lo"""


def listings_rating_density(spark: SparkSession, base: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of ratings of products with 100+ sales."""
    return gaussian_density(_selling(spark, base), "average_star", points)


LISTINGS_RATING_DENSITY_SQL = f"""WITH {_LATEST_SQL},
v AS (SELECT average_star AS x FROM clean WHERE sales >= 100 AND average_star > 0),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(i AS INTEGER) AS point, CASE WHEN i = 99 THEN hi ELSE lo + i * (hi - lo) / 99 END AS gx, n,
             sd * pow(n, -0.2) AS h
      FROM range(0, 100) t(i), s WHERE n >= 2 AND sd > 0)
SELECT point, gx AS x, sum(exp(-((gx - x) / h) * ((gx - x) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY point, gx, n, h"""


def listings_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations of rating, sales and wishes over rated products."""
    rated = cleaned(spark, base, ["average_star", "sales", "wished_count"]).filter(F.col("average_star") > 0)
    pairs = [("average_star", "sales"), ("average_star", "wished_count"), ("sales", "wished_count")]
    return pairwise_correlation(rated, pairs)


LISTINGS_CORRELATION_SQL = f"WITH {_LATEST_SQL}, r AS (SELECT * FROM clean WHERE average_star > 0) " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
    f"THEN corr({a}, {b}) END AS corr FROM r"
    for a, b in [("average_star", "sales"), ("average_star", "wished_count"), ("sales", "wished_count")])


def listings_wished_not_sold(spark: SparkSession, base: str, min_wishes: int = 100,
                             max_ratio: float = 0.1) -> DataFrame:
    """Products wished for by many but bought by few (sales / wishes below a ratio)."""
    clean = cleaned(spark, base, ["title", "sales", "wished_count"]).filter(F.col("wished_count") >= min_wishes)
    ratio = F.col("sales") / F.col("wished_count")
    return (clean.withColumn("ratio", ratio).filter(F.col("ratio") < max_ratio)
            .select("product_id", "title", "sales", "wished_count", "ratio"))


LISTINGS_WISHED_NOT_SOLD_SQL = f"""WITH {_LATEST_SQL}
SELECT product_id, title, sales, wished_count, sales / wished_count AS ratio
FROM clean WHERE wished_count >= 100 AND sales / wished_count < 0.1"""


def listings_title_like(spark: SparkSession, base: str, pattern: str = "%Bed") -> DataFrame:
    """Products whose title matches a wildcard pattern (default: ends with 'Bed')."""
    return cleaned(spark, base, ["title"]).filter(F.col("title").like(pattern)).select("product_id", "title")


LISTINGS_TITLE_LIKE_SQL = f"WITH {_LATEST_SQL} SELECT product_id, title FROM clean WHERE title LIKE '%Bed'"


def popularity_threshold(clean: DataFrame, q: float = 0.75, accuracy: int = 10000):
    """Approximate q-quantile of positive sales (a value that occurs), or None."""
    return clean.filter(F.col("sales") > 0).agg(F.percentile_approx("sales", q, accuracy)).first()[0]


def label_popular(clean: DataFrame, threshold) -> DataFrame:
    """Add ``threshold`` and ``is_popular`` (1 when sales reach the threshold)."""
    t = F.lit(threshold).cast("long")
    flag = F.when(t.isNotNull() & (F.col("sales") >= t), 1).otherwise(0)
    return clean.withColumn("threshold", t).withColumn("is_popular", flag.cast("int"))


def popularity_label(spark: SparkSession, base: str) -> DataFrame:
    """Each product labelled popular when its sales reach the approximate 75th
    percentile of positive sales. The threshold is one scalar aggregate."""
    clean = cleaned(spark, base, ["sales"])
    labelled = label_popular(clean, popularity_threshold(clean))
    return labelled.select("product_id", "sales", "threshold", "is_popular")


def listings_csv_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stage all listings rows as a headed, quoted CSV export and read it back
    with every field as text and multi-line records allowed.

    Ids and crawl times travel as text (full precision) and get their types
    back after the read. The export is a folder of part files, each headed, so
    the unsplittable multi-line read still runs one task per file.
    """
    path = out or run_folder(spark, "listings_csv_ingest")
    raw = read_table(spark, base, "listings")
    text_cols = ["product_id", *RAW_MEASURES, "crawled_at"]
    write_csv(raw.select(*[F.col(c).cast("string").alias(c) for c in text_cols]), path)
    schema = ", ".join(f"{c} string" for c in text_cols)
    back = read_csv(spark, path, schema, multiline=True)
    return back.select(F.col("product_id").cast("long").alias("product_id"), "title", "average_star", "quantity",
                       "trade_amount", "wished_count",
                       F.col("crawled_at").cast("timestamp_ntz").alias("crawled_at"))


def listings_recrawl_growth(spark: SparkSession, base: str) -> DataFrame:
    """Products crawled more than once: parsed sales and wishes at the first
    and the latest crawl, and their growth in between.

    One aggregation keeps the earliest and the latest crawl of each product as
    ``min``/``max`` of a struct led by the crawl time, so a product crawled
    many times is reduced inside each task before the shuffle.
    """
    raw = read_table(spark, base, "listings")
    snap = F.struct("crawled_at", leading_count("trade_amount").alias("sales"),
                    lenient_int("wished_count").alias("wished_count"))
    per = raw.groupBy("product_id").agg(F.min(snap).alias("f"), F.max(snap).alias("l"),
                                        F.count_distinct("crawled_at").alias("crawls"))
    return per.filter(F.col("crawls") >= 2).select(
        "product_id", F.col("crawls").cast("long"), F.col("f.crawled_at").alias("first_crawled_at"),
        F.col("l.crawled_at").alias("last_crawled_at"), F.col("f.sales").alias("first_sales"),
        F.col("l.sales").alias("last_sales"), (F.col("l.sales") - F.col("f.sales")).alias("sales_growth"),
        (F.col("l.wished_count") - F.col("f.wished_count")).alias("wished_growth"))


LISTINGS_RECRAWL_GROWTH_SQL = """
WITH p AS (SELECT product_id, crawled_at,
                  coalesce(TRY_CAST(regexp_extract(replace(trade_amount, ',', ''), '([0-9]+)', 1) AS BIGINT), 0) AS sales,
                  CASE WHEN regexp_full_match(trim(wished_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(wished_count) AS INTEGER) END
                    AS wished_count
           FROM listings),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY crawled_at) = 1),
l AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY crawled_at DESC) = 1),
c AS (SELECT product_id, count(DISTINCT crawled_at) AS crawls FROM p GROUP BY 1)
SELECT c.product_id, c.crawls, f.crawled_at AS first_crawled_at, l.crawled_at AS last_crawled_at,
       f.sales AS first_sales, l.sales AS last_sales, l.sales - f.sales AS sales_growth,
       l.wished_count - f.wished_count AS wished_growth
FROM c JOIN f USING (product_id) JOIN l USING (product_id) WHERE c.crawls >= 2
"""
