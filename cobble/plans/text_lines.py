"""Jobs over raw text lines: candy counts, students, restaurant menus, logs.

Each table has one ``value`` column, one row per line of a source file. Lines
are parsed with column expressions (split, trim, regular expressions), so the
parse runs inside generated code, and invalid lines are kept apart with their
text instead of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.functions.parsing import all_digits, ascii_digits_long, percent_half_up
from cobble.operators.ranking import global_row_number
from cobble.session import run_folder
from cobble.sources.files import read_text_lines, write_json_lines
from cobble.sources.tables import read_table

# Header line of the candy-count CSV files.
CANDY_HEADER = "State,Color,Count"
# Header line of the restaurant menu CSV files (with its trailing comma).
REVIEW_HEADER = "id,item,category,reviews,"
# Prefix that marks a header line of the student CSV files.
STUDENT_HEADER_PREFIX = "student_id,"


# ---------------------------------------------------------------- candy counts

def parse_candy(lines: DataFrame) -> DataFrame:
    """Split candy lines into ``state, color, count`` plus a ``valid`` flag.

    Header lines are removed. A line is valid with exactly three comma fields,
    non-empty trimmed state and color and an all-digit trimmed count.
    """
    body = lines.filter(F.col("value") != F.lit(CANDY_HEADER))
    p = F.split(F.col("value"), ",", -1)
    state, color, count = F.trim(F.get(p, 0)), F.trim(F.get(p, 1)), ascii_digits_long(F.get(p, 2))
    valid = (F.size(p) == 3) & (state != "") & (color != "") & count.isNotNull()
    return body.select("value", state.alias("state"), color.alias("color"),
                       count.alias("count"), F.coalesce(valid, F.lit(False)).alias("valid"))


def candy_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Candy lines that are neither headers nor valid, with their text."""
    return parse_candy(read_table(spark, base, "candy_lines")).filter(~F.col("valid")).select("value")


def set_aside(spark: SparkSession, parsed: DataFrame, job: str, quarantine: str | None = None) -> DataFrame:
    """The valid rows of ``parsed``; the text of all others is written to the
    folder ``quarantine``, by default a new one under the shared work root."""
    parsed.filter(~F.col("valid")).select("value").write.text(quarantine or run_folder(spark, f"{job}_quarantine"))
    return parsed.filter("valid")


def candy_state_totals(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Sum of counts and number of valid lines per state (case-sensitive)."""
    valid = set_aside(spark, parse_candy(read_table(spark, base, "candy_lines")), "candy_state_totals", quarantine)
    return valid.groupBy("state").agg(F.sum("count").cast("long").alias("total"),
                                      F.count("*").alias("lines"))


CANDY_STATE_TOTALS_SQL = """
WITH p AS (SELECT string_split(value, ',') AS f FROM candy_lines WHERE value <> 'State,Color,Count')
SELECT trim(f[1]) AS state, CAST(sum(CAST(trim(f[3]) AS BIGINT)) AS BIGINT) AS total, count(*) AS lines
FROM p
WHERE len(f) = 3 AND trim(f[1]) <> '' AND trim(f[2]) <> '' AND regexp_full_match(trim(f[3]), '[0-9]+')
GROUP BY 1
"""


def candy_state_color_totals(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Totals per (state, color), written as JSON text lines and read back.

    The result goes to a folder (a fresh one under the shared work root unless
    ``out`` is given) in overwrite mode; a second job reads the folder back and
    its line count must equal the number of result rows. The returned rows are
    parsed from the reloaded lines, so they prove the round trip.
    """
    valid = set_aside(spark, parse_candy(read_table(spark, base, "candy_lines")), "candy_state_color_totals")
    totals = valid.groupBy("state", "color").agg(F.sum("count").cast("long").alias("total")).persist()
    path = out or run_folder(spark, "candy_state_color_totals")
    write_json_lines(totals, path)
    rows = totals.count()
    totals.unpersist()
    lines = read_text_lines(spark, path)
    reloaded = lines.count()
    if rows != reloaded:
        raise RuntimeError(f"reloaded {reloaded} lines for {rows} result rows")
    schema = "state string, color string, total long"
    return lines.select(F.from_json("value", schema).alias("r")).select("r.*")


CANDY_STATE_COLOR_TOTALS_SQL = """
WITH p AS (SELECT string_split(value, ',') AS f FROM candy_lines WHERE value <> 'State,Color,Count')
SELECT trim(f[1]) AS state, trim(f[2]) AS color, CAST(sum(CAST(trim(f[3]) AS BIGINT)) AS BIGINT) AS total
FROM p
WHERE len(f) = 3 AND trim(f[1]) <> '' AND trim(f[2]) <> '' AND regexp_full_match(trim(f[3]), '[0-9]+')
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- students

def student_country_counts(spark: SparkSession, base: str) -> DataFrame:
    """Students per country (case and surrounding spaces ignored), each
    country's share of all counted lines, and a frequency rank.

    The share is rounded half up exactly with integer arithmetic. The rank is
    a distributed global numbering over the per-country counts.
    """
    lines = read_table(spark, base, "student_lines")
    p = F.split(F.col("value"), ",", -1)
    country = F.lower(F.trim(F.get(p, 2)))
    kept = (lines.filter(~F.col("value").startswith(STUDENT_HEADER_PREFIX) & (F.size(p) >= 3))
            .select(country.alias("country")).filter(F.col("country") != ""))
    counts = kept.groupBy("country").agg(F.count("*").alias("students"))
    total = counts.agg(F.sum("students")).first()[0] or 0
    share = percent_half_up("students", total)
    ranked = global_row_number(counts, [F.col("students").desc(), F.col("country").asc()], name="rank")
    return ranked.select("country", "students", share.alias("share_pct"), F.col("rank").cast("int"))


STUDENT_COUNTRY_COUNTS_SQL = """
WITH p AS (SELECT string_split(value, ',') AS f FROM student_lines
           WHERE NOT starts_with(value, 'student_id,')),
c AS (SELECT lower(trim(f[3])) AS country FROM p WHERE len(f) >= 3),
g AS (SELECT country, count(*) AS students FROM c WHERE country <> '' GROUP BY 1)
SELECT country, students,
       ((students * 20000 + sum(students) OVER ()) // (2 * sum(students) OVER ())) / 100.0 AS share_pct,
       CAST(row_number() OVER (ORDER BY students DESC, country) AS INTEGER) AS rank
FROM g
"""


# ---------------------------------------------------------------- menu reviews

def parse_reviews(lines: DataFrame) -> DataFrame:
    """Split menu lines into ``id, item, category, reviews`` plus ``valid``.

    One trailing empty field (from the trailing comma) is dropped; a valid line
    then has exactly four fields with all-digit id and reviews.
    """
    body = lines.filter(F.col("value") != F.lit(REVIEW_HEADER))
    raw = F.split(F.col("value"), ",", -1)
    p = F.when(F.element_at(raw, -1) == "", F.slice(raw, 1, F.size(raw) - 1)).otherwise(raw)
    rid, reviews = F.trim(F.get(p, 0)), ascii_digits_long(F.get(p, 3))
    valid = (F.size(p) == 4) & all_digits(rid) & reviews.isNotNull()
    return body.select("value", rid.alias("id"), F.trim(F.get(p, 1)).alias("item"),
                       F.trim(F.get(p, 2)).alias("category"), reviews.alias("reviews"),
                       F.coalesce(valid, F.lit(False)).alias("valid"))


def review_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Menu lines that are neither headers nor valid, with their text."""
    return parse_reviews(read_table(spark, base, "review_lines")).filter(~F.col("valid")).select("value")


def review_category_stats(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Rows, total, mean and maximum (never below 0) of reviews per category."""
    valid = set_aside(spark, parse_reviews(read_table(spark, base, "review_lines")), "review_category_stats", quarantine)
    out = valid.groupBy("category").agg(F.count("*").alias("rows"),
                                        F.sum("reviews").cast("long").alias("total_reviews"),
                                        F.max("reviews").alias("_max"))
    return out.select("category", "rows", "total_reviews",
                      (F.col("total_reviews") / F.col("rows")).alias("mean_reviews"),
                      F.greatest(F.col("_max"), F.lit(0)).cast("long").alias("max_reviews"))


_REVIEW_VALID_SQL = """
WITH r AS (SELECT string_split(value, ',') AS raw FROM review_lines WHERE value <> 'id,item,category,reviews,'),
p AS (SELECT CASE WHEN raw[len(raw)] = '' THEN raw[1:len(raw) - 1] ELSE raw END AS f FROM r),
v AS (SELECT CAST(trim(f[1]) AS BIGINT) AS id, trim(f[2]) AS item, trim(f[3]) AS category,
             CAST(trim(f[4]) AS BIGINT) AS reviews
      FROM p WHERE len(f) = 4 AND regexp_full_match(trim(f[1]), '[0-9]+')
        AND regexp_full_match(trim(f[4]), '[0-9]+'))
"""

REVIEW_CATEGORY_STATS_SQL = _REVIEW_VALID_SQL + """
SELECT category, count(*) AS rows, CAST(sum(reviews) AS BIGINT) AS total_reviews,
       sum(reviews) / count(*) AS mean_reviews, greatest(max(reviews), 0) AS max_reviews
FROM v GROUP BY 1
"""


def review_items_by_initial(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct items and total reviews per first character of the item."""
    valid = parse_reviews(read_table(spark, base, "review_lines")).filter("valid")
    return valid.groupBy(F.substring("item", 1, 1).alias("initial")).agg(
        F.count("*").alias("rows"), F.count_distinct("item").alias("distinct_items"),
        F.sum("reviews").cast("long").alias("total_reviews"))


REVIEW_ITEMS_BY_INITIAL_SQL = _REVIEW_VALID_SQL + """
SELECT substring(item, 1, 1) AS initial, count(*) AS rows, count(DISTINCT item) AS distinct_items,
       CAST(sum(reviews) AS BIGINT) AS total_reviews
FROM v GROUP BY 1
"""


# ---------------------------------------------------------------- log text

def tokens(value) -> "F.Column":
    """Split at every single space; empty pieces are tokens too."""
    return F.split(value, " ", -1)


def log_string_features(spark: SparkSession, base: str) -> DataFrame:
    """Per line: lower case, length in code points, first character, trimmed."""
    v = F.col("value")
    return read_table(spark, base, "log_lines").select(
        "value", F.lower(v).alias("lowered"), F.length(v).cast("int").alias("length"),
        F.substring(v, 1, 1).alias("first_char"), F.trim(v).alias("trimmed"))


LOG_STRING_FEATURES_SQL = """
SELECT value, lower(value) AS lowered, CAST(length(value) AS INTEGER) AS length,
       substring(value, 1, 1) AS first_char, trim(value) AS trimmed
FROM log_lines
"""


def log_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Lines, tokens, empty tokens, tokens of 5+ code points, distinct tokens.

    One aggregation over exploded tokens; every line yields at least one token
    (an empty line yields the empty token), so lines are the tokens at
    position 0.
    """
    exploded = read_table(spark, base, "log_lines").select(F.posexplode(tokens(F.col("value"))).alias("pos", "tok"))
    return exploded.agg(
        F.count_if(F.col("pos") == 0).alias("lines"), F.count("*").alias("tokens"),
        F.count_if(F.col("tok") == "").alias("empty_tokens"),
        F.count_if(F.length("tok") >= 5).alias("long_tokens"),
        F.count_distinct("tok").alias("distinct_tokens"))


LOG_TOKEN_COUNTS_SQL = """
WITH t AS (SELECT unnest(string_split(value, ' ')) AS tok FROM log_lines)
SELECT (SELECT count(*) FROM log_lines) AS lines, count(*) AS tokens,
       count(*) FILTER (WHERE tok = '') AS empty_tokens,
       count(*) FILTER (WHERE length(tok) >= 5) AS long_tokens,
       count(DISTINCT tok) AS distinct_tokens
FROM t
"""


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each space-separated word, empty words included."""
    words = lines.select(F.explode(tokens(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("count"))


LOG_WORD_COUNT_STREAM_SQL = """
SELECT tok AS word, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS tok FROM log_lines)
GROUP BY 1
"""
