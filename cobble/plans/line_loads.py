"""Loading raw line files: typed tables, lines set aside, and a report of both.

Each table is parsed once, as it is written; the report counts what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.functions.parsing import lenient_int
from cobble.plans.flights import ROUTE_COLUMNS, parse_flight_lines
from cobble.plans.text_lines import CANDY_HEADER, REVIEW_HEADER, STUDENT_HEADER_PREFIX, parse_candy, parse_reviews
from cobble.session import run_folder
from cobble.sources.tables import read_table

STUDENT_TEXTS = ["student_id", "gender", "country", "school_level", "year", "group", "subject", "hands_raised", "resources_opened", "absences", "result"]
STUDENT_NUMBERS = ["hands_raised", "resources_opened", "absences"]


def parse_students(lines: DataFrame) -> DataFrame:
    """Student lines as their fields plus ``valid``: at least three fields, the third not empty."""
    parts = F.split("value", ",", -1)
    fields = {name: F.trim(F.get(parts, i)) for i, name in enumerate(STUDENT_TEXTS)}
    fields |= {name: lenient_int(fields[name]) for name in STUDENT_NUMBERS}
    valid = F.coalesce((F.size(parts) >= 3) & (fields["country"] != ""), F.lit(False))
    return lines.filter(~F.col("value").startswith(STUDENT_HEADER_PREFIX)).select("value", *(c.alias(n) for n, c in fields.items()), valid.alias("valid"))


# For each table: how its headers are told, and how its other lines are parsed
# into a column ``value`` with the line, ``valid``, and the typed columns.
SOURCES = {
    "candy_lines": (lambda value: value == CANDY_HEADER, parse_candy),
    "student_lines": (lambda value: value.startswith(STUDENT_HEADER_PREFIX), parse_students),
    "flight_lines": (lambda value: F.lit(False), lambda lines: parse_flight_lines(lines).withColumnRenamed("is_object", "valid")),
    "review_lines": (lambda value: value == REVIEW_HEADER, parse_reviews),
}


def load_lines(lines: DataFrame, source: str, is_header, parse, folder: str) -> tuple[int, int, int, int]:
    """Write the parsed lines under ``folder`` and return the numbers of lines, headers, valid and rejected ones.

    Valid and rejected lines are the two partitions of one table, each with only its own columns filled.
    """
    header: Column = is_header(F.col("value"))
    lines = lines.select("value")
    rows = parse(lines)
    typed = [c for c in rows.columns if c not in ("value", "valid")]
    rows = rows.select("valid", F.when(~F.col("valid"), F.col("value")).alias("line"), *(F.when(F.col("valid"), F.col(c)).alias(c) for c in typed))
    rows.write.partitionBy("valid").mode("overwrite").parquet(f"{folder}/{source}")
    # Observed metrics would save this, but after one of them logistic models fail for the rest of the session:
    # they keep the session, which can't be sent to tasks any more.
    read = lines.agg(F.count("*"), F.count_if(header)).first()
    written = lines.sparkSession.read.schema("valid string").parquet(f"{folder}/{source}")
    return *read, *written.agg(F.count_if(F.col("valid") == "true"), F.count_if(F.col("valid") == "false")).first()


def typed_lines(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """The typed table of a source's valid lines."""
    return spark.read.parquet(f"{folder}/{source}").filter("valid = 'true'").drop("valid", "line")


def rejected_lines(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """``(source, line)``: the lines that were set aside, unchanged."""
    return spark.read.parquet(f"{folder}/{source}").filter("valid = 'false'").select(F.lit(source).alias("source"), "line")


def raw_lines_load(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Load the four tables of raw lines and report how many lines of each were headers, valid or set aside."""
    folder = folder or run_folder(spark, "raw_lines_load")
    rows = []
    for source, (is_header, parse) in SOURCES.items():
        lines, headers, valid, rejected = load_lines(read_table(spark, base, source), source, is_header, parse, folder)
        rows.append((source, lines, headers, valid, rejected, 100 * rejected / (lines - headers) if lines > headers else None))
    return spark.createDataFrame(rows, "source string, lines long, header_lines long, valid_lines long, rejected_lines long, rejected_pct double")


RAW_LINES_LOAD_SQL = """
WITH candy AS (SELECT value = 'State,Color,Count' AS h, string_split(value, ',') AS f FROM candy_lines),
student AS (SELECT starts_with(value, 'student_id,') AS h, string_split(value, ',') AS f FROM student_lines),
review AS (SELECT value = 'id,item,category,reviews,' AS h, string_split(value, ',') AS x, CASE WHEN x[len(x)] = '' THEN x[1:len(x) - 1] ELSE x END AS f FROM review_lines),
r AS (
  SELECT 'candy_lines' AS source, h, len(f) = 3 AND trim(f[1]) <> '' AND trim(f[2]) <> '' AND regexp_full_match(trim(f[3]), '[0-9]+') AS v FROM candy
  UNION ALL SELECT 'student_lines', h, len(f) >= 3 AND trim(f[3]) <> '' FROM student
  UNION ALL SELECT 'flight_lines', false, json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' FROM flight_lines
  UNION ALL SELECT 'review_lines', h, len(f) = 4 AND regexp_full_match(trim(f[1]), '[0-9]+') AND regexp_full_match(trim(f[4]), '[0-9]+') FROM review),
c AS (SELECT source, count(*) AS lines, count(*) FILTER (WHERE h) AS header_lines, count(*) FILTER (WHERE v AND NOT h) AS valid_lines FROM r GROUP BY 1)
SELECT source, lines, header_lines, valid_lines, lines - header_lines - valid_lines AS rejected_lines,
       CASE WHEN lines > header_lines THEN 100 * (lines - header_lines - valid_lines) / (lines - header_lines) END AS rejected_pct
FROM c"""
