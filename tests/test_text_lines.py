import pytest

from cobble.plans import text_lines as t
from tests.conftest import assert_matches_sql

CASES = [
    (t.candy_state_totals, t.CANDY_STATE_TOTALS_SQL),
    (t.candy_state_color_totals, t.CANDY_STATE_COLOR_TOTALS_SQL),
    (t.student_country_counts, t.STUDENT_COUNTRY_COUNTS_SQL),
    (t.review_category_stats, t.REVIEW_CATEGORY_STATS_SQL),
    (t.review_items_by_initial, t.REVIEW_ITEMS_BY_INITIAL_SQL),
    (t.log_string_features, t.LOG_STRING_FEATURES_SQL),
    (t.log_token_counts, t.LOG_TOKEN_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql)


def test_candy_rules_on_built_rows(spark, tmp_path):
    # Made-up lines for the test, several deliberately malformed.
    rows = ["State,Color,Count", "MA,Teal,42", " ma , Teal ,8", "MA,Teal,NA", "", "MA,Teal",
            "MA,Teal,1,2", "MA,Teal,42", ",Teal,3", "MA,Teal, 7 "]
    spark.createDataFrame([(r,) for r in rows], "value string").write.parquet(str(tmp_path / "candy_lines.parquet"))
    got = {r.state: (r.total, r.lines) for r in t.candy_state_totals(spark, str(tmp_path)).collect()}
    assert got == {"MA": (91, 3), "ma": (8, 1)}
    bad = sorted(r.value for r in t.candy_quarantine(spark, str(tmp_path)).collect())
    assert bad == sorted(["MA,Teal,NA", "", "MA,Teal", "MA,Teal,1,2", ",Teal,3"])


@pytest.mark.parametrize("table,parse,header", [("candy_lines", t.parse_candy, t.CANDY_HEADER),
                                                 ("review_lines", t.parse_reviews, t.REVIEW_HEADER)])
def test_every_line_is_header_valid_or_quarantined(spark, odd, table, parse, header):
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{odd}/{table}.parquet")
    parsed = parse(lines)
    headers = lines.filter(F.col("value") == header).count()
    valid = parsed.filter("valid").count()
    bad = parsed.filter(~F.col("valid")).count()
    assert headers + valid + bad == lines.count()


def test_review_rules_on_built_rows(spark, tmp_path):
    # Made-up menu lines for the test, several deliberately malformed.
    rows = ["id,item,category,reviews,", "1, 덮밥 ,밥류,45,", "2,냉면,면류,18", "3,냉면,면류,x,", "", "4,a,b,5,,",
            "5,a,b,c,6,", " 6 ,비빔밥,밥류, 7 ,"]
    spark.createDataFrame([(r,) for r in rows], "value string").write.parquet(str(tmp_path / "review_lines.parquet"))
    got = sorted(tuple(r) for r in t.review_category_stats(spark, str(tmp_path)).collect())
    assert got == [("면류", 1, 18, 18.0, 18), ("밥류", 2, 52, 26.0, 45)]
    initials = sorted(tuple(r) for r in t.review_items_by_initial(spark, str(tmp_path)).collect())
    assert initials == [("냉", 1, 1, 18), ("덮", 1, 1, 45), ("비", 1, 1, 7)]
