"""Loads and reports against SQL."""

import os

import pytest

from cobble.plans import activity, line_loads
from cobble.sources.tables import read_table
from tests.conftest import  rows_of


def test_loaded_tables_hold_every_line_once(spark, sf01, tmp_path):
    report = {r.source: r for r in line_loads.raw_lines_load(spark, sf01, str(tmp_path)).collect()}
    for source, row in report.items():
        assert line_loads.typed_lines(spark, str(tmp_path), source).count() == row.valid_lines
        rejected = rows_of(line_loads.rejected_lines(spark, str(tmp_path), source).select("line"))
        assert len(rejected) == row.rejected_lines
        assert {x for x, in rejected} <= {r.value for r in read_table(spark, sf01, source).select("value").distinct().collect()}


def test_an_empty_table_is_loaded(spark, tmp_path):
    lines = spark.createDataFrame([], "value string")
    assert line_loads.load_lines(lines, "candy_lines", *line_loads.SOURCES["candy_lines"], str(tmp_path)) == (0, 0, 0, 0)


def test_a_caller_may_cut_periods_otherwise(spark, sf01):
    class Whole(activity.Periods):
        PAUSE = activity.timedelta(days=10_000)

    got = activity.user_active_periods(spark, sf01, Whole)
    assert got.count() == read_table(spark, sf01, "ratings").select("user_id").distinct().count()
