"""Parquet tables: the library's input format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown: later ``select`` and
    ``filter`` calls reach the scan's ``ReadSchema`` and ``PushedFilters``.
    """
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
