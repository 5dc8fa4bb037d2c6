"""Shared steps of the text operators: reading documents and Arrow-batched work."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows that Python code turns into its own objects at a time, whatever the
# size of the Arrow batch around them.
ROWS_AT_A_TIME = 256

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# UTF-8 keeps ASCII bytes apart from all others, so A-Z can be lowered in bytes.
LOWER_ASCII = bytes.maketrans(UPPER.encode(), LOWER.encode())


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, UPPER, LOWER)


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8: runs of anything but space, tab, line feed,
    vertical tab, form feed and carriage return. NULL has none."""
    return (text or "").encode().split()


def held_out(key: Column, folds: int, fold: int) -> Column:
    """True for the rows kept out of training: CRC-32 of the key's text leaves ``fold``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def map_texts(df: DataFrame, schema: StructType | str, start) -> DataFrame:
    """Rows computed from rows in Arrow batches by plain Python.

    ``start()`` runs once per task and returns a function that takes a few rows
    as ``{column: list}`` and returns the output columns as lists in the order
    of ``schema``. Memory holds ``ROWS_AT_A_TIME`` rows, never a partition.
    """
    schema = df.sparkSession.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    names = schema.names

    def run(batches):
        work = None
        for batch in batches:
            work = work or start()
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                rows = batch.slice(at, ROWS_AT_A_TIME).to_pydict()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(work(rows), types)], names)

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in schema.fields]
    return df.mapInArrow(run, schema)


def file_bytes(path: str) -> bytes:
    """A small model file, read where the job is planned and sent to the tasks."""
    with open(re.sub("^file:(//)?", "", path), "rb") as f:
        return f.read()
