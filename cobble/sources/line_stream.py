"""A streaming source of text lines kept in Parquet files, with offsets counted in rows.

    spark.dataSource.register(ParquetLines)
    spark.readStream.format("parquet_lines").option("path", "/data/log_lines.parquet").load()

Spark's own file source hands on whole files once. This one stops and goes on at any row,
so one large file can be read in several batches, and a replayed batch gives
the same lines. Files are read by Arrow, in the tasks, and need a path that Arrow knows.
"""

from __future__ import annotations

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Rows that one task reads.
TASK_ROWS = 1_000_000


def dataset(path: str):
    import pyarrow.dataset as ds
    from pyarrow.fs import FileSystem

    files, inside = FileSystem.from_uri(path)
    return ds.dataset(inside, filesystem=files, format="parquet")


class RowRange(InputPartition):
    """Rows ``start`` to ``end`` of one file."""

    def __init__(self, file: str, start: int, end: int):
        self.file, self.start, self.end = file, start, end


class ParquetLines(DataSource):
    """Options: ``path``, a file or folder; ``column``, by default ``value``; and ``until``,
    the number of rows after which to stop for now, by default all there are.

    Files are taken in order of their names, and new files must sort behind the others.
    """

    @classmethod
    def name(cls) -> str:
        return "parquet_lines"

    def schema(self) -> str:
        return "value string"

    def streamReader(self, schema) -> "LineReader":
        return LineReader(self.options)


class LineReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path, self.column, self.until = options["path"], options.get("column", "value"), options.get("until")

    def files(self) -> list[tuple[str, int]]:
        return sorted((f.path, f.count_rows()) for f in dataset(self.path).get_fragments())

    def initialOffset(self) -> dict:
        return {"row": 0}

    def latestOffset(self) -> dict:
        rows = sum(n for _, n in self.files())
        return {"row": min(rows, int(self.until)) if self.until else rows}

    def partitions(self, start: dict, end: dict) -> list[RowRange]:
        out, before = [], 0
        for file, n in self.files():
            low, high = max(start["row"] - before, 0), min(end["row"] - before, n)
            out += [RowRange(file, at, min(at + TASK_ROWS, high)) for at in range(low, high, TASK_ROWS)]
            before += n
        return out

    def read(self, part: RowRange):
        (fragment,) = (f for f in dataset(self.path).get_fragments() if f.path == part.file)
        at = 0
        for group in fragment.split_by_row_group():
            n = group.count_rows()
            # Row groups outside the range are never read.
            if at < part.end and at + n > part.start:
                for batch in group.to_batches(columns=[self.column], batch_size=10_000):
                    rows = batch.slice(max(part.start - at, 0), max(part.end - max(at, part.start), 0))
                    if rows.num_rows:
                        yield rows.rename_columns(["value"])
                    at += batch.num_rows
            else:
                at += n

    def commit(self, end: dict) -> None:
        """Nothing is kept: the offsets are in the query's checkpoint."""
