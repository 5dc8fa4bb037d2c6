"""Flight traffic from a stream, and the source of lines behind it."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cobble.sources import line_stream
from cobble.sources.line_stream import ParquetLines
from cobble.streaming.flight_traffic import flight_traffic_stream
from cobble.streaming.flight_traffic import FLIGHT_TRAFFIC_STREAM_SQL
from tests.conftest import assert_matches_sql, data_root


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matches_sql(spark, name):
    base = os.path.join(data_root(), name)
    assert_matches_sql(flight_traffic_stream(spark, base), base, FLIGHT_TRAFFIC_STREAM_SQL)


def test_a_replayed_batch_gives_the_same_lines(tmp_path, monkeypatch):
    # Lines made up for the test, in files of several row groups.
    lines = [f"line {i}" for i in range(1000)]
    for i in range(4):
        pq.write_table(pa.table({"value": lines[250 * i:250 * i + 250]}), tmp_path / f"{i}.parquet", row_group_size=70)
    monkeypatch.setattr(line_stream, "TASK_ROWS", 90)
    reader = ParquetLines({"path": str(tmp_path)}).streamReader(None)
    assert reader.latestOffset() == {"row": 1000} and ParquetLines({"path": str(tmp_path), "until": "9"}).streamReader(None).latestOffset() == {"row": 9}
    for start, end in [(0, 1000), (0, 1), (249, 251), (69, 71), (333, 777), (5, 5)]:
        for _ in range(2):
            parts = reader.partitions({"row": start}, {"row": end})
            assert [x for p in parts for batch in reader.read(p) for x in batch.column("value").to_pylist()] == lines[start:end]
