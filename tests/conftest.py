import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["trips", "listings", "passengers", "ratings", "candy_lines", "student_lines", "flight_lines",
          "review_lines", "log_lines", "sparse_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("cobble-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cobble-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


def duck(base: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``base`` as a view."""
    con = duckdb.connect()
    for name in os.listdir(base):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{base}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(v):
    """Coarse sort key: floats to 6 significant digits, NaN and NULL first."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (2, float(f"{v:.6g}"))
    if hasattr(v, "as_tuple"):
        return (2, float(f"{float(v):.6g}"))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_key(x) for x in v))
    return (4, repr(v))


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if hasattr(a, "as_tuple"):
        a = float(a)
    if hasattr(b, "as_tuple"):
        b = float(b)
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def diff_rows(got, expected):
    """None when the row multisets agree within float tolerance, else a message."""
    if len(got) != len(expected):
        return f"{len(got)} rows != {len(expected)} rows"
    for x, y in zip(_sorted(got), _sorted(expected)):
        if not _close(tuple(x), tuple(y)):
            return f"first difference: {x} != {y}"
    return None


def assert_matches_sql(df, base, sql):
    cols, expected = duck(base, sql)
    assert df.columns == cols, (df.columns, cols)
    problem = diff_rows(rows_of(df), expected)
    assert problem is None, problem


def shuffle_files(spark) -> dict[str, int]:
    """Shuffle data files now on disk, with their sizes."""
    found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f: os.path.getsize(f) for f in found.split("\n") if os.path.basename(f).startswith("shuffle_") and f.endswith(".data") and os.path.exists(f)}
