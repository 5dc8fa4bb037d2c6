"""Extension points for user Python code, batched through Arrow.

The library's own jobs use built-in expressions; these helpers are for logic
that has no built-in form. Each keeps Spark in charge of partitioning and
shuffles and hands Python whole Arrow batches, never single rows over the
JVM boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_scalar(df: DataFrame, fn: Callable, cols: list[str], return_type: str, name: str) -> DataFrame:
    """Add column ``name`` = ``fn(*values)`` per row, run as an Arrow-batched UDF."""
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))


def apply_table_function(df: DataFrame, fn: Callable[..., Iterable[tuple]], cols: list[str],
                         schema: str) -> DataFrame:
    """Zero or more output rows per input row (a flat map).

    ``fn(*values)`` yields tuples matching ``schema``; rows are processed a
    batch at a time inside each partition, with no shuffle.
    """
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [t for vals in zip(*[pdf[c] for c in cols]) for t in fn(*vals)]
            yield pd.DataFrame(out, columns=names)

    return df.select(*cols).mapInPandas(run, schema)


def apply_per_group(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: str) -> DataFrame:
    """``fn`` over each group as one pandas frame. A group is held whole in one
    task, so use it only where groups are bounded; mergeable logic belongs in
    ``custom_aggregate``."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def apply_in_order(df: DataFrame, handler: type, keys: list[str], order: list[str], schema: str) -> DataFrame:
    """The rows that ``handler`` makes of each group's rows, which it is given in ``order``.

    ``handler`` is the class of a Python table function: for each group Spark makes an
    object, calls ``eval(row)`` with each row and ``terminate()`` behind the last; both may
    yield tuples matching ``schema``. Rows stream through it, so a group's size is no matter as
    long as the object itself stays small.
    """
    return F.udtf(handler, returnType=schema)(df.asTable().partitionBy(*keys).orderBy(*order))


def apply_to_buckets(left: DataFrame, right: DataFrame, key: str, fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                     schema: str, rows: int = 50_000) -> DataFrame:
    """``fn`` over the rows of two tables that share a bucket of keys, as two pandas frames.

    All rows of a key are in one bucket, and a bucket has about ``rows`` rows of both
    tables. A bucket is held whole in one task, so no single key may have very many rows.
    """
    buckets = 1 + (left.count() + right.count()) // rows
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).alias("_bucket")
    left, right = (df.select("*", bucket).groupBy("_bucket") for df in (left, right))
    return left.cogroup(right).applyInPandas(fn, schema)


def custom_aggregate(df: DataFrame, keys: list[str], value: str, zero: Callable[[], object],
                     seq_op: Callable, comb_op: Callable, finish: Callable[[object], tuple],
                     schema: str) -> DataFrame:
    """A user-defined mergeable aggregate per key.

    Each partition folds its rows into one state per key with ``seq_op``
    (starting from ``zero()``, which must be an identity for ``comb_op``); the
    states are shuffled by key and merged with ``comb_op`` (associative and
    commutative); ``finish(state)`` gives the output values. A key meets at
    most one state per input partition in the merge, so a hot key stays cheap.
    """
    import pickle

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for pdf in batches:
            for row in zip(*[pdf[k] for k in keys], pdf[value]):
                key, v = tuple(row[:-1]), row[-1]
                states[key] = seq_op(states.get(key, zero()), v)
        rows = [(*k, pickle.dumps(s)) for k, s in states.items()]
        yield pd.DataFrame(rows, columns=[*keys, "_state"])

    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    states = df.select(*keys, value).mapInPandas(partial, f"{key_schema}, _state binary")

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = zero()
        for blob in pdf["_state"]:
            acc = comb_op(acc, pickle.loads(blob))
        return pd.DataFrame([(*[pdf[k].iloc[0] for k in keys], *finish(acc))])

    return states.groupBy(*keys).applyInPandas(merge, f"{key_schema}, {schema}")
