"""Order-sensitive folds and ordered lists per group."""

from __future__ import annotations

from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobble.operators.ranking import by_range, group_positions
from cobble.session import checkpointed


def doubling_fold(df: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """Per group: acc_0 = 0, acc_i = 2 * acc_(i-1) + x_i over rows in ``order``.

    The recurrence is linear, so acc_n = sum of x_i * 2^(rows after i): each
    row needs only its position from the end of its group, which
    ``group_positions`` finds without holding a large group in one task, and the
    sum is an ordinary aggregate that combines inside each task before the
    shuffle. The result is a double; it becomes +infinity beyond the double
    range.
    """
    placed = group_positions(df, group, [F.col(c).desc() for c in order], "_after", mostly_small=True)
    term = F.when(F.col(value) == 0, F.lit(0.0)).otherwise(
        F.col(value).cast("double") * F.pow(F.lit(2.0), F.col("_after")))
    return placed.groupBy(group).agg(F.count("*").alias("n"), F.sum(term).alias("value"))


def ordered_list(df: DataFrame, group: str, order: list[str], item: str) -> DataFrame:
    """Per group: row count, items in ``order`` as an array, and numbered text.

    The numbered text is ``'1:<item> 2:<item> ...'`` with continuous numbering.
    The list is the requested output, so each group's list is one value; rows
    are gathered as structs (so NULL items are kept) and sorted once per group.
    """
    gathered = df.groupBy(group).agg(
        F.count("*").alias("n"),
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(item).alias("_item")))).alias("_s"))
    items = F.transform("_s", lambda s: s["_item"])
    numbered = F.array_join(F.transform(items, lambda x, i: F.concat((i + 1).cast("string"), F.lit(":"),
                                                                     x.cast("string"))), " ")
    return gathered.select(group, F.col("n").cast("long").alias("n"), items.alias("items"),
                           numbered.alias("numbered"))


def running_fold(df: DataFrame, group: str, order: list[str], value: str, keep: float, add: float,
                 start: float | None = None, name: str = "running") -> DataFrame:
    """Add each row's acc_i = ``keep`` * acc_(i-1) + ``add`` * x_i over its group's rows in ``order``.

    acc_0 is ``start``; without one, acc_1 is x_1 itself. Values must not be NULL, and
    ``order`` must be total within a group. NULL is a group of its own.

    Rows are range-partitioned by group and order, so a large group is cut into
    runs over several partitions. A run of n rows turns whatever it starts from into
    a * acc + b. Only the first run of a partition can continue another, so one row
    a partition tells what each starts from; then all runs are computed at once.
    """
    def step(acc: float | None, x: float) -> float:
        return x if acc is None else keep * acc + add * x

    def runs(batch):
        at = 0
        for key, rows in groupby(batch.column(group).to_pylist()):
            n = sum(1 for _ in rows)
            yield key, at, batch.column("_value").slice(at, n).to_pylist()
            at += n

    ranged = by_range(df, [F.col(group).asc_nulls_first(), *map(F.col, order)], None)
    ranged = checkpointed(ranged.withColumns({"_part": F.spark_partition_id(), "_value": F.col(value).cast("double")}))

    def summarize(batches):
        part = first = last = acc = None
        a, b = 1.0, 0.0
        for batch in batches:
            for key, _, values in runs(batch):
                if part is None:
                    part, first, last, acc = batch.column("_part")[0].as_py(), key, key, start
                    whole = True
                elif key != last:
                    last, acc, whole = key, start, False
                for x in values:
                    acc = step(acc, x)
                    if whole:
                        a, b = keep * a, keep * b + add * x
        if part is not None:
            yield pa.RecordBatch.from_pylist([{"part": part, "first": first, "last": last, "whole": whole, "a": a, "b": b, "acc": acc}],
                                             pa.schema([("part", pa.int32()), ("first", kind), ("last", kind), ("whole", pa.bool_()), ("a", pa.float64()), ("b", pa.float64()), ("acc", pa.float64())]))

    from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

    kind, sql_kind = to_arrow_type(df.schema[group].dataType), df.schema[group].dataType.simpleString()
    parts = ranged.select(group, "_part", "_value").mapInArrow(summarize, f"part int, first {sql_kind}, last {sql_kind}, whole boolean, a double, b double, acc double")
    begins, last, acc = {}, None, None
    for r in sorted(parts.collect()):
        continued = bool(begins) and r.first == last
        begins[r.part] = (continued, acc)
        last, acc = r.last, r.a * acc + r.b if continued and r.whole else r.acc

    schema = ranged.drop("_part", "_value").withColumn(name, F.lit(0.0)).schema
    columns = to_arrow_schema(schema)

    def compute(batches):
        now, acc = None, None
        for batch in batches:
            out = []
            for key, _, values in runs(batch):
                if now is None:
                    continued, acc = begins[batch.column("_part")[0].as_py()]
                    acc = acc if continued else start
                elif now != (key,):
                    acc = start
                now = (key,)
                out += [acc := step(acc, x) for x in values]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).cast(columns.field(c).type) for c in columns.names[:-1]), pa.array(out, pa.float64())], columns.names)

    return ranged.mapInArrow(compute, schema)
