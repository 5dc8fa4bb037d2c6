import pandas as pd
import pytest
from pyspark.sql import functions as F

from cobble.functions.parsing import leading_count
from cobble.operators import setops, user_functions as U
from cobble.operators.folds import ordered_list
from cobble.operators.ranking import global_row_number, top_k
from cobble.operators.sampling import keyed_split
from cobble.operators.stats import equal_width_histogram
from tests.conftest import rows_of


def test_set_operations_keep_rules(spark):
    a = spark.createDataFrame([(v,) for v in [10, 10, 20, 20, 30, None]], "x int")
    b = spark.createDataFrame([(20,), (None,)], "x int")
    assert sorted(r.x for r in setops.subtract_rows(a, b).collect()) == [10, 10, 30]
    one = spark.createDataFrame([("ash",), ("ash",), ("elm",), (None,), (None,)], "x string")
    two = spark.createDataFrame([("elm",), ("elm",), (None,), ("yew",)], "x string")
    assert setops.union_all(one, two).count() == 9
    assert {r.x for r in setops.intersect_distinct(one, two).collect()} == {"elm", None}
    assert setops.intersect_distinct(one, two).count() == 2
    assert [r.x for r in setops.subtract_rows(one, two).collect()] == ["ash", "ash"]


def test_pair_join_matches_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (None, "n")], "k int, l string")
    right = spark.createDataFrame([(1, "b"), (None, "m")], "k int, r string")
    got = sorted(((r.k, r.left.l, r.right.r) for r in setops.pair_join(left, right, "k").collect()), key=repr)
    assert got == sorted([(1, "a", "b"), (None, "n", "m")], key=repr)


def test_leading_count_rules(spark):
    # Made-up sales texts covering the parsing rules.
    texts = ["5 sold", "1,000+ sold", None, "new", "1.5k sold", "０１ sold", "", "10,000+ sold"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.n for r in df.select(leading_count("t").alias("n")).collect()] == [5, 1000, 0, 0, 1, 0, 0, 10000]


def test_global_row_number_is_total_and_layout_free(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(13)
    out = global_row_number(df, [F.col("v").desc()], name="n", partitions=5)
    got = sorted((r.n, r.v) for r in out.collect())
    assert got == [(i + 1, 999 - i) for i in range(1000)]


def test_top_k_numbers_from_one(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(10)], "id int, g int")
    got = [(r.rank, r.id) for r in top_k(df, [F.col("g").desc(), F.col("id").asc()], 4).collect()]
    assert sorted(got) == [(1, 2), (2, 5), (3, 8), (4, 1)]


def test_ordered_list_numbering(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 1, "z")], "g int, o int, item string")
    got = {r.g: (r.n, r["items"], r.numbered) for r in ordered_list(df, "g", ["o"], "item").collect()}
    assert got == {1: (3, ["a", "b", "c"], "1:a 2:b 3:c"), 2: (1, ["z"], "1:z")}


def test_histogram_edges_and_constant(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]], "x double")
    rows = sorted(rows_of(equal_width_histogram(df, "x", 5)))
    assert [r[3] for r in rows] == [2, 2, 2, 2, 3]
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert rows_of(equal_width_histogram(const, "x", 5)) == [(1, 2.0, 2.0, 2)]


def test_keyed_split_does_not_depend_on_layout(spark):
    df = spark.range(0, 5000)
    a = {r.id: r.part for r in keyed_split(df.repartition(3), "id", 42, "cccd").collect()}
    b = {r.id: r.part for r in keyed_split(df.repartition(11), "id", 42, "cccd").collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert 0.77 < share < 0.83


def test_user_functions_equal_native_twins(spark, odd):
    raw = spark.read.parquet(f"{odd}/listings.parquet").select("trade_amount")

    def parse(text):
        import re
        if text is None:
            return 0
        m = re.search(r"[0-9]+", text.replace(",", ""))
        return int(m.group(0)) if m else 0

    got = U.apply_scalar(raw, parse, ["trade_amount"], "long", "n").withColumn("native", leading_count("trade_amount"))
    assert got.filter(F.col("n") != F.col("native")).count() == 0

    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    flat = U.apply_table_function(lines, lambda v: [(w,) for w in v.split(" ")], ["value"], "word string")
    native = lines.select(F.explode(F.split("value", " ", -1)).alias("word"))
    assert sorted(rows_of(flat)) == sorted(rows_of(native))

    nums = spark.createDataFrame([(k % 3, float(k)) for k in range(1, 10)], "k int, v double")
    means = U.apply_per_group(nums, ["k"], lambda p: pd.DataFrame([(p.k.iloc[0], p.v.mean())]), "k int, m double")
    assert sorted(rows_of(means)) == sorted(rows_of(nums.groupBy("k").agg(F.avg("v"))))

    agg = U.custom_aggregate(nums.repartition(4), ["k"], "v", lambda: (0.0, 0),
                             lambda s, v: (s[0] + v, s[1] + 1), lambda a, b: (a[0] + b[0], a[1] + b[1]),
                             lambda s: (s[0], s[1], s[0] / s[1]), "total double, n long, mean double")
    native_agg = nums.groupBy("k").agg(F.sum("v"), F.count("*"), F.avg("v"))
    assert sorted(rows_of(agg)) == sorted(rows_of(native_agg))


def test_doubling_fold_with_a_hot_group(spark):
    import datetime as dt
    import math

    from cobble.operators.folds import doubling_fold

    # Made-up rows: user 1 holds a third of all rows, spread over many days
    # with same-second ties; the other users have a few rows each.
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, i, float(1 + i % 5), t0 + dt.timedelta(hours=7 * (i // 3))) for i in range(600)]
    rows += [(u, i, float(1 + (u + i) % 5), t0 + dt.timedelta(days=i)) for u in range(2, 302) for i in range(4)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at timestamp_ntz")
    got = {r.user_id: (r.n, r.value) for r in
           doubling_fold(df.repartition(7), "user_id", ["rated_at", "item_id"], "rating").collect()}
    by_user = {}
    for u, i, r, t in rows:
        by_user.setdefault(u, []).append((t, i, r))
    for u, seq in by_user.items():
        acc = 0.0
        for _, _, r in sorted(seq):
            acc = 2 * acc + r
        n, value = got[u]
        assert n == len(seq)
        assert (math.isinf(acc) and math.isinf(value)) or math.isclose(value, acc, rel_tol=1e-12)


def test_latest_per_key_collapses_copies_of_a_hot_key(spark):
    from cobble.operators.dedup import latest_per_key

    # Made-up rows: key 1 has a third of all rows, most of them exact copies.
    rows = [(1, 5, "old")] * 200 + [(1, 9, "new")] * 100 + [(k, k, f"v{k}") for k in range(2, 602)]
    df = spark.createDataFrame(rows, "k long, t long, v string").repartition(9)
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], "t", ["v"]).collect()}
    assert got[1] == (9, "new") and len(got) == 601


def test_percent_half_up_is_exact(spark):
    from fractions import Fraction

    from cobble.functions.parsing import percent_half_up

    total = 3 * 10 ** 12 + 7
    counts = [1, 2, 5, 125, 10 ** 12, 10 ** 12 + 1, 1234567891011, total]
    df = spark.createDataFrame([(c,) for c in counts], "c long")
    got = [r.p for r in df.select(percent_half_up("c", total).alias("p")).collect()]
    for c, p in zip(counts, got):
        exact = Fraction(100 * c, total)
        expected = int(exact * 100 + Fraction(1, 2)) / 100
        assert p == expected


def test_group_positions_split_a_hot_group(spark):
    from cobble.operators.ranking import group_positions

    # Made-up rows: group 0 holds half of all rows.
    rows = [(0, i) for i in range(3000)] + [(g, i) for g in range(1, 301) for i in range(10)]
    df = spark.createDataFrame(rows, "g long, t long").repartition(5)
    out = group_positions(df, "g", [F.col("t").desc()], "pos", partitions=6)
    got = {(r.g, r.t): r.pos for r in out.collect()}
    sizes = {}
    for g, _ in rows:
        sizes[g] = sizes.get(g, 0) + 1
    assert got == {(g, t): sizes[g] - 1 - t for g, t in rows}


def test_broadcast_only_after_a_size_check(spark):
    from cobble.operators.joins import broadcast_if_small

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 20000).withColumn("k", F.col("id") % 7)
        small = spark.range(0, 7).withColumnRenamed("id", "k")
        joined = big.join(broadcast_if_small(small), "k")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan
        joined = big.join(broadcast_if_small(small, max_rows=3), "k")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert joined.count() == 20000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_command_line_runner_writes_a_job_result(spark, odd, tmp_path):
    from cobble.run import main

    out = str(tmp_path / "report")
    main(["text_lines:candy_state_totals", odd, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["state", "total", "lines"] and written.count() > 0


def test_hash_bucket_matches_md5(spark):
    import hashlib

    from cobble.functions.hashing import hash_bucket

    df = spark.range(0, 200)
    got = {r.id: r.b for r in df.select("id", hash_bucket(7, "id", 3).alias("b")).collect()}
    assert got == {i: int(hashlib.md5(f"7:{i}".encode()).hexdigest()[:8], 16) % 3 for i in range(200)}


def test_split_by_match_loses_no_match(spark):
    from cobble.operators.joins import split_by_match

    # Made-up rows: a NULL key on both sides, keys that come twice, and few matches.
    rows = [(None, "n"), (3, "a"), (3, "a"), *((k, "x") for k in range(5, 2000))]
    df = spark.createDataFrame(rows, "k long, v string")
    maybe, never = split_by_match(df, spark.createDataFrame([(None,), (3,), (3,), (7,)], "k long"), "k")
    assert {(None, "n"), (3, "a"), (7, "x")} <= set(rows_of(maybe)) and maybe.count() < 10
    assert sorted(rows_of(maybe) + rows_of(never), key=repr) == sorted(rows, key=repr)
    maybe, never = split_by_match(df, df.limit(0), "k")
    assert maybe.count() == 0 and never.count() == len(rows)


@pytest.mark.parametrize("mostly_small", [False, True])
def test_group_positions_of_small_large_and_null_groups(spark, mostly_small):
    from cobble.operators.ranking import group_positions

    # Made-up rows: group 1 has a third of them, NULL is a group too, the others are small.
    # Rows without a group get no position.
    rows = [(1, t) for t in range(500)] + [(None, t) for t in range(40)] + [(g, t) for g in range(2, 242) for t in range(4)]
    df = spark.createDataFrame(rows, "g long, t long").repartition(7)
    for part in (df, df.filter("g > 1"), df.filter("g = 1"), df.limit(0)):
        got = group_positions(part, "g", [F.col("t").desc()], "pos", mostly_small=mostly_small)
        sizes = {r.g: r["count"] for r in part.groupBy("g").count().collect()}
        assert sorted(rows_of(got), key=repr) == sorted(((r.g, r.t, sizes[r.g] - 1 - r.t) for r in part.collect() if r.g is not None), key=repr)
