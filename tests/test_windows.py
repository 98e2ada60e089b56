"""The trailing window in ranges equals the plain window on every row."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.windows import trailing_rows_sum


def _table(spark):
    rng = random.Random(11)
    rows = []
    # One large group, a NULL group, small groups and NULL values.
    for g, n in (("big", 257), (None, 61), ("small", 5), ("one", 1)):
        for i in range(n):
            v = None if rng.random() < 0.1 else rng.randint(-50, 500)
            rows.append((g, f"id-{rng.randint(0, 10**9):010d}-{i}", v))
    return spark.createDataFrame(rows, "g string, k string, v int")


def _expected(df):
    w = Window.partitionBy("g").orderBy("k").rowsBetween(-6, 0)
    return {(r.g, r.k): r.s for r in df.withColumn("s", F.sum("v").over(w)).collect()}


def test_ranges_equal_plain(spark):
    df = _table(spark)
    expected = _expected(df)
    for block in (7, 10, 64, 1000):
        got = trailing_rows_sum(df, ["g"], ["k"], F.col("v"), "s", preceding=6, rows=324, range_rows=block)
        rows = got.collect()
        assert len(rows) == len(expected)
        assert {(r.g, r.k): r.s for r in rows} == expected


def test_range_smaller_than_frame(spark):
    df = _table(spark)
    got = trailing_rows_sum(df, ["g"], ["k"], F.col("v"), "s", preceding=6, rows=324, range_rows=2)
    assert {(r.g, r.k): r.s for r in got.collect()} == _expected(df)


def test_only_large_groups_are_cut_into_ranges(spark):
    df = _table(spark)
    cut = lambda block: "_range" in trailing_rows_sum(
        df, ["g"], ["k"], F.col("v"), "s", rows=324, range_rows=block
    )._jdf.queryExecution().analyzed().toString()
    # The largest group has 257 rows.
    assert cut(256) and not cut(257)


def test_rank_in_ranges_equals_window_rank(spark):
    from tillroll.operators.windows import rank_desc

    rng = random.Random(5)
    rows = []
    for g, n in (("big", 300), (None, 40), ("small", 4)):
        for i in range(n):
            rows.append((g, f"s{i}", None if rng.random() < 0.1 else float(rng.randint(0, 30))))
    df = spark.createDataFrame(rows, "g string, id string, rev double")
    w = Window.partitionBy("g").orderBy(F.col("rev").desc_nulls_last())
    expected = {(r.g, r.id): r.r for r in df.withColumn("r", F.rank().over(w)).collect()}
    for block in (5, 50, 10_000):
        got = rank_desc(df, ["g"], "rev", "r", range_rows=block).collect()
        assert len(got) == len(expected)
        assert {(r.g, r.id): r.r for r in got} == expected
