"""Cleaning, integrity and profiling operators on small hand-made tables."""

import pytest
from pyspark.sql import functions as F

from tillroll.functions.money import round_half_up_cents
from tillroll.operators import (
    OrphanError,
    Relationship,
    dedupe_by_key,
    drop_orphans,
    impute_median,
    orphan_count,
    profile_table,
    quality_report,
    rank_desc,
    require_no_orphans,
    split_duplicates,
)


def test_dedupe_survivor_independent_of_partitioning(spark):
    rows = [("k", None), ("k", "b"), ("k", "a"), (None, "z"), (None, "y")]
    df = spark.createDataFrame(rows, "key string, v string")
    order = ["v"]
    for parts in (1, 3, 7):
        got = sorted(dedupe_by_key(df.repartition(parts), ["key"], order).collect(), key=str)
        assert sorted(map(tuple, got), key=str) == sorted([("k", "a"), (None, "y")], key=str)


def test_split_duplicates_keeps_multiplicity(spark):
    rows = [("k", "a")] * 4 + [("k", "b"), ("j", "c")]
    df = spark.createDataFrame(rows, "key string, v string")
    survivors, dups = split_duplicates(df, ["key"], ["v"])
    assert sorted(map(tuple, survivors.collect())) == [("j", "c"), ("k", "a")]
    assert sorted(map(tuple, dups.collect())) == [("k", "a")] * 3 + [("k", "b")]


def test_split_duplicates_of_a_hot_row(spark):
    df = spark.range(25_001).selectExpr("cast(null as string) key", "if(id = 7, 'b', 'a') v")
    survivors, dups = split_duplicates(df, ["key"], ["v"])
    assert [tuple(r) for r in survivors.collect()] == [(None, "a")]
    assert {r.v: r["count"] for r in dups.groupBy("v").count().collect()} == {"a": 24_999, "b": 1}


def test_median_fill(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None)], "id int, price double")
    got = {r.id: r.price for r in impute_median(df, "price", round_half_up_cents).collect()}
    assert got == {1: 1.0, 2: 2.0, 3: 1.5}
    half = spark.createDataFrame([(1, 10.0), (2, 10.01), (3, None)], "id int, price double")
    assert {r.id: r.price for r in impute_median(half, "price", round_half_up_cents).collect()}[3] == 10.01
    empty = spark.createDataFrame([(1, None), (2, None)], "id int, price double")
    assert [r.price for r in impute_median(empty, "price", round_half_up_cents).collect()] == [None, None]


def test_orphans_count_nulls_and_never_multiply(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "fk int")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "pk int")
    rel = Relationship("c", "fk", "p", "pk")
    row = orphan_count(child, rel, parent).first()
    assert (row.child_rows, row.orphans) == (3, 2)
    assert [r.fk for r in drop_orphans(child, "fk", parent, "pk").collect()] == [1]


def test_require_no_orphans_raises_with_count_and_column(spark):
    child = spark.createDataFrame([(1,), (5,)], "fk int")
    parent = spark.createDataFrame([(1,)], "pk int")
    counts = orphan_count(child, Relationship("sales", "fk", "p", "pk"), parent)
    with pytest.raises(OrphanError, match=r"sales\.fk: 1 orphans"):
        require_no_orphans(counts)
    clean = orphan_count(parent.withColumnRenamed("pk", "fk"), Relationship("x", "fk", "p", "pk"), parent)
    assert require_no_orphans(clean).first().orphans == 0


def test_profile_of_empty_table_is_all_zero(spark):
    empty = spark.createDataFrame([], "id string, v string")
    rows = profile_table(empty, "t", "id").collect()
    assert rows and all(r.violations == 0 for r in rows)
    report = quality_report(profile_table(empty, "t", "id")).collect()
    assert [(r.status, r.check_name) for r in report] == [("ALL CLEAR", None)]


def test_orphans_alone_make_a_warning(spark):
    child = spark.createDataFrame([("a", "x")], "id string, fk string")
    parent = spark.createDataFrame([("y",)], "pk string")
    prof = profile_table(child, "child", "id", [(Relationship("child", "fk", "parent", "pk"), parent)])
    report = quality_report(prof).collect()
    assert [(r.status, r.check_name, r.violations) for r in report] == [("WARNING", "invalid_fk", 1)]


def test_duplicate_key_counts_null_as_one_value(spark):
    from tillroll.operators import duplicate_key_count

    df = spark.createDataFrame([(None,), (None,), (1,)], "k int")
    assert duplicate_key_count(df, "t", "k").first().duplicate_keys == 1


def test_rank_ties_gaps_and_nulls_last(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 5.0), ("c", 1.0), ("d", None)], "id string, rev double")
    got = {r.id: r.r for r in rank_desc(df.withColumn("g", F.lit(1)), ["g"], "rev", "r").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_median_is_rounded_once(spark):
    df = spark.createDataFrame([(1, 10.004), (2, 10.005), (3, None)], "id int, price double")
    assert {r.id: r.price for r in impute_median(df, "price", round_half_up_cents).collect()}[3] == 10.0
