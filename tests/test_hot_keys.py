"""A product on a third of all lines is spread over several tasks, even if no table is broadcast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators.cleaning import dedupe_by_key
from tillroll.operators.integrity import drop_orphans, mark_orphans
from tillroll.operators.merge import merge_latest
from tillroll.operators.profiling import duplicate_row_count
from tillroll.plans import gold

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def tables(spark):
    """Lines of which a third hold one product, and products deduplicated by id, as in the lake."""
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    product = F.when(F.col("id") % 3 == 0, F.lit("p-1")).otherwise(F.concat(F.lit("p-"), (F.col("id") % 500).cast("string")))
    lines = spark.range(60_000).repartition(12).select(
        F.sha2(F.col("id").cast("string"), 256).alias("sale_id"), product.alias("product_id"), F.lit(2).alias("quantity")
    )
    products = dedupe_by_key(
        spark.range(1000).select(F.concat(F.lit("p-"), (F.col("id") % 400).cast("string")).alias("product_id"), F.lit(2.5).alias("price")),
        ["product_id"],
    )
    yield lines, products
    for name in SETTINGS:
        spark.conf.unset(name)


def _run(df):
    """The rows, and whether the plan that ran had split a join."""
    rows = df.collect()
    return rows, "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_price_lookup_splits_a_hot_product(tables):
    lines, products = tables
    rows, split = _run(gold._priced(lines, products).groupBy("_unit_price").agg(F.count("*").alias("n"), F.max("sale_id")))
    # Ids from p-400 on have no price.
    assert split and {r._unit_price: r.n for r in rows} == {2.5: 52_000, None: 8_000}


def test_foreign_key_checks_split_a_hot_product(tables):
    lines, products = tables
    rows, split = _run(drop_orphans(lines, "product_id", products, "product_id").groupBy("quantity").agg(F.count("*").alias("count"), F.max("sale_id")))
    assert split and rows[0]["count"] == 52_000
    rows, split = _run(mark_orphans(lines, "product_id", products, "product_id", "gone").groupBy("gone").agg(F.count("*").alias("count"), F.max("sale_id")))
    assert split and {r.gone: r["count"] for r in rows} == {False: 52_000, True: 8_000}


def test_claim_percentages_split_a_hot_product(spark, tables):
    lines, _ = tables
    lines = lines.withColumn("sale_date", F.lit(dt.date(2023, 1, 1)))
    claims = lines.select(
        F.col("sale_id").alias("claim_id"),
        F.lit(dt.date(2023, 1, 5)).alias("claim_date"),
        "sale_id",
        F.lit("x").alias("repair_status"),
        F.current_timestamp().alias("loaded_at"),
        F.lit(0).alias("missing_claim_date_flag"),
    )
    rows, split = _run(gold.gold_warranty(claims, lines).groupBy("claim_pct_per_product").agg(F.count("*"), F.max("sale_id")))
    assert split and [r[:2] for r in rows] == [(100.0, 60_000)]


def test_duplicate_rows_are_counted_in_tasks_of_bounded_size(tables):
    lines, _ = tables
    counted = duplicate_row_count(lines.unionByName(lines.limit(10)), "lines")
    assert tuple(counted.first()) == ("lines", 60_010, 10)
    assert "REBALANCE_PARTITIONS" in counted._jdf.queryExecution().executedPlan().toString()


def test_merge_moves_the_table_once(tables, scratch):
    lines, _ = tables
    lines.write.parquet(f"{scratch}/stored")
    stored = lines.sparkSession.read.parquet(f"{scratch}/stored")
    merged = merge_latest(stored, stored.limit(100).withColumn("quantity", F.lit(1)), ["sale_id", "product_id"], ["quantity"])
    assert sorted(r.quantity for r in merged.collect()) == [1] * 100 + [2] * 59_900
    # One of the table and one of the batch's keys.
    plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 2
