"""Laws that hold whatever the data: partition counts do not change results,
revenue totals reconcile, quarantine and Silver add up to the input, and
cleaning is idempotent."""

import math
import os

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import dedupe_by_key
from tillroll.plans.lake import RetailLake
from tillroll.plans.silver import SALE_ORDER


def _source(data_dir):
    odd = os.path.join(data_dir, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.001")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is not None, str(v)) for v in row])


def test_revenue_reconciles(spark, data_dir):
    totals = {r.source: r.total_revenue for r in jobs.revenue_reconciliation(spark, _source(data_dir)).collect()}
    base = totals["gold_sales"]
    for source in ("gold_stores", "category_revenue", "product_age_performance"):
        assert totals[source] == base
    assert math.isclose(totals["daily_revenue"] + (totals["undated_lines"] or 0.0), base, rel_tol=1e-12)


def test_silver_plus_rejects_is_the_input(spark, data_dir, scratch):
    src = _source(data_dir)
    lake = RetailLake(spark, src)
    assert jobs.sales_rejects(spark, src, lake_root=scratch).count() + lake.silver_sales.count() == lake.std_sales.count()
    assert jobs.claims_rejects(spark, src, lake_root=scratch).count() + lake.silver_warranty.count() == lake.std_claims.count()
    products = jobs.products_rejects(spark, src, lake_root=scratch).count() + lake.silver_products.count()
    assert products == lake.std_products.count()


def test_cleaning_is_idempotent(spark, sample_dir):
    from tillroll.plans.standardize import standardize_stores

    lake = RetailLake(spark, sample_dir)
    once = lake.std_stores
    assert _rows(standardize_stores(once)) == _rows(once)
    keys = ["sale_id", "product_id"]
    deduped = dedupe_by_key(lake.std_sales, keys, SALE_ORDER)
    assert _rows(dedupe_by_key(deduped, keys, SALE_ORDER)) == _rows(deduped)


def test_layer_jobs_rerun_to_the_same_tables(spark, sample_dir, scratch):
    from tillroll.sources import read_extract, read_table

    first = _rows(jobs.bronze_ingest(spark, sample_dir, lake_root=scratch))
    second = _rows(jobs.bronze_ingest(spark, sample_dir, lake_root=scratch))
    assert first == second
    stored = read_table(spark, scratch, "bronze", "sale_txns")
    assert _rows(stored) == _rows(read_extract(spark, sample_dir, "sale_txns"))

    refresh = _rows(jobs.full_refresh(spark, sample_dir, as_of="2025-01-01", lake_root=scratch))
    assert refresh == _rows(jobs.full_refresh(spark, sample_dir, as_of="2025-01-01", lake_root=scratch))
    assert len(refresh) == 15


def test_ranges_give_what_plain_windows_give(spark, data_dir):
    from tillroll.plans import analyses, gold

    lake = RetailLake(spark, _source(data_dir))
    sales, products, stores = lake.silver_sales.checkpoint(), lake.silver_products.checkpoint(), lake.silver_stores
    lines = gold.gold_lines(sales, products)
    day = Window.partitionBy("sale_date").orderBy("sale_id", "product_id").rowsBetween(-6, 0)
    rolling = F.sum(F.col("total_revenue").cast("decimal(30,2)")).over(day).cast("double")
    assert _rows(gold.gold_sales(sales, products, range_lines=20)) == _rows(lines.withColumn("rolling", rolling))

    def ranked(table, group, measure, rank):
        plain = F.rank().over(Window.partitionBy(group).orderBy(F.col(measure).desc_nulls_last()))
        assert _rows(table) == _rows(table.withColumn(rank, plain))

    ranked(gold.gold_stores(stores, lines, range_stores=3), "store_region", "total_store_revenue", "rank_by_region")
    ranked(analyses.product_revenue_rank(lines, products, range_products=3), "category_id", "revenue", "rank_in_category")
