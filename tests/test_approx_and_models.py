"""Approximate reports against brute force, and the models on planted signals."""

import datetime as dt
import math
import os

import numpy as np
from pyspark.sql import functions as F

from tillroll.plans import approx
from tillroll.plans.forecasting import revenue_forecast
from tillroll.plans.lake import RetailLake


def _rank_ok(values, v, q):
    """v is acceptable for quantile q when it is a value and one of its positions
    lies within 0.01 n of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(positions) and any(abs(p - target) <= 0.01 * n for p in positions)


def test_quantiles_within_rank_error(spark, data_dir):
    lake = RetailLake(spark, os.path.join(data_dir, "odd" if os.path.isdir(os.path.join(data_dir, "odd")) else "sf0.001"))
    revenue = [r.total_revenue for r in lake.gold_lines.filter(F.col("total_revenue").isNotNull()).collect()]
    row = approx.approx_line_revenue_quantiles(lake.gold_lines).first()
    assert row.lines == len(revenue)
    for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
        assert _rank_ok(revenue, v, q)
    assert row.p25 <= row.p50 <= row.p75 <= row.p99

    joined = lake.gold_lines.join(lake.gold_products.select("product_id", "category_id"), "product_id")
    per_cat = {}
    for r in joined.filter(F.col("total_revenue").isNotNull()).collect():
        per_cat.setdefault(r.category_id, []).append(r.total_revenue)
    for r in approx.approx_median_line_revenue(lake.gold_lines, lake.gold_products).collect():
        assert r.lines == len(per_cat[r.category_id])
        assert _rank_ok(per_cat[r.category_id], r.approx_median_revenue, 0.5)


def test_distinct_products_within_five_percent(spark, sample_dir):
    lake = RetailLake(spark, sample_dir)
    exact = {r.store_id: (r.n, r.d) for r in lake.gold_lines.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("product_id").alias("d")).collect()}
    for r in approx.approx_distinct_products_by_store(lake.gold_lines).collect():
        lines, distinct = exact[r.store_id]
        assert r.lines == lines and r.approx_products <= lines
        assert abs(r.approx_products - distinct) <= 0.05 * distinct


def test_forecast_recovers_weekly_pattern(spark):
    # Made-up daily revenue for the test: trend plus a weekend bump and noise.
    rng = np.random.default_rng(7)
    start = dt.date(2022, 1, 1)
    rows = []
    for i in range(400):
        d = start + dt.timedelta(days=i)
        value = 1000 + 2 * i + (300 if d.weekday() >= 5 else 0) + rng.normal(0, 20)
        rows.append((f"t{i}", d, round(float(value), 2)))
    sales = spark.createDataFrame(rows, "sale_id string, sale_date date, total_revenue double")
    out = revenue_forecast(sales, horizon=14).collect()
    assert len(out) == 14
    for r in out:
        i = (r.sale_date - start).days
        truth = 1000 + 2 * i + (300 if r.sale_date.weekday() >= 5 else 0)
        assert abs(r.forecast_revenue - truth) < 60
        assert r.lower_95 < r.forecast_revenue < r.upper_95
