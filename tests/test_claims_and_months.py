"""Reserves, recall signals, month closes and load checks against direct versions of their definitions."""

import datetime as dt
import random
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions.chance import tail_probability
from tillroll.plans import gold, history, silver
from tillroll.plans.lake import RetailLake
from tillroll.plans.load_watch import load_quality_watch
from tillroll.plans.standardize import standardize_sales
from tillroll.plans.warranty_models import recall_signals, warranty_reserve, warranty_survival


def test_tail_probability_is_exact():
    for trials, chance in ((1, 0.3), (12, 0.25), (60, 0.01), (60, 0.99), (300, 0.5)):
        p = Fraction(chance)
        terms = [comb(trials, i) * p**i * (1 - p) ** (trials - i) for i in range(trials + 1)]
        for hits in range(0, trials + 2, max(1, trials // 12)):
            assert tail_probability(hits, trials, chance) == pytest.approx(float(sum(terms[hits:])), rel=1e-9, abs=1e-15)
    assert (tail_probability(1, 5, 0.0), tail_probability(5, 5, 1.0), tail_probability(0, 0, 0.5)) == (0.0, 1.0, 1.0)
    assert tail_probability(10**6, 10**9, 0.001) == pytest.approx(0.5, abs=0.001)


def test_reserve_follows_the_survival_curve(spark):
    rng = random.Random(1)
    rows = [(c, rng.randrange(900), rng.random() < 0.3, rng.randint(1, 4)) for c in "ab" for _ in range(80)] + [("none", 40, False, 2), ("all", 3, True, 2)]
    rows += [("all", 900, False, 1), ("late", 5, False, 1), ("late", 9, True, 1)]
    watched = spark.createDataFrame(rows, "category_id string, days int, is_claimed boolean, n long")
    curve = {}
    for r in warranty_survival(watched).collect():
        curve.setdefault(r.category_id, []).append((r.days, r.share_claimed))
    left = lambda c, t: 1 - max([share for day, share in curve.get(c, []) if day <= t], default=0.0)
    for horizon in (30, 365):
        for r in warranty_reserve(watched, horizon).collect():
            mine = [x for x in rows if x[0] == r.category_id]
            open_lines = [(day, n) for _, day, claimed, n in mine if not claimed]
            expected = sum(n * (left(r.category_id, d) - left(r.category_id, d + horizon)) / left(r.category_id, d) for d, n in open_lines if left(r.category_id, d))
            assert (r.observed_lines, r.open_lines) == (sum(x[3] for x in mine), sum(n for _, n in open_lines))
            assert r.expected_claims == pytest.approx(expected)


def test_recall_signals_match_a_sorted_list(spark):
    rng = random.Random(2)
    lines = []
    for product in range(40):
        for month in (1, 2):
            risk = 0.5 if (product, month) in ((3, 1), (7, 2)) else 0.05
            lines += [(f"{product}-{month}-{i}", f"p{product}", dt.date(2023, month, 1 + i % 28), 1, rng.random() < risk) for i in range(rng.randint(5, 40))]
    lines += [("returned", "p3", dt.date(2023, 1, 1), -1, True), ("undated", "p3", None, 1, True)]
    sales = spark.createDataFrame([x[:4] for x in lines], "sale_id string, product_id string, sale_date date, quantity int")
    warranty = spark.createDataFrame([(x[0], x[1], 1) for x in lines if x[4]] * 2, "sale_id string, product_id string, is_early_failure int")
    batches = {}
    for _, product, date, quantity, failed in lines:
        if date and quantity > 0:
            batch = batches.setdefault((product, date.replace(day=1)), [0, 0])
            batch[0] += 1
            batch[1] += failed
    chance = {m: sum(b[1] for k, b in batches.items() if k[1] == m) / sum(b[0] for k, b in batches.items() if k[1] == m) for _, m in batches}
    p = {k: tail_probability(f, n, chance[k[1]]) for k, (n, f) in batches.items()}
    ranked = sorted(p.values())
    limit = max([x for i, x in enumerate(ranked, 1) if x <= 0.05 * i / len(ranked)], default=-1)
    found = recall_signals(sales, warranty).collect()
    assert {(r.product_id, r.sale_month): (r.lines, r.failures, r.is_signal) for r in found} == {
        k: (n, f, int(p[k] <= limit)) for k, (n, f) in batches.items() if f
    }
    assert {r.product_id for r in found if r.is_signal} >= {"p3", "p7"}
    assert not any(r.is_signal for r in recall_signals(sales, warranty.withColumn("is_early_failure", (F.col("product_id") == "p1").cast("int"))).filter("failures = 1").collect())
    assert recall_signals(sales, warranty.limit(0)).count() == 0


def test_closed_months_equal_tables_built_at_the_close(spark, sample_dir):
    lake = RetailLake(spark, sample_dir)
    raw, products, stores = lake.raw("sale_txns"), lake.silver_products.checkpoint(), lake.silver_stores.checkpoint()
    found = {r.month: r for r in history.month_close_restatement(lake.std_sales, products, stores).collect()}
    lines = lambda rows: gold.gold_lines(silver.silver_sales(standardize_sales(rows), products, stores), products)
    final = lines(raw).checkpoint()
    for month, close in ((dt.date(2020, 11, 1), "2020-12-04"), (dt.date(2023, 1, 1), "2023-02-04"), (dt.date(2024, 12, 1), "2025-01-04")):
        of_month = lambda df: {
            (r.sale_id, r.product_id): r.total_revenue for r in df.filter(F.trunc("sale_date", "month") == F.lit(month)).collect()
        }
        old, new = of_month(lines(raw.filter(F.col("loaded_at") < F.lit(f"{close}T00:00:00Z").cast("timestamp")))), of_month(final)
        r = found[month]
        assert (r.added_lines, r.removed_lines) == (len(new.keys() - old.keys()), len(old.keys() - new.keys()))
        assert r.changed_lines == sum(old[k] != new[k] for k in old.keys() & new.keys())
        assert r.closed_revenue == pytest.approx(sum(v or 0 for v in old.values()))
        assert r.final_revenue == pytest.approx(sum(v or 0 for v in new.values()))
        assert r.restatement == pytest.approx(r.final_revenue - r.closed_revenue, abs=1e-6)


def test_load_alarm(spark):
    at = lambda day, hour=23: dt.datetime(2023, 3, day, hour, 59)
    rows = [(None if i == 0 else "x", at(day)) for day in (1, 2, 3) for i in range(100)]
    rows += [(None if i < 20 else "x", at(4)) for i in range(100)] + [(None, at(5, 0))]
    table = spark.createDataFrame(rows, "sale_id string, loaded_at timestamp")
    found = {r.load_date.day: tuple(r[3:]) for r in load_quality_watch({"sales": table}).collect()}
    assert found == {1: (100, 1, None, 0), 2: (100, 1, 0.01, 0), 3: (100, 1, 0.01, 0), 4: (100, 20, 0.01, 1), 5: (1, 1, 23 / 400, 0)}


def test_stored_analyses_are_replaced(spark, sample_dir, scratch):
    first = sorted(map(tuple, jobs.gold_analyses(spark, sample_dir, scratch).collect()))
    assert [r[0] for r in first] == sorted(["category_revenue", "store_vs_region", "product_age_performance", "early_failure_risk", "daily_revenue", "revenue_momentum"])
    assert sorted(map(tuple, jobs.gold_analyses(spark, sample_dir, scratch).collect())) == first
    daily = spark.read.parquet(f"{scratch}/analyses/daily_revenue")
    assert (daily.count(), daily.agg(F.sum("daily_revenue")).first()[0]) == pytest.approx([r[1:] for r in first if r[0] == "daily_revenue"][0])
