"""Trend analyses against brute-force versions on made-up daily data."""

import datetime as dt
import math
import statistics

import numpy as np
from pyspark.sql import functions as F

from tillroll.plans import trends


def _lines(spark, per_day):
    """Made-up sale lines for the test: ``per_day`` maps a date to (lines, revenue per line)."""
    rows = []
    for d, (n, rev) in per_day.items():
        rows += [(f"{d}-{i}", d, float(rev)) for i in range(n)]
    return spark.createDataFrame(rows, "sale_id string, sale_date date, total_revenue double")


def _calendar(days=120, seed=1):
    rng = np.random.default_rng(seed)
    start = dt.date(2023, 1, 1)
    data = {}
    for i in range(days):
        d = start + dt.timedelta(days=i)
        if i % 17 == 5:
            continue  # a day without sales
        n = int(rng.integers(8, 14))
        if i in (40, 41, 95):
            n *= 5  # made-up promotion days
        data[d] = (n, 10 + int(rng.integers(0, 3)))
    return data


def test_demand_spikes_match_brute_force(spark):
    data = _calendar()
    got = {r.sale_date: r for r in trends.demand_spikes(_lines(spark, data)).collect()}
    daily = {d: n * rev for d, (n, rev) in data.items()}
    for d, row in got.items():
        prior = [v for e, v in daily.items() if 1 <= (d - e).days <= 28]
        assert row.daily_revenue == daily[d]
        if len(prior) >= 2:
            assert math.isclose(row.baseline_mean, statistics.mean(prior), rel_tol=1e-9)
            assert math.isclose(row.baseline_std, statistics.stdev(prior), rel_tol=1e-9)
            z = (daily[d] - statistics.mean(prior)) / statistics.stdev(prior)
            assert row.is_spike == (len(prior) >= 14 and z > 3.0)
    assert got[dt.date(2023, 1, 1) + dt.timedelta(days=40)].is_spike


def test_inferred_promotions_match_brute_force(spark):
    data = _calendar()
    days = {r.sale_date: r for r in trends.promotion_days(_lines(spark, data)).collect()}
    for d, row in days.items():
        around = sorted(n for e, (n, _) in data.items() if abs((d - e).days) <= 28)
        median = around[math.ceil(len(around) / 2) - 1]
        assert row.baseline_lines == median
        assert row.is_promotion == (len(around) > 14 and data[d][0] > 2 * median)
    promo = [d for d, r in days.items() if r.is_promotion]
    assert sorted(promo) == [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in (40, 41, 95)]
    overall = {r.period: r for r in trends.inferred_promotion_impact(_lines(spark, data)).collect()}["all"]
    rev = {d: n * r for d, (n, r) in data.items()}
    promo_mean = statistics.mean(rev[d] for d in promo)
    ordinary_mean = statistics.mean(v for d, v in rev.items() if d not in promo)
    assert overall.promotion_days == 3 and overall.ordinary_days == len(data) - 3
    assert math.isclose(overall.revenue_lift, promo_mean / ordinary_mean - 1, rel_tol=1e-9)


def test_store_outliers_use_region_fences(spark):
    revenue = [100.0, 110.0, 95.0, 105.0, 98.0, 102.0, 500.0, 5.0]
    stores = spark.createDataFrame(
        [(f"s{i}", "n", "APAC", v) for i, v in enumerate(revenue)] + [("x", "n", None, 1e9), ("y", "n", "EU", None)],
        "store_id string, store_name string, store_region string, total_store_revenue double",
    )
    got = {r.store_id: r for r in trends.store_revenue_outliers(stores).collect()}
    assert set(got) == {f"s{i}" for i in range(len(revenue))}
    ordered = sorted(revenue)

    def q(p):
        return ordered[max(math.ceil(p * len(ordered)) - 1, 0)]

    lower = q(0.25) - 1.5 * (q(0.75) - q(0.25))
    upper = q(0.75) + 1.5 * (q(0.75) - q(0.25))
    for i, v in enumerate(revenue):
        row = got[f"s{i}"]
        assert row.lower_fence == lower and row.upper_fence == upper
        assert row.outlier == ("high" if v > upper else "low" if v < lower else None)
    assert got["s6"].outlier == "high" and got["s7"].outlier == "low"
    assert F is not None


def test_promotions_against_ordinary_days(spark):
    start = dt.date(2023, 1, 1)
    day = lambda i: start + dt.timedelta(days=i)
    # Made-up revenue: about 100 a day, 300 in the first promotion, unchanged in the second, and one busy day of its own.
    revenue = [100.0 + i % 7 for i in range(80)]
    revenue[30:33], revenue[60] = [300.0] * 3, 900.0
    sales = spark.createDataFrame([(day(i), r) for i, r in enumerate(revenue)], "sale_date date, total_revenue double")
    at = lambda i: dt.datetime(2022, 12, i)
    plans = spark.createDataFrame(
        [
            ("a", "moved", day(10), day(12), at(1)),
            ("a", "moved", day(30), day(32), at(2)),
            ("b", "weak", day(50), day(51), at(1)),
            ("c", "reversed", day(9), day(8), at(1)),
            ("d", "undated", day(9), None, at(1)),
            (None, "no id", day(9), day(9), at(1)),
        ],
        "promotion_id string, promotion_name string, start_date date, end_date date, loaded_at timestamp",
    )
    found = {r.promotion_id: r for r in trends.promotion_impact(sales, trends.promotion_calendar(plans)).collect()}
    assert set(found) == {"a", "b"} and found["a"].sale_days == 3 and found["a"].revenue == 900.0
    assert 1.85 < found["a"].revenue_lift < 1.95 and abs(found["b"].revenue_lift) < 0.05
    assert (found["a"].is_clear, found["b"].is_clear) == (1, 0)
