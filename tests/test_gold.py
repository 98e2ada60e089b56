"""Gold features and analyses on hand-made Silver rows."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.plans import analyses, gold

SALES_SCHEMA = (
    "sale_id string, sale_date date, store_id string, product_id string, quantity int, loaded_at timestamp, "
    "quantity_missing_flag int, sale_date_missing_flag int"
)
PRODUCTS_SCHEMA = (
    "product_id string, product_name string, category_id string, launch_date date, price double, "
    "missing_launch_date_flag int"
)
CLAIMS_SCHEMA = (
    "claim_id string, claim_date date, sale_id string, repair_status string, loaded_at timestamp, "
    "missing_claim_date_flag int"
)
T0 = dt.datetime(2024, 1, 1)


def _sales(spark, rows):
    return spark.createDataFrame([(s, d, st, p, q, T0, 0, int(d is None)) for s, d, st, p, q in rows], SALES_SCHEMA)


def _products(spark, rows):
    return spark.createDataFrame([(p, "n", c, launch, price, 0) for p, c, launch, price in rows], PRODUCTS_SCHEMA)


def test_same_day_rolling_sum_over_seven_lines(spark):
    d1, d2 = dt.date(2023, 1, 1), dt.date(2023, 1, 2)
    rows = [(f"tx-{i}", d1, "st-1", "p-1", 1) for i in range(8)] + [("tx-9", d2, "st-1", "p-1", 1)]
    out = gold.gold_sales(_sales(spark, rows), _products(spark, [("p-1", "c", None, 1.0)]))
    got = [r.rolling_7_day_rev for r in out.orderBy("sale_date", "sale_id").collect()]
    assert got == [1, 2, 3, 4, 5, 6, 7, 7, 1]


def test_revenue_is_exact_and_labelled(spark):
    rows = [("a", dt.date(2023, 1, 1), "s", "p-1", 3), ("b", dt.date(2023, 1, 1), "s", "p-1", -1),
            ("c", dt.date(2023, 1, 1), "s", "p-1", 0), ("d", None, "s", "p-2", 2)]
    products = _products(spark, [("p-1", "c", None, 1149.99), ("p-2", "c", None, None)])
    out = {r.sale_id: r for r in gold.gold_sales(_sales(spark, rows), products).collect()}
    assert out["a"].total_revenue == 3449.97 and out["a"].rev_bucket == "high" and out["a"].txn_type == "sale"
    assert out["b"].rev_bucket == "negative" and out["b"].txn_type == "return"
    assert out["c"].rev_bucket is None and out["c"].txn_type is None
    assert out["d"].total_revenue is None and out["d"].rolling_7_day_rev is None


def test_product_age_in_calendar_years(spark):
    products = _products(spark, [("p", "c", dt.date(2020, 12, 31), 10.0), ("q", "c", None, 10.0)])
    got = {r.product_id: r.product_age_yrs for r in gold.gold_products(products, "2021-01-01").collect()}
    assert got == {"p": 1, "q": None}


def test_claim_on_two_product_sale_gives_two_rows_and_flags(spark):
    d = dt.date(2023, 1, 1)
    sales = gold.gold_sales(
        _sales(spark, [("tx", d, "s", "p-1", 1), ("tx", d, "s", "p-2", 1), ("ty", d, "s", "p-1", 1),
                       ("tz", d, "s", "p-1", 1)]),
        _products(spark, [("p-1", "c", None, 10.0), ("p-2", "c", None, 10.0)]),
    )
    offsets = {"c1": -1, "c2": 0, "c3": 1, "c4": 89, "c5": 90, "c6": None}
    claims = spark.createDataFrame(
        [(cid, None if off is None else d + dt.timedelta(days=off), "tx", "pending", T0, int(off is None))
         for cid, off in offsets.items()],
        CLAIMS_SCHEMA,
    )
    out = gold.gold_warranty(claims, sales).collect()
    assert len(out) == 12
    flags = {r.claim_id: r.is_early_failure for r in out if r.product_id == "p-1"}
    assert flags == {"c1": 0, "c2": 0, "c3": 1, "c4": 1, "c5": 0, "c6": 0}
    pct = {r.product_id: r.claim_pct_per_product for r in out}
    assert pct == {"p-1": 200.0, "p-2": 600.0}


def test_claim_percentage_rounds_half_up(spark):
    d = dt.date(2023, 1, 1)
    sales = gold.gold_sales(
        _sales(spark, [(f"t{i}", d, "s", "p", 10) for i in range(3)]), _products(spark, [("p", "c", None, 1.0)])
    )
    claims = spark.createDataFrame([("c", d, "t0", "x", T0, 0)], CLAIMS_SCHEMA)
    assert gold.gold_warranty(claims, sales).first().claim_pct_per_product == 33.3


def test_single_line_category_has_null_volatility(spark):
    sales = gold.gold_sales(_sales(spark, [("a", dt.date(2023, 1, 1), "s", "p", 1)]),
                            _products(spark, [("p", "c", None, 5.0)]))
    category = spark.createDataFrame([("c", "cams")], "category_id string, category_name string")
    row = analyses.category_revenue(sales, _products(spark, [("p", "c", None, 5.0)]), category).first()
    assert (row.total_revenue, row.avg_txn_revenue, row.revenue_volatility) == (5.0, 5.0, None)


def test_zero_net_units_give_null_rate_and_unclaimed_products_are_absent(spark):
    d = dt.date(2023, 1, 1)
    products = _products(spark, [("p", "c", None, 5.0), ("q", "c", None, 5.0)])
    sales = gold.gold_sales(_sales(spark, [("a", d, "s", "p", 2), ("b", d, "s", "p", -2), ("c", d, "s", "q", 1)]),
                            products)
    claims = spark.createDataFrame([("c1", d + dt.timedelta(days=5), "a", "x", T0, 0)], CLAIMS_SCHEMA)
    risk = analyses.early_failure_risk(sales, gold.gold_warranty(claims, sales)).collect()
    assert [(r.product_id, r.units_sold, r.early_failures, r.early_failure_rate) for r in risk] == [("p", 0, 1, None)]


def test_momentum_rows_versus_days(spark):
    daily = spark.createDataFrame(
        [(dt.date(2023, 1, 1), 1.0), (dt.date(2023, 1, 7), 2.0), (dt.date(2023, 1, 9), 4.0)],
        "sale_date date, daily_revenue double",
    )
    rows = analyses.revenue_momentum(daily).collect()
    days = analyses.revenue_momentum_days(daily).collect()
    assert [r.rolling_7_day_revenue for r in rows] == [1.0, 3.0, 7.0]
    assert [r.rolling_7_day_revenue for r in days] == [1.0, 3.0, 6.0]


def test_missing_days_and_gap_lengths(spark):
    daily = spark.createDataFrame(
        [(dt.date(2023, 1, 1), 1.0), (dt.date(2023, 1, 4), 1.0), (dt.date(2023, 1, 6), 1.0)],
        "sale_date date, daily_revenue double",
    )
    got = [(r.sale_date.day, r.gap_days) for r in analyses.missing_sale_days(daily).collect()]
    assert got == [(2, 2), (3, 2), (5, 1)]


def test_unknown_region_stores_are_ranked_together(spark):
    stores = spark.createDataFrame(
        [("s1", "a", "c", "brazil"), ("s2", "b", "c", "usa"), ("s3", "c", "c", "japan")],
        "store_id string, store_name string, city string, country string",
    )
    sales = gold.gold_sales(
        _sales(spark, [("t1", dt.date(2023, 1, 1), "s1", "p", 1), ("t2", dt.date(2023, 1, 1), "s2", "p", 2)]),
        _products(spark, [("p", "c", None, 5.0)]),
    )
    out = {r.store_id: (r.store_region, r.total_store_revenue, r.rank_by_region)
           for r in gold.gold_stores(stores, sales).collect()}
    assert out == {"s1": (None, 5.0, 2), "s2": (None, 10.0, 1), "s3": ("APAC", None, 1)}
    assert F is not None


def test_revenue_is_rounded_after_multiplying(spark):
    sales = gold.gold_lines(
        _sales(spark, [("a", dt.date(2023, 1, 1), "s", "p", 10000)]), _products(spark, [("p", "c", None, 10.00005)])
    )
    assert sales.first().total_revenue == 100000.5
