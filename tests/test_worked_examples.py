"""Analyses on a few Gold rows, with results worked out by hand."""

import datetime as dt

import pytest

from tillroll.operators import profiling
from tillroll.plans import analyses, approx
from tillroll.plans.arrivals import late_sales_report
from tillroll.plans.integrity import integrity_cascade

DEC31, JAN1, JAN8 = dt.date(2022, 12, 31), dt.date(2023, 1, 1), dt.date(2023, 1, 8)

TABLES = {
    "sales": (
        "sale_id string, sale_date date, store_id string, product_id string, quantity int, total_revenue double, "
        "rev_bucket string",
        [
            ("s1", DEC31, "st-1", "p-1", 2, 20.0, "low"),
            ("s2", JAN1, "st-1", "p-1", 3, 30.0, "low"),
            ("s2", JAN1, "st-1", "p-2", 1, 500.0, "high"),
            ("s3", JAN8, "st-2", "p-1", -1, -10.0, "negative"),
            ("s4", None, "st-2", "p-2", 1, 500.0, "high"),
        ],
    ),
    "products": (
        "product_id string, category_id string, price_bucket string",
        [("p-1", "a", "low"), ("p-2", "a", "high"), ("p-3", "b", "low")],
    ),
    "warranty": (
        "claim_id string, sale_id string, product_id string, repair_status string, days_to_claim int, "
        "is_early_failure int",
        [
            ("c1", "s2", "p-1", "repaired", 10, 1),
            ("c1", "s2", "p-2", "repaired", 10, 1),
            ("c2", "s1", "p-1", None, 40, 0),
        ],
    ),
    "stores": (
        "store_id string, store_name string, city string, country string, store_region string, "
        "total_store_revenue double, rank_by_region int",
        [
            ("st-1", "n1", "x", "japan", "APAC", 300.0, 1),
            ("st-2", "n2", "x", "japan", "APAC", 100.0, 2),
            ("st-3", "n3", "x", "japan", "APAC", None, 3),
            ("st-4", "n4", "x", "atlantis", None, 50.0, 1),
        ],
    ),
}

EXAMPLES = [
    (analyses.store_daily_revenue, ["sales"],
     [("st-1", DEC31, 1, 2, 20), ("st-1", JAN1, 2, 4, 530), ("st-2", JAN8, 1, -1, -10)]),
    (analyses.category_monthly_revenue, ["sales", "products"],
     [("a", dt.date(2022, 12, 1), 1, 2, 20), ("a", JAN1, 3, 3, 520)]),
    (analyses.category_yearly_revenue, ["sales", "products"], [("a", 2022, 20, None, None), ("a", 2023, 520, 20, 25)]),
    (analyses.return_rate_by_product, ["sales"], [("p-1", 5, 1, 0.2), ("p-2", 2, 0, 0)]),
    (analyses.store_return_rate, ["sales"], [("st-1", 6, 0, 0, 0), ("st-2", 1, 1, 1, 1)]),
    (analyses.revenue_bucket_mix, ["sales", "products"],
     [("a", "low", 2, 50), ("a", "high", 2, 1000), ("a", "negative", 1, -10)]),
    (analyses.price_bucket_performance, ["sales", "products"], [("low", 2, 1, 3, 4, 40), ("high", 1, 1, 2, 2, 1000)]),
    (analyses.claims_by_status, ["warranty", "products"], [("a", "repaired", 1, 2, 2), ("a", None, 1, 1, 0)]),
    (analyses.early_failure_by_store, ["warranty", "sales"], [("st-1", 3, 2, 2 / 3)]),
    (analyses.sale_rolling_revenue_days, ["sales"],
     [("s1", "p-1", DEC31, 20, 20), ("s2", "p-1", JAN1, 30, 550), ("s2", "p-2", JAN1, 500, 550),
      ("s3", "p-1", JAN8, -10, -10)]),
    (analyses.product_claim_rate, ["sales", "warranty"], [("p-1", 3, 2, 66.7), ("p-2", 2, 1, 50)]),
    (analyses.category_claim_rate, ["sales", "warranty", "products"], [("a", 5, 3, 2, 2, 60)]),
    (analyses.days_to_claim_distribution, ["warranty"], [(10, 2, 1, 2), (40, 1, 1, 0)]),
    (approx.approx_days_to_claim_quantiles, ["warranty", "products"], [("a", 3, 10, 40)]),
    (analyses.early_failure_risk, ["sales", "warranty"], [("p-2", 2, 1, 10, 0.5), ("p-1", 4, 1, 25, 0.25)]),
    (analyses.store_vs_region, ["stores"],
     [("st-1", "n1", "x", "japan", "APAC", 300, 1, 200, 100), ("st-2", "n2", "x", "japan", "APAC", 100, 2, 200, -100),
      ("st-3", "n3", "x", "japan", "APAC", None, 3, 200, None)]),
    (analyses.region_revenue_summary, ["stores"], [("APAC", 3, 2, 400, 200), (None, 1, 1, 50, 50)]),
    (analyses.top_stores_per_region, ["stores"],
     [("APAC", 1, "st-1", "n1", 300), ("APAC", 2, "st-2", "n2", 100), ("APAC", 3, "st-3", "n3", None)]),
    (analyses.unmapped_countries, ["stores"], [("atlantis", 1)]),
]


def _table(spark, name):
    schema, rows = TABLES[name]
    return spark.createDataFrame(rows, schema)


def _by_keys(rows):
    """Rows in the order of their first two values and their other texts and dates."""
    keys = [(str(row[:2]), [str(v) for v in row if isinstance(v, (str, dt.date))], row) for row in map(tuple, rows)]
    return [row for _, _, row in sorted(keys, key=lambda k: k[:2])]


@pytest.mark.parametrize("analysis, tables, expected", EXAMPLES, ids=[e[0].__name__ for e in EXAMPLES])
def test_analysis(spark, analysis, tables, expected):
    rows = _by_keys(analysis(*[_table(spark, name) for name in tables]).collect())
    assert len(rows) == len(expected)
    for row, want in zip(rows, _by_keys(expected), strict=True):
        assert row == pytest.approx(want)


def test_top_failure_risk_takes_the_highest_rates(spark):
    risk = analyses.early_failure_risk(_table(spark, "sales"), _table(spark, "warranty"))
    assert [tuple(r) for r in analyses.top_failure_risk(risk, 1).collect()] == [(1, "p-2", 2, 1, 10.0, 0.5)]


def test_late_lines_are_counted_per_sale_date(spark):
    lines = spark.createDataFrame(
        [(JAN1, dt.datetime(2023, 1, 2, 12)), (JAN1, dt.datetime(2023, 1, 5, 12)), (None, dt.datetime(2023, 1, 5, 12))],
        "sale_date date, loaded_at timestamp",
    )
    assert [tuple(r) for r in late_sales_report(lines).collect()] == [(JAN1, 2, 1, 4)]


def test_table_checks_count_nulls_copies_and_conflicts(spark):
    rows = [("k1", "x"), ("k1", "x"), ("k2", "x"), ("k2", None), (None, None), (None, None), ("k3", "y")]
    table = spark.createDataFrame(rows, "id string, name string")
    nulls = {r.column_name: r.null_count for r in profiling.null_counts(table, "t").collect()}
    assert nulls == {"id": 2, "name": 3}
    assert tuple(profiling.duplicate_row_count(table, "t").first()) == ("t", 7, 2)
    # k1, k2 and the missing key repeat; only k2 carries two different names.
    assert tuple(profiling.duplicate_conflicts(table, "t", ["id"]).first()) == ("t", 3, 1)


def test_cascade_drops_children_of_dropped_parents(spark):
    category = spark.createDataFrame([("a",)], "category_id string")
    products = spark.createDataFrame([("p-1", "a"), ("p-2", "gone")], "product_id string, category_id string")
    stores = spark.createDataFrame([("st-1",)], "store_id string")
    sales = spark.createDataFrame(
        [("s1", "p-1", "st-1"), ("s2", "p-2", "st-1"), ("s3", "p-1", "gone"), ("s4", "p-2", "gone")],
        "sale_id string, product_id string, store_id string",
    )
    claims = spark.createDataFrame([("c1", "s1"), ("c2", "s2"), ("c3", None)], "claim_id string, sale_id string")
    steps = integrity_cascade(products, sales, claims, category, stores).orderBy("step").collect()
    assert [(r.rows_in, r.rows_dropped, r.rows_out) for r in steps] == [(2, 1, 1), (4, 2, 2), (2, 1, 1), (3, 2, 1)]
