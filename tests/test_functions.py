"""Column functions on small hand-made inputs, including awkward values."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions import (
    extract_decimal,
    extract_int,
    lenient_int,
    normalize_text,
    parse_date,
    price_bucket,
    revenue_bucket,
    store_region,
    txn_type,
)
from tillroll.functions.dates import date_layout


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_trims_spaces_not_tabs(spark):
    got = _one(spark, [" Ab ", "  ", None, "\tX\t", " Café & Kitchen "], normalize_text)
    assert got == ["ab", "", None, "\tx\t", "café & kitchen"]


def test_parse_date_is_strict(spark):
    values = ["2022-03-05", "05-03-2022", "2022-3-5", "2022-02-30", " 2022-03-05", "2022-03-05 10:00", "", None, "n/a"]
    d = dt.date(2022, 3, 5)
    assert _one(spark, values, parse_date) == [d, d, None, None, None, None, None, None, None]


def test_date_layout_classes(spark):
    values = ["2022-03-05", "05-03-2022", "2022-02-30", "", None]
    assert _one(spark, values, date_layout) == ["iso", "day_first", "unparsable", "unparsable", "missing"]


def test_extract_decimal_keeps_leading_minus(spark):
    values = ["$ 6.50", "EUR 1,200", "-4 pcs", "n/a", "1.2.3", "USD 253.0", "12.99 EUR", "5-3", None]
    got = [None if v is None else float(v) for v in _one(spark, values, extract_decimal)]
    assert got == [6.5, 1200.0, -4.0, None, None, 253.0, 12.99, 53.0, None]


def test_extract_int_truncates_toward_zero(spark):
    values = ["3 pcs", "-1 pcs", "2.0", "3,5", "x2", "two", "", "-2.7", "99999999999"]
    assert _one(spark, values, extract_int) == [3, -1, 2, 35, 2, None, None, -2, None]


def test_lenient_int(spark):
    assert _one(spark, ["3.9", "-3.9", "1e12", "x"], lenient_int) == [3, -3, None, None]


def test_buckets_use_strict_bounds(spark):
    revenue = [3000.01, 3000.0, 750.0, 0.0, -1.0, None]
    assert _one(spark, revenue, revenue_bucket, "double") == ["high", "medium", "low", None, "negative", None]
    prices = [1500.01, 1500.0, 500.0, 0.0, None]
    assert _one(spark, prices, price_bucket, "double") == ["premium", "midrange", "budget", None, None]
    assert _one(spark, [2, -1, 0, None], txn_type, "int") == ["sale", "return", None, None]


def test_region_lookup_is_exact(spark):
    got = _one(spark, ["japan", "unknown", "brazil", "usa", "united kingdom", None], store_region)
    assert got == ["APAC", "UNKNOWN", None, None, "EU", None]
