"""Column-level building blocks: each returns a Spark ``Column`` expression."""

from tillroll.functions.dates import parse_date
from tillroll.functions.labels import price_bucket, revenue_bucket, threshold_label, txn_type
from tillroll.functions.money import MONEY, money, money_to_double
from tillroll.functions.numbers import extract_decimal, extract_double, extract_int, lenient_int, safe_cast
from tillroll.functions.regions import REGION_COUNTRIES, store_region
from tillroll.functions.text import normalize_text

__all__ = [
    "MONEY",
    "REGION_COUNTRIES",
    "extract_decimal",
    "extract_double",
    "extract_int",
    "lenient_int",
    "money",
    "money_to_double",
    "normalize_text",
    "parse_date",
    "price_bucket",
    "revenue_bucket",
    "safe_cast",
    "store_region",
    "threshold_label",
    "txn_type",
]
