"""Standardization of the raw extracts.

One projection per table: column names lower-cased, text normalized, dates
parsed strictly, numbers pulled out of free text.  Nothing is dropped, so
every output row is one input row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date
from tillroll.functions.numbers import extract_double, extract_int
from tillroll.functions.text import normalize_text
from tillroll.operators.cleaning import lowercase_columns


def _rules() -> dict[str, dict[str, Callable[[], Column]]]:
    """Output column -> expression over the lower-cased raw columns, in output order."""
    return {
        "categories": {
            "category_id": lambda: normalize_text("category_id"),
            "category_name": lambda: normalize_text("category_name"),
        },
        "products": {
            "product_id": lambda: normalize_text("product_id"),
            "product_name": lambda: normalize_text("product_name"),
            "category_id": lambda: normalize_text("category_id"),
            "launch_date": lambda: parse_date("launch_date"),
            # Exact decimal from text such as 'USD 1,299.00', stored as a double
            # that round-trips the written value.
            "price": lambda: extract_double("price"),
        },
        "stores": {c: (lambda c=c: normalize_text(c)) for c in ("store_id", "store_name", "city", "country")},
        "sale_txns": {
            "sale_id": lambda: normalize_text("sale_id"),
            "sale_date": lambda: parse_date("sale_date"),
            "store_id": lambda: normalize_text("store_id"),
            "product_id": lambda: normalize_text("product_id"),
            # A leading minus marks a return; decimals truncate toward zero.
            "quantity": lambda: extract_int("quantity"),
            "loaded_at": lambda: F.col("loaded_at"),
        },
        "warranty_claims": {
            "claim_id": lambda: normalize_text("claim_id"),
            "claim_date": lambda: parse_date("claim_date"),
            "sale_id": lambda: normalize_text("sale_id"),
            "repair_status": lambda: normalize_text("repair_status"),
            "loaded_at": lambda: F.col("loaded_at"),
        },
        "promotions": {
            "promotion_id": lambda: normalize_text("promotion_id"),
            "promotion_name": lambda: normalize_text("promotion_name"),
            "start_date": lambda: parse_date("start_date"),
            "end_date": lambda: parse_date("end_date"),
            "loaded_at": lambda: F.col("loaded_at"),
        },
        "device_checks": {
            "sale_id": lambda: normalize_text("sale_id"),
            "product_id": lambda: normalize_text("product_id"),
            "start_seconds": lambda: extract_double("start_seconds"),
            "self_test_errors": lambda: extract_double("self_test_errors"),
            "temperature": lambda: extract_double("temperature"),
        },
    }


def standard_columns(extract: str) -> dict[str, Column]:
    """The standardized expression of every output column of one extract."""
    return {name: make() for name, make in _rules()[extract].items()}


def standardize(raw: DataFrame, extract: str) -> DataFrame:
    """Lower-case the column names and apply the extract's standardization rules."""
    df = lowercase_columns(raw)
    return df.select(*[expr.alias(name) for name, expr in standard_columns(extract).items()])


def standardize_categories(raw: DataFrame) -> DataFrame:
    """Normalized category id and name."""
    return standardize(raw, "categories")


def standardize_products(raw: DataFrame) -> DataFrame:
    """Normalized ids and name, strict launch date, price read from text."""
    return standardize(raw, "products")


def standardize_stores(raw: DataFrame) -> DataFrame:
    """Normalized id, name, city and country."""
    return standardize(raw, "stores")


def standardize_sales(raw: DataFrame) -> DataFrame:
    """Normalized ids, strict sale date, signed integer quantity, arrival time kept."""
    return standardize(raw, "sale_txns")


def standardize_claims(raw: DataFrame) -> DataFrame:
    """Normalized ids and status, strict claim date, arrival time kept."""
    return standardize(raw, "warranty_claims")
