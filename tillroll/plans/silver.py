"""Silver cleaning recipes.

Each table follows the same order: drop NULL keys, dedupe with a fixed
survivor rule, flag missing values, fill, and finally drop orphans
parent-first (products by category, sale lines by product then store, claims
by sale line).  The ``*_before_fk`` functions stop just before the foreign
keys, which the quality and quarantine jobs reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.functions.money import round_half_up_cents
from tillroll.operators.cleaning import (
    dedupe_by_key,
    drop_null_keys,
    fill_constants,
    flag_missing,
    impute_median,
)
from tillroll.operators.integrity import drop_orphans

UNKNOWN = "unknown"

# Survivor rules of the dedupes: 'column' ascending or 'column desc', NULLs last.
CATEGORY_ORDER = ("category_name",)
PRODUCT_ORDER = ("product_name", "category_id", "launch_date", "price")
STORE_ORDER = ("store_name", "city", "country")
# The latest arrival wins; ties fall to the smallest values.
SALE_ORDER = ("loaded_at desc", "sale_date", "store_id", "quantity")
CLAIM_ORDER = ("loaded_at desc", "claim_date", "sale_id", "repair_status")

SALE_KEYS = ("sale_id", "product_id", "store_id")
CLAIM_KEYS = ("claim_id", "sale_id")

SILVER_SALES_COLUMNS = (
    "sale_id",
    "sale_date",
    "store_id",
    "product_id",
    "quantity",
    "loaded_at",
    "quantity_missing_flag",
    "sale_date_missing_flag",
)
SILVER_WARRANTY_COLUMNS = (
    "claim_id",
    "claim_date",
    "sale_id",
    "repair_status",
    "loaded_at",
    "missing_claim_date_flag",
)


def silver_category(std: DataFrame) -> DataFrame:
    """One row per standardized category id; the NULL id is dropped and names
    are never filled."""
    return drop_null_keys(dedupe_by_key(std, ["category_id"], CATEGORY_ORDER), ["category_id"])


def products_before_fk(std: DataFrame) -> DataFrame:
    """Dedupe, drop the NULL id, flag missing launch dates, fill names and the
    median price.  The median covers products later dropped for their category."""
    df = drop_null_keys(dedupe_by_key(std, ["product_id"], PRODUCT_ORDER), ["product_id"])
    df = flag_missing(df, {"launch_date": "missing_launch_date_flag"})
    df = fill_constants(df, {"product_name": UNKNOWN})
    return impute_median(df, "price", rounding=round_half_up_cents)


def silver_products(std: DataFrame, category: DataFrame) -> DataFrame:
    """Products before foreign keys, limited to those whose category is a Silver category."""
    return drop_orphans(products_before_fk(std), "category_id", category, "category_id")


def silver_stores(std: DataFrame) -> DataFrame:
    """One row per standardized store id, NULL id dropped, names and countries filled."""
    df = drop_null_keys(dedupe_by_key(std, ["store_id"], STORE_ORDER), ["store_id"])
    return fill_constants(df, {"store_name": UNKNOWN, "country": UNKNOWN})


def flag_sales(std: DataFrame) -> DataFrame:
    """Flag missing quantities and sale dates before anything is filled."""
    return flag_missing(std, {"quantity": "quantity_missing_flag", "sale_date": "sale_date_missing_flag"})


def sale_candidates(std: DataFrame) -> DataFrame:
    """Standardized lines with all three keys, flagged before any fill."""
    return flag_sales(drop_null_keys(std, SALE_KEYS))


def latest_sales(candidates: DataFrame) -> DataFrame:
    """The latest version of each (sale, product) among candidate lines."""
    return dedupe_by_key(candidates, ["sale_id", "product_id"], SALE_ORDER)


def finish_sales(latest: DataFrame) -> DataFrame:
    """Zero-fill the quantity of the surviving lines."""
    return fill_constants(latest, {"quantity": 0}).select(*SILVER_SALES_COLUMNS)


def sales_before_fk(std: DataFrame) -> DataFrame:
    """Drop NULL keys, flag, keep the latest version of each (sale, product)
    and zero-fill the quantity."""
    return finish_sales(latest_sales(sale_candidates(std)))


def silver_sales(std: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Sale lines before foreign keys, limited to Silver products and then Silver stores."""
    df = drop_orphans(sales_before_fk(std), "product_id", products, "product_id")
    return drop_orphans(df, "store_id", stores, "store_id")


def claim_candidates(std: DataFrame) -> DataFrame:
    """Standardized claims with a claim id and a sale id."""
    return drop_null_keys(std, CLAIM_KEYS)


def latest_claims(candidates: DataFrame) -> DataFrame:
    """The latest version of each claim among candidate rows."""
    return dedupe_by_key(candidates, ["claim_id"], CLAIM_ORDER)


def finish_claims(latest: DataFrame) -> DataFrame:
    """Flag missing claim dates and fill the status of the surviving claims."""
    df = flag_missing(latest, {"claim_date": "missing_claim_date_flag"})
    return fill_constants(df, {"repair_status": UNKNOWN}).select(*SILVER_WARRANTY_COLUMNS)


def claims_before_fk(std: DataFrame) -> DataFrame:
    """Drop NULL keys, keep the latest version of each claim, flag missing
    dates and fill the status."""
    return finish_claims(latest_claims(claim_candidates(std)))


def silver_warranty(std: DataFrame, sales: DataFrame) -> DataFrame:
    """Claims before foreign keys, limited to those on a Silver sale line's sale id."""
    return drop_orphans(claims_before_fk(std), "sale_id", sales, "sale_id")
