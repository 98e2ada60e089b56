"""Quarantine tables: every standardized row Silver leaves out, with the first
rule that removed it.  Silver rows plus rejects equal the input rows.

Survivors are chosen exactly as in Silver; duplicates keep their
multiplicity (``split_duplicates``) and rows with a NULL key never enter the
dedupe shuffle, so a large NULL group cannot pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import any_null, split_duplicates
from tillroll.operators.integrity import mark_orphans
from tillroll.plans.silver import CLAIM_KEYS, SALE_KEYS, CLAIM_ORDER, PRODUCT_ORDER, SALE_ORDER


def _reason(df: DataFrame, reason: str) -> DataFrame:
    return df.withColumn("reject_reason", F.lit(reason))


def sales_rejects(std_sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Standardized lines Silver leaves out: 'null_key', 'duplicate', 'orphan_product' or 'orphan_store'."""
    cols = std_sales.columns
    null_key = any_null(SALE_KEYS)
    keyed = std_sales.filter(~null_key)
    survivors, duplicates = split_duplicates(keyed, ["sale_id", "product_id"], SALE_ORDER)
    marked = mark_orphans(survivors, "product_id", products, "product_id", "_no_product")
    marked = mark_orphans(marked, "store_id", stores, "store_id", "_no_store")
    orphans = marked.filter(F.col("_no_product") | F.col("_no_store")).select(
        *cols,
        F.when(F.col("_no_product"), F.lit("orphan_product")).otherwise(F.lit("orphan_store")).alias("reject_reason"),
    )
    return (
        _reason(std_sales.filter(null_key), "null_key")
        .unionByName(_reason(duplicates, "duplicate"))
        .unionByName(orphans)
    )


def claims_rejects(std_claims: DataFrame, sales: DataFrame) -> DataFrame:
    """Standardized claims Silver leaves out: 'null_key', 'duplicate' or 'orphan_sale'."""
    cols = std_claims.columns
    null_key = any_null(CLAIM_KEYS)
    keyed = std_claims.filter(~null_key)
    survivors, duplicates = split_duplicates(keyed, ["claim_id"], CLAIM_ORDER)
    orphans = (
        mark_orphans(survivors, "sale_id", sales, "sale_id", "_no_sale")
        .filter(F.col("_no_sale"))
        .select(*cols, F.lit("orphan_sale").alias("reject_reason"))
    )
    return (
        _reason(std_claims.filter(null_key), "null_key")
        .unionByName(_reason(duplicates, "duplicate"))
        .unionByName(orphans)
    )


def products_rejects(std_products: DataFrame, category: DataFrame) -> DataFrame:
    """NULL ids form one dedupe group; its survivor is rejected as 'null_key'."""
    cols = std_products.columns
    survivors, duplicates = split_duplicates(std_products, ["product_id"], PRODUCT_ORDER)
    null_survivor = _reason(survivors.filter(F.col("product_id").isNull()), "null_key")
    orphans = (
        mark_orphans(survivors.filter(F.col("product_id").isNotNull()), "category_id", category, "category_id", "_no_cat")
        .filter(F.col("_no_cat"))
        .select(*cols, F.lit("orphan_category").alias("reject_reason"))
    )
    return _reason(duplicates, "duplicate").unionByName(null_survivor).unionByName(orphans)
