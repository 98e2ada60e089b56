"""The star schema's foreign keys enforced parent-first, with drop counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.integrity import mark_orphans


def _step(df: DataFrame, step: int, relationship: str, rows_in, dropped) -> DataFrame:
    return df.agg(rows_in.alias("rows_in"), dropped.alias("rows_dropped")).select(
        F.lit(step).alias("step"),
        F.lit(relationship).alias("relationship"),
        F.col("rows_in").cast("bigint"),
        F.col("rows_dropped").cast("bigint"),
        (F.col("rows_in") - F.col("rows_dropped")).cast("bigint").alias("rows_out"),
    )


def integrity_cascade(
    products: DataFrame, sales: DataFrame, claims: DataFrame, category: DataFrame, stores: DataFrame
) -> DataFrame:
    """Products by category, then sale lines by surviving product and by store,
    then claims by surviving sale line.  Inputs are the tables just before
    their foreign keys are enforced.  Both sale-line checks share one pass."""
    p = mark_orphans(products, "category_id", category, "category_id", "_orphan")
    s = mark_orphans(sales, "product_id", p.filter(~F.col("_orphan")), "product_id", "_no_product")
    s = mark_orphans(s, "store_id", stores, "store_id", "_no_store")
    kept_sales = s.filter(~F.col("_no_product") & ~F.col("_no_store"))
    c = mark_orphans(claims, "sale_id", kept_sales, "sale_id", "_orphan")

    step1 = _step(p, 1, "products.category_id", F.count(F.lit(1)), F.count_if(F.col("_orphan")))
    sales_counts = s.agg(
        F.count(F.lit(1)).alias("_in"),
        F.count_if(F.col("_no_product")).alias("_drop_product"),
        F.count_if(~F.col("_no_product") & F.col("_no_store")).alias("_drop_store"),
    )
    step2 = sales_counts.select(
        F.lit(2).alias("step"),
        F.lit("sales.product_id").alias("relationship"),
        F.col("_in").alias("rows_in"),
        F.col("_drop_product").alias("rows_dropped"),
        (F.col("_in") - F.col("_drop_product")).alias("rows_out"),
    )
    step3 = sales_counts.select(
        F.lit(3).alias("step"),
        F.lit("sales.store_id").alias("relationship"),
        (F.col("_in") - F.col("_drop_product")).alias("rows_in"),
        F.col("_drop_store").alias("rows_dropped"),
        (F.col("_in") - F.col("_drop_product") - F.col("_drop_store")).alias("rows_out"),
    )
    step4 = _step(c, 4, "warranty.sale_id", F.count(F.lit(1)), F.count_if(F.col("_orphan")))
    out = step1.unionByName(step2).unionByName(step3).unionByName(step4)
    return out.select(
        F.col("step").cast("int"),
        "relationship",
        F.col("rows_in").cast("bigint"),
        F.col("rows_dropped").cast("bigint"),
        F.col("rows_out").cast("bigint"),
    )
