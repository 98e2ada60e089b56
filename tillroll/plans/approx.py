"""Approximate quantiles and distinct counts.

``percentile_approx`` keeps a mergeable quantile summary per group, so the
cost is one partial aggregate per task and a merge per group, never a sort of
the group.  Its rank error is at most n / accuracy; the default accuracy of
10000 is a hundred times tighter than the 1% rank error these reports allow.
``approx_count_distinct`` is a HyperLogLog++ sketch with the given relative
standard deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01


def approx_median_line_revenue(sales: DataFrame, products: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: exact count of priced lines and an approximate median revenue."""
    lines = sales.filter(F.col("total_revenue").isNotNull()).select("product_id", "total_revenue")
    lines = lines.join(products.select("product_id", "category_id"), "product_id")
    return lines.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("total_revenue", 0.5, accuracy).alias("approx_median_revenue"),
    )


def approx_line_revenue_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: exact count of priced lines and approximate p25, p50, p75, p99."""
    lines = sales.filter(F.col("total_revenue").isNotNull())
    q = F.percentile_approx("total_revenue", [0.25, 0.5, 0.75, 0.99], accuracy)
    return lines.agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "lines", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))]
    )


def approx_days_to_claim_quantiles(warranty: DataFrame, products: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: dated claim rows and approximate p50 and p90 days to claim."""
    rows = warranty.filter(F.col("days_to_claim").isNotNull()).select("product_id", "days_to_claim")
    rows = rows.join(products.select("product_id", "category_id"), "product_id")
    q = F.percentile_approx("days_to_claim", [0.5, 0.9], accuracy)
    return rows.groupBy("category_id").agg(F.count(F.lit(1)).alias("claim_rows"), q.alias("_q")).select(
        "category_id",
        "claim_rows",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def approx_distinct_products_by_store(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Distinct products per store from a sketch; capped at the line count,
    which bounds the true value."""
    agg = sales.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("product_id", rsd).alias("_approx")
    )
    return agg.select("store_id", "lines", F.least(F.col("_approx"), F.col("lines")).alias("approx_products"))
