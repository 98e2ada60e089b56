"""How products sell together, and how they sell as they age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum


def product_bundles(sales: DataFrame) -> DataFrame:
    """Pairs of products in the same baskets, and how much more often than by chance (``lift``).

    A basket is the set of products with a positive quantity under one sale id.
    """
    baskets = sales.filter("quantity > 0").groupBy("sale_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")).checkpoint()
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("baskets"))
    # Pairs come from one basket's own array, so no join meets a hot product.
    later = lambda p, i: F.transform(F.slice("products", i + 2, F.size("products")), lambda q: F.struct(p.alias("product_a"), q.alias("product_b")))
    pairs = (
        baskets.filter("size(products) > 1")
        .select(F.inline(F.flatten(F.transform("products", later))))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets_together"))
    )
    of = lambda side: single.select(F.col("product").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}"))
    lift = F.col("baskets_together") * baskets.agg(F.count(F.lit(1))).scalar() / (F.col("baskets_a") * F.col("baskets_b"))
    return (
        pairs.join(of("a"), "product_a")
        .join(of("b"), "product_b")
        .select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", lift.cast("double").alias("lift"))
    )


def product_lifecycle(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales by the products' age in calendar months, per product that was observed at that age.

    A product is observed at every age that it had within the sales period,
    whether it sold or not.
    """
    number = lambda date: F.year(date) * 12 + F.month(date)
    launched = products.filter("launch_date is not null").select("product_id", number("launch_date").alias("_launch"))
    period = sales.agg(F.min(number("sale_date")).alias("first"), F.max(number("sale_date")).alias("last"))
    first, last = period.select("first").scalar(), period.select("last").scalar()
    observed = (
        launched.filter(first.isNotNull())
        .select(F.explode(F.sequence(first - F.col("_launch"), last - F.col("_launch"))).alias("age_months"))
        .groupBy("age_months")
        .agg(F.count(F.lit(1)).alias("observed_products"))
    )
    # Summed per product and month first: a hot product is a few rows in the join.
    monthly = (
        sales.filter("sale_date is not null")
        .groupBy("product_id", number("sale_date").alias("_month"))
        .agg(F.sum("quantity").alias("_units"), money_sum("total_revenue").alias("_revenue"))
    )
    sold = (
        monthly.join(launched, "product_id")
        .groupBy((F.col("_month") - F.col("_launch")).alias("age_months"))
        .agg(F.count(F.lit(1)).alias("sold_products"), F.sum("_units").alias("units_sold"), money_sum("_revenue").alias("total_revenue"))
    )
    none = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind)
    return observed.join(sold, "age_months", "left").select(
        "age_months",
        "observed_products",
        none("sold_products", "bigint").alias("sold_products"),
        none("units_sold", "bigint").alias("units_sold"),
        none("total_revenue", "double").alias("total_revenue"),
        (none("total_revenue", "double") / F.col("observed_products")).alias("revenue_per_product"),
    )
