"""Business analyses over Gold tables.

Fact tables are always aggregated before they meet another fact, and a
window over the whole chain only ever runs on one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money, money_avg, money_sum
from tillroll.operators.windows import RANGE_ROWS, rank_desc, trailing_days_sum, trailing_rows_sum


def _products_with_category(products: DataFrame, category: DataFrame) -> DataFrame:
    return products.select("product_id", "category_id").join(
        category.select("category_id", "category_name"), "category_id"
    )


def category_revenue(sales: DataFrame, products: DataFrame, category: DataFrame) -> DataFrame:
    """Revenue sum, mean and sample deviation per category, largest first."""
    lines = sales.select("product_id", "total_revenue").join(_products_with_category(products, category), "product_id")
    return (
        lines.groupBy("category_id", "category_name")
        .agg(
            money_sum("total_revenue").alias("total_revenue"),
            money_avg("total_revenue").alias("avg_txn_revenue"),
            F.stddev_samp("total_revenue").alias("revenue_volatility"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), "category_id")
    )


def filter_region(stores: DataFrame, region: str) -> DataFrame:
    """Stores whose region equals ``region`` exactly; stores without a region
    never match."""
    return stores.filter(F.col("store_region") == F.lit(region))


def store_vs_region(stores: DataFrame, region: str = "APAC") -> DataFrame:
    """Each store of one region against the region's mean store revenue."""
    in_region = filter_region(stores, region)
    # One row per region: a broadcast of bounded size, instead of a window
    # that would put the whole region into one task.
    means = in_region.groupBy("store_region").agg(money_avg("total_store_revenue").alias("avg_region_revenue"))
    return (
        in_region.join(F.broadcast(means), "store_region")
        .withColumn("revenue_vs_region_avg", F.col("total_store_revenue") - F.col("avg_region_revenue"))
        .select(
            "store_id",
            "store_name",
            "city",
            "country",
            "store_region",
            "total_store_revenue",
            "rank_by_region",
            "avg_region_revenue",
            "revenue_vs_region_avg",
        )
        .orderBy("store_region", "rank_by_region", "store_id")
    )


def product_age_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, net units and distinct products sold per product age."""
    per_product = sales.groupBy("product_id").agg(
        F.sum(money("total_revenue")).alias("_rev"), F.sum("quantity").alias("_units")
    )
    joined = per_product.join(products.select("product_id", "product_age_yrs"), "product_id")
    return (
        joined.groupBy("product_age_yrs")
        .agg(
            F.sum("_rev").cast("double").alias("total_revenue"),
            F.sum("_units").cast("bigint").alias("units_sold"),
            F.count(F.lit(1)).alias("num_products"),
        )
        .orderBy(F.col("product_age_yrs").asc_nulls_first())
    )


def early_failure_risk(sales: DataFrame, warranty: DataFrame) -> DataFrame:
    """Early failures per net unit sold, for products with claims."""
    units = sales.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units_sold"))
    claims = warranty.groupBy("product_id").agg(
        F.sum("is_early_failure").cast("bigint").alias("early_failures"),
        F.avg("days_to_claim").alias("avg_days_to_claim"),
    )
    return (
        units.join(claims, "product_id")
        .withColumn("early_failure_rate", F.try_divide(F.col("early_failures").cast("double"), F.col("units_sold")))
        .select("product_id", "units_sold", "early_failures", "avg_days_to_claim", "early_failure_rate")
        .orderBy(F.col("early_failure_rate").desc_nulls_last(), "product_id")
    )


def top_failure_risk(risk: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` products by early-failure rate (NULL last, then id)."""
    order = [F.col("early_failure_rate").desc_nulls_last(), F.col("product_id").asc()]
    w = Window.orderBy(*order)
    top = risk.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(w)).select(
        "position", "product_id", "units_sold", "early_failures", "avg_days_to_claim", "early_failure_rate"
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Chain revenue per non-NULL sale date; days without lines get no row."""
    return (
        sales.filter(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(money_sum("total_revenue").alias("daily_revenue"))
        .orderBy("sale_date")
    )


def filter_date_range(df: DataFrame, start, end, column: str = "sale_date") -> DataFrame:
    """Rows with ``start <= column < end``: a half-open range of dates."""
    c = F.col(column)
    return df.filter((c >= F.lit(start).cast("date")) & (c < F.lit(end).cast("date")))


def revenue_momentum(
    daily: DataFrame, start: dt.date | str = "2023-01-01", end: dt.date | str = "2024-01-01", rows: int = 7
) -> DataFrame:
    """Trailing seven-row sum of daily revenue, computed over every date and
    only then cut to ``[start, end)``.  The input has one row per day, so the
    single-partition window stays small."""
    rolled = trailing_rows_sum(
        daily.select("sale_date", F.col("daily_revenue")),
        [],
        ["sale_date"],
        money(F.col("daily_revenue")),
        "_rolling",
        preceding=rows - 1,
    )
    rolled = rolled.withColumn("rolling_7_day_revenue", F.col("_rolling").cast("double")).drop("_rolling")
    return filter_date_range(rolled, start, end).orderBy("sale_date")


def revenue_momentum_days(
    daily: DataFrame, start: dt.date | str = "2023-01-01", end: dt.date | str = "2024-01-01", days: int = 7
) -> DataFrame:
    """Trailing seven-calendar-day sum of daily revenue, cut after the window."""
    rolled = trailing_days_sum(daily, "sale_date", money(F.col("daily_revenue")), "_rolling", days=days)
    rolled = rolled.withColumn("rolling_7_day_revenue", F.col("_rolling").cast("double")).drop("_rolling")
    return filter_date_range(rolled, start, end).orderBy("sale_date")


def region_revenue_summary(stores: DataFrame) -> DataFrame:
    """Per region, NULL region as one group: stores, stores with sales, revenue total and mean."""
    return stores.groupBy("store_region").agg(
        F.count(F.lit(1)).alias("stores"),
        F.count("total_store_revenue").alias("stores_with_sales"),
        money_sum("total_store_revenue").alias("total_revenue"),
        money_avg("total_store_revenue").alias("avg_store_revenue"),
    )


def store_daily_revenue(sales: DataFrame) -> DataFrame:
    """Lines, net units and revenue per store and dated day; days without lines get no row."""
    return (
        sales.filter(F.col("sale_date").isNotNull())
        .groupBy("store_id", "sale_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            money_sum("total_revenue").alias("revenue"),
        )
    )


def category_monthly_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, net units and revenue per category and first day of the calendar month."""
    lines = (
        sales.filter(F.col("sale_date").isNotNull())
        .select(F.trunc("sale_date", "month").alias("month"), "product_id", "quantity", "total_revenue")
        .join(products.select("product_id", "category_id"), "product_id")
    )
    return lines.groupBy("category_id", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("total_revenue").alias("revenue"),
    )


def category_yearly_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category and year with growth over the previous calendar year."""
    lines = (
        sales.filter(F.col("sale_date").isNotNull())
        .select(F.year("sale_date").alias("year"), "product_id", "total_revenue")
        .join(products.select("product_id", "category_id"), "product_id")
    )
    yearly = lines.groupBy("category_id", "year").agg(F.sum(money("total_revenue")).alias("_rev"))
    prior = yearly.select(
        "category_id", (F.col("year") + 1).alias("year"), F.col("_rev").alias("_prior")
    )
    out = yearly.join(prior, ["category_id", "year"], "left")
    growth = F.when(F.col("_prior") != 0, F.col("_rev").cast("double") / F.col("_prior").cast("double") - 1)
    return out.select(
        "category_id",
        F.col("year").cast("int").alias("year"),
        F.col("_rev").cast("double").alias("revenue"),
        F.col("_prior").cast("double").alias("prior_year_revenue"),
        growth.alias("growth"),
    )


def product_revenue_rank(sales: DataFrame, products: DataFrame, range_products: int = RANGE_ROWS) -> DataFrame:
    """Products ranked by revenue inside their category, with their share of
    the category's revenue.  Sales are aggregated per product first, and the
    products are ranked in ranges of about ``range_products``."""
    per_product = sales.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum(money("total_revenue")).alias("_rev")
    )
    df = per_product.join(products.select("product_id", "category_id"), "product_id")
    df = df.withColumn("revenue", F.col("_rev").cast("double"))
    df = rank_desc(df, ["category_id"], "revenue", "rank_in_category", range_rows=range_products)
    cat_total = df.groupBy("category_id").agg(F.sum("_rev").alias("_cat_rev"))
    df = df.join(cat_total, "category_id", "left")
    share = F.when(F.col("_cat_rev") != 0, F.col("_rev").cast("double") / F.col("_cat_rev").cast("double"))
    return df.select(
        "product_id", "category_id", "units", "revenue", "rank_in_category", share.alias("category_share")
    )


def return_rate_by_product(sales: DataFrame) -> DataFrame:
    """Units sold (positive quantities), units returned (negated negatives) and their ratio."""
    q = F.col("quantity")
    agg = sales.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("units_returned"),
    )
    return agg.withColumn(
        "return_rate", F.try_divide(F.col("units_returned").cast("double"), F.col("units_sold"))
    )


def revenue_bucket_mix(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and revenue per category and revenue bucket, NULL bucket as its own group."""
    lines = sales.select("product_id", "rev_bucket", "total_revenue").join(
        products.select("product_id", "category_id"), "product_id"
    )
    return lines.groupBy("category_id", "rev_bucket").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("total_revenue").alias("revenue")
    )


def price_bucket_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per price bucket: products, products sold, lines, net units and revenue."""
    per_product = sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum(money("total_revenue")).alias("_rev"),
    )
    df = products.select("product_id", "price_bucket").join(per_product, "product_id", "left")
    return df.groupBy("price_bucket").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("_lines").alias("products_sold"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("_rev").cast("double").alias("revenue"),
    )


def claims_by_status(warranty: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct claims, claim rows and early failures per category and repair status."""
    rows = warranty.select("claim_id", "product_id", "repair_status", "is_early_failure").join(
        products.select("product_id", "category_id"), "product_id"
    )
    return rows.groupBy("category_id", "repair_status").agg(
        F.count_distinct("claim_id").alias("claims"),
        F.count(F.lit(1)).alias("claim_rows"),
        F.sum("is_early_failure").cast("bigint").alias("early_failures"),
    )


def early_failure_by_store(warranty: DataFrame, sales: DataFrame) -> DataFrame:
    """Claim rows and early-failure share per store of the claimed sale line."""
    rows = warranty.select("sale_id", "product_id", "is_early_failure").join(
        sales.select("sale_id", "product_id", "store_id"), ["sale_id", "product_id"]
    )
    agg = rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("claim_rows"), F.sum("is_early_failure").cast("bigint").alias("early_failures")
    )
    return agg.withColumn("early_failure_share", F.col("early_failures") / F.col("claim_rows"))


def sale_rolling_revenue_days(sales: DataFrame, days: int = 7) -> DataFrame:
    """Every dated line with the chain revenue of the trailing seven calendar
    days.  Lines are reduced to one row per day before the window, and the
    daily result is joined back on the date."""
    dated = sales.filter(F.col("sale_date").isNotNull())
    daily = dated.groupBy("sale_date").agg(F.sum(money("total_revenue")).alias("_day_rev"))
    trailing = trailing_days_sum(daily, "sale_date", F.col("_day_rev"), "_trailing", days=days).select(
        "sale_date", F.col("_trailing").cast("double").alias("trailing_7_day_revenue")
    )
    return dated.select("sale_id", "product_id", "sale_date", "total_revenue").join(trailing, "sale_date").select(
        "sale_id", "product_id", "sale_date", "total_revenue", "trailing_7_day_revenue"
    )


def product_claim_rate(sales: DataFrame, warranty: DataFrame) -> DataFrame:
    """Sale lines, claim rows and claim percentage per sold product, unclaimed included."""
    from tillroll.plans.gold import percent_half_up

    lines = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("sale_lines"))
    claims = warranty.groupBy("product_id").agg(F.count(F.lit(1)).alias("_claims"))
    df = lines.join(claims, "product_id", "left").withColumn("claims", F.coalesce(F.col("_claims"), F.lit(0)))
    return df.select(
        "product_id",
        "sale_lines",
        F.col("claims").cast("bigint").alias("claims"),
        percent_half_up("claims", "sale_lines").alias("claim_pct"),
    )


def top_stores_per_region(stores: DataFrame, k: int = 3) -> DataFrame:
    """Stores of a known region ranked at most ``k``; ties at the cut are kept."""
    return stores.filter(F.col("store_region").isNotNull() & (F.col("rank_by_region") <= k)).select(
        "store_region", "rank_by_region", "store_id", "store_name", "total_store_revenue"
    )


def days_to_claim_distribution(warranty: DataFrame) -> DataFrame:
    """Claim rows, distinct claims and early failures per days-to-claim value."""
    return warranty.groupBy("days_to_claim").agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_distinct("claim_id").alias("claims"),
        F.sum("is_early_failure").cast("bigint").alias("early_failures"),
    )


def missing_sale_days(daily: DataFrame) -> DataFrame:
    """Calendar days between the first and last sale date with no revenue row,
    each with the length of its run of missing days.

    Gaps come from consecutive present dates (a window over one row per day);
    only the missing days themselves are generated.
    """
    w = Window.orderBy("sale_date")
    present = daily.select("sale_date").withColumn("_next", F.lead("sale_date").over(w))
    gaps = present.filter(F.datediff("_next", "sale_date") > 1).select(
        F.date_add("sale_date", 1).alias("_first"),
        F.date_sub("_next", 1).alias("_last"),
        (F.datediff("_next", "sale_date") - 1).cast("int").alias("gap_days"),
    )
    return gaps.select(
        F.explode(F.sequence("_first", "_last")).alias("sale_date"), "gap_days"
    ).orderBy("sale_date")


def unmapped_countries(stores: DataFrame) -> DataFrame:
    """Silver store countries outside the region lookup, most frequent first."""
    from tillroll.functions.regions import store_region

    return (
        stores.filter(store_region("country").isNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("stores"))
        .orderBy(F.col("stores").desc(), "country")
    )


def revenue_reconciliation(
    sales: DataFrame,
    stores: DataFrame,
    by_category: DataFrame,
    by_age: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """Revenue totals of each source, which must agree."""
    parts = [
        sales.agg(F.lit("gold_sales").alias("source"), money_sum("total_revenue").alias("total_revenue")),
        stores.agg(F.lit("gold_stores").alias("source"), money_sum("total_store_revenue").alias("total_revenue")),
        by_category.agg(F.lit("category_revenue").alias("source"), money_sum("total_revenue").alias("total_revenue")),
        by_age.agg(
            F.lit("product_age_performance").alias("source"), money_sum("total_revenue").alias("total_revenue")
        ),
        daily.agg(F.lit("daily_revenue").alias("source"), money_sum("daily_revenue").alias("total_revenue")),
        sales.filter(F.col("sale_date").isNull()).agg(
            F.lit("undated_lines").alias("source"), money_sum("total_revenue").alias("total_revenue")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_claim_rate(sales: DataFrame, warranty: DataFrame, products: DataFrame) -> DataFrame:
    """Warranty load per category: sale lines, claim rows, distinct claims,
    early failures and claim rows per 100 sale lines (half-up, one decimal).
    Lines and claims are counted per product first, then rolled up."""
    from tillroll.plans.gold import percent_half_up

    lines = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    claim_rows = warranty.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("is_early_failure").alias("_early")
    )
    distinct_claims = (
        warranty.select("claim_id", "product_id")
        .join(products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id")
        .agg(F.count_distinct("claim_id").alias("claims"))
    )
    per_product = lines.join(claim_rows, "product_id", "left").join(
        products.select("product_id", "category_id"), "product_id"
    )
    per_category = per_product.groupBy("category_id").agg(
        F.sum("_lines").cast("bigint").alias("sale_lines"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("claim_rows"),
        F.coalesce(F.sum("_early"), F.lit(0)).cast("bigint").alias("early_failures"),
    )
    out = per_category.join(distinct_claims, "category_id", "left").withColumn(
        "claims", F.coalesce(F.col("claims"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "category_id",
        "sale_lines",
        "claim_rows",
        "claims",
        "early_failures",
        percent_half_up("claim_rows", "sale_lines").alias("claim_pct"),
    )


def store_return_rate(sales: DataFrame) -> DataFrame:
    """Units sold, units returned and the return rate per store; lines with
    quantity 0 count in neither."""
    q = F.col("quantity")
    agg = sales.groupBy("store_id").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("units_returned"),
        F.count_if(q < 0).alias("return_lines"),
    )
    return agg.withColumn("return_rate", F.try_divide(F.col("units_returned").cast("double"), F.col("units_sold")))
