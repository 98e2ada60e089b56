"""Gold features derived from Silver.

Fact-side aggregates (store revenue, lines per product) are computed with
partial aggregation before they meet a dimension, so a hot product or store
is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.labels import price_bucket, revenue_bucket, txn_type
from tillroll.functions.money import MONEY, MONEY_TOTAL, UNIT_PRICE, money_sum
from tillroll.functions.regions import store_region
from tillroll.operators.joins import join_to_keys
from tillroll.operators.windows import RANGE_ROWS, rank_desc, trailing_rows_sum
from tillroll.plans.silver import SILVER_SALES_COLUMNS, SILVER_WARRANTY_COLUMNS

EARLY_FAILURE_DAYS = 90


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The reference date for ages: a given date, or today's date."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def line_revenue(quantity: Column, price: Column) -> Column:
    """Exact quantity x unit price, rounded only afterwards; NULL when the price is NULL."""
    return (quantity.cast(DecimalType(10, 0)) * price.try_cast(UNIT_PRICE)).cast(MONEY_TOTAL)


def _priced(sales: DataFrame, products: DataFrame) -> DataFrame:
    prices = products.select(F.col("product_id").alias("_priced_id"), F.col("price").alias("_unit_price"))
    return join_to_keys(sales, "product_id", prices, "_priced_id").withColumn(
        "_revenue", line_revenue(F.col("quantity"), F.col("_unit_price"))
    )


def _line_features() -> list[Column]:
    return [
        F.col("_revenue").cast("double").alias("total_revenue"),
        txn_type("quantity").alias("txn_type"),
        revenue_bucket("_revenue").alias("rev_bucket"),
    ]


def line_total(df: DataFrame, quantity: Column, price: Column, name: str = "total_spent") -> DataFrame:
    """Add ``name`` = quantity x unit price as an exact decimal amount; the two
    factors are column expressions, so any pair of columns can be used."""
    return df.withColumn(name, line_revenue(quantity, price))


def gold_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Silver lines plus revenue, transaction type and revenue bucket: every
    Gold sales column but the same-day trailing sum, as one lazy plan.  The
    analyses and the other Gold tables read this."""
    return _priced(sales, products).select(*SILVER_SALES_COLUMNS, *_line_features())


def gold_sales(
    sales: DataFrame, products: DataFrame, rolling_rows: int = 7, lines: int | None = None, range_lines: int = RANGE_ROWS
) -> DataFrame:
    """The Gold sales table: ``gold_lines`` plus a trailing sum over up to
    ``rolling_rows`` lines of the same sale date, ordered by
    (sale_id, product_id).  No product columns are kept.

    Days of more than ``range_lines`` lines, such as a promotion day or a large
    undated group, are spread over many tasks.  To find them, ``sales`` is
    counted per day first, which costs little for a stored table.  ``lines`` is
    about how many there are, if that is known."""
    df = trailing_rows_sum(
        _priced(sales, products),
        ["sale_date"],
        ["sale_id", "product_id"],
        F.col("_revenue"),
        "_rolling",
        preceding=rolling_rows - 1,
        rows=sales.count() if lines is None else lines,
        range_rows=range_lines,
        counted=sales,
    )
    return df.select(
        *SILVER_SALES_COLUMNS,
        *_line_features(),
        F.col("_rolling").cast("double").alias("rolling_7_day_rev"),
    )


def gold_products(products: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver products plus a price bucket and the age in calendar years."""
    return products.withColumns(
        {
            "price_bucket": price_bucket("price"),
            "product_age_yrs": (F.year(as_of_column(as_of)) - F.year("launch_date")).cast("int"),
        }
    )


def store_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue per store: returns subtract, NULL revenues are skipped."""
    return sales.groupBy("store_id").agg(money_sum("total_revenue").alias("total_store_revenue"))


def gold_stores(stores: DataFrame, sales: DataFrame, range_stores: int = RANGE_ROWS) -> DataFrame:
    """Silver stores plus region, net revenue (NULL without sales) and the
    revenue rank inside the region, NULL regions ranked as one group.  The
    stores are checkpointed before ranking, so building this table runs a
    job."""
    df = stores.withColumn("store_region", store_region("country")).join(store_revenue(sales), "store_id", "left")
    df = rank_desc(df, ["store_region"], "total_store_revenue", "rank_by_region", range_rows=range_stores)
    return df.select(
        "store_id", "store_name", "city", "country", "store_region", "total_store_revenue", "rank_by_region"
    )


def early_failure(days: Column, limit: int = EARLY_FAILURE_DAYS) -> Column:
    """1 when 0 < days < limit; same-day, negative and NULL give 0."""
    return F.when((days > 0) & (days < limit), F.lit(1)).otherwise(F.lit(0))


def percent_half_up(part: str, whole: str) -> Column:
    """100 x part / whole rounded half-up to one decimal, for non-negative
    counts.  Integer arithmetic keeps it exact however large the counts are:
    round(1000 p / w) = (2000 p + w) div (2 w)."""
    tenths = F.expr(f"(2000 * `{part}` + `{whole}`) div (2 * nullif(`{whole}`, 0))")
    return (tenths / F.lit(10)).cast("double")


def gold_warranty(warranty: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per claim and Gold line of its sale: a claim on a sale with k
    products gives k rows.  Adds product, days to claim, the early-failure
    flag and the product's claim percentage over its sale lines."""
    lines = sales.select("sale_id", "product_id", F.col("sale_date").alias("_sale_date"))
    df = warranty.join(lines, "sale_id", "inner").withColumn(
        "days_to_claim", F.datediff(F.col("claim_date"), F.col("_sale_date"))
    )
    claims_per_product = df.groupBy("product_id").agg(F.count(F.lit(1)).alias("_claims"))
    lines_per_product = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    # Counted first, so the claims themselves are joined once.
    counts = claims_per_product.join(lines_per_product, "product_id").withColumnRenamed("product_id", "_counted_id")
    df = join_to_keys(df, "product_id", counts, "_counted_id")
    return df.select(
        *SILVER_WARRANTY_COLUMNS,
        "product_id",
        F.col("days_to_claim").cast("int").alias("days_to_claim"),
        early_failure(F.col("days_to_claim")).alias("is_early_failure"),
        percent_half_up("_claims", "_lines").alias("claim_pct_per_product"),
    )


__all__ = [
    "MONEY",
    "as_of_column",
    "early_failure",
    "gold_products",
    "gold_lines",
    "gold_sales",
    "gold_stores",
    "gold_warranty",
    "line_revenue",
    "line_total",
    "percent_half_up",
    "store_revenue",
]
