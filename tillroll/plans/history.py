"""How earlier states looked: months as they were closed, and claims on any past day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY_TOTAL
from tillroll.operators.cleaning import dedupe_by_key, survivor_order
from tillroll.operators.integrity import drop_orphans
from tillroll.plans.gold import line_revenue
from tillroll.operators.joins import join_to_keys
from tillroll.plans.silver import CLAIM_ORDER, SALE_ORDER, UNKNOWN, sale_candidates


def month_close_restatement(std_sales: DataFrame, products: DataFrame, stores: DataFrame, close_days: int = 3) -> DataFrame:
    """Each month's revenue as known at its close and as known now, and the lines that differ.

    A month closes ``close_days`` days after the first day of the next one, at
    00:00 UTC.  A version of a line was the current one from its arrival until
    a better one arrived, so one pass over all versions answers for every close.
    """
    versions = sale_candidates(std_sales)
    best_first = Window.partitionBy("sale_id", "product_id").orderBy(*survivor_order(versions, ["sale_id", "product_id"], SALE_ORDER))
    month = F.trunc("sale_date", "month")
    close = F.timestamp_seconds(F.unix_date(F.date_add(F.add_months(month, 1), close_days)).cast("long") * 86400)
    replaced = F.col("_replaced_at")
    versions = (
        versions.withColumns({"_replaced_at": F.lag("loaded_at").over(best_first), "_is_final": F.row_number().over(best_first) == 1})
        .filter("sale_date is not null")
        .withColumn("_was_closed", (F.col("loaded_at") < close) & (replaced.isNull() | (replaced >= close)))
        .withColumn("_was_closed", F.coalesce("_was_closed", F.lit(False)))
        .filter("_is_final or _was_closed")
    )
    kept = drop_orphans(drop_orphans(versions, "product_id", products, "product_id"), "store_id", stores, "store_id")
    prices = products.select(F.col("product_id").alias("_priced_id"), F.col("price").alias("_unit_price"))
    revenue = line_revenue(F.coalesce("quantity", F.lit(0)), F.col("_unit_price"))
    lines = (
        join_to_keys(kept, "product_id", prices, "_priced_id")
        .groupBy(month.alias("month"), "sale_id", "product_id")
        .agg(*[F.max(F.when(F.col(flag), F.struct(revenue.alias("revenue")))).alias(name) for flag, name in (("_was_closed", "_old"), ("_is_final", "_new"))])
    )
    total = lambda side: F.coalesce(F.sum(F.col(side)["revenue"]), F.lit(0)).cast(MONEY_TOTAL)
    old, new = F.col("_old"), F.col("_new")
    return lines.groupBy("month").agg(
        total("_old").cast("double").alias("closed_revenue"),
        total("_new").cast("double").alias("final_revenue"),
        (total("_new") - total("_old")).cast("double").alias("restatement"),
        F.count_if(old.isNull()).alias("added_lines"),
        F.count_if(new.isNull()).alias("removed_lines"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("changed_lines"),
    )


def claim_status_history(std_claims: DataFrame, warranty: DataFrame) -> DataFrame:
    """One row per claim and period in which its date, sale and status stayed the same.

    Covers the claims of Silver ``warranty``.  ``valid_to`` is NULL for the
    period that still lasts.
    """
    versions = drop_orphans(std_claims.filter("sale_id is not null"), "claim_id", warranty, "claim_id")
    versions = dedupe_by_key(versions, ["claim_id", "loaded_at"], CLAIM_ORDER).withColumn(
        "repair_status", F.coalesce("repair_status", F.lit(UNKNOWN))
    )
    by_arrival = Window.partitionBy("claim_id").orderBy("loaded_at")
    state: Column = F.struct("claim_date", "sale_id", "repair_status")
    starts = versions.withColumn("_before", F.lag(state).over(by_arrival)).filter(~F.col("_before").eqNullSafe(state))
    next_start = F.lead("loaded_at").over(by_arrival)
    return starts.select(
        "claim_id",
        F.col("loaded_at").alias("valid_from"),
        next_start.alias("valid_to"),
        "claim_date",
        "sale_id",
        "repair_status",
        next_start.isNull().cast("int").alias("is_current"),
    )
