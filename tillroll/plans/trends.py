"""Trend analyses: demand spikes, promotion lift, store outliers and a
revenue forecast.

Windows over the chain's history run on one row per calendar day, so they
stay small however many lines a day holds; per-region statistics are one row
per region and are broadcast back to the stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money, money_sum
from tillroll.operators.cleaning import dedupe_by_key


def daily_activity(sales: DataFrame) -> DataFrame:
    """Revenue and line count per dated day."""
    return (
        sales.filter(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(F.sum(money("total_revenue")).cast("double").alias("daily_revenue"), F.count(F.lit(1)).alias("lines"))
    )


def _trailing(days: int) -> Window:
    # The ``days`` calendar days before the row, the row itself excluded.
    return Window.orderBy(F.unix_date("sale_date")).rangeBetween(-days, -1)


def demand_spikes(
    sales: DataFrame, baseline_days: int = 28, min_history: int = 14, z_threshold: float = 3.0
) -> DataFrame:
    """Each day's revenue against the mean and deviation of the preceding
    ``baseline_days`` calendar days; a spike is more than ``z_threshold``
    deviations above that trend, given at least ``min_history`` prior days."""
    w = _trailing(baseline_days)
    df = daily_activity(sales).withColumns(
        {
            "baseline_mean": F.avg("daily_revenue").over(w),
            "baseline_std": F.stddev_samp("daily_revenue").over(w),
            "baseline_days": F.count(F.lit(1)).over(w),
        }
    )
    z = F.try_divide(F.col("daily_revenue") - F.col("baseline_mean"), F.col("baseline_std"))
    df = df.withColumns({"z_score": z, "lift": F.try_divide(F.col("daily_revenue"), F.col("baseline_mean"))})
    spike = (F.col("baseline_days") >= min_history) & (F.col("z_score") > z_threshold)
    return df.select(
        "sale_date",
        "daily_revenue",
        "lines",
        "baseline_mean",
        "baseline_std",
        "z_score",
        "lift",
        F.coalesce(spike, F.lit(False)).alias("is_spike"),
    ).orderBy("sale_date")


def promotion_days(sales: DataFrame, baseline_days: int = 28, factor: float = 2.0, min_history: int = 14) -> DataFrame:
    """Days whose line volume is more than ``factor`` times the median daily
    volume of the ``baseline_days`` days on each side.  The median keeps the
    promotions themselves from lifting their own baseline."""
    around = Window.orderBy(F.unix_date("sale_date")).rangeBetween(-baseline_days, baseline_days)
    df = daily_activity(sales).withColumns(
        {
            "baseline_lines": F.percentile_approx("lines", 0.5, 10000).over(around),
            "_days": F.count(F.lit(1)).over(around),
        }
    )
    promo = (F.col("_days") > min_history) & (F.col("lines") > F.lit(factor) * F.col("baseline_lines"))
    return df.select(
        "sale_date", "daily_revenue", "lines", "baseline_lines", F.coalesce(promo, F.lit(False)).alias("is_promotion")
    )


def inferred_promotion_impact(sales: DataFrame, baseline_days: int = 28, factor: float = 2.0) -> DataFrame:
    """Mean daily revenue on promotion days against ordinary days, per year and
    over all years ('all'); lift = promotion mean / ordinary mean - 1."""
    days = promotion_days(sales, baseline_days, factor).withColumn("year", F.year("sale_date").cast("string"))
    every = days.withColumn("year", F.lit("all"))

    def summary(df: DataFrame) -> DataFrame:
        promo = F.col("is_promotion")
        return df.groupBy("year").agg(
            F.count_if(promo).alias("promotion_days"),
            F.count_if(~promo).alias("ordinary_days"),
            F.avg(F.when(promo, F.col("daily_revenue"))).alias("avg_promotion_day_revenue"),
            F.avg(F.when(~promo, F.col("daily_revenue"))).alias("avg_ordinary_day_revenue"),
            F.try_divide(F.sum(F.when(promo, F.col("daily_revenue"))), F.sum("daily_revenue")).alias(
                "promotion_revenue_share"
            ),
        )

    out = summary(days).unionByName(summary(every))
    lift = F.try_divide(F.col("avg_promotion_day_revenue"), F.col("avg_ordinary_day_revenue")) - 1
    return out.withColumn("revenue_lift", lift).withColumnRenamed("year", "period")


def promotion_calendar(std_promotions: DataFrame) -> DataFrame:
    """The valid plan of each promotion: the latest one, if it has an id and its dates make sense."""
    latest = dedupe_by_key(std_promotions.filter("promotion_id is not null"), ["promotion_id"], ["loaded_at desc"])
    return latest.filter("start_date <= end_date").select("promotion_id", "promotion_name", "start_date", "end_date")


def promotion_impact(sales: DataFrame, calendar: DataFrame, around_days: int = 28) -> DataFrame:
    """Revenue of each promotion against what its days would have brought without one.

    A day's expected revenue is the median over the ordinary days up to
    ``around_days`` before and after it, so other promotions and single busy
    days hardly move it.  ``revenue_lift`` is revenue / expected - 1.  It
    ``is_clear`` if it is more than three times what ordinary days deviate by,
    allowing for the promotion's length.  Days of overlapping promotions count
    for each; a promotion without any sales is left out.
    """
    days = sales.filter("sale_date is not null").groupBy("sale_date").agg(money_sum("total_revenue").alias("revenue"))
    # One row per promotion and day: a calendar is small however much is sold.
    running = calendar.select("promotion_id", F.explode(F.sequence("start_date", "end_date")).alias("sale_date"))
    busy = running.select("sale_date").distinct().withColumn("_busy", F.lit(True))
    around = Window.orderBy(F.unix_date("sale_date")).rangeBetween(-around_days, around_days)
    ordinary = F.when(F.col("_busy").isNull(), F.col("revenue"))
    days = (
        days.join(busy, "sale_date", "left")
        .withColumn("expected", F.percentile_approx(ordinary, 0.5, 10000).over(around))
        .withColumn("_deviation", F.abs(ordinary / F.col("expected") - 1))
        .checkpoint()
    )
    # The median deviation of normally distributed values is 0.6745 standard deviations.
    usual = F.coalesce(days.agg(F.percentile_approx("_deviation", 0.5, 10000)).scalar() / 0.6745, F.lit(0.0))
    impact = running.join(days, "sale_date").groupBy("promotion_id").agg(
        F.count(F.lit(1)).alias("sale_days"), F.sum("revenue").alias("revenue"), F.sum("expected").alias("expected_revenue")
    )
    lift = F.try_divide("revenue", "expected_revenue") - 1
    clear = F.coalesce(lift > 3 * usual / F.sqrt("sale_days"), F.lit(False))
    return calendar.join(impact, "promotion_id").select(
        "*", lift.alias("revenue_lift"), clear.cast("int").alias("is_clear")
    )


def store_revenue_outliers(stores: DataFrame, fence: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Stores of a known region whose revenue lies beyond Tukey's fences of the
    region's store revenues (quartiles -/+ ``fence`` x IQR): 'high' or 'low'.
    Every store with revenue is listed, with its z-score in the region."""
    with_rev = stores.filter(F.col("store_region").isNotNull() & F.col("total_store_revenue").isNotNull())
    q = F.percentile_approx("total_store_revenue", [0.25, 0.5, 0.75], accuracy)
    stats = with_rev.groupBy("store_region").agg(
        F.count(F.lit(1)).alias("region_stores"),
        F.avg("total_store_revenue").alias("_mean"),
        F.stddev_samp("total_store_revenue").alias("_std"),
        q.alias("_q"),
    )
    stats = stats.select(
        "store_region",
        "region_stores",
        "_mean",
        "_std",
        F.col("_q")[1].alias("region_median"),
        (F.col("_q")[0] - F.lit(fence) * (F.col("_q")[2] - F.col("_q")[0])).alias("lower_fence"),
        (F.col("_q")[2] + F.lit(fence) * (F.col("_q")[2] - F.col("_q")[0])).alias("upper_fence"),
    )
    # At most one row per region: a bounded broadcast.
    df = with_rev.join(F.broadcast(stats), "store_region")
    rev = F.col("total_store_revenue")
    return df.select(
        "store_id",
        "store_name",
        "store_region",
        "total_store_revenue",
        "region_stores",
        "region_median",
        "lower_fence",
        "upper_fence",
        F.try_divide(rev - F.col("_mean"), F.col("_std")).alias("z_score"),
        F.when(rev > F.col("upper_fence"), F.lit("high")).when(rev < F.col("lower_fence"), F.lit("low")).alias(
            "outlier"
        ),
    )
