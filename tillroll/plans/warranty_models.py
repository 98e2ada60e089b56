"""What the claims so far say about sold lines: survival, reserves and recall signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.chance import at_least


def watched_lines(sales: DataFrame, products: DataFrame, warranty: DataFrame) -> DataFrame:
    """Sold lines per category, days watched and outcome: ``category_id, days, is_claimed, n``.

    A line is watched from its sale to its first claim, or else to the latest
    claim date of all.  Lines are counted by their days, so what follows reads
    at most a few thousand rows per category, however many lines there are.
    """
    end = warranty.agg(F.max("claim_date")).scalar()
    first_claim = warranty.filter("days_to_claim >= 0").groupBy("sale_id", "product_id").agg(F.min("days_to_claim").alias("_claim_day"))
    lines = sales.filter((F.col("quantity") > 0) & (F.col("sale_date") <= end)).select("sale_id", "product_id", "sale_date")
    days = F.coalesce("_claim_day", F.datediff(end, F.col("sale_date")))
    counted = (
        lines.join(first_claim, ["sale_id", "product_id"], "left")
        .groupBy("product_id", days.alias("days"), F.col("_claim_day").isNotNull().alias("is_claimed"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.join(products.select("product_id", "category_id"), "product_id").groupBy("category_id", "days", "is_claimed").agg(F.sum("n").alias("n"))


def warranty_survival(watched: DataFrame) -> DataFrame:
    """Share of lines claimed within a number of days, per category (Kaplan-Meier).

    Lines sold too recently count as long as they were watched, and not after.
    """
    per_day = watched.groupBy("category_id", "days").agg(
        F.sum("n").alias("_ended"), F.coalesce(F.sum(F.when(F.col("is_claimed"), F.col("n"))), F.lit(0)).alias("claimed")
    )
    later = Window.partitionBy("category_id").orderBy(F.desc("days"))
    until = Window.partitionBy("category_id").orderBy("days")
    at_risk = per_day.withColumn("at_risk", F.sum("_ended").over(later)).filter("claimed > 0")
    left = F.product(1 - F.col("claimed") / F.col("at_risk")).over(until)
    return at_risk.select("category_id", "days", "at_risk", "claimed", (1 - left).alias("share_claimed"))


def warranty_reserve(watched: DataFrame, horizon_days: int = 365) -> DataFrame:
    """First claims that open lines will still bring within ``horizon_days``, per category.

    A line of age a is claimed by then with probability (S(a) - S(a + horizon))
    / S(a), where S is the share of its category's lines not claimed yet.
    """
    survival = warranty_survival(watched).select("category_id", "days", (1 - F.col("share_claimed")).alias("_left"))
    ages = watched.filter(~F.col("is_claimed")).groupBy("category_id", F.col("days").alias("age")).agg(F.sum("n").alias("n"))
    asked = ages.select(
        "category_id", "age", "n", F.posexplode(F.array(F.col("age"), F.col("age") + horizon_days)).alias("_ahead", "days")
    )
    # Each question takes the last step of the survival curve up to its day.
    upto = Window.partitionBy("category_id").orderBy("days").rangeBetween(Window.unboundedPreceding, 0)
    known = asked.unionByName(survival, allowMissingColumns=True).withColumn("_left", F.coalesce(F.min("_left").over(upto), F.lit(1.0)))
    lines = known.filter("age is not null").groupBy("category_id", "age", "n").pivot("_ahead", [0, 1]).agg(F.first("_left"))
    claims = F.when(F.col("0") > 0, F.col("n") * (F.col("0") - F.col("1")) / F.col("0")).otherwise(0.0)
    expected = lines.groupBy("category_id").agg(F.sum("n").alias("open_lines"), F.sum(claims).alias("expected_claims"))
    observed = watched.groupBy("category_id").agg(F.sum("n").alias("observed_lines"))
    return observed.join(expected, observed["category_id"].eqNullSafe(expected["category_id"]), "left").select(
        observed["category_id"],
        "observed_lines",
        F.coalesce("open_lines", F.lit(0)).cast("bigint").alias("open_lines"),
        F.coalesce("expected_claims", F.lit(0.0)).alias("expected_claims"),
    )


def recall_signals(sales: DataFrame, warranty: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Products whose lines of one month fail early more often than that month's lines do by chance.

    Among the signals, about ``false_share`` are expected to be false
    (Benjamini-Hochberg).  The greatest probability that still counts is found
    by counting under ever lower limits, so the probabilities are never sorted
    in one place.
    """
    failed = warranty.filter("is_early_failure = 1").select("sale_id", "product_id").distinct().withColumn("_failed", F.lit(1))
    lines = sales.filter("quantity > 0 and sale_date is not null").join(failed, ["sale_id", "product_id"], "left")
    batches = (
        lines.groupBy("product_id", F.trunc("sale_date", "month").alias("sale_month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count("_failed").alias("failures"))
        .checkpoint()
    )
    months = batches.groupBy("sale_month").agg((F.sum("failures") / F.sum("lines")).alias("_chance"))
    tested = (
        batches.filter("failures > 0")
        .join(F.broadcast(months), "sale_month")  # One row per month.
        .withColumn("p_value", at_least(F.col("failures"), F.col("lines"), F.col("_chance")))
        .checkpoint()
    )
    tests, limit, passing = batches.count(), false_share, None
    while tests:
        count = tested.filter(F.col("p_value") <= limit).count()
        if count == passing:
            break
        passing, limit = count, false_share * count / tests
    return tested.select(
        "product_id",
        "sale_month",
        "lines",
        "failures",
        (F.col("lines") * F.col("_chance")).alias("expected_failures"),
        "p_value",
        (F.col("p_value") <= limit).cast("int").alias("is_signal") if passing else F.lit(0).alias("is_signal"),
    )
