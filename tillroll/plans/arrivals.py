"""Arrival timing of sale lines in the landing zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def lateness_days(std_sales: DataFrame) -> Column:
    return F.datediff(utc_date(F.col("loaded_at")), F.col("sale_date"))


def late_sales_report(std_sales: DataFrame, allowed_days: int = 2) -> DataFrame:
    """Per standardized sale date: lines (repeats counted), lines arriving more
    than ``allowed_days`` late, and the largest lateness in days."""
    df = std_sales.filter(F.col("sale_date").isNotNull()).select("sale_date", lateness_days(std_sales).alias("_late"))
    return df.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_late") > allowed_days).alias("late_lines"),
        F.max("_late").cast("int").alias("max_lateness_days"),
    )
