"""Watch each day's load for columns that suddenly miss more values than usual."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.chance import at_least

DAY_MICROS = 86_400_000_000


def load_quality_watch(tables: dict[str, DataFrame], usual_days: int = 28, least_chance: float = 0.001) -> DataFrame:
    """One row per table, day of arrival (UTC) and column, with an alarm if its missing values are no chance.

    They are compared with the share of missing values in the ``usual_days``
    days before.  Each table is read once and counted per day; everything after
    that reads one row per day and column.
    """

    def counted(name: str, df: DataFrame) -> DataFrame:
        columns = [c for c in df.columns if c != "loaded_at"]
        day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / DAY_MICROS).cast("int"))
        wide = df.groupBy(day.alias("load_date")).agg(
            F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        return wide.unpivot(["load_date", "row_count"], columns, "column_name", "missing").withColumn("table_name", F.lit(name))

    loads = reduce(DataFrame.unionByName, [counted(name, df) for name, df in tables.items()])
    before = Window.partitionBy("table_name", "column_name").orderBy(F.unix_date("load_date")).rangeBetween(-usual_days, -1)
    usual = (F.sum("missing").over(before) / F.sum("row_count").over(before)).alias("usual_share")
    loads = loads.select("table_name", "load_date", "column_name", "row_count", "missing", usual)
    chance = at_least(F.col("missing"), F.col("row_count"), F.col("usual_share"))
    return loads.withColumn("is_alarm", F.coalesce(chance < least_chance, F.lit(False)).cast("int"))
