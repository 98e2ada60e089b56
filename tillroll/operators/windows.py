"""Window operators: trailing sums over rows or calendar days, and ranks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Rows that a range of a large table holds, on average.
RANGE_ROWS = 2_000_000


def _in_ranges(df: DataFrame, order: Sequence[Column], rows: int, range_rows: int) -> DataFrame:
    """``df`` cut into contiguous ranges of about equal size, numbered in ``order`` by ``_range``.

    Spark samples the rows to place the cuts.  There is a range for every
    ``range_rows`` of the ``rows``, but at least one per core.  The result is
    checkpointed, so every later read sees the same ranges.
    """
    ranges = max(-(-rows // range_rows), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).checkpoint()


def trailing_rows_sum(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    out: str,
    preceding: int = 6,
    rows: int | None = None,
    range_rows: int = RANGE_ROWS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Sum of ``value`` over the row and up to ``preceding`` rows before it in
    ``order_by`` order (ascending) inside each ``partition_by`` group.

    NULL values are skipped; an all-NULL frame gives NULL; NULL group values
    form one group.  ``order_by`` must order the rows of a group totally.

    Without ``rows`` this is a plain window, which sends each group to one
    task; it suits groups that are known to be small, such as one row per day.
    With ``rows``, about how many rows ``df`` has, groups may have any size.
    Those of up to ``range_rows`` rows still take the plain window, which moves
    each row once.  The larger ones, of which there are at most
    ``rows / range_rows``, are spread over many tasks:

    1. The rows are cut into ranges by group and order.
    2. The last ``preceding`` rows before each range are copied into it, from
       as many earlier ranges as that takes.
    3. The window runs inside each range; the copies are dropped.

    The groups are counted in ``counted`` if it is given: a table with the same
    groups that is cheaper to read than ``df``.
    """
    order = [F.col(c).asc() for c in order_by]
    w = Window.partitionBy(*partition_by).orderBy(*order).rowsBetween(-preceding, 0)
    plain = lambda part: part.withColumn(out, F.sum(value).over(w))
    if rows is None or rows <= range_rows:
        return plain(df)
    sizes = (df if counted is None else counted).groupBy(*partition_by).agg(F.count(F.lit(1)).alias("_n"))
    large = sizes.filter(F.col("_n") > range_rows).collect()
    if not large:
        return plain(df)
    is_large = reduce(or_, [reduce(and_, [F.col(c).eqNullSafe(F.lit(group[c])) for c in partition_by]) for group in large])
    in_ranges = _trailing_in_ranges(
        df.filter(is_large), partition_by, order_by, value, out, preceding, sum(group["_n"] for group in large), range_rows
    )
    return plain(df.filter(~is_large)).unionByName(in_ranges)


def _trailing_in_ranges(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    out: str,
    preceding: int,
    rows: int,
    range_rows: int,
) -> DataFrame:
    """``trailing_rows_sum`` of groups that are too large for one task."""
    order = [F.col(c).asc() for c in order_by]
    keys = [*partition_by, *order_by]
    ranged = _in_ranges(df.withColumn("_value", value), [F.col(c).asc() for c in keys], rows, range_rows)

    # One narrow row per range: the places of its first row and of the next range's.
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    end = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
    places = sizes.select("_range", end.alias("_end"), (end - F.col("_n")).alias("_start"))
    wanted = places.filter(F.col("_start") > 0).select(
        F.col("_range").alias("_next"),
        F.explode(F.sequence(F.greatest(F.col("_start") - preceding, F.lit(0)), F.col("_start") - 1)).alias("_place"),
    )
    from_end = F.row_number().over(Window.partitionBy("_range").orderBy(*[F.col(c).desc() for c in keys]))
    last = ranged.withColumn("_from_end", from_end).filter(F.col("_from_end") <= preceding).join(places, "_range")
    context = last.withColumn("_place", F.col("_end") - F.col("_from_end")).join(wanted, "_place").withColumn("_range", F.col("_next"))

    both = ranged.withColumn("_copy", F.lit(False)).unionByName(context.select(*ranged.columns, F.lit(True).alias("_copy")))
    w = Window.partitionBy("_range", *partition_by).orderBy(*order).rowsBetween(-preceding, 0)
    return both.withColumn(out, F.sum("_value").over(w)).filter(~F.col("_copy")).select(*df.columns, out)


def trailing_days_sum(
    df: DataFrame,
    date_col: str,
    value: Column,
    out: str,
    days: int = 7,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Sum of ``value`` over dates from ``date - (days-1)`` to ``date`` inclusive.

    A range frame on the day number, so missing days add nothing and the
    window never stretches.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.unix_date(F.col(date_col))).rangeBetween(-(days - 1), 0)
    return df.withColumn(out, F.sum(value).over(w))


def rank_desc(df: DataFrame, partition_by: Sequence[str], measure: str, out: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Rank by ``measure`` descending inside a partition; ties share a rank and
    leave gaps; NULL measures rank last.  NULL partition values form one group.

    A row's rank is one plus the number of rows of its group ranked strictly
    before its value, so groups may have any size.  The rows are checkpointed
    and counted per distinct value; the values are cut into ranges in rank
    order.  A running count inside each range plus the totals of the earlier
    ranges gives the rows before each value, which joins back to the rows.
    """
    keyed = df.withColumns({"_group": F.struct(*partition_by), "_value": F.struct(measure)}).checkpoint()
    order = F.col("_value").getField(measure).desc_nulls_last()
    counts = keyed.groupBy("_group", "_value").agg(F.count(F.lit(1)).alias("_n"))
    ranged = _in_ranges(counts, [F.col("_group").asc(), order], keyed.count(), range_rows)

    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column, w: F.coalesce(F.sum(column).over(earlier(w)), F.lit(0))
    local = ranged.withColumn("_before", before("_n", Window.partitionBy("_group", "_range").orderBy(order)))
    totals = ranged.groupBy("_group", "_range").agg(F.sum("_n").alias("_rows"))
    starts = totals.select("_group", "_range", before("_rows", Window.partitionBy("_group").orderBy("_range")).alias("_start"))
    ranks = local.join(starts, ["_group", "_range"]).select(
        "_group", "_value", (F.col("_start") + F.col("_before") + 1).cast("int").alias(out)
    )
    return keyed.join(ranks, ["_group", "_value"]).select(*df.columns, out)
