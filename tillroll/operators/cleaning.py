"""Row and column cleaning: renames, key filters, dedupe, fills, flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Copies of a row that are expanded at once.
COPIES_BLOCK = 10_000


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.withColumnsRenamed({c: c.lower() for c in df.columns if c != c.lower()})


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL (an empty string is kept)."""
    return df.filter(any_null(columns) == F.lit(False))


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def sort_spec(spec: str) -> Column:
    """``'name'`` or ``'name desc'`` as a sort with NULLs last."""
    name, _, direction = spec.partition(" ")
    return F.col(name).desc_nulls_last() if direction.strip() == "desc" else F.col(name).asc_nulls_last()


def survivor_order(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> list[Column]:
    """A total order inside a key group.

    ``order`` lists ``'column'`` or ``'column desc'``, NULLs last either way;
    every remaining column follows ascending with NULLs last, so the survivor
    never depends on partitioning.
    """
    named = [spec.partition(" ")[0] for spec in order]
    rest = [c for c in df.columns if c not in keys and c not in named]
    return [sort_spec(s) for s in order] + [F.col(c).asc_nulls_last() for c in rest]


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key; NULL keys form one group.

    The survivor is the first row by ``order`` (see ``survivor_order``;
    by default all other columns ascending, NULLs last).  Spark plans the ``row_number() = 1`` filter with
    a partial group limit ahead of the shuffle, so a key repeated millions of
    times reaches the final sort as one row per input partition.  Rows are
    sorted by a hash of their text keys first, as numbers compare faster.
    """
    text = [k for k in keys if df.schema[k].dataType == StringType()]
    w = Window.partitionBy(*([F.xxhash64(*text)] if text else []), *keys).orderBy(*survivor_order(df, keys, order))
    return df.withColumn("_dedupe_rn", F.row_number().over(w)).filter(F.col("_dedupe_rn") == 1).drop("_dedupe_rn")


def split_duplicates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return ``(survivors, duplicates)`` with survivors exactly as ``dedupe_by_key``.

    Equal rows are counted, each survivor as minus one; what remains is
    surplus and keeps its multiplicity.  Counts are added up before the
    shuffle, so neither a key nor a row repeated millions of times piles up in
    one task.  Large counts are expanded in blocks, spread over the tasks.
    """
    cols = df.columns
    survivors = dedupe_by_key(df, keys, order)
    signed = df.withColumn("_n", F.lit(1)).unionByName(survivors.withColumn("_n", F.lit(-1)))
    surplus = signed.groupBy(*cols).agg(F.sum("_n").alias("_surplus")).filter(F.col("_surplus") > 0)
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_surplus") - 1, F.lit(COPIES_BLOCK).cast("long")))
    copies = F.least(F.col("_surplus") - F.col("_from"), F.lit(COPIES_BLOCK)).cast("int")
    duplicates = (
        surplus.withColumn("_from", block)
        .hint("rebalance")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies)))
        .select(*cols)
    )
    return survivors, duplicates


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates."""
    return df.distinct()


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with a constant per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def flag_missing(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a 0/1 flag per column, 1 where the value is NULL.  ``columns`` maps
    the checked column to the flag's name."""
    return df.withColumns({flag: F.col(c).isNull().cast("int") for c, flag in columns.items()})


def impute_median(df: DataFrame, column: str, rounding=None) -> DataFrame:
    """Fill NULLs in ``column`` with the exact median of its non-NULL values.

    The median is a scalar subquery: one global aggregate whose single value
    is inlined into the projection, with no join and no round trip through
    Python.  An all-NULL column stays NULL.  ``rounding`` maps the median
    column to its fill value (e.g. rounding to cents).
    """
    med = F.median(F.col(column))
    if rounding is not None:
        med = rounding(med)
    fill = df.select(med.cast(df.schema[column].dataType).alias("_median")).scalar()
    return df.withColumn(column, F.coalesce(F.col(column), fill))
