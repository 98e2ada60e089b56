"""Quality profiles as long DataFrames, computed by Spark and never collected into Python.

Each check is one aggregate per table; checks over many tables are combined
with ``unionByName``, so a whole profile is a single lazy plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.integrity import Relationship, key_counts

PROFILE_COLUMNS = ("table_name", "check_name", "column_name", "violations")


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: NULLs counted in a single pass over the table."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return wide.unpivot([], list(df.columns), "column_name", "null_count").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
    )


def duplicate_row_count(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and surplus whole-row copies; NULL equals NULL.

    A task remembers every different row it has met, so the rows are first dealt
    over tasks of a bounded size, however large the table's files are.  Spark
    splits a group of copies that is too large for one task.
    """
    return df.hint("rebalance", *df.columns).agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*df.columns))).alias("duplicate_rows"),
    )


def duplicate_key_count(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct keys (NULL counted as one value) and surplus keys."""
    # Wrapping the key in a struct makes count_distinct count the NULL key too.
    distinct = F.count_distinct(F.struct(F.col(key)))
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.count(F.lit(1)).alias("rows"),
        distinct.alias("distinct_keys"),
        (F.count(F.lit(1)) - distinct).alias("duplicate_keys"),
    )


def duplicate_conflicts(df: DataFrame, table_name: str, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Keys held by more than one row, and those whose rows differ elsewhere.

    Copies are collapsed by a partial aggregate on (key, other values) before
    anything is counted per key, so a hot group of copies stays small.
    """
    others = [c for c in df.columns if c not in keys and c not in ignore]
    per_version = df.groupBy(*keys, *others).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = per_version.groupBy(*keys).agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.count_if(F.col("_versions") > 1).alias("conflicting_keys"),
    )


def profile_table(
    df: DataFrame,
    table_name: str,
    key: str | None = None,
    foreign_keys: Sequence[tuple[Relationship, DataFrame]] = (),
) -> DataFrame:
    """Long profile: 'nulls' per column, 'duplicate_rows', 'duplicate_pks' and
    one 'invalid_fk' row per foreign key.  Zero counts are kept.

    Equal rows are counted first; NULLs, rows and distinct keys then come from
    those counts.  So the table is read once, and with one distinct count left
    Spark need not copy every row.  Each foreign key adds one join.
    """
    cols = df.columns
    copies = F.col("_copies")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    measures = [total(F.when(F.col(c).isNull(), copies)).alias(f"_nulls_{i}") for i, c in enumerate(cols)]
    measures += [total(copies).alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")]
    if key is not None:
        # Wrapping the key in a struct makes count_distinct count the NULL key too.
        measures.append(F.count_distinct(F.struct(F.col(key))).alias("_distinct_keys"))
    wide = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).agg(*measures)

    def entry(check: str, column: str | None, violations) -> Column:
        return F.struct(
            F.lit(check).alias("check_name"),
            F.lit(column).cast("string").alias("column_name"),
            violations.cast("bigint").alias("violations"),
        )

    entries = [entry("nulls", c, F.col(f"_nulls_{i}")) for i, c in enumerate(cols)]
    entries.append(entry("duplicate_rows", None, F.col("_rows") - F.col("_distinct_rows")))
    if key is not None:
        entries.append(entry("duplicate_pks", key, F.col("_rows") - F.col("_distinct_keys")))
    out = wide.select(F.explode(F.array(*entries)).alias("_e")).select(
        F.lit(table_name).alias("table_name"), "_e.check_name", "_e.column_name", "_e.violations"
    )
    for rel, parent in foreign_keys:
        marked = key_counts(df, rel, parent)
        out = out.unionByName(
            marked.agg(
                F.lit(table_name).alias("table_name"),
                F.lit("invalid_fk").alias("check_name"),
                F.lit(rel.child_column).alias("column_name"),
                F.coalesce(F.sum(F.when(F.col("_orphan"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("violations"),
            )
        )
    return out


def quality_report(profile: DataFrame) -> DataFrame:
    """Every non-zero check as a 'WARNING', or one 'ALL CLEAR' row for a table
    whose checks are all zero.  Foreign-key findings count like any other.

    One pass over the profile: a table's findings are at most one per column
    plus a few table checks, so gathering them per table is bounded by the
    schema, and a table without findings explodes into the single all-clear
    row."""
    finding = F.when(F.col("violations") > 0, F.struct("check_name", "column_name", "violations"))
    grouped = profile.groupBy("table_name").agg(F.collect_list(finding).alias("_findings"))
    rows = grouped.select("table_name", F.explode_outer("_findings").alias("_f"))
    return rows.select(
        "table_name",
        F.when(F.col("_f").isNull(), F.lit("ALL CLEAR")).otherwise(F.lit("WARNING")).alias("status"),
        F.col("_f.check_name").alias("check_name"),
        F.col("_f.column_name").alias("column_name"),
        F.col("_f.violations").alias("violations"),
    )
