"""Foreign-key checks between a child and a parent table.

A NULL foreign key is an orphan.  Parent keys are deduplicated before any
join, so a child row is never multiplied by repeated parent keys.  Spark picks
the join strategy from its size estimates (broadcast for a small parent,
sort-merge otherwise); no hint forces a fact table into memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_to_keys


@dataclass(frozen=True)
class Relationship:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


class OrphanError(ValueError):
    """Raised by ``require_no_orphans`` when a foreign key lacks a parent."""


def parent_keys(parent: DataFrame, parent_column: str, alias: str = "_parent_key") -> DataFrame:
    return parent.select(F.col(parent_column).alias(alias)).filter(F.col(alias).isNotNull()).distinct()


def mark_orphans(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column, true where the child row has no parent."""
    keys = parent_keys(parent, parent_column).withColumn("_has_parent", F.lit(True))
    joined = join_to_keys(child, child_column, keys, "_parent_key")
    return joined.withColumn(flag, F.col("_has_parent").isNull()).drop("_has_parent")


def drop_orphans(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Keep child rows that have a parent (a semi join: rows never multiply)."""
    return join_to_keys(child, child_column, parent.select(F.col(parent_column).alias("_parent_key")), "_parent_key", "left_semi")


def key_counts(child: DataFrame, rel: Relationship, parent: DataFrame) -> DataFrame:
    """Child rows (``_rows``) per foreign key, and whether it is an ``_orphan``.
    Rows are counted before the join, so a hot or NULL key is one row there."""
    counts = child.groupBy(rel.child_column).agg(F.count(F.lit(1)).alias("_rows"))
    return mark_orphans(counts, rel.child_column, parent, rel.parent_column, "_orphan")


def orphan_count(child: DataFrame, rel: Relationship, parent: DataFrame) -> DataFrame:
    """One row: the relationship, all child rows and those without a parent."""
    marked = key_counts(child, rel, parent)
    return marked.agg(
        F.lit(rel.child_table).alias("child_table"),
        F.lit(rel.child_column).alias("child_column"),
        F.lit(rel.parent_table).alias("parent_table"),
        F.lit(rel.parent_column).alias("parent_column"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_orphan"), F.col("_rows"))), F.lit(0)).alias("orphans"),
    )


def require_no_orphans(counts: DataFrame) -> DataFrame:
    """Gate over ``orphan_count`` rows: raise naming the child column and its
    orphan count if any relationship has orphans, else return the counts.

    This is the one operator that runs an action, since a gate must decide.
    """
    bad = counts.filter(F.col("orphans") > 0).select("child_table", "child_column", "orphans").collect()
    if bad:
        detail = ", ".join(f"{r.child_table}.{r.child_column}: {r.orphans} orphans" for r in bad)
        raise OrphanError(f"foreign keys without a parent: {detail}")
    return counts
