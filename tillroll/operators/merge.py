"""Latest-wins merge of a batch into a keyed table.

Plain Parquet has no row-level MERGE, so a merge rewrites the table: the
current rows and the batch are unioned and one row per key survives by the
same total order Silver uses.  Merging a batch twice adds only exact copies,
which the dedupe removes again, so re-running a batch changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import any_null, dedupe_by_key


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key over ``current`` plus ``batch``; the first by ``order`` wins.

    ``current`` already holds one row per key, and its keys are never NULL.
    Only keys the batch touches can change, so the rest of the table passes
    through an anti join untouched and only the touched keys are deduped:
    the sort covers the batch and its matches, not the whole table.
    """
    if current is None:
        return dedupe_by_key(batch, keys, order)
    batch = batch.select(*current.columns)
    # Said to both joins below, so that they read one shuffle of the table instead of one each.
    current = current.filter(~any_null(keys))
    touched = batch.select(*keys).distinct()
    untouched = current.join(touched, list(keys), "left_anti")
    contested = current.join(touched, list(keys), "left_semi").unionByName(batch)
    return untouched.unionByName(dedupe_by_key(contested, keys, order))


class AlternatingTable:
    """A table rewritten once per batch into two alternating slots.

    Batch ``n`` reads slot ``(n - 1) % 2`` and overwrites slot ``n % 2``, so a
    rewrite never reads the folder it replaces, and a batch replayed after a
    stop reads the same committed input and rewrites the same slot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def slot(self, batch_id: int) -> str:
        return os.path.join(self.path, f"slot={batch_id % 2}")

    def previous(self, batch_id: int) -> DataFrame | None:
        if batch_id <= 0:
            return None
        return self.spark.read.parquet(self.slot(batch_id - 1))

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        target = self.slot(batch_id)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)
