"""Tables stored in slices, so that a batch rewrites only those it touches.

Each slice is a folder of its own.  Replacing slices is Spark's dynamic
partition overwrite, which leaves the folders of all others alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SLICE, _ROW = "_slice", "_is_row"
# Rows may bring this column; those where it is false are stored, but hidden from readers.
SHOWN = _ROW


def key_bucket(key: str, buckets: int) -> Callable[[], Column]:
    """Slices of about equal size by a hash of ``key``."""
    return lambda: F.pmod(F.hash(key), F.lit(buckets)).cast("string")


def calendar_month(date: str) -> Callable[[], Column]:
    """One slice per month, and one for rows without a date."""
    return lambda: F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("undated"))


class SlicedTable:
    """A Parquet table under ``path``, sliced by ``slice_of``."""

    def __init__(self, spark: SparkSession, path: str, slice_of: Callable[[], Column]):
        self.spark, self.path, self.slice_of = spark, path, slice_of

    def slices(self, rows: DataFrame) -> list[str]:
        """The slices that ``rows`` lie in; there are only as many as buckets or months."""
        return sorted(r[0] for r in rows.select(self.slice_of()).distinct().collect())

    def read(self, only: list[str] | None = None, without: list[str] | None = None, hidden: bool = False) -> DataFrame:
        """The stored rows, of some slices or without some; other slices are not read.

        With ``hidden``, hidden rows come too.
        """
        stored = self.spark.read.option("inferPartitionColumns", "false").schema(self._schema()).parquet(self.path)
        if only is not None:
            stored = stored.filter(F.col(_SLICE).isin(only))
        if without:
            stored = stored.filter(~F.col(_SLICE).isin(without))
        return stored.filter(F.col(_ROW).isNotNull() if hidden else F.col(_ROW)).drop(_SLICE, _ROW)

    def _schema(self):
        # Stated, as Spark would read bucket numbers as integers.
        return self.spark.read.parquet(self.path).drop(_SLICE).schema.add(_SLICE, "string")

    def write(self, rows: DataFrame, gathered: bool = False) -> DataFrame:
        """Store the whole table, replacing any earlier one.

        Rows are gathered by slice first, for few files per slice.  Say
        ``gathered`` if they already lie together in parts of slices, such as days of months.
        """
        # The mark leaves a file to read the columns from, even without rows.
        marked = self._marked(rows, ["none"])
        (marked if gathered else marked.hint("rebalance", _SLICE)).write.mode("overwrite").partitionBy(_SLICE).parquet(self.path)
        return self.read()

    def replace(self, rows: DataFrame, slices: list[str]) -> None:
        """Replace ``slices`` by ``rows``, which must not be read from this table.

        Each slice gets a mark besides its rows, for one without any rows
        would otherwise keep its old ones.
        """
        if not slices:
            return
        new = self._marked(rows, slices).hint("rebalance", _SLICE)
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_SLICE).parquet(self.path)

    def _marked(self, rows: DataFrame, slices: list[str]) -> DataFrame:
        marks = self.spark.createDataFrame([(s, None) for s in slices], f"{_SLICE} string, {_ROW} boolean")
        sliced = rows.withColumns({_SLICE: self.slice_of(), _ROW: F.col(_ROW) if _ROW in rows.columns else F.lit(True)})
        return sliced.unionByName(marks, allowMissingColumns=True)
