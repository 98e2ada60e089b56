"""Layer storage: one Parquet table per ``<root>/<layer>/<table>``.

Writes replace the table as a whole, so a rerun after a stop leaves the same
contents.  Reading the table back right after writing cuts the lineage, so
later steps start from stored files instead of recomputing earlier layers.

Tables that must change together go to a new folder each time, and a pointer
tells readers which folder is current.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def layer_path(root: str, layer: str, table: str) -> str:
    """Folder of one table of one layer."""
    return os.path.join(root, layer, table)


def write_table(
    df: DataFrame,
    root: str,
    layer: str,
    table: str,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite ``<root>/<layer>/<table>`` with ``df`` and return the stored table."""
    path = layer_path(root, layer, table)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """Read one stored table of a layer."""
    return spark.read.parquet(layer_path(root, layer, table))


def has_table(spark: SparkSession, root: str, layer: str, table: str) -> bool:
    """Whether the table has been stored."""
    try:
        read_table(spark, root, layer, table)
    except AnalysisException:
        return False
    return True


def switch_to(spark: SparkSession, root: str, pointer: str, version: str) -> None:
    """Make ``version`` the one that ``pointer`` names.

    Each switch adds one small file, which readers see whole or not at all.
    """
    row = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("since"))
    row.coalesce(1).write.mode("append").parquet(layer_path(root, "current", pointer))


def current_version(spark: SparkSession, root: str, pointer: str) -> str | None:
    """The version that ``pointer`` was last switched to, if any."""
    if not has_table(spark, root, "current", pointer):
        return None
    return read_table(spark, root, "current", pointer).agg(F.max_by("version", "since")).first()[0]
