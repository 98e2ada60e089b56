"""Joins of many rows to a table with one row per key, when some keys are hot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def join_to_keys(rows: DataFrame, column: str, keys: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``rows`` to ``keys`` where ``rows.column`` equals ``keys.key``; a NULL matches nothing.

    The names must differ, and ``key`` is dropped from the result.  Adaptive
    execution splits a partition that a hot key makes too large, but only if
    both sides are shuffled right before the join.  A table that was just
    deduplicated or counted by the same key would skip that shuffle and keep a
    window or an aggregate in between.  Wrapped in a struct, the join key is a
    new one to Spark, so it always shuffles.  The hash of a text key comes first:
    large tables are sorted before they are merged, and numbers compare faster.
    A small table is broadcast as in any other join.
    """
    keys = keys.filter(F.col(key).isNotNull())
    same = F.struct(rows[column]) == F.struct(keys[key])
    if rows.schema[column].dataType == StringType():
        same = (F.xxhash64(rows[column]) == F.xxhash64(keys[key])) & same
    return rows.join(keys, same, how).drop(key)
