"""Text normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(c: Column | str) -> Column:
    """Cut leading and trailing spaces (not tabs) and lower-case.

    NULL stays NULL and an all-space value becomes the empty string, which is a
    value, not a missing one.  Non-text input is cast to text by Spark's
    implicit casts; an explicit cast of a text column would only slow the
    projection down.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))
