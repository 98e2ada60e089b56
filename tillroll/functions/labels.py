"""Threshold labels for quantities, revenue and prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line revenue buckets, checked top-down with strict '>'; below zero is 'negative'.
REVENUE_BUCKETS: tuple[tuple[float, str], ...] = ((3000, "high"), (750, "medium"), (0, "low"))
# Unit price buckets, checked top-down with strict '>'.
PRICE_BUCKETS: tuple[tuple[float, str], ...] = ((1500, "premium"), (500, "midrange"), (0, "budget"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_label(
    c: Column | str,
    thresholds: Sequence[tuple[float, str]],
    negative_label: str | None = None,
) -> Column:
    """First label whose threshold the value strictly exceeds.

    Values below zero get ``negative_label`` when given; zero, NULL and values
    under every threshold get NULL.
    """
    col = _col(c)
    expr = None
    for bound, label in thresholds:
        cond = col > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if negative_label is not None:
        expr = expr.when(col < 0, F.lit(negative_label))
    return expr


def txn_type(quantity: Column | str) -> Column:
    """'sale' for a positive quantity, 'return' for a negative one, else NULL."""
    q = _col(quantity)
    return F.when(q > 0, F.lit("sale")).when(q < 0, F.lit("return"))


def revenue_bucket(revenue: Column | str) -> Column:
    return threshold_label(revenue, REVENUE_BUCKETS, negative_label="negative")


def price_bucket(price: Column | str) -> Column:
    return threshold_label(price, PRICE_BUCKETS)
