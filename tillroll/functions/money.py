"""Exact money arithmetic.

Amounts are multiplied and summed as decimals so results never depend on row
order; they become doubles only at the edge of a table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Line totals: exact to 1/10000 of the currency unit.
MONEY = DecimalType(27, 4)
# Unit prices before they are multiplied: the widest scale whose product with a
# quantity of up to ten digits is still exact.
UNIT_PRICE = DecimalType(27, 10)
# Aggregated money: room for sums over trillions of lines.
MONEY_TOTAL = DecimalType(38, 4)
CENTS = DecimalType(30, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Read an amount (double or decimal) as an exact decimal.

    A double written from a decimal converts back through its shortest text
    form, so ``6.5`` is exactly 6.50 again.  Amounts of 1e23 or more are NULL.
    """
    return _col(c).try_cast(MONEY)


def money_to_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def money_sum(c: Column | str) -> Column:
    """Exact sum of an amount column, skipping NULLs; NULL when all are NULL."""
    return F.sum(money(c)).cast(MONEY_TOTAL).cast("double")


def money_avg(c: Column | str) -> Column:
    """Exact mean of an amount column as a double."""
    return F.avg(money(c)).cast("double")


def round_half_up_cents(c: Column | str) -> Column:
    """Round a double amount half-up to cents.

    Cutting the double at nine decimals first absorbs binary error, so a mean
    of 10.005 rounds up to 10.01, while 10.0045 gives 10.00.
    """
    return F.round(_col(c).try_cast(DecimalType(38, 9)), 2).try_cast(CENTS)
