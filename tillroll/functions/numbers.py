"""Numbers pulled out of free text such as ``'USD 1,299.00'`` or ``'-2 pcs'``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Wide enough for any realistic amount and exact for up to 18 decimal places.
PARSE_DECIMAL = DecimalType(38, 18)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_decimal(c: Column | str, keep_sign: bool = True) -> Column:
    """Keep only digits and dots and read the rest as an exact decimal.

    A minus sign that comes before the first digit makes the value negative
    (``keep_sign=False`` drops it).  Nothing left, or more than one dot, gives
    NULL rather than an error.
    """
    text = _col(c)
    digits = F.regexp_replace(text, "[^0-9.]", "")
    value = digits.try_cast(PARSE_DECIMAL)
    if not keep_sign:
        return value
    negative = text.rlike("^[^0-9]*-")
    return F.when(negative, -value).otherwise(value)


def extract_double(c: Column | str) -> Column:
    """``extract_decimal`` for numbers of any length, as the nearest double."""
    text = _col(c)
    value = F.regexp_replace(text, "[^0-9.]", "").try_cast("double")
    return F.when(text.rlike("^[^0-9]*-"), -value).otherwise(value)


def extract_int(c: Column | str, keep_sign: bool = True) -> Column:
    """``extract_decimal`` truncated toward zero to an int; NULL on overflow."""
    return extract_decimal(c, keep_sign).try_cast("int")


def lenient_int(c: Column | str) -> Column:
    """Parse through double, so ``'3.9'`` is 3 and ``'-3.9'`` is -3; junk and
    overflow give NULL."""
    return _col(c).try_cast("double").try_cast("int")


def safe_cast(c: Column | str, dtype: DataType | str) -> Column:
    """Cast to any type, NULL when the value does not fit."""
    return _col(c).try_cast(dtype)
