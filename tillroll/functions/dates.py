"""Strict date parsing from raw text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, tried in this order: ISO first, then day-first.
ISO_DATE = "yyyy-MM-dd"
DAY_FIRST_DATE = "dd-MM-yyyy"
DEFAULT_DATE_FORMATS: tuple[str, ...] = (ISO_DATE, DAY_FIRST_DATE)

# A pattern letter run becomes a fixed-width digit run; other characters are literal.
_FORMAT_DIGITS = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def _format_regex(fmt: str) -> str:
    out = fmt
    for token, rx in _FORMAT_DIGITS.items():
        out = out.replace(token, rx)
    return "^" + out + "$"


def strict_date(c: Column, fmt: str) -> Column:
    """Parse ``c`` with one layout; any other width, separator, padding or an
    impossible day gives NULL instead of an error."""
    return F.when(c.rlike(_format_regex(fmt)), F.try_to_date(c, fmt))


def parse_date(c: Column | str, formats: Sequence[str] = DEFAULT_DATE_FORMATS) -> Column:
    """First layout that parses the untrimmed text wins; otherwise NULL.

    A column that is already a date passes through unchanged.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[strict_date(col, f) for f in formats])


def date_layout(c: Column | str) -> Column:
    """Classify raw date text as 'iso', 'day_first', 'missing' or 'unparsable'."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.isNull(), F.lit("missing"))
        .when(strict_date(col, ISO_DATE).isNotNull(), F.lit("iso"))
        .when(strict_date(col, DAY_FIRST_DATE).isNotNull(), F.lit("day_first"))
        .otherwise(F.lit("unparsable"))
    )
