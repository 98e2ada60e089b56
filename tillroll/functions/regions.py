"""Country to sales region lookup."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales regions and the standardized country values that belong to them.
# 'unknown' is the fill value for a missing country.
REGION_COUNTRIES: dict[str, tuple[str, ...]] = {
    "APAC": ("australia", "china", "japan", "singapore", "south korea", "taiwan", "thailand"),
    "EU": ("austria", "france", "germany", "italy", "netherlands", "spain", "united kingdom"),
    "NA": ("canada", "mexico", "united states"),
    "SA": ("colombia",),
    "ME": ("uae",),
    "UNKNOWN": ("unknown",),
}


def country_to_region(mapping: dict[str, tuple[str, ...]] = REGION_COUNTRIES) -> dict[str, str]:
    return {country: region for region, countries in mapping.items() for country in countries}


def store_region(country: Column | str, mapping: dict[str, tuple[str, ...]] = REGION_COUNTRIES) -> Column:
    """Exact lookup of the country value; any other value gives NULL.

    The map is a literal, so the lookup is a constant-folded expression with no
    join.
    """
    col = F.col(country) if isinstance(country, str) else country
    pairs = country_to_region(mapping)
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs.items()))
    return F.try_element_at(lookup, col)
