"""Quality profiles over the five standardized or Silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_layout
from tillroll.operators.cleaning import lowercase_columns
from tillroll.operators.integrity import Relationship, orphan_count
from tillroll.operators.profiling import (
    duplicate_conflicts as _duplicate_conflicts,
    duplicate_key_count as _duplicate_key_count,
    duplicate_row_count as _duplicate_row_count,
    null_counts as _null_counts,
    profile_table as _profile_table,
    quality_report as _quality_report,
)
from tillroll.plans.standardize import standard_columns

TABLES = ("categories", "products", "stores", "sales", "warranty")
PRIMARY_KEYS = {
    "categories": "category_id",
    "products": "product_id",
    "stores": "store_id",
    "sales": "sale_id",
    "warranty": "claim_id",
}
DEDUPE_KEYS = {
    "categories": ("category_id",),
    "products": ("product_id",),
    "stores": ("store_id",),
    "sales": ("sale_id", "product_id"),
    "warranty": ("claim_id",),
}
# Raw columns that standardization parses into dates or numbers.
PARSED_COLUMNS = {
    "products": ("launch_date", "price"),
    "sale_txns": ("sale_date", "quantity"),
    "warranty_claims": ("claim_date",),
}
DATE_COLUMNS = {"products": "launch_date", "sale_txns": "sale_date", "warranty_claims": "claim_date"}

RELATIONSHIPS = (
    Relationship("products", "category_id", "categories", "category_id"),
    Relationship("sales", "store_id", "stores", "store_id"),
    Relationship("sales", "product_id", "products", "product_id"),
    Relationship("warranty", "sale_id", "sales", "sale_id"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per column of each of the five tables."""
    return _union([_null_counts(tables[t], t) for t in TABLES])


def duplicate_row_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and surplus whole-row copies of each table."""
    return _union([_duplicate_row_count(tables[t], t) for t in TABLES])


def duplicate_key_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct and surplus primary-key values of each table."""
    return _union([_duplicate_key_count(tables[t], t, PRIMARY_KEYS[t]) for t in TABLES])


def orphan_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows and orphans of the four relationships, parents taken from ``tables``."""
    return _union([orphan_count(tables[r.child_table], r, tables[r.parent_table]) for r in RELATIONSHIPS])


def duplicate_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated and conflicting dedupe keys of each table, ``loaded_at`` ignored."""
    return _union([_duplicate_conflicts(tables[t], t, DEDUPE_KEYS[t], ignore=("loaded_at",)) for t in TABLES])


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The long profile of all five tables, relationships checked against the
    given parents."""
    parts = []
    for t in TABLES:
        fks = [(r, tables[r.parent_table]) for r in RELATIONSHIPS if r.child_table == t]
        parts.append(_profile_table(tables[t], t, PRIMARY_KEYS[t], fks))
    return _union(parts)


def quality_report(profile: DataFrame) -> DataFrame:
    """Findings of a profile: warnings per non-zero check or one all-clear row per table."""
    return _quality_report(profile)


def quality_before_after(standardized: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Profiles of the standardized and the Silver tables, labelled by stage."""
    before = profile_tables(standardized).withColumn("stage", F.lit("standardized"))
    after = profile_tables(silver).withColumn("stage", F.lit("silver"))
    return before.unionByName(after).select("stage", "table_name", "check_name", "column_name", "violations")


def silver_as_profile_tables(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Silver tables under the profile's table names."""
    return {
        "categories": silver["category"],
        "products": silver["products"],
        "stores": silver["stores"],
        "sales": silver["sales"],
        "warranty": silver["warranty"],
    }


def parse_failure_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per parsed column: all rows, raw NULLs, raw values present (empty text
    included) that standardization turns into NULL, and parsed values.

    The raw text and its standardized value sit in one projection, so each
    extract is scanned once for all of its parsed columns.
    """
    parts = []
    for extract, columns in PARSED_COLUMNS.items():
        df = lowercase_columns(raw[extract])
        rules = standard_columns(extract)
        side = df.select(*[F.col(c).alias(f"_raw_{c}") for c in columns], *[rules[c].alias(c) for c in columns])
        wide = side.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(f"_raw_{c}").isNull()).alias(f"_nulls_{c}") for c in columns],
            *[F.count_if(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()).alias(f"_bad_{c}") for c in columns],
            *[F.count_if(F.col(c).isNotNull()).alias(f"_ok_{c}") for c in columns],
        )
        for c in columns:
            parts.append(
                wide.select(
                    F.lit(extract).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col("_rows").alias("rows"),
                    F.col(f"_nulls_{c}").alias("raw_nulls"),
                    F.col(f"_bad_{c}").alias("unparsable"),
                    F.col(f"_ok_{c}").alias("parsed"),
                )
            )
    return _union(parts)


def date_format_mix(raw: dict[str, DataFrame]) -> DataFrame:
    """How each raw date column splits between ISO, day-first, unparsable and
    missing values; the classes sum to the row count."""
    parts = []
    for extract, column in DATE_COLUMNS.items():
        df = lowercase_columns(raw[extract]).select(date_layout(column).alias("_layout"))
        parts.append(
            df.agg(
                F.lit(extract).alias("table_name"),
                F.lit(column).alias("column_name"),
                *[F.count_if(F.col("_layout") == F.lit(k)).alias(k) for k in ("iso", "day_first", "unparsable", "missing")],
            )
        )
    return _union(parts)
