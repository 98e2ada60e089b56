"""Persisted layers: Bronze ingest and the full Bronze -> Silver -> Gold refresh.

Every table is written as a whole and read back from storage before the next
step uses it, so each layer starts from files instead of the lineage of the one
before.  A full refresh writes to a new folder, and readers turn to it only once
all of it is there.  Folders of earlier refreshes stay, for readers that are not
done with them; remove them by the storage's own rules.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.plans import analyses, gold, silver
from tillroll.plans.lake import StoredLake
from tillroll.plans.standardize import (
    standardize_categories,
    standardize_claims,
    standardize_products,
    standardize_sales,
    standardize_stores,
)
from tillroll.sources.layers import current_version, read_table, switch_to, write_table
from tillroll.sources.raw import EXTRACTS, extract_files, read_extract

# Layer table name of each raw extract.
LAYER_TABLE = {
    "categories": "category",
    "products": "products",
    "stores": "stores",
    "sale_txns": "sales",
    "warranty_claims": "warranty",
}


# Layer and name of the table that lists what a refresh stored.
REFRESH_REPORT = ("reports", "refresh")
# Layer and name of the table that lists the extract files and the year of the
# product ages that a refresh was made from.
REFRESH_SOURCES = ("reports", "refresh_sources")
# Each refresh writes to a new folder; this pointer names the last whole one.
REFRESHES = "refreshes"


def _sources(spark: SparkSession, source_dir: str, as_of: dt.date | str | None) -> DataFrame:
    return extract_files(spark, source_dir).withColumn("age_year", F.year(gold.as_of_column(as_of)))


def current_refresh(spark: SparkSession, root: str) -> str | None:
    """Folder with the layers of the last whole refresh under ``root``, if there was one."""
    version = current_version(spark, root, REFRESHES)
    return version and os.path.join(root, REFRESHES, version)


def fitting_refresh(spark: SparkSession, source_dir: str, root: str, as_of: dt.date | str | None = None) -> str | None:
    """The same folder, if that refresh was made from the extracts as they are
    now, with the product ages of ``as_of``."""
    folder = current_refresh(spark, root)
    if folder is None:
        return None
    stored = read_table(spark, folder, *REFRESH_SOURCES).withColumn("side", F.lit(1))
    now = _sources(spark, source_dir, as_of).withColumn("side", F.lit(-1))
    sides = stored.unionByName(now).groupBy("path", "length", "modificationTime", "age_year").agg(F.sum("side").alias("side"))
    return folder if sides.where("side != 0").isEmpty() else None


def _count(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(*[F.lit(v).alias(k) for k, v in labels.items()], F.count(F.lit(1)).alias("row_count"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_ingest(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Copy each extract unchanged to ``<root>/bronze/<extract>``; one row per
    extract with the number of rows written."""
    counts = []
    for name in EXTRACTS:
        stored = write_table(read_extract(spark, source_dir, name), root, "bronze", name)
        counts.append(_count(stored, table_name=name))
    return _union(counts)


def six_analyses(
    category: DataFrame, products: DataFrame, sales: DataFrame, stores: DataFrame, warranty: DataFrame, root: str
) -> dict[str, DataFrame]:
    """Store the standard analyses over the Gold tables, with their default parameters, under ``analyses``."""
    # Stored first, so that the momentum adds up days instead of all sale lines again.
    daily = write_table(analyses.daily_revenue(sales), root, "analyses", "daily_revenue")
    answers = {
        "category_revenue": analyses.category_revenue(sales, products, category),
        "store_vs_region": analyses.store_vs_region(stores),
        "product_age_performance": analyses.product_age_performance(sales, products),
        "early_failure_risk": analyses.early_failure_risk(sales, warranty),
        "revenue_momentum": analyses.revenue_momentum(daily),
    }
    return {"daily_revenue": daily} | {name: write_table(df, root, "analyses", name) for name, df in answers.items()}


# The column of each analysis whose sum a report checks.
CONTROL_COLUMN = {
    "category_revenue": "total_revenue",
    "store_vs_region": "total_store_revenue",
    "product_age_performance": "total_revenue",
    "early_failure_risk": "early_failures",
    "daily_revenue": "daily_revenue",
    "revenue_momentum": "rolling_7_day_revenue",
}


def store_analyses(lake: StoredLake, root: str) -> DataFrame:
    """Answer the six analyses from the stored Gold tables of ``lake`` and store them; one row per answer."""
    answers = six_analyses(lake.gold_category, lake.gold_products, lake.gold_lines, lake.gold_stores, lake.gold_warranty, root)
    return _union(
        [
            df.agg(
                F.lit(name).alias("analysis"), F.count(F.lit(1)).alias("row_count"), money_sum(CONTROL_COLUMN[name]).alias("control_total")
            )
            for name, df in answers.items()
        ]
    )


@dataclass
class RefreshResult:
    """The per-table row counts of a refresh and the analyses over its Gold."""

    tables: DataFrame
    analyses: dict[str, DataFrame]


def full_refresh(
    spark: SparkSession, source_dir: str, root: str, as_of: dt.date | str | None = None
) -> RefreshResult:
    """Rebuild Bronze, Silver and Gold in layer order in a new folder under
    ``root``, run the six analyses on the stored Gold and store them under
    ``analyses`` there, then make that folder the current one."""
    version = uuid.uuid4().hex
    lake_root, root = root, os.path.join(root, REFRESHES, version)
    as_of = as_of or spark.range(1).select(F.current_date()).first()[0]
    # Listed before the extracts are read, so files that arrive meanwhile count as new.
    sources = _sources(spark, source_dir, as_of).checkpoint()
    bronze = {
        LAYER_TABLE[name]: write_table(read_extract(spark, source_dir, name), root, "bronze", name)
        for name in EXTRACTS
    }

    s_category = write_table(silver.silver_category(standardize_categories(bronze["category"])), root, "silver", "category")
    s_stores = write_table(silver.silver_stores(standardize_stores(bronze["stores"])), root, "silver", "stores")
    s_products = write_table(
        silver.silver_products(standardize_products(bronze["products"]), s_category), root, "silver", "products"
    )
    s_sales = write_table(
        silver.silver_sales(standardize_sales(bronze["sales"]), s_products, s_stores), root, "silver", "sales"
    )
    s_warranty = write_table(
        silver.silver_warranty(standardize_claims(bronze["warranty"]), s_sales), root, "silver", "warranty"
    )

    g_category = write_table(s_category, root, "gold", "category")
    g_products = write_table(gold.gold_products(s_products, as_of), root, "gold", "products")
    g_sales = write_table(gold.gold_sales(s_sales, s_products), root, "gold", "sales")
    g_stores = write_table(gold.gold_stores(s_stores, g_sales), root, "gold", "stores")
    g_warranty = write_table(gold.gold_warranty(s_warranty, g_sales), root, "gold", "warranty")

    layers = {
        "bronze": bronze,
        "silver": {
            "category": s_category,
            "products": s_products,
            "stores": s_stores,
            "sales": s_sales,
            "warranty": s_warranty,
        },
        "gold": {
            "category": g_category,
            "products": g_products,
            "stores": g_stores,
            "sales": g_sales,
            "warranty": g_warranty,
        },
    }
    report = _union(
        [_count(df, layer=layer, table_name=table) for layer, tables in layers.items() for table, df in tables.items()]
    )

    stored = six_analyses(g_category, g_products, g_sales, g_stores, g_warranty, root)
    tables = write_table(report, root, *REFRESH_REPORT)
    write_table(sources, root, *REFRESH_SOURCES)
    switch_to(spark, lake_root, REFRESHES, version)
    return RefreshResult(tables=tables, analyses=stored)
