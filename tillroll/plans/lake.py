"""Lazy access to every layer of the retail lake from the raw extracts.

``RetailLake(spark, source_dir)`` builds each table on first use and keeps
the DataFrame, so a job that needs Silver sales twice shares one plan.
Nothing runs until an action; Catalyst sees the whole job at once and prunes
columns down to the raw scans.

Jobs that persist layers use ``tillroll.plans.refresh`` instead, which writes
each layer and reads it back before the next.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import gold, silver
from tillroll.plans.standardize import (
    standardize_categories,
    standardize_claims,
    standardize_products,
    standardize_sales,
    standardize_stores,
)
from tillroll.sources.layers import read_table
from tillroll.sources.raw import read_extract


class RetailLake:
    """Raw, standardized, Silver and Gold tables derived from one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.source_dir, name)

    # Standardized -----------------------------------------------------------
    @cached_property
    def std_categories(self) -> DataFrame:
        return standardize_categories(self.raw("categories"))

    @cached_property
    def std_products(self) -> DataFrame:
        return standardize_products(self.raw("products"))

    @cached_property
    def std_stores(self) -> DataFrame:
        return standardize_stores(self.raw("stores"))

    @cached_property
    def std_sales(self) -> DataFrame:
        return standardize_sales(self.raw("sale_txns"))

    @cached_property
    def std_claims(self) -> DataFrame:
        return standardize_claims(self.raw("warranty_claims"))

    def standardized(self) -> dict[str, DataFrame]:
        """The five standardized tables under their profile names."""
        return {
            "categories": self.std_categories,
            "products": self.std_products,
            "stores": self.std_stores,
            "sales": self.std_sales,
            "warranty": self.std_claims,
        }

    # Silver -----------------------------------------------------------------
    @cached_property
    def silver_category(self) -> DataFrame:
        return silver.silver_category(self.std_categories)

    @cached_property
    def products_before_fk(self) -> DataFrame:
        return silver.products_before_fk(self.std_products)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.std_products, self.silver_category)

    @cached_property
    def silver_stores(self) -> DataFrame:
        return silver.silver_stores(self.std_stores)

    @cached_property
    def sales_before_fk(self) -> DataFrame:
        return silver.sales_before_fk(self.std_sales)

    @cached_property
    def silver_sales(self) -> DataFrame:
        return silver.silver_sales(self.std_sales, self.silver_products, self.silver_stores)

    def store_sales(self) -> None:
        """Store Silver sales, for jobs that read them several times: claims
        are compared with them, and each time would clean all lines again.
        Call it before any table made from them is used."""
        self.silver_sales = self.silver_sales.checkpoint()

    @cached_property
    def claims_before_fk(self) -> DataFrame:
        return silver.claims_before_fk(self.std_claims)

    @cached_property
    def silver_warranty(self) -> DataFrame:
        return silver.silver_warranty(self.std_claims, self.silver_sales)

    def silver(self) -> dict[str, DataFrame]:
        return {
            "category": self.silver_category,
            "products": self.silver_products,
            "stores": self.silver_stores,
            "sales": self.silver_sales,
            "warranty": self.silver_warranty,
        }

    # Gold -------------------------------------------------------------------
    @cached_property
    def gold_category(self) -> DataFrame:
        return self.silver_category

    @cached_property
    def gold_lines(self) -> DataFrame:
        """Gold sales without the same-day trailing sum, fully lazy."""
        return gold.gold_lines(self.silver_sales, self.silver_products)

    @cached_property
    def gold_sales(self) -> DataFrame:
        """The Gold sales table; building it runs a checkpoint job."""
        # Stored first, as the lines are counted and then read again.
        return gold.gold_sales(self.silver_sales.checkpoint(), self.silver_products)

    @cached_property
    def gold_products(self) -> DataFrame:
        return gold.gold_products(self.silver_products, self.as_of)

    @cached_property
    def gold_stores(self) -> DataFrame:
        return gold.gold_stores(self.silver_stores, self.gold_lines)

    @cached_property
    def gold_warranty(self) -> DataFrame:
        return gold.gold_warranty(self.silver_warranty, self.gold_lines)

    def gold(self) -> dict[str, DataFrame]:
        return {
            "category": self.gold_category,
            "products": self.gold_products,
            "stores": self.gold_stores,
            "sales": self.gold_sales,
            "warranty": self.gold_warranty,
        }


class StoredLake(RetailLake):
    """A lake whose Gold tables are read as a refresh stored them under ``root``."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str):
        super().__init__(spark, source_dir)
        self.root = root

    def store_sales(self) -> None:
        """Gold is stored already."""

    def _stored(self, table: str) -> DataFrame:
        return read_table(self.spark, self.root, "gold", table)

    @cached_property
    def gold_category(self) -> DataFrame:
        return self._stored("category")

    @cached_property
    def gold_lines(self) -> DataFrame:
        return self._stored("sales")

    @cached_property
    def gold_sales(self) -> DataFrame:
        return self._stored("sales")

    @cached_property
    def gold_products(self) -> DataFrame:
        return self._stored("products")

    @cached_property
    def gold_stores(self) -> DataFrame:
        return self._stored("stores")

    @cached_property
    def gold_warranty(self) -> DataFrame:
        return self._stored("warranty")
