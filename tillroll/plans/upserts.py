"""Batch merges into Silver sales and Silver warranty.

The merged state holds the latest version of every key *before* foreign keys
and fills are applied, so the outcome never depends on how the input was
split: a later version replaces an earlier one even when it turns out to be
an orphan, and an earlier version arriving late can never come back.  Silver
is the state, filled and with orphans dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.integrity import drop_orphans
from tillroll.operators.merge import AlternatingTable, merge_latest
from tillroll.plans.silver import (
    CLAIM_ORDER,
    SALE_ORDER,
    claim_candidates,
    finish_claims,
    finish_sales,
    sale_candidates,
)
from tillroll.plans.standardize import standardize_claims, standardize_sales
from tillroll.sources.layers import write_table


def silver_sales_from_state(state: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Silver sales from the merged state: quantities filled, orphans dropped."""
    df = drop_orphans(finish_sales(state), "product_id", products, "product_id")
    return drop_orphans(df, "store_id", stores, "store_id")


def silver_warranty_from_state(state: DataFrame, sales: DataFrame) -> DataFrame:
    """Silver claims from the merged state: flagged, filled, orphans dropped."""
    return drop_orphans(finish_claims(state), "sale_id", sales, "sale_id")


class SalesMerge:
    """Merge raw sale-line batches into ``<root>/silver/sales``."""

    def __init__(self, spark: SparkSession, root: str, products: DataFrame, stores: DataFrame):
        self.spark = spark
        self.root = root
        self.products = products
        self.stores = stores
        self.state = AlternatingTable(spark, os.path.join(root, "state", "sales_latest"))

    def merge(self, raw_batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge one batch; returns the stored Silver sales table."""
        candidates = sale_candidates(standardize_sales(raw_batch))
        state = self.state.write(
            merge_latest(self.state.previous(batch_id), candidates, ["sale_id", "product_id"], SALE_ORDER), batch_id
        )
        return write_table(silver_sales_from_state(state, self.products, self.stores), self.root, "silver", "sales")


class ClaimsMerge:
    """Merge raw claim batches into ``<root>/silver/warranty``."""

    def __init__(self, spark: SparkSession, root: str, sales: DataFrame):
        self.spark = spark
        self.root = root
        self.sales = sales
        self.state = AlternatingTable(spark, os.path.join(root, "state", "claims_latest"))

    def merge(self, raw_batch: DataFrame, batch_id: int) -> DataFrame:
        candidates = claim_candidates(standardize_claims(raw_batch))
        state = self.state.write(
            merge_latest(self.state.previous(batch_id), candidates, ["claim_id"], CLAIM_ORDER), batch_id
        )
        return write_table(silver_warranty_from_state(state, self.sales), self.root, "silver", "warranty")


def arrival_years(raw: DataFrame) -> list[int]:
    """The calendar years of ``loaded_at`` (in the session's time zone) present in the input, in order.

    A bounded list (one value per year), used to replay the input as one
    batch per year of arrival.
    """
    # Spark takes the years, so they agree with the filter below in any time zone.
    bounds = raw.agg(F.year(F.min("loaded_at")).alias("first"), F.year(F.max("loaded_at")).alias("last")).first()
    if bounds["first"] is None:
        return []
    return list(range(bounds["first"], bounds["last"] + 1))


def batches_by_arrival_year(raw: DataFrame) -> list[DataFrame]:
    """The input split into one batch per calendar year of arrival, after one of the rows without an arrival time."""
    year = F.year(F.col("loaded_at"))
    return [raw.filter(year.isNull()), *[raw.filter(year == y) for y in arrival_years(raw)]]
