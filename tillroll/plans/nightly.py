"""Bring stored Silver and Gold up to date with one batch of new sale lines and claims.

Besides Silver and Gold, the lake keeps the latest version of every claim as it
was before its foreign key was checked, and the latest version of every sale
line that Silver leaves out, hidden among the lines of Silver.  So a claim that
arrives before its sale waits there, and earlier raw rows are never read again.

Sale lines are stored by month of sale.  A batch rewrites only the months that
hold its lines or their earlier versions.

A batch is first prepared in a folder of its own and then published:

1. Preparing reads the stored tables and changes none.  A stopped run starts
   over from the same tables.
2. Publishing copies the prepared slices and tables into place.  A stopped run
   copies all of them again.

A published batch is not applied again; the same rows under another name
change nothing, as the latest version of each key is already stored.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import dedupe_by_key
from tillroll.operators.integrity import mark_orphans
from tillroll.operators.merge import merge_latest
from tillroll.plans import gold
from tillroll.plans.silver import CLAIM_ORDER, SALE_ORDER, claim_candidates, finish_sales, sale_candidates
from tillroll.plans.standardize import standardize_claims, standardize_sales
from tillroll.plans.upserts import silver_warranty_from_state
from tillroll.sources.layers import has_table, read_table, write_table
from tillroll.sources.slices import SHOWN, SlicedTable, calendar_month, key_bucket

SALE_KEY, CLAIM_KEY = ("sale_id", "product_id"), ("claim_id",)

# A bucket of claims for so many sale lines, when the tables are first built.
BUCKET_LINES = 5_000_000


def compare_versions(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with the keys ``inserted``, ``changed`` and ``removed`` between two versions of a table."""
    version = lambda df, name: df.select(*keys, F.struct(*[c for c in after.columns if c not in keys]).alias(name))
    both = version(before, "_old").join(version(after, "_new"), list(keys), "full")
    return both.agg(
        F.count_if(F.col("_old").isNull()).alias("inserted"),
        F.count_if(F.col("_old").isNotNull() & F.col("_new").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed"),
        F.count_if(F.col("_new").isNull()).alias("removed"),
    )


class NightlyLake:
    """Silver and Gold of sales and claims under ``root``, kept current batch by batch.

    ``products`` and ``stores`` are the Silver tables, which stay as they are.
    """

    def __init__(self, spark: SparkSession, root: str, products: DataFrame, stores: DataFrame):
        self.spark, self.root, self.products, self.stores = spark, root, products, stores
        if self.is_built():
            self._slice(read_table(spark, root, "batches", "built").first().buckets)

    def is_built(self) -> bool:
        """Whether all tables have been stored."""
        return has_table(self.spark, self.root, "batches", "built")

    def _slice(self, buckets: int) -> None:
        spark, root = self.spark, self.root
        table = lambda layer, name, slice_of: SlicedTable(spark, os.path.join(root, layer, name), slice_of)
        self.latest_claims = table("latest", "warranty", key_bucket("claim_id", buckets))
        self.silver_sales = table("silver", "sales", calendar_month("sale_date"))
        self.gold_sales = table("gold", "sales", calendar_month("sale_date"))

    def build(self, raw_sales: DataFrame, raw_claims: DataFrame, buckets: int | None = None) -> None:
        """Store all tables from raw rows, once; a stopped build starts over.

        Unless given, the number of buckets follows the number of sale lines.
        It stays as it is then.
        """
        if self.is_built():
            return
        buckets = buckets or raw_sales.count() // BUCKET_LINES + 4
        self._slice(buckets)
        latest = dedupe_by_key(sale_candidates(standardize_sales(raw_sales)), SALE_KEY, SALE_ORDER)
        claims = self.latest_claims.write(dedupe_by_key(claim_candidates(standardize_claims(raw_claims)), CLAIM_KEY, CLAIM_ORDER))
        sales = self.silver_sales.write(self._checked(latest))
        warranty = write_table(silver_warranty_from_state(claims, sales), self.root, "silver", "warranty")
        lines = self.gold_sales.write(gold.gold_sales(sales, self.products), gathered=True)
        write_table(gold.gold_stores(self.stores, lines), self.root, "gold", "stores")
        write_table(gold.gold_warranty(warranty, lines), self.root, "gold", "warranty")
        write_table(self.spark.createDataFrame([(buckets,)], "buckets int"), self.root, "batches", "built")

    def _checked(self, latest: DataFrame) -> DataFrame:
        """Latest sale lines as in Silver; those without a Silver product or store are to be hidden."""
        lines = mark_orphans(finish_sales(latest), "product_id", self.products, "product_id", "_no_product")
        lines = mark_orphans(lines, "store_id", self.stores, "store_id", "_no_store")
        return lines.withColumn(SHOWN, ~(F.col("_no_product") | F.col("_no_store"))).drop("_no_product", "_no_store")

    def _latest_sales(self, months: list[str] | None = None) -> DataFrame:
        """The latest version of every sale line, hidden ones included, before missing quantities were filled."""
        lines = self.silver_sales.read(months, hidden=True)
        return lines.withColumn("quantity", F.when(F.col("quantity_missing_flag") == 0, F.col("quantity")))

    def refresh(self, raw_sales: DataFrame, raw_claims: DataFrame, batch: str) -> DataFrame:
        """Apply the batch named ``batch``; the keys it inserted, changed and removed per table, and all rows after it."""
        folder = os.path.join(self.root, "batches", batch)
        if not has_table(self.spark, folder, "prepared", "report"):
            self._prepare(raw_sales, raw_claims, folder)
        if not has_table(self.spark, folder, "published", "done"):
            self._publish(folder)
            write_table(self.spark.range(1), folder, "published", "done")
        return read_table(self.spark, folder, "prepared", "report")

    def _prepare(self, raw_sales: DataFrame, raw_claims: DataFrame, folder: str) -> None:
        keep = lambda df, name: write_table(df, folder, "prepared", name)

        # Stored first: Spark then knows how small a batch is, and sends it to the stored lines instead of moving those.
        new_sales = keep(sale_candidates(standardize_sales(raw_sales)), "new_sales")
        earlier = self._latest_sales().join(new_sales.select(*SALE_KEY).distinct(), list(SALE_KEY), "left_semi")
        months = self._keep_slices(folder, "months", self.silver_sales.slices(new_sales.select("sale_date").union(earlier.select("sale_date"))))
        latest = merge_latest(self._latest_sales(months), new_sales, SALE_KEY, SALE_ORDER)
        old_sales = self.silver_sales.read(months)
        sales = keep(self._checked(latest), "silver_sales").filter(SHOWN).drop(SHOWN)
        all_sales = sales.unionByName(self.silver_sales.read(without=months))

        new_claims = claim_candidates(standardize_claims(raw_claims))
        touched_claims = self._keep_slices(folder, "claims", self.latest_claims.slices(new_claims))
        latest_claims = keep(merge_latest(self.latest_claims.read(touched_claims), new_claims, CLAIM_KEY, CLAIM_ORDER), "latest_claims")
        all_claims = latest_claims.unionByName(self.latest_claims.read(without=touched_claims))
        warranty = keep(silver_warranty_from_state(all_claims, all_sales), "silver_warranty")

        # A line changes the sums of its own day only, before and after.
        lines = keep(gold.gold_sales(sales, self.products), "gold_sales")
        all_lines = lines.unionByName(self.gold_sales.read(without=months))
        stores = keep(gold.gold_stores(self.stores, all_lines), "gold_stores")
        claims = keep(gold.gold_warranty(warranty, all_lines), "gold_warranty")

        old = lambda layer, name: read_table(self.spark, self.root, layer, name)
        versions = [
            ("silver", "sales", old_sales, sales, all_sales, SALE_KEY),
            ("silver", "warranty", old("silver", "warranty"), warranty, warranty, CLAIM_KEY),
            ("gold", "sales", self.gold_sales.read(months), lines, all_lines, SALE_KEY),
            ("gold", "stores", old("gold", "stores"), stores, stores, ("store_id",)),
            ("gold", "warranty", old("gold", "warranty"), claims, claims, ("claim_id", "product_id")),
        ]
        report = [
            compare_versions(before, after, keys)
            .crossJoin(whole.agg(F.count(F.lit(1)).alias("row_count")))
            .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "inserted", "changed", "removed", "row_count")
            for layer, name, before, after, whole, keys in versions
        ]
        # Written last: it says that everything else is prepared.
        write_table(reduce(DataFrame.unionByName, report).coalesce(1), folder, "prepared", "report")

    def _keep_slices(self, folder: str, name: str, slices: list[str]) -> list[str]:
        write_table(self.spark.createDataFrame([(s,) for s in slices], "slice string"), folder, "slices", name)
        return slices

    def _publish(self, folder: str) -> None:
        prepared = lambda name: read_table(self.spark, folder, "prepared", name)
        slices = lambda name: [r.slice for r in read_table(self.spark, folder, "slices", name).collect()]
        self.latest_claims.replace(prepared("latest_claims"), slices("claims"))
        self.silver_sales.replace(prepared("silver_sales"), slices("months"))
        self.gold_sales.replace(prepared("gold_sales"), slices("months"))
        write_table(prepared("silver_warranty"), self.root, "silver", "warranty")
        write_table(prepared("gold_stores"), self.root, "gold", "stores")
        write_table(prepared("gold_warranty"), self.root, "gold", "warranty")
