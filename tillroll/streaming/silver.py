"""Silver sales and daily revenue maintained from a stream of sale lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import analyses, gold
from tillroll.plans.upserts import SalesMerge
from tillroll.sources.layers import write_table
from tillroll.sources.raw import stream_extract


def run_sales_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    products: DataFrame,
    stores: DataFrame,
    checkpoint: str,
    daily_table: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge every available batch of sale lines into ``<root>/silver/sales``.

    Each micro-batch is standardized and merged latest-wins into the keyed
    state, so exact copies add nothing, later versions replace earlier ones
    and late lines count however late they are.  With ``daily_table`` the
    chain's revenue per sale date is taken from the merged table after every
    batch, so it follows corrected lines and the prices in ``products``.
    Returns the stored Silver sales table.
    """
    merger = SalesMerge(spark, root, products, stores)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        silver = merger.merge(batch, batch_id)
        if daily_table is not None:
            daily = analyses.daily_revenue(gold.gold_lines(silver, products))
            write_table(daily, root, "gold", daily_table)

    stream = stream_extract(spark, landing_dir, "sale_txns", max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(root, "silver", "sales"))
