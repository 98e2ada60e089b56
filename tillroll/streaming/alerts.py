"""Early-failure alerts kept current from two streams, sale lines and warranty claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.nightly import NightlyLake
from tillroll.sources.layers import read_table, write_table
from tillroll.sources.raw import RAW_SCHEMAS, stream_extract

FACTS = ("sale_txns", "warranty_claims")


def early_failure_alerts(warranty: DataFrame, sales: DataFrame) -> DataFrame:
    """Every early failure in Gold ``warranty``, with the store and date of its Gold sale line."""
    failed = warranty.filter("is_early_failure = 1").select("claim_id", "product_id", "sale_id", "claim_date", "days_to_claim")
    return failed.join(sales.select("sale_id", "product_id", "store_id", "sale_date"), ["sale_id", "product_id"]).select(
        "claim_id", "product_id", "sale_id", "store_id", "sale_date", "claim_date", "days_to_claim"
    )


def run_alert_stream(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    products: DataFrame,
    stores: DataFrame,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Read all available sale lines and claims, and return the table of alerts under ``root``.

    Silver and Gold are built from the first micro-batch.  Each later one is
    applied to them like a night's batch, under a name made of its number.  So a claim waits for its sale however long
    it takes, later versions correct or withdraw alerts, and a batch that is
    repeated after a stop changes nothing.
    """
    lake = NightlyLake(spark, root, products, stores)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parts = [batch.filter(F.col("_extract") == name).select(*RAW_SCHEMAS[name].names) for name in FACTS]
        if lake.is_built():
            lake.refresh(*parts, batch=f"stream-{batch_id}")
        else:
            lake.build(*parts, buckets=buckets)
        alerts = early_failure_alerts(read_table(spark, root, "gold", "warranty"), lake.gold_sales.read())
        write_table(alerts, root, "gold", "early_failure_alerts")

    streams = [stream_extract(spark, landing_dir, name, max_files_per_trigger).withColumn("_extract", F.lit(name)) for name in FACTS]
    both = streams[0].unionByName(streams[1], allowMissingColumns=True)
    query = both.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_table(spark, root, "gold", "early_failure_alerts")
