"""Append a stream of extract files to a Bronze table, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.raw import stream_extract


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    extract: str,
    bronze_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every extract file available in ``landing_dir`` and append its
    rows, unchanged, to ``bronze_path``; returns the Bronze table.

    The file sink records each committed batch in its metadata log and the
    checkpoint records consumed files, so rerunning after a stop neither
    loses nor repeats a row.  Readers see only committed files.
    """
    stream = stream_extract(spark, landing_dir, extract, max_files_per_trigger)
    query = (
        stream.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(bronze_path)
