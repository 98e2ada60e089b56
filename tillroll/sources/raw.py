"""The five raw extracts, read with their declared schemas.

Every business column lands as text exactly as exported; only the landing
timestamp of the two fact extracts is typed.  Declaring the schema avoids an
inference scan and keeps Bronze types independent of the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


RAW_SCHEMAS: dict[str, StructType] = {
    "categories": StructType(_text("category_id", "category_name")),
    "products": StructType(_text("Product_ID", "Product_Name", "Category_ID", "Launch_Date", "Price")),
    "stores": StructType(_text("Store_ID", "Store_Name", "City", "Country")),
    "sale_txns": StructType(
        _text("sale_id", "sale_date", "store_id", "product_id", "quantity")
        + [StructField("loaded_at", TimestampType(), True)]
    ),
    "warranty_claims": StructType(
        _text("claim_id", "claim_date", "sale_id", "repair_status")
        + [StructField("loaded_at", TimestampType(), True)]
    ),
}

EXTRACTS: tuple[str, ...] = tuple(RAW_SCHEMAS)
# Extracts that only some analyses read; they are not part of the layers.
SIDE_SCHEMAS: dict[str, StructType] = {
    "promotions": StructType(
        _text("promotion_id", "promotion_name", "start_date", "end_date") + [StructField("loaded_at", TimestampType(), True)]
    ),
    "device_checks": StructType(_text("sale_id", "product_id", "start_seconds", "self_test_errors", "temperature")),
}
# The extracts that grow with sales volume; the others are dimensions.
FACT_EXTRACTS: tuple[str, ...] = ("sale_txns", "warranty_claims")
# A split holds up to 128 MB of compressed columns, which are about four times as large as shuffled rows.
PARTS_PER_SPLIT = 4


def extract_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract (a Parquet file or folder) with its declared schema.

    Parquet splits no finer than a row group, so a fact extract written as
    one row group scans as a single task and every step before the first
    shuffle would run on one core.  Such a fact input is spread evenly over
    the session's parallelism, or over ``PARTS_PER_SPLIT`` tasks for each of
    its splits if that is more, so that no task's share grows with the input.
    An input with at least as many splits as the parallelism, as any large
    extract has, and the small dimension extracts are read as they are,
    without a shuffle.
    """
    schema = RAW_SCHEMAS.get(name) or SIDE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(extract_path(source_dir, name))
    if name not in FACT_EXTRACTS:
        return df
    try:
        parallelism = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (such as Spark Connect) read the input as it is.
        return df
    return df.repartition(max(parallelism, PARTS_PER_SPLIT * splits)) if splits < parallelism else df


def extract_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of all files of the five extracts; their contents are not read."""
    paths = [extract_path(source_dir, name) for name in EXTRACTS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", "length", "modificationTime")


def stream_extract(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the extract files of ``name`` landing in ``folder`` as a stream,
    oldest file first.  An extract is a file ``<name>*.parquet`` or a folder of
    part files with such a name, so one landing folder can hold all five
    extracts.  A folder without any is an error.  Files are read once by name:
    new rows must come in new files, not in a replaced one."""
    pattern = os.path.join(folder, f"{name}*.parquet")
    schema = RAW_SCHEMAS[name]
    spark.read.schema(schema).parquet(pattern)  # Fails here if nothing matches.
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)


def read_csv(spark: SparkSession, path: str, name: str | None = None, infer: bool = False) -> DataFrame:
    """Read a CSV extract with a header.  Empty fields become NULL and padding is
    kept.  With ``name`` the declared schema is used; otherwise every column is
    text unless ``infer`` asks for type inference."""
    reader = spark.read.option("header", "true")
    if name is not None:
        reader = reader.schema(RAW_SCHEMAS[name])
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


# Column that holds the text of a CSV record which does not fit its schema.
RECORD_TEXT = "_record"
# Larger CSV files are read by several tasks each, if their records allow it.
WHOLE_FILE_BYTES = 128 * 1024 * 1024
# A quoted value that fills its field and ends on its line.
_QUOTED_FIELD = '(?<![^,])"(?:[^"]|"")*+"(?![^,])'


def _has_larger_file(spark: SparkSession, path: str, size: int) -> bool:
    return not spark.read.format("binaryFile").load(path).select("length").filter(F.col("length") > size).isEmpty()


def _records_are_lines(spark: SparkSession, path: str) -> bool:
    """Whether each line is one record for certain: no quote is left open or stands
    inside a value that is not quoted.  Lines of blanks only are records too, but
    Spark would skip them when reading line by line."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.filter(F.regexp_replace("value", _QUOTED_FIELD, "-").rlike('"|^[\\x00-\\x20]+$')).isEmpty()


def read_csv_records(spark: SparkSession, path: str, name: str, whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Read a CSV extract of UTF-8 files with headers, broken records included.

    Columns are those of the extract's schema plus ``RECORD_TEXT``, which is
    NULL unless the record is broken.  Quotes inside quoted values are
    doubled, and backslashes mean nothing, so line breaks, commas, quotes and
    padding arrive unchanged.  Timestamps without a zone are UTC.

    As quoted values may hold line breaks, a file is read by one task.  If one
    is larger than ``whole_file_bytes``, the lines are looked through first, and
    files are split between lines if every line is a record.  A large extract
    with line breaks in its values should come in several files.
    """
    # A new type: ``add`` would change the declared one.
    schema = StructType([*RAW_SCHEMAS[name], StructField(RECORD_TEXT, StringType())])
    splittable = _has_larger_file(spark, path, whole_file_bytes) and _records_are_lines(spark, path)
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", str(not splittable).lower())
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("timeZone", "UTC")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", RECORD_TEXT)
        .csv(path)
    )
