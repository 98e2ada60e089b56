"""Write documents as token ids in Parquet files, and read them back."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tokens import text_encoder

# Row groups and pages small enough to read a few documents without the rest.
# Token ids repeat, so they are dictionary-encoded; the sorted and counted
# columns are delta-encoded, which format version 2 does where no dictionary is.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#file_offset": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encode every whole text and write one row per document to ``path``.

    Rows: ``doc_id``, ``file_no``, ``file_offset`` (tokens before it in its
    file), ``n_tokens`` and ``tokens``. Files are in ascending ``doc_id``
    order, as are the rows in a file, so page indexes find a document by its
    id. Every document ends with ``end_id``; a null or empty text is that one
    token. Repeated ids stay side by side, ordered by text. Other columns are
    not read. An empty table writes files without rows. ``path`` must not
    exist yet.
    """
    id_type = documents.schema["doc_id"].dataType
    schema = T.StructType(
        [
            T.StructField("doc_id", id_type),
            T.StructField("file_no", T.IntegerType()),
            T.StructField("file_offset", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("tokens", T.ArrayType(T.IntegerType(), False)),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        file_no, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, lengths = encoder.encode_all(part.column(1), end_id)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(np.full(len(lengths), file_no), pa.int32()),
                        pa.array(before + ends[:-1], pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                    ],
                    names=schema.names,
                )
                before += int(ends[-1])

    ordered = (
        documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(encode, schema).write.options(**WRITE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files with ``start``, the number of tokens in all documents
    before each one. Only the counts of each file are summed for it."""
    files = spark.read.parquet(path)
    # One row per file, so one task orders them all.
    totals = files.groupBy("file_no").agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file_no", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (
        files.join(F.broadcast(starts), "file_no")
        .withColumn("start", F.col("_before") + F.col("file_offset"))
        .drop("_before")
    )


@F.arrow_udf(T.LongType())
def ids_crc32(tokens: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    ids, ends = tokens.values.to_numpy().astype("<u4", copy=False), tokens.offsets.to_pylist()
    sums = [zlib.crc32(ids[start:end]) for start, end in zip(ends, ends[1:])]
    return pa.array(sums, pa.int64(), mask=tokens.is_null().to_numpy(zero_copy_only=False))
