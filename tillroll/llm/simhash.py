"""Find near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from tillroll.llm.components import connected_components

# A fingerprint's bits are cut into this many blocks.
BLOCKS = 7

# Fingerprints of one bucket are compared in tiles of about twice this many.
TILE_ROWS = 2048


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
    n = max(1, len(words) - shingle_words + 1)
    ends = (starts[-n:] - 1).tolist()
    hashes = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), ends)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """The 64-bit SimHash of a whole text, as a signed long.

    A to Z are lower-cased, words are separated by ASCII white space, and a
    shingle is ``shingle_words`` consecutive words joined by one space (all
    words, if there are fewer). Repeated shingles count each time. Each is
    hashed with XXH64, seed 42, and a bit of the fingerprint is set where more
    than half of the hashes set it. A text that is null or has no words has
    fingerprint 0.
    """

    @F.arrow_udf(T.LongType())
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(x.as_py() or b"", shingle_words) for x in texts.cast(pa.binary())], pa.int64())

    return fingerprint(text)


def _block_masks(blocks: int, shared: int) -> list[int]:
    """Signed 64-bit masks of every choice of ``shared`` blocks."""
    cuts = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(fingerprints: np.ndarray, max_bits: int) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Links that join the fingerprints exactly as all close pairs would; fewer than there are fingerprints."""
    rest = np.unique(fingerprints).view(np.uint64)
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            near = np.bitwise_count(rest ^ frontier.pop()) <= max_bits
            found, rest = rest[near], rest[~near]
            frontier.extend(found)
            yield from ((root, x) for x in found)


def close_fingerprints(fingerprints: DataFrame, max_bits: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Link distinct fingerprints (column ``fingerprint``) that differ in at most ``max_bits`` bits.

    Two such fingerprints agree in at least ``BLOCKS - max_bits`` blocks, so
    they meet in the bucket of one choice of that many blocks; there the
    Hamming distance decides. The links ``a, b`` connect what all close pairs
    would connect. A large bucket is cut into tiles, each of which compares two
    parts of it in a task of its own.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")
    masks = _block_masks(BLOCKS, BLOCKS - max_bits)
    keyed = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "bits")
    )
    buckets = keyed.groupBy("choice", "bits").count().where("count > 1").checkpoint()
    parts = F.ceil(F.col("count") / tile_rows).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    tiles = (
        keyed.join(buckets.select("choice", "bits", parts.alias("parts")), ["choice", "bits"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("choice", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for members in batch.column(0) for x in _spanning_links(members.values.to_numpy(), max_bits)]
            ends = np.array(links, dtype=np.uint64).view(np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return tiles.select("members").mapInArrow(link, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the least ``doc_id`` of its group (its own, if alone).
    Equal fingerprints always belong together; so do all documents without
    words, whose fingerprint is 0. Repeated rows give repeated rows; rows with
    a null ``doc_id`` are left out, as no group could name them. Columns other
    than ``doc_id`` and ``text`` are not read.
    """
    hashed = (
        documents.where("doc_id is not null").select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    )
    classes = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).checkpoint()
    linked = connected_components(close_fingerprints(classes, max_bits))
    rooted = classes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = rooted.groupBy("component").agg(F.min("least_id").alias("component_id"))
    # Stored first, so that the last join can split documents that share a fingerprint.
    groups = rooted.join(names, "component").select("fingerprint", "component_id").checkpoint()
    return hashed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep of each group the document with the least ``doc_id``; all columns stay.

    Rows that share an id are one document and stay or go together. Rows with
    a null id stay.
    """
    found = near_duplicates(documents, shingle_words, max_bits).where("doc_id != component_id").select("doc_id")
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
