"""Remove passages that an earlier document holds too.

A passage is a window of consecutive words. Documents are indexed by
non-overlapping blocks of half a window: every window holds one such block
whole, wherever it starts. All rolling blocks of all documents probe that
index. Around each hit, every whole window is then looked up, so that adjoining
windows cover exactly the longest repeat.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from tillroll.session import shared_dir

# Both steps deal their keys into buckets of about this much text.
BUCKET_BYTES = 16 << 20

# A task looks for repeats among this many keys before it sends them on.
BATCH_KEYS = 2_000_000

# Odd multipliers of the rolling hashes.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_PACKED = pa.schema(
    [("bucket", pa.int64()), ("docs", pa.list_(pa.int64())), ("texts", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))]
    + [("places", pa.binary()), ("keys", pa.binary())]
)


class Keys(NamedTuple):
    """One row per place in a text: its document, the text's hash, the word it starts at, and its key."""

    docs: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    keys: np.ndarray

    def take(self, rows: np.ndarray) -> Keys:
        return Keys(*(column[rows] for column in self))


# Splits keys into places known to repeat and places that other tasks may still find repeated.
Rule = Callable[[Keys], tuple[np.ndarray, np.ndarray]]


def rolling_hashes(words: np.ndarray, length: int, base: int) -> np.ndarray:
    """Hash of every ``length`` consecutive word hashes, modulo 2**64."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    powers, inverse = (np.full(len(words), b, dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers))])
    hashes = (sums[length:] - sums[:-length]) * np.cumprod(inverse)[: len(words) - length + 1]
    # The low bits of such sums are weak; this mixes the high ones into them.
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_BASES[1])
    return hashes ^ hashes >> np.uint64(32)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _groups(keys: np.ndarray, then: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by key and then by ``then``, where in it each key begins, and how often each key occurs."""
    order = np.lexsort((then, *keys.T))
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)]))
    return order, first, np.diff(first, append=len(order))


def _shared_blocks(block: int, settled: bool) -> Rule:
    """Find keys that occur twice.

    Within one task all their places count, and one place stands for them
    elsewhere; it is in the index if any of them is. At the end
    (``settled``) a key counts only if the index holds it.
    """

    def split(found: Keys) -> tuple[np.ndarray, np.ndarray]:
        order, first, sizes = _groups(found.keys, found.places % block != 0)
        hit = sizes > 1
        if settled:
            hit &= found.places[order[first]] % block == 0
        return order[np.repeat(hit, sizes)], order[first]

    return split


def _later_windows(found: Keys) -> tuple[np.ndarray, np.ndarray]:
    """Find the places of each key outside its first document. The others may have a predecessor elsewhere."""
    order, first, sizes = _groups(found.keys, found.docs)
    later = found.docs[order] > np.repeat(found.docs[order[first]], sizes)
    return order[later], order[~later]


def _runs(found: Keys) -> tuple[np.ndarray, np.ndarray]:
    """Where the rows of each text begin, and how many there are. Rows of a text must be adjacent."""
    new = (found.docs[1:] != found.docs[:-1]) | (found.texts[1:] != found.texts[:-1])
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(found.docs)), dtype=bool), new]))
    return first, np.diff(first, append=len(found.docs))


def _pack(found: Keys, bucket: int, with_keys: bool) -> dict[str, object]:
    first, counts = _runs(found)
    return {
        "bucket": bucket,
        "docs": found.docs[first],
        "texts": found.texts[first],
        "counts": counts.astype(np.int32),
        # Equal bytes of all places side by side, as most high ones are zero and compress away.
        "places": found.places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(),
        # The bucket replaces the 32 bits that chose it.
        "keys": found.keys.view("<u4")[:, 1:].tobytes() if with_keys else None,
    }


def _unpack(rows: pa.Table, width: int) -> Keys:
    docs, texts, counts = (rows[c].combine_chunks().flatten().to_numpy() for c in ("docs", "texts", "counts"))
    places = [np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel() for x in rows["places"].to_pylist()]
    keys = b"".join(x or b"" for x in rows["keys"].to_pylist())
    return Keys(
        np.repeat(docs, counts),
        np.repeat(texts, counts),
        np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int64),
        np.frombuffer(keys, "<u4").reshape(-1, width),
    )


def _repeated_places(
    texts: DataFrame, keys_of: Callable[..., Keys | None], hashes: int, buckets: int, local: Rule, final: Rule
) -> DataFrame:
    """Places whose keys repeat, one row each: ``doc_id``, ``text_hash``, ``place``.

    Each task first settles what it can among its own rows, and sends one or a
    few places per key to the key's bucket. So a bucket holds a frequent key
    about once per task, however many documents share it.
    """

    def settle(waiting: list[Keys]) -> pa.RecordBatch:
        found = Keys(*map(np.concatenate, zip(*waiting)))
        known, unsettled = local(found)
        bucket = (found.keys[:, 0] & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
        rows = [_pack(found.take(np.sort(known)), int(bucket[0]), with_keys=False)]
        unsettled = unsettled[np.lexsort((unsettled, bucket[unsettled]))]
        for part in np.split(unsettled, np.flatnonzero(np.diff(bucket[unsettled])) + 1):
            rows.append(_pack(found.take(part), int(bucket[part[0]]), with_keys=True))
        return pa.RecordBatch.from_pylist(rows, _PACKED)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                found = keys_of(*row)
                if found is not None:
                    waiting.append(found)
                    size += len(found.keys)
                if size >= BATCH_KEYS:
                    yield settle(waiting)
                    waiting, size = [], 0
        if size:
            yield settle(waiting)

    def receive(rows: pa.Table) -> pa.Table:
        sent = _unpack(rows.filter(pc.field("keys").is_valid()), 2 * hashes - 1)
        known = _unpack(rows.filter(pc.field("keys").is_null()), 2 * hashes - 1)
        hits = sent.take(final(sent)[0]) if len(sent.keys) else sent
        columns = [pa.array(np.concatenate([a, b])) for a, b in zip(known[:3], hits[:3])]
        return pa.table(columns, names=["doc_id", "text_hash", "place"])

    packed = "bucket long, docs array<long>, texts array<long>, counts array<int>, places binary, keys binary"
    # As many partitions as buckets, so that a task gets few of them however many there are.
    dealt = texts.mapInArrow(send, packed).repartition(max(buckets, texts.sparkSession.sparkContext.defaultParallelism), "bucket")
    return dealt.groupBy("bucket").applyInArrow(receive, "doc_id long, text_hash long, place long")


def _covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the stretches of ``length`` places from ``starts``."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, np.clip(starts, 0, size), 1)
    np.add.at(change, np.clip(starts + length, 0, size), -1)
    return np.cumsum(change)[:-1] > 0


def without_repeats(documents: DataFrame, window_words: int = 50) -> DataFrame:
    """Cut out of each document what an earlier one holds too.

    A word goes if it lies in a window of ``window_words`` consecutive words
    that also starts in a document with a smaller ``doc_id``. All windows are
    judged on the texts as given. Words are separated by ASCII white space.

    Returns only documents that lose words: ``doc_id``, ``text_hash`` (64-bit
    XXHash of the old text, which tells rows with the same id apart), ``text``
    (the words left, joined by one space) and ``n_removed``. Rows with a null
    id or text take no part. ``doc_id`` must be an integer. Repeated rows give
    one row. Other columns are not read. Texts that may hold repeats are stored
    in the shared checkpoint folder.
    """
    block = (window_words + 1) // 2
    documents = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    buckets = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1

    def blocks(doc_id: pa.Scalar, text: pa.Scalar) -> Keys | None:
        words = text.as_py().encode().split()
        if len(words) < window_words:
            return None
        hashes = rolling_hashes(_word_hashes(words), block, _BASES[0])
        n = len(hashes)
        return Keys(np.full(n, doc_id.as_py()), np.zeros(n, np.int64), np.arange(n), hashes[:, None])

    def windows(doc_id: pa.Scalar, text: pa.Scalar, text_hash: pa.Scalar, hits: pa.Scalar) -> Keys | None:
        words = _word_hashes(text.as_py().encode().split())
        if len(words) < window_words:
            return None
        # Every window that holds the block at a hit.
        ahead = window_words - block
        starts = np.flatnonzero(_covered(hits.values.to_numpy().astype(np.int64) - ahead, ahead + 1, len(words) - window_words + 1))
        hashes = np.stack([rolling_hashes(words, window_words, base)[starts] for base in _BASES], axis=1)
        return Keys(np.full(len(starts), doc_id.as_py()), np.full(len(starts), text_hash.as_py()), starts, hashes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, starts in zip(batch["text"], batch["repeats"]):
                words = text.as_py().encode().split()
                gone = _covered(starts.values.to_numpy().astype(np.int64), window_words, len(words))
                texts.append(b" ".join(compress(words, ~gone)).decode())
                removed.append(int(gone.sum()))
            columns = [batch["doc_id"], batch["text_hash"], pa.array(texts, pa.string()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "text", "n_removed"])

    hits = _repeated_places(documents, blocks, 1, buckets, _shared_blocks(block, False), _shared_blocks(block, True))
    hits = hits.groupBy("doc_id").agg(F.collect_list(F.col("place").cast("int")).alias("hits"))
    # Stored, as these texts are read twice and are far fewer than all.
    path = f"{shared_dir(documents.sparkSession)}/repeats-{uuid.uuid4().hex}"
    suspects = documents.join(hits, "doc_id").select("doc_id", "text", F.xxhash64("text").alias("text_hash"), "hits")
    suspects.write.option("compression", "zstd").parquet(path)
    suspects = documents.sparkSession.read.parquet(path)

    repeats = _repeated_places(suspects, windows, 2, buckets, _later_windows, _later_windows)
    repeats = repeats.groupBy("doc_id", "text_hash").agg(F.collect_list(F.col("place").cast("int")).alias("repeats"))
    changed = suspects.select("doc_id", "text_hash", "text").join(repeats, ["doc_id", "text_hash"])
    return changed.mapInArrow(cut, "doc_id long, text_hash long, text string, n_removed long").dropDuplicates(["doc_id", "text_hash"])


@F.arrow_udf(T.StructType().add("n_words", T.LongType()).add("sha256", T.StringType()))
def word_digest(texts: pa.Array) -> pa.Array:
    """Number of words, and SHA-256 of the words joined by one space. A null text has none."""
    found = []
    for text in texts:
        words = (text.as_py() or "").encode().split()
        found.append({"n_words": len(words), "sha256": hashlib.sha256(b" ".join(words)).hexdigest()})
    return pa.array(found, pa.struct([("n_words", pa.int64()), ("sha256", pa.string())]))
