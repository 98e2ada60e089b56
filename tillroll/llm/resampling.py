"""Draw the documents that resemble a target collection, by importance resampling."""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 10_000

# Spans up to this many bytes are hashed with one table look-up per byte.
TABLE_BYTES = 1024

# Texts are read in slices of about this many bytes, and their words in runs of
# this many, which bounds the arrays a worker holds.
SLICE_BYTES, RUN_WORDS = 4 << 20, 1 << 17

# Every byte lower-cased if it belongs to a word, else 0. All bytes of a
# character beyond ASCII do.
_LETTERS = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(128)] + list(range(128, 256)), np.uint8)


@functools.cache
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a CRC-32, at ``distance from the end * 256 + byte``, and what each length adds."""
    last = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32) ^ np.uint32(zlib.crc32(b"\0"))
    rows = [last]
    for _ in range(TABLE_BYTES - 1):
        rows.append((rows[-1] >> 8) ^ last[rows[-1] & 255])
    return np.concatenate(rows), np.array([zlib.crc32(bytes(n)) for n in range(TABLE_BYTES + 1)], np.uint32)


def long_crc32(content: np.ndarray) -> int:
    """CRC-32 of bytes of any number, folded block by block."""
    by_place, by_length = _crc_tables()
    head = len(content) % TABLE_BYTES
    places = np.arange(TABLE_BYTES - 1, -1, -1) * 256
    crc = int(by_length[head] ^ np.bitwise_xor.reduce(by_place[places[TABLE_BYTES - head :] + content[:head]]))
    for at in range(head, len(content), TABLE_BYTES):
        block = places + content[at : at + TABLE_BYTES]
        # The state so far counts like four more bytes on top of the first four.
        state = np.frombuffer((crc ^ 0xFFFFFFFF).to_bytes(4, "little"), np.uint8)
        crc = int(np.bitwise_xor.reduce(by_place[block]) ^ np.bitwise_xor.reduce(by_place[places[:4] + state])) ^ 0xFFFFFFFF
    return crc


def _run_crc32(content: np.ndarray, starts: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of every word in ``content``, and of every word with the next one where ``joined`` is true."""
    by_place, by_length = _crc_tables()
    lengths = np.diff(starts, append=len(content))
    following = np.append(lengths[1:], 0)
    fits = lengths + 1 + following <= TABLE_BYTES
    most = TABLE_BYTES - 1
    from_end = np.repeat(starts + lengths - 1, lengths) - np.arange(len(content))
    alone = np.bitwise_xor.reduceat(by_place[np.minimum(from_end, most) * 256 + content], starts)
    from_end += np.repeat(following + 1, lengths)
    first = np.bitwise_xor.reduceat(by_place[np.minimum(from_end, most) * 256 + content], starts)

    words = alone ^ by_length[np.minimum(lengths, TABLE_BYTES)]
    space = by_place[np.minimum(following, most) * 256 + 32]
    pairs = first ^ space ^ np.append(alone[1:], np.uint32(0)) ^ by_length[np.minimum(lengths + 1 + following, TABLE_BYTES)]
    for i in np.flatnonzero(lengths > TABLE_BYTES):
        words[i] = long_crc32(content[starts[i] : starts[i] + lengths[i]])
    for i in np.flatnonzero(joined & ~fits):
        word, after = np.split(content[starts[i] : starts[i] + lengths[i] + following[i]], [lengths[i]])
        pairs[i] = long_crc32(np.concatenate([word, np.array([32], np.uint8), after]))
    return words, pairs[joined]


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features of consecutive texts: the place of each one's text, its CRC-32, and whether it is a single word."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        begins = offsets[first:last] - offsets[first]
        letters = _LETTERS[data[offsets[first] : offsets[last]]]
        inside = letters > 0
        starting = inside.copy()
        starting[1:] &= ~inside[:-1]
        begins_inside = begins[begins < len(inside)]
        starting[begins_inside] = inside[begins_inside]
        owners = first + np.searchsorted(begins, np.flatnonzero(starting), "right") - 1
        starts, content = np.flatnonzero(starting[inside]), letters[inside]
        ends = np.append(starts[1:], len(content))
        for at in range(0, len(starts), RUN_WORDS):
            # One word more than the run's own, for its last pair.
            run = slice(at, min(at + RUN_WORDS + 1, len(starts)))
            own = owners[run]
            joined = np.append(own[1:] == own[:-1], False)
            words, pairs = _run_crc32(content[starts[at] : ends[run.stop - 1]], starts[run] - starts[at], joined)
            if run.stop - at > RUN_WORDS:
                words, own_words = words[:-1], own[:-1]
            else:
                own_words = own
            single = np.repeat([True, False], [len(words), len(pairs)])
            yield np.concatenate([own_words, own[joined]]), np.concatenate([words, pairs]), single
        first = last


def feature_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket.

    Each task counts its own texts, and Spark adds up the counts: one number
    per bucket reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, crc, _ in _features(batch.column(0)):
                counts += np.bincount(crc % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    result = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        result[row.bucket] = row.n
    return result


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed shares in the target and in the source, rounded down."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())], np.int64
    )


def weigh(text: Column, gains: np.ndarray) -> Column:
    """A struct of ``n_words``, ``n_features`` and ``weight``, the mean gain of the text's features rounded down."""
    result = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    @F.arrow_udf("n_words long, n_features long, weight long")
    def measure(texts: pa.Array) -> pa.Array:
        words, features, total = np.zeros((3, len(texts)), np.int64)
        for owners, crc, single in _features(texts):
            words += np.bincount(owners[single], minlength=len(texts))
            features += np.bincount(owners, minlength=len(texts))
            # Sums of whole numbers below 2**53 are exact as doubles.
            total += np.bincount(owners, gains[crc % len(gains)], minlength=len(texts)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))], fields=list(result))

    return measure(text)


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draw documents at random, in favour of those whose words occur in ``target``.

    The features of a text are its words and its pairs of consecutive words (A
    to Z lower-cased; digits, letters and all characters beyond ASCII make up
    words). They are counted in ``buckets`` buckets by their CRC-32, over all
    texts of both tables. Returns a row per document: ``doc_id``,
    ``n_features``, ``weight`` (its mean log ratio, in thousandths), ``score``
    (the weight plus Gumbel noise, which depends only on ``seed`` and
    ``doc_id``) and ``rank``. The highest scores of documents with at least
    ``least_words`` words are drawn, ``percent`` in a hundred of them, and
    ranked from 1, ties by ``doc_id``; others have a null rank.

    Null texts have no features and weight 0. Repeated rows are weighed and
    drawn each. A null ``doc_id`` gets the noise of an empty one. An empty
    target weighs documents by how rare their words are. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    gains = bucket_gains(feature_counts(documents, buckets), feature_counts(target, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise: Callable[[Column], Column] = lambda u: F.floor(-1000 * F.log(-F.log(u)))
    scored = (
        documents.select("doc_id", weigh(F.col("text"), gains).alias("found"))
        .select("doc_id", "found.*", (F.col("found.weight") + noise(uniform)).alias("score"))
        .withColumn("eligible", F.col("n_words") >= least_words)
        .checkpoint()
    )
    # Scores are whole numbers within some ten thousands, so this table is small;
    # and noise spreads even equal texts over thousands of them.
    levels = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n")).checkpoint()
    drawn = (levels.agg(F.sum("n")).first()[0] or 0) * percent // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("score", F.lit(True).alias("eligible"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy("doc_id"))
    return scored.join(levels, ["score", "eligible"], "left").select(
        "doc_id", "n_features", "weight", "score", F.when(place <= drawn, place).cast("long").alias("rank")
    )
