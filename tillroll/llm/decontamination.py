"""Find benchmark passages in documents by their word n-grams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The set of hashes that is sent with the plan holds at most this many numbers for
# each window length. Hashes of a larger benchmark are cut to as many values;
# then more windows are looked up in vain, with the same result.
MAX_HASHES = 1 << 20

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Lower-case A to Z only, then split at all other ASCII characters but digits."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def _positions(words: Column, length: int | Column) -> Column:
    """First places (from 1) of all windows of ``length`` words; none if there are fewer words."""
    last = F.size(words) - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _hash(words: Column, at: Column, length: int | Column) -> Column:
    return F.xxhash64(F.slice(words, at, length))


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows of all items: ``window`` (words joined by a space), ``length``, ``hash``, ``items``.

    An item with fewer than ``window_words`` words is one window; an item
    without words, or with a null id, has none.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), _words(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(window_words))
    return (
        items.where("size(words) > 0")
        .withColumn("length", length)
        .select("*", F.explode(_positions(F.col("words"), F.col("length"))).alias("at"))
        .select(
            "item",
            "length",
            F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("window"),
            _hash(F.col("words"), F.col("at"), F.col("length")).alias("hash"),
        )
        .groupBy("window", "length", "hash")
        .agg(F.collect_set("item").alias("items"))
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Count the words of each document that lie in a passage of the benchmark.

    A passage is a window of ``window_words`` consecutive words of an item, or
    a whole shorter item. Returns ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence) and ``items`` (ids of the items found, as strings,
    sorted). Every window of every document is looked up in a set of hashes
    that is sent with the plan; hits are then compared word for word. Null
    texts have no words. Rows with the same ``doc_id``, null ids included, are
    told apart by their texts. Columns other than ``doc_id`` and ``text`` are
    not read. An empty benchmark is found nowhere.
    """
    windows = benchmark_windows(benchmark, window_words).checkpoint()
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    most = windows.groupBy("length").count().agg(F.max("count")).first()[0] or 0
    mask = -1 if most <= MAX_HASHES else MAX_HASHES - 1

    def cut(value: Column) -> Column:
        return value.bitwiseAND(F.lit(mask).cast("long"))

    known_hashes = {
        n: [r[0] for r in windows.where(F.col("length") == n).select(cut(F.col("hash"))).distinct().collect()] for n in lengths
    }

    def hits(words: Column, length: int) -> Column:
        known = F.filter(_positions(words, length), lambda at: cut(_hash(words, at, length)).isin(known_hashes[length]))
        return F.transform(known, _passage(words, length))

    none = F.array().cast("array<struct<at:int,length:int,window:string>>")
    scanned = (
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
        .select("doc_id", "text_hash", F.size("words").alias("n_words"), F.concat(none, *[hits(F.col("words"), n) for n in lengths]).alias("hits"))
        .checkpoint()
    )
    found = (
        scanned.select("doc_id", "text_hash", F.inline("hits"))
        .join(windows.select("window", "length", "items"), ["window", "length"])
        .groupBy("doc_id", "text_hash")
        .agg(
            F.collect_set(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1)).alias("places"),
            F.collect_set("items").alias("items"),
        )
        .select(
            F.col("doc_id").alias("found_id"),
            F.col("text_hash").alias("found_hash"),
            F.size(F.array_distinct(F.flatten("places"))).alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )
    same = scanned["doc_id"].eqNullSafe(found["found_id"]) & (scanned["text_hash"] == found["found_hash"])
    return scanned.join(found, same, "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _passage(words: Column, length: int) -> Callable[[Column], Column]:
    return lambda at: F.struct(
        at.alias("at"), F.lit(length).alias("length"), F.array_join(F.slice(words, at, length), " ").alias("window")
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Drop every document that holds a benchmark passage; all columns stay."""
    found = find_contamination(documents, benchmark, window_words).where("n_hit > 0").select(F.col("doc_id").alias("_found_id"))
    return documents.join(found, documents["doc_id"].eqNullSafe(found["_found_id"]), "left_anti")
