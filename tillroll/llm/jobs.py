"""Apply the training-data operators to the tables of one source folder.

Every function takes (spark, source_dir) and returns a DataFrame. The folder
holds ``documents``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet.
Tokenizer files lie in the folder that ``TOKENIZER_DIR`` names, on every
machine of the cluster.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_contamination
from tillroll.llm.language_id import fit_language_profiles, identify_language
from tillroll.llm.link_trust import Rule, judge_urls
from tillroll.llm.packing import pack_documents
from tillroll.llm.repeated_passages import without_repeats, word_digest
from tillroll.llm.resampling import resample
from tillroll.llm.secret_scan import KINDS, find_secrets
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.token_files import ids_crc32, read_token_files, write_token_files
from tillroll.llm.vector_duplicates import vector_duplicates
from tillroll.llm.vector_search import quantize, top_k
from tillroll.llm.warc import assemble_captures, payload_digest, read_records, write_archives
from tillroll.llm.whitening import whiten
from tillroll.session import shared_dir

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_documents(_table(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json"), with_ids=False)


def token_file_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, length and checksum of each document, read back from its token files."""
    path = _new_folder(spark, "token-files")
    write_token_files(_table(spark, source_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("tokens").alias("ids_crc32"))


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    documents = _table(spark, source_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    )
    profiles = fit_language_profiles(documents.where("not held_out"))
    return documents.select("doc_id", "held_out", identify_language(F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of each document, counted by kind and listed by position."""
    found = _table(spark, source_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("secrets"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "entropy")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each page is stored in its WARC archive, read back from the files."""
    pages = _table(spark, source_dir, "pages")
    path = _new_folder(spark, "archives")
    write_archives(pages, path)
    id_type = pages.schema["page_id"].dataType

    def noted(name: str) -> Column:
        return F.nullif(F.regexp_extract("metadata.payload", rf"(?m)^{name}: (.*?)\r?$", 1), F.lit("")).cast(id_type)

    payload, stored = F.col("response.payload"), F.col("response.type") == "response"
    full_length = F.regexp_extract("response.head", r"Content-Length: (\d+)", 1).cast("long")
    return assemble_captures(read_records(spark, path)).select(
        noted("page-id").alias("page_id"),
        F.when(stored, F.octet_length(payload)).otherwise(full_length).cast("long").alias("payload_bytes"),
        F.when(stored, payload_digest(payload)).otherwise(F.substring_index("response.payload_digest", ":", -1)).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        noted("original-page-id").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to crawl each page, by the rules for URLs and the links between hosts."""
    return judge_urls(_table(spark, source_dir, "pages"), URL_RULES).drop("url")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document an earlier one holds too, and a digest of the rest."""
    documents = _table(spark, source_dir, "documents")
    whole = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), word_digest("text").alias("whole"))
    left = without_repeats(documents).select("doc_id", "text_hash", "n_removed", word_digest("text").alias("left"))
    return whole.join(left, ["doc_id", "text_hash"], "left").select(
        "doc_id",
        "whole.n_words",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("left.sha256", "whole.sha256").alias("kept_sha256"),
    )


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight and rank of every document in a draw of a quarter that resembles the benchmark."""
    return resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), percent=25, least_words=20, seed=7)


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of every embedding, by a cosine of at least 0.95."""
    return vector_duplicates(_table(spark, source_dir, "embeddings"), least_cosine=0.95)


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the four leading components of all, scaled to variance one."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return whiten(vectors, components=4).withColumn("deviation", F.col("deviation").try_cast("long"))
