"""Prepare a folder's documents for training a language model.

Each stage takes (spark, documents, source_dir) and returns a DataFrame; all
but the last return the columns of ``documents``. ``run`` applies them in
turn and stores every stage in the shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import remove_contaminated
from tillroll.llm.language_id import UNDETERMINED, fit_language_profiles, identify_language
from tillroll.llm.packing import pack_documents
from tillroll.llm.secret_scan import mask_secrets
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.session import shared_dir


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, as they are empty or hold no letters.

    Without any labelled document no language can be learned; then all texts
    with letters stay.
    """
    profiles = fit_language_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(F.col("text"), profiles)
    return docs.where(found["lang_pred"] != UNDETERMINED)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
