"""Where jobs store their tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

LAKE_FOLDER = "tillroll-lake"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    Tables written to cut lineage and the default lake of the entry points
    live here, so every executor sees them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return path


def default_lake_root(spark: SparkSession, source_dir: str) -> str:
    """A lake folder under the shared folder, one per source folder."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), LAKE_FOLDER, tag)
