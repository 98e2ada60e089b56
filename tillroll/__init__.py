"""tillroll: a Spark-native data-quality and analytics library for retail extracts.

Five raw extracts (categories, products, stores, sale lines and warranty claims)
move through three layers:

* Bronze: the extracts copied unchanged into Parquet.
* Silver: standardized, deduplicated, imputed and foreign-key checked tables.
* Gold: Silver plus derived revenue, ranking and warranty features.

Analyses, quality profiles, quarantine tables, merges and streaming jobs are
built on top.  Every operator is a lazy ``DataFrame -> DataFrame`` function made
of Spark's own expressions, so Catalyst plans each job as a whole.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
