"""Structured Streaming jobs over a landing folder of extract files.

Progress lives in each query's checkpoint folder, so a job stopped at any
point resumes where it stopped: the file sink's commit log gives Bronze
exactly-once appends, and ``foreachBatch`` merges are idempotent per batch id.
"""

from tillroll.streaming.ingest import ingest_stream
from tillroll.streaming.silver import run_sales_stream

__all__ = ["ingest_stream", "run_sales_stream"]
