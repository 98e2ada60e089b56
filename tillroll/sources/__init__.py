"""Readers for the raw extracts and the Bronze/Silver/Gold layers."""

from tillroll.sources.layers import layer_path, read_table, write_table
from tillroll.sources.raw import EXTRACTS, RAW_SCHEMAS, read_csv, read_extract, stream_extract

__all__ = [
    "EXTRACTS",
    "RAW_SCHEMAS",
    "layer_path",
    "read_csv",
    "read_extract",
    "read_table",
    "stream_extract",
    "write_table",
]
