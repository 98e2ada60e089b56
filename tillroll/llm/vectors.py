"""Embeddings as arrays of one length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, number), F.lit(False))


def padded(vector: Column, length: int) -> Column:
    """The vector with zeros at its end up to ``length`` components."""
    return F.when(F.size(vector) >= length, vector).otherwise(F.concat(vector, F.array_repeat(F.lit(0), F.lit(length) - F.size(vector))))


def matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), length)
