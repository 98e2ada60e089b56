"""Whiten embeddings: uncorrelated leading components of equal variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spectrum import leading_eigenpairs
from tillroll.llm.vectors import matrix, padded

# Vectors are read in slices of about this many components.
SLICE_VALUES = 1 << 22

# Tasks that add up the sums of all others.
LAST_ADDERS = 8


def _slices(vectors: pa.Array, length: int) -> Iterator[np.ndarray]:
    rows = max(1, SLICE_VALUES // length)
    for at in range(0, len(vectors), rows):
        yield matrix(vectors.slice(at, rows), length)


def _sum_over(vectors: DataFrame, length: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum the array that ``measure`` gives for some rows over all of them.

    Every task passes on one array, a few more tasks add those up, and their
    sums meet on the driver, whatever the number of rows or partitions.
    """

    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["total"])

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(measure(part).ravel() for batch in batches for part in _slices(batch.column(0), length))

    def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(row.values.to_numpy() for batch in batches for row in batch.column(0))

    schema = f"total array<{kind}>"
    sums = vectors.select("vector").mapInArrow(add_rows, schema).repartition(LAST_ADDERS).mapInArrow(add_sums, schema)
    return np.sum([row.total for row in sums.collect()], axis=0)


def _deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over all components x of (n * x - sum)**2, exact."""
    most = n * int(np.abs(vectors).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if most * most * len(sums) >= 1 << 63:
        # Python's own integers have no limit.
        vectors, sums = vectors.astype(object), sums.astype(object)
    squares = ((n * vectors - sums) ** 2).sum(axis=1)
    return pa.array([Decimal(int(x)) for x in squares], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project vectors on the leading components of their covariance, each scaled to variance one.

    ``vectors`` has ``vec_id`` and ``vector``, an array of longs. The
    covariance is that of all different vectors, each counted once. Returns a
    row per vector and component: ``vec_id``, ``component`` (from 1, by
    falling variance), ``n`` (different vectors), ``deviation`` (sum over the
    dimensions of (n * x - sum)**2, exact), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``, the greatest
    difference between the covariance of the whitened vectors and the identity.

    Rows with a null vector are left out; shorter vectors count as padded with
    zeros. Repeated rows give repeated results. Components without variance are
    left out, so vectors that are all equal give no rows. Other columns are not
    read.
    """
    vectors = vectors.where("vector is not null")
    length = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    vectors = vectors.select("vec_id", padded(F.col("vector"), length).alias("vector"))
    different = vectors.select("vector").distinct().checkpoint()
    n = different.count()
    sums = _sum_over(different, length, lambda x: x.sum(axis=0), "long").astype(np.int64) if n else np.zeros(length, np.int64)
    mean = sums / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _sum_over(different, length, products, "double").reshape(length, length) / n if n else np.zeros((length, length))
    values, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
    explained = values / max(np.trace(covariance), 1e-300)
    scaled, k = directions / np.sqrt(values), len(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        return ((x - mean) @ scaled).T @ ((x - mean) @ scaled)

    error = float(np.abs(_sum_over(different, length, whitened_products, "double").reshape(k, k) / n - np.eye(k)).max()) if k else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in _slices(batch.column(1), length):
                ids = batch.column(0).slice(at, len(part))
                at += len(part)
                deviation, projected = _deviations(part, n, sums), (part - mean) @ scaled
                for c in range(k):
                    same = [np.full(len(part), x) for x in (c + 1, n, explained[c], error)]
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(same[0], pa.int32()), pa.array(same[1]), deviation, pa.array(projected[:, c].copy()), *map(pa.array, same[2:])],
                        names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                    )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(
        project, f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
