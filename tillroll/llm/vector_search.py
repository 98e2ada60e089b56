"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A task compares one part of the queries with one part of the documents.
PART_DOCUMENTS, PART_QUERIES = 8192, 16384

# Documents whose bound is computed and compared together.
BLOCK_DOCUMENTS = 256

_NONE = np.iinfo(np.int64).min


def best_in_part(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Best ``k`` documents of each query: its row, their ids and their scores.

    Documents are cut into blocks by id. No score in a block exceeds the sum
    over all terms of the query's weight times the block's maximum (minimum,
    where the weight is negative). Each query takes its blocks by descending
    bound and stops when a bound is below its ``k``-th score.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Sums below 2**53 are exact as doubles, which multiply much faster.
    size = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float64 if size < 1 << 53 else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    starts = np.arange(0, len(ids), BLOCK_DOCUMENTS)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    ranking = np.argsort(-bounds, axis=1, kind="stable")

    best = np.full((len(queries), k), _NONE)
    best_ids = np.zeros((len(queries), k), dtype=np.int64)
    for blocks in ranking.T:
        going_on = bounds[np.arange(len(queries)), blocks] >= best[:, -1]
        if not going_on.any():
            break
        for block in np.unique(blocks[going_on]):
            rows = np.flatnonzero(going_on & (blocks == block))
            part = slice(starts[block], starts[block] + BLOCK_DOCUMENTS)
            scores = (queries[rows] @ vectors[part].T).astype(np.int64)
            scores[query_ids[rows, None] == ids[part]] = _NONE
            scores = np.hstack([best[rows], scores])
            found = np.hstack([best_ids[rows], np.broadcast_to(ids[part], (len(rows), len(ids[part])))])
            # ~score sorts in descending order and cannot overflow.
            top = np.lexsort((found, ~scores), axis=1)[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top, 1)
    for row in range(len(queries)):
        known = best[row] > _NONE
        yield row, best_ids[row][known], best[row][known]


def quantize(embedding: Column, steps: int = 256) -> Column:
    """Each component as floor(steps * x), a long; null if any is null or not finite."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * steps)))


def top_k(documents: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` documents with the highest inner product with each query, exactly.

    Both tables have an integer ``vec_id`` and ``vector``, an array of longs;
    scores must fit a long. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``. A query never finds its own id. Equal scores are ranked by
    ascending ``vec_id``. Rows with a null id or vector take no part, nor do
    they give results; of rows with the same id, the one with the greatest
    vector counts. Shorter vectors count as padded with zeros. Other columns
    are not read.

    Both tables are cut into parts by a hash of the id, and every part of one
    meets every part of the other in a task of its own.
    """

    def usable(table: DataFrame) -> DataFrame:
        return table.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.max("vector").alias("vector"))

    documents, queries = usable(documents), usable(queries)
    sizes = [t.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first() for t in (documents, queries)]
    terms = max(longest for _, longest in sizes)
    document_parts, query_parts = -(-sizes[0][0] // PART_DOCUMENTS) or 1, -(-sizes[1][0] // PART_QUERIES) or 1

    def dealt(table: DataFrame, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(terms) - F.size("vector")))
        return table.select(
            "vec_id",
            padded.alias("vector"),
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))).alias(other),
        ).groupBy("document_part", "query_part")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["vec_id"].to_numpy().astype(np.int64), vectors.reshape(table.num_rows, terms)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows and terms:
            (ids, vectors), (query_ids, wanted) = matrix(left), matrix(right)
            for row, hits, scores in best_in_part(query_ids, wanted, ids, vectors, k):
                found += ((int(query_ids[row]), int(i), int(x)) for i, x in zip(hits, scores))
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = (
        dealt(documents, "document_part", document_parts, "query_part", query_parts)
        .cogroup(dealt(queries, "query_part", query_parts, "document_part", document_parts))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
