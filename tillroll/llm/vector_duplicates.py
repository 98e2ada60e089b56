"""Find near-duplicate embeddings by exact cosine, with most pairs ruled out in 8 bits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.vectors import all_finite, matrix, padded

# A task compares two parts of about this many vectors, in blocks.
PART_ROWS, BLOCK_ROWS = 16384, 2048

# Products of this many pairs of 8-bit numbers add up exactly in single precision.
EXACT_TERMS = 1040


class Quantised:
    """Unit vectors (``exact``), their 8-bit ``codes``, the codes' common ``scale``,
    and each vector's ``error``: a bound on its distance from its scaled codes."""

    def __init__(self, vectors: np.ndarray):
        vectors = vectors.astype(np.float64)
        # Divided by their greatest component first, so that no square overflows or vanishes.
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.exact).max() / 127
        self.codes = np.rint(self.exact / self.scale).astype(np.int8)
        self.error = np.linalg.norm(self.exact - self.codes * self.scale, axis=1) + 1e-12


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of 8-bit vectors, exact."""
    parts = [slice(at, at + EXACT_TERMS) for at in range(0, a.shape[1], EXACT_TERMS)]
    products = [a[:, p].astype(np.float32) @ b[:, p].astype(np.float32).T for p in parts]
    return products[0] if len(products) == 1 else sum(p.astype(np.float64) for p in products)


def close_pairs(a: Quantised, b: Quantised, rows: slice, columns: slice, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of all pairs in one block with a cosine of at least ``least``.

    The cosine of two vectors differs from that of their codes by no more than
    the sum of their errors and the errors' product. Only pairs that this bound
    leaves open are computed again in double precision.
    """
    scale = a.scale * b.scale
    most = a.error[rows].max() + b.error[columns].max() + a.error[rows].max() * b.error[columns].max()
    products = _products(a.codes[rows], b.codes[columns])
    x, y = np.nonzero(products >= (least - most) / scale)
    if not len(x):
        return x, y
    cosine = products[x, y] * scale
    x, y = x + rows.start, y + columns.start
    error = a.error[x] + b.error[y] + a.error[x] * b.error[y]
    open_pairs = np.flatnonzero(np.abs(cosine - least) <= error)
    for at in range(0, len(open_pairs), 1 << 16):
        part = open_pairs[at : at + (1 << 16)]
        cosine[part] = np.einsum("ij,ij->i", a.exact[x[part]], b.exact[y[part]])
    linked = cosine >= least
    return x[linked], y[linked]


def merge_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups that the links from ``a`` to ``b`` connect; each group is named by its least member."""
    while True:
        low, high = np.minimum(groups[a], groups[b]), np.maximum(groups[a], groups[b])
        apart = low < high
        if not apart.any():
            return groups
        a, b = a[apart], b[apart]
        leader = np.arange(len(groups))
        np.minimum.at(leader, high[apart], low[apart])
        while not np.array_equal(leader, leader[leader]):
            leader = leader[leader]
        groups = leader[groups]


def _link_tile(tile: pa.Table, length: int, least: float) -> pa.Table:
    """Count the links of each vector in one tile, and name a vector that they connect it with."""
    part = tile["part"].to_numpy()
    low = tile.filter(pa.array(part == part.min()))
    same = low.num_rows == tile.num_rows
    sides = [low] if same else [low, tile.filter(pa.array(part > part.min()))]
    ids = np.concatenate([s["vec_id"].to_numpy() for s in sides])
    copies = np.concatenate([s["copies"].to_numpy() for s in sides])
    a, b = [Quantised(matrix(s["vector"], length)) for s in (sides[0], sides[-1])] if not same else [Quantised(matrix(low["vector"], length))] * 2
    shift = 0 if same else low.num_rows
    links, groups = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i in range(0, len(a.codes), BLOCK_ROWS):
        for j in range(i if same else 0, len(b.codes), BLOCK_ROWS):
            x, y = close_pairs(a, b, slice(i, i + BLOCK_ROWS), slice(j, j + BLOCK_ROWS), least)
            if same and i == j:
                x, y = x[x < y], y[x < y]
            if len(x):
                y = y + shift
                # Counts below 2**53 are exact as doubles.
                links += np.bincount(x, copies[y], len(ids)).astype(np.int64) + np.bincount(y, copies[x], len(ids)).astype(np.int64)
                groups = merge_groups(groups, x, y)
    found = np.flatnonzero(links)
    return pa.table({"vec_id": ids[found], "links": links[found], "linked_to": ids[groups[found]]})


def vector_duplicates(embeddings: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """Group embeddings by links between those with a cosine of at least ``least_cosine``.

    ``embeddings`` has ``vec_id`` and ``embedding``. Returns a row for each of
    its rows: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the least ``vec_id`` reachable, its own included) and
    ``kept``, whether that is its own. Vectors that are null, zero or hold
    null or non-finite components link with nothing, nor do rows with a null
    id; all of them are kept. Shorter vectors count as padded with zeros.
    Repeated rows link with each other. Other columns are not read.

    Equal vectors are compared once. The others are dealt into parts, and each
    pair of parts is compared in a task of its own, which passes on counts and
    at most one link per vector, however many copies there are. The work grows
    with the square of the number of different vectors.
    """
    usable = F.col("vec_id").isNotNull() & all_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    length = embeddings.agg(F.greatest(F.max(F.size("embedding")), F.lit(1))).first()[0] or 1
    vectors = embeddings.select("vec_id", F.when(usable, padded(F.col("embedding"), length)).alias("vector"))
    # Stored first, so that the last join can split a vector that very many rows share.
    classes = vectors.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies")).checkpoint()
    parts = -(-classes.count() // PART_ROWS) or 1
    other = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = classes.select(F.col("least_id").alias("vec_id"), "vector", "copies", F.pmod(F.hash("least_id"), F.lit(parts)).alias("part"))
    tiles = dealt.withColumn("other", other).groupBy(F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    schema = "vec_id long, links long, linked_to long"
    found = tiles.applyInArrow(lambda tile: _link_tile(tile, length, least_cosine), schema).checkpoint()
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = (
        classes.join(links, F.col("least_id") == F.col("vec_id"), "left")
        .drop("vec_id")
        .join(components, F.col("least_id") == F.col("node"), "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "least_id").alias("component_id"),
        )
        .checkpoint()
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(groups, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
