"""Pack tokenized documents into training sequences of balanced cost."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.tokens import text_encoder

# Sequences filled together. More of them balance better and hold more memory.
SEQUENCES_PER_ROUND = 512

# Cost of attention per pair of tokens, relative to the linear cost per token,
# for a model of hidden size 4096.
QUADRATIC_COST = 1 / 24576


class Piece(NamedTuple):
    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int


class Placed(NamedTuple):
    piece: Piece
    sequence: int
    offset: int


def fill_sequences(pieces: list[Piece], capacities: list[int], quadratic: float) -> tuple[list[Placed], list[Piece]]:
    """Fill sequences of the given capacities; return placements and the rest.

    Pieces go in descending length to the sequence of lowest cost that still
    has room for all of it. Then pieces that fitted nowhere are cut to fill
    the gaps, lowest cost first. The pieces must hold at least as many tokens
    as the sequences, so no gap remains.
    """
    room, cost = np.array(capacities), np.zeros(len(capacities))
    placed: list[Placed] = []
    waiting: list[Piece] = []

    def put(piece: Piece, sequence: int) -> None:
        n = len(piece.ids)
        placed.append(Placed(piece, sequence, capacities[sequence] - int(room[sequence])))
        room[sequence] -= n
        cost[sequence] += n + quadratic * n * n

    for piece in sorted(pieces, key=lambda p: -len(p.ids)):
        choice = int(np.argmin(np.where(room >= len(piece.ids), cost, np.inf)))
        if room[choice] >= len(piece.ids):
            put(piece, choice)
        else:
            waiting.append(piece)
    rest: list[Piece] = []
    for piece in waiting:
        while len(piece.ids) and room.any():
            choice = int(np.argmin(np.where(room > 0, cost, np.inf)))
            n = min(len(piece.ids), int(room[choice]))
            put(piece._replace(ids=piece.ids[:n]), choice)
            piece = piece._replace(ids=piece.ids[n:], start=piece.start + n)
        if len(piece.ids):
            rest.append(piece)
    return placed, rest


def _powers_of_two(n: int) -> list[int]:
    return [1 << bit for bit in reversed(range(n.bit_length())) if n >> bit & 1]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    quadratic: float = QUADRATIC_COST,
    with_ids: bool = True,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids``, ``ids_crc32`` (checksum of the ids as
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence. ``with_ids=False`` leaves out ``ids``.

    Every document is encoded whole and ends with ``end_id``. A null or empty
    text is that one token; repeated rows are packed each on their own; an
    empty table gives no rows; columns other than ``doc_id`` and ``text`` are
    not read. Every task packs the documents it reads, ``capacity`` times
    ``SEQUENCES_PER_ROUND`` tokens at a time. Its last tokens fill sequences
    whose lengths are powers of two, so no sequence needs padding.
    """
    id_field = documents.schema["doc_id"]
    longs = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([T.StructField("doc_id", id_field.dataType)] + [T.StructField(c, T.LongType()) for c in longs])
    if with_ids:
        schema.add("ids", T.ArrayType(T.IntegerType(), False))

    def rows(placed: list[Placed], first: int, id_type: pa.DataType) -> pa.RecordBatch:
        pieces = [p.piece for p in placed]
        lengths = [len(p.ids) for p in pieces]
        columns = [
            pa.array([p.doc_id for p in pieces], id_type),
            pa.array([p.start for p in pieces], pa.int64()),
            pa.array(lengths, pa.int64()),
            pa.array([zlib.crc32(p.ids.tobytes()) for p in pieces], pa.int64()),
            pa.array([p.doc_tokens for p in pieces], pa.int64()),
            pa.array([first + p.sequence for p in placed], pa.int64()),
            pa.array([p.offset for p in placed], pa.int64()),
        ]
        if with_ids:
            ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            ids = pa.array(np.concatenate([p.ids for p in pieces]).astype(np.int32))
            columns.append(pa.ListArray.from_arrays(ends, ids))
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        pieces: list[Piece] = []
        tokens, id_type = 0, None
        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encoder.encode(text.as_py(), end_id), dtype="<u4")
                tokens += len(ids)
                pieces += (Piece(doc_id, at, ids[at : at + capacity], len(ids)) for at in range(0, len(ids), capacity))
                while tokens >= capacity * SEQUENCES_PER_ROUND:
                    placed, pieces = fill_sequences(pieces, [capacity] * SEQUENCES_PER_ROUND, quadratic)
                    yield rows(placed, sequence, id_type)
                    sequence += SEQUENCES_PER_ROUND
                    tokens -= capacity * SEQUENCES_PER_ROUND
        if pieces:
            capacities = [capacity] * (tokens // capacity) + _powers_of_two(tokens % capacity)
            placed, _ = fill_sequences(pieces, capacities, quadratic)
            yield rows(placed, sequence, id_type)

    return documents.select("doc_id", "text").mapInArrow(pack, schema)
