"""Identify languages by hyperdimensional letter-trigram profiles."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNDETERMINED = "und"

# Texts are counted in slices of about this many characters and at most this
# many texts, which bounds the matrices a worker holds.
SLICE_CHARS, SLICE_TEXTS = 1_000_000, 512

# Different trigrams whose vectors are held at once.
SLICE_TRIGRAMS = 16384


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


@functools.lru_cache(maxsize=1 << 16)
def _letter_vector(code: int) -> np.ndarray:
    """A random vector of +1 and -1, the same on every worker. Code 0 is the gap between words."""
    return np.random.default_rng([7, code]).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """Bind each trigram's letter vectors, rotated by their place, into one vector."""
    bound = np.ones((len(trigrams), DIMENSIONS), dtype=np.int8)
    for place, shift in enumerate((42, 21, 0)):
        codes, at = np.unique(trigrams >> shift & 0x1FFFFF, return_inverse=True)
        bound *= np.stack([np.roll(_letter_vector(int(c)), place) for c in codes])[at]
    return bound.astype(np.float32)


def _text_vectors(texts: list[str]) -> np.ndarray:
    """Bundle the trigram vectors of each text; rows of length one, or zero without letters."""
    padded = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in padded])
    letter = _is_letter()[codes]
    # Everything between two words counts as one gap; each text starts with one.
    keep = letter | np.concatenate([[True], letter[:-1] | (owner[1:] != owner[:-1])])
    codes, owner = np.where(letter, codes, 0)[keep], owner[keep]
    trigrams = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
    inside = owner[:-2] == owner[2:]
    kinds, at = np.unique(trigrams[inside], return_inverse=True)
    if not len(kinds):
        return np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    owner, vectors = owner[:-2][inside], np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for first in range(0, len(kinds), SLICE_TRIGRAMS):
        part = kinds[first : first + SLICE_TRIGRAMS]
        here = (at >= first) & (at < first + len(part)) if len(part) < len(kinds) else slice(None)
        counts = np.bincount(owner[here] * len(part) + at[here] - first, minlength=len(texts) * len(part))
        vectors += counts.reshape(len(texts), len(part)).astype(np.float32) @ _trigram_vectors(part)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts with the place of the first."""
    first, size, part = 0, 0, []
    for i, text in enumerate(texts):
        part.append(text or "")
        size += len(part[-1])
        if size >= SLICE_CHARS or len(part) >= SLICE_TEXTS:
            yield first, part
            first, size, part = i + 1, 0, []
    if part:
        yield first, part


def fit_language_profiles(documents: DataFrame, per_language: int = 2000) -> dict[str, np.ndarray]:
    """Learn one profile per value of ``lang`` from labelled documents.

    The fit takes a bounded sample of each language: about ``per_language``
    documents, chosen by a hash of ``doc_id``. Rows with a null language or text are left out. An empty table
    gives no profiles.
    """
    labelled = documents.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    shares = labelled.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count("*")).alias("share"))
    # One row per language, as many as there are profiles in memory later.
    sample = labelled.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    )

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, texts in _slices(batch.column(0).to_pylist()):
                for lang, vector in zip(langs[first:], _text_vectors(texts)):
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            names=["lang", "vector"],
        )

    # The sample is small, so a few tasks bundle it and a few rows come back.
    rows = sample.select("text", "lang").repartition(8).mapInArrow(bundle, "lang string, vector array<double>").collect()
    profiles: dict[str, np.ndarray] = {}
    for row in rows:
        profiles[row.lang] = profiles.get(row.lang, 0) + np.array(row.vector)
    # Rounding hides the order in which the parts were summed.
    return {lang: np.round(v / max(np.linalg.norm(v), 1e-9), 6).astype(np.float32) for lang, v in sorted(profiles.items())}


def identify_language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """The language whose profile has the highest cosine with the text's vector.

    Returns a struct of ``lang_pred`` and ``score`` (the cosine, at least 0).
    Whole texts are compared. A text that is null or has no letters is ``und``
    with score 0, as is every text when no profile was learned. Between equal
    cosines the first language in alphabetical order wins.
    """
    names = list(profiles)
    matrix = np.stack(list(profiles.values())) if names else np.zeros((0, DIMENSIONS), np.float32)
    result = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = []
        for _, part in _slices(texts.to_pylist()):
            vectors = _text_vectors(part)
            cosines = vectors @ matrix.T if names else np.zeros((len(part), 1), np.float32)
            for known, row in zip(vectors.any(axis=1), cosines):
                best = int(row.argmax())
                score = min(1.0, max(0.0, float(row[best])))
                found.append({"lang_pred": names[best], "score": score} if known and names else {"lang_pred": UNDETERMINED, "score": 0.0})
        return pa.array(found, result)

    return identify(text)
