"""How likely chance alone explains a count."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def tail_probability(hits: int, trials: int, chance: float) -> float:
    """The probability of at least ``hits`` successes in ``trials`` independent ones.

    The smaller tail is summed, from its largest term outwards until the
    terms no longer count, so tiny probabilities keep their precision.
    """
    if hits <= 0:
        return 1.0
    if hits > trials or chance <= 0:
        return 0.0
    if chance >= 1:
        return 1.0
    upper = hits > trials * chance
    at, odds = (hits if upper else hits - 1), chance / (1 - chance)
    log_term = math.lgamma(trials + 1) - math.lgamma(at + 1) - math.lgamma(trials - at + 1)
    term = math.exp(log_term + at * math.log(chance) + (trials - at) * math.log1p(-chance))
    total = 0.0
    while term > total * 1e-17 and 0 <= at <= trials:
        total += term
        term, at = (term * odds * (trials - at) / (at + 1), at + 1) if upper else (term / odds * at / (trials - at + 1), at - 1)
    return min(1.0, total if upper else 1 - total)


def at_least(hits: Column, trials: Column, chance: Column) -> Column:
    """``tail_probability`` of columns; NULL where any is NULL.  Meant for aggregates, not for single lines."""

    @F.arrow_udf("double")
    def probability(hits: pa.Array, trials: pa.Array, chance: pa.Array) -> pa.Array:
        rows = zip(hits.to_pylist(), trials.to_pylist(), chance.to_pylist())
        return pa.array([None if None in row else tail_probability(*row) for row in rows], pa.float64())

    return probability(hits, trials, chance)
