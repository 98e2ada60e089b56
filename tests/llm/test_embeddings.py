"""Near-duplicate and whitened embeddings against plain numpy, on small made-up vectors."""

import random

import numpy as np
import pytest

from tillroll.llm import vector_duplicates as duplicates
from tillroll.llm.spectrum import count_above, leading_eigenpairs
from tillroll.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, links int, copies string"


def _embeddings():
    """Random vectors, groups of copies and near copies, chains of close ones, and odd rows."""
    rng = np.random.default_rng(5)
    rows = [rng.standard_normal(12) for _ in range(80)]
    rows += [rows[0]] * 30 + [rows[1] * s for s in (2, 0.1, 1e-30)]
    rows += [rows[2] + rng.standard_normal(12) * 0.12 for _ in range(60)]
    step = rng.standard_normal(12) * 0.2
    rows += [rows[3] + i * step for i in range(15)]
    rows += [np.zeros(12), np.full(12, np.nan), np.array([np.inf] + [1.0] * 11), np.array([1.0] * 5)]
    vectors = [[float(np.float32(x)) for x in r] for r in rows] + [None, [], [1.0, None], [-0.0] * 12]
    ids = random.Random(6).sample(range(1000), len(vectors))
    return list(zip(ids, vectors))


def _expected(rows, least):
    usable = {i: np.array(v + [0.0] * (12 - len(v))) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    ids = sorted(usable)
    units = np.stack([usable[i] / np.abs(usable[i]).max() for i in ids])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    component = {i: i for i, _ in rows}
    for at, i in enumerate(ids):
        if component[i] == i:
            group = [at]
            while group:
                for y in np.flatnonzero(linked[group.pop()]):
                    if component[ids[y]] == ids[y] and ids[y] != i:
                        component[ids[y]] = i
                        group.append(y)
    links = dict(zip(ids, linked.sum(axis=1).tolist()))
    return {(i, links.get(i, 0), component[i], component[i] == i) for i, _ in rows}


@pytest.mark.parametrize("least", [0.95, 0.7])
@pytest.mark.parametrize("part_rows, block_rows", [(duplicates.PART_ROWS, duplicates.BLOCK_ROWS), (40, 16)])
def test_links_match_brute_force(spark, monkeypatch, part_rows, block_rows, least):
    monkeypatch.setattr(duplicates, "PART_ROWS", part_rows)
    monkeypatch.setattr(duplicates, "BLOCK_ROWS", block_rows)
    rows = _embeddings()
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(3)
    found = duplicates.vector_duplicates(table, least)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert {tuple(r) for r in found.collect()} == _expected(rows, least)


def test_repeated_rows_and_null_ids(spark):
    table = spark.createDataFrame([(1, [1.0], 0, ""), (1, [1.0], 0, ""), (None, [1.0], 0, ""), (2, [2.0], 0, "")], SCHEMA)
    found = sorted(map(tuple, duplicates.vector_duplicates(table).collect()), key=str)
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True)]
    assert duplicates.vector_duplicates(table.limit(0)).count() == 0


def test_error_bounds_hold():
    rng = np.random.default_rng(8)
    a, b = duplicates.Quantised(rng.standard_normal((50, 1500))), duplicates.Quantised(rng.standard_normal((60, 1500)) ** 3)
    rough = duplicates._products(a.codes, b.codes) * a.scale * b.scale
    bound = a.error[:, None] + b.error + a.error[:, None] * b.error
    assert (np.abs(rough - a.exact @ b.exact.T) <= bound).all()


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(9)
    x = np.floor(rng.standard_normal((300, 7)) @ (rng.standard_normal((7, 7)) * 40)).astype(int)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, x[0].tolist()), (901, x[0].tolist()), (902, None), (903, [5, -5])]
    table = spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, vector array<long>, whitened double").repartition(3)
    found = whiten(table, components=4).collect()

    fit = np.unique(np.vstack([x, [5, -5, 0, 0, 0, 0, 0]]), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    by_id = {i: np.array(v + [0] * (7 - len(v))) for i, v in rows if v}
    assert len(found) == 4 * len(by_id)
    signs = {}
    for r in found:
        v, e = vectors[:, -r.component], values[-r.component]
        expected = (by_id[r.vec_id] - sums / n) @ v / np.sqrt(e)
        if abs(expected) > 1e-6:
            assert signs.setdefault(r.component, np.sign(expected * r.whitened)) == np.sign(expected * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-9)
        assert (r.n, int(r.deviation)) == (n, int(((n * by_id[r.vec_id] - sums) ** 2).sum()))
        assert r.explained == pytest.approx(e / values.sum()) and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, vector array<long>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (3, None)], schema)).count() == 0
    line = whiten(spark.createDataFrame([(i, [10**9 * i, 2 * 10**9 * i]) for i in range(5)], schema)).collect()
    assert len(line) == 5 and {int(r.deviation) for r in line} == {(5 * i - 10) ** 2 * 5 * 10**18 for i in range(5)}


def test_eigenpairs_of_close_and_equal_values():
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((20, 20)))[0]
    values = np.array([9, 8, 8, 8, 8 - 1e-7, 7] + [1] * 13 + [0.0])
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = leading_eigenpairs(matrix, 3)
    assert found == pytest.approx([9, 8, 8]) and np.abs(matrix @ vectors - vectors * found).max() < 1e-12
    assert [count_above(matrix, s) for s in (-1, 0.5, 7.5, 10)] == [20, 19, 5, 0]
