"""Leading eigenpairs of a symmetric matrix by contour integration (FEAST)."""

from __future__ import annotations

import numpy as np

# Points on the contour; those below the real axis mirror those above.
NODES = 16


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above ``shift``.

    By Sylvester's law of inertia they are as many as the positive pivots of
    the symmetric factorisation of ``matrix - shift``. The greatest entry left
    is the next pivot; if it is not on the diagonal, it gives a pivot of two
    rows with an eigenvalue of each sign (Bunch and Parlett).
    """
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        i = int(diagonal.argmax())
        j, k = np.unravel_index(np.abs(rest - np.diag(np.diag(rest))).argmax(), rest.shape)
        if diagonal[i] >= 0.64 * abs(rest[j, k]):
            if diagonal[i] == 0:
                return positive
            chosen, positive = [i], positive + int(rest[i, i] > 0)
        else:
            chosen, positive = [j, k], positive + 1
        others = np.delete(np.arange(len(rest)), chosen)
        across = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(chosen, chosen)], across.T)
        rest = (rest + rest.T) / 2
    return positive


def nth_eigenvalue(matrix: np.ndarray, n: int, high: float, tolerance: float) -> float:
    """The ``n``-th greatest eigenvalue of a matrix without negative ones, by counting above ever closer shifts."""
    low = 0.0
    while high - low > tolerance:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) >= n else (low, middle)
    return (low + high) / 2


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, max_rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors as columns.

    Each round integrates the resolvent along a circle through both ends: the
    solutions of the complex shifted systems, weighted and summed, are nearly
    the projection of a few vectors onto the wanted eigenvectors. The
    Rayleigh-Ritz method takes the eigenpairs from the space they span. The
    count of eigenvalues between the ends says whether any is missing.
    """
    size, wanted = len(matrix), count_above(matrix, low) - count_above(matrix, high)
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (2 * np.arange(NODES // 2) + 1) / NODES)
    vectors = np.random.default_rng(0).standard_normal((size, min(size, 2 * wanted + 8)))
    best, best_residual = None, np.inf
    for _ in range(max_rounds):
        projected = sum(
            (2 * radius / NODES * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, vectors.astype(complex))).real
            for turn in turns
        )
        basis = np.linalg.qr(projected)[0]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ inner
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        residual = np.abs(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside]).max(initial=0.0)
        if len(inside) == wanted:
            # Rounding sets the end: stop when a round no longer helps.
            if residual >= best_residual / 2:
                return best
            best, best_residual = (values[inside], vectors[:, inside]), residual
    raise ArithmeticError(f"found {len(inside)} of {wanted} eigenvalues between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a covariance matrix and their unit eigenvectors as columns.

    There are fewer if fewer are above zero. Each vector's greatest component
    is positive. Equal eigenvalues share a space, from which any vectors at
    right angles may come.
    """
    # The Frobenius norm is no less than any eigenvalue.
    norm = float(np.linalg.norm(matrix))
    rank = count_above(matrix, norm * 1e-14 * len(matrix)) if norm > 0 else 0
    k = min(k, rank)
    if not k:
        return np.zeros(0), np.zeros((len(matrix), 0))
    top, tolerance = norm * 1.001, norm * 1e-5
    last = nth_eigenvalue(matrix, k, top, tolerance)
    # The interval ends in a gap, so eigenvalues as good as equal to the last one are inside too.
    inside, low = k, last / 2
    while inside < rank:
        following = nth_eigenvalue(matrix, inside + 1, top, tolerance)
        low = (last + following) / 2
        if last - following > 4 * tolerance:
            break
        inside, last, low = inside + 1, following, following / 2
    high = nth_eigenvalue(matrix, 1, top, tolerance) + max(last - low, 4 * tolerance)
    values, vectors = eigenpairs_between(matrix, low, high)
    values, vectors = values[:k], vectors[:, :k]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(k)])
