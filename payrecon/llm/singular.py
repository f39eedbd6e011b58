"""Singular values and right singular vectors of a small square matrix.

The matrix is made bidiagonal by Householder reflections.  The differential
quotient-difference algorithm with shifts (dqds) finds the singular values to
high relative accuracy, as it only ever multiplies, divides and adds positive
numbers.  A twisted factorisation for each value, begun at both ends and joined
where the remainder is smallest, yields its vector.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Squared singular values closer than this share of the largest are close, and
# the vectors of close values may miss a right angle by more than ``SKEW``.
CLOSE, SKEW = 1e-3, 1e-11


def _reflection(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection turns ``x`` into a multiple of the first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of U'AV, and V."""
    a, n = a.astype(float), len(a)
    right = np.eye(n)
    for k in range(n - 1):
        u = _reflection(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 2:
            v = _reflection(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds transform, or None if the shift is above the smallest value."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for k in range(len(e)):
        new_q[k] = d + e[k]
        if not new_q[k] > 0:
            return None
        ratio = q[k + 1] / new_q[k]
        new_e[k] = e[k] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling."""
    q, e, moved, found = diagonal ** 2, above ** 2, 0.0, []
    while len(q):
        if len(q) == 1 or e[-1] <= (EPS * EPS) * (moved + q[-1]):
            found.append(moved + q[-1])
            q, e = q[:-1], e[:-1]
            continue
        if q[0] < q[-1]:
            # The algorithm is fastest with the smallest values at the end.
            q, e = q[::-1].copy(), e[::-1].copy()
        # The smaller value of the last two rows alone, at first in full.
        total, product = q[-2] + e[-1] + q[-1], q[-2] * q[-1]
        shift = 2 * product / (total + np.sqrt(max(total * total - 4 * product, 0.0))) if total else 0.0
        for part in (1.0, 0.75, 0.25, 0.0):
            if (after := _step(q, e, part * shift)) is not None:
                (q, e), moved = after, moved + part * shift
                break
        else:
            # Only a zero on the diagonal stops an unshifted step: a zero value.
            at = int(np.argmin(q))
            q[at] = EPS * EPS * q.max() or EPS
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Multipliers from the top and from the bottom of B'B - value, and where they meet."""
    n, d = len(diagonal), diagonal ** 2
    ratio = above / diagonal[:-1]
    tiny = EPS * EPS * max(d.max(), (above ** 2).max(initial=0.0))
    down, up, s, p = np.zeros(n - 1), np.zeros(n - 1), np.empty(n), np.empty(n)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(n - 1):
        down[i] = d[i] * ratio[i] / (s[i] + d[i] or tiny)
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * ratio[i] ** 2 + p[i + 1] or tiny
        up[i] = ratio[i] * d[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - value
    return down, up, int(np.abs(s + p + value).argmin())


def _vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit vectors as columns, for a bidiagonal matrix without zeros above the diagonal."""
    out = np.zeros((len(diagonal), len(values)))
    for j, value in enumerate(values):
        down, up, at = _twisted(diagonal, above, value)
        z = out[:, j]
        z[at] = 1
        for i in range(at - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(at, len(up)):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
    return out


def _right_angled(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Vectors of close values by inverse iteration, each at right angles to those before."""
    square = np.diag(diagonal) + np.diag(above, 1)
    square, out = square.T @ square, np.zeros_like(vectors)
    start = np.random.default_rng(0).normal(size=vectors.shape)
    for j, value in enumerate(values):
        z, before = start[:, j], out[:, :j]
        # Slightly off the value, or the system may have no solution.
        shifted = square - (value + (j + 1) * 4 * EPS * values.max()) * np.eye(len(square))
        for _ in range(5):
            z = np.linalg.solve(shifted, z / np.linalg.norm(z))
            for _ in range(2):
                z = z - before @ (before.T @ z)
        out[:, j] = z / np.linalg.norm(z)
    return out


def right_vectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of ``a``, falling, and right singular vectors as columns."""
    scale = np.abs(a).max() or 1.0
    diagonal, above, right = bidiagonal(a / scale)
    size = EPS * max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0))
    # A zero on the diagonal becomes one unit of rounding; where there is one
    # above it, the matrix falls into parts without common vectors.
    diagonal[np.abs(diagonal) < size] = size or 1e-300
    cuts = [0, *(np.flatnonzero(np.abs(above) <= size) + 1), len(diagonal)]
    squares, vectors = [], []
    for a_, b in zip(cuts, cuts[1:]):
        part = squared_values(diagonal[a_:b], above[a_:b - 1])
        squares.append(part)
        vectors.append(np.zeros((len(diagonal), b - a_)))
        vectors[-1][a_:b] = _vectors(diagonal[a_:b], above[a_:b - 1], part)
    squares, vectors = np.concatenate(squares), np.concatenate(vectors, axis=1)
    order = np.argsort(-squares, kind="stable")
    squares, vectors = squares[order], vectors[:, order]
    edges = np.flatnonzero(squares[:-1] - squares[1:] > CLOSE * squares[0]) + 1
    for a_, b in zip([0, *edges], [*edges, len(squares)]):
        close = vectors[:, a_:b]
        if np.abs(close.T @ close - np.eye(b - a_)).max() > SKEW:
            vectors[:, a_:b] = _right_angled(diagonal, above, squares[a_:b], close)
    return np.sqrt(squares) * scale, right @ vectors
