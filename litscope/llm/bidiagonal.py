"""Singular values and right singular vectors of a small square matrix by its bidiagonal form.

Householder reflections make the matrix bidiagonal, the differential quotient
difference algorithm with shifts (dqds) finds the squares of its singular values
to high relative accuracy, and one twisted factorisation for each wanted value
gives its vector.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
#: Values closer than this, relatively, get vectors that are made orthogonal to each other.
CLOSE = 1e-3


def reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector v for which x - 2 v (v x) is zero but for its first entry; zeros if x is that already."""
    v = x.astype(float)
    length = np.linalg.norm(v)
    if length == 0 or not v[1:].any():
        return np.zeros(len(x))
    v[0] += np.copysign(length, v[0])
    return v / np.linalg.norm(v)


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, right factor) of a square matrix: orthogonal times bidiagonal times right factor transposed."""
    a, size = matrix.astype(float), len(matrix)
    right = np.eye(size)
    for k in range(size):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 1 < size:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One transform of the squared entries, and the smallest of its intermediate values (negative: the shift was too large)."""
    new_q, new_e, d = [], [], q[0] - shift
    lowest = d
    for below, off in zip(q[1:], e, strict=True):
        total = d + off
        if total <= 0:
            return q, e, min(lowest, -1.0)
        new_q.append(total)
        new_e.append(off * (below / total))
        d = d * (below / total) - shift
        lowest = min(lowest, d)
    return [*new_q, d], new_e, lowest


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """Squares of the singular values of an unreduced bidiagonal matrix, in falling order."""
    q, e = (diagonal ** 2).tolist(), (above ** 2).tolist()
    found: list[float] = []
    shifted = 0.0
    for _ in range(100 * len(q) + 100):
        while q and (len(q) == 1 or e[-1] <= EPS * EPS * (shifted + q[-1])):
            found.append(shifted + q.pop())
            if e:
                e.pop()
        if not q:
            return sorted(found, reverse=True)
        # The smaller eigenvalue of the last two rows is never below the smallest of all.
        upper, lower, cross = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
        half = (upper + lower) / 2
        determinant = max(upper * lower - cross, 0.0)
        shift = determinant / (half + np.sqrt(max(half * half - determinant, 0.0)))
        shift = max(0.0, shift - np.sqrt(q[-1] * e[-1]) * 1e-2) * (1 - 4 * EPS)
        for _ in range(4):
            new_q, new_e, lowest = dqds_step(q, e, shift)
            if lowest >= 0:
                break
            shift = shift / 4 if _ < 2 else 0.0
        q, e, shifted = new_q, new_e, shifted + shift
    raise ArithmeticError("the singular values did not converge")


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray]:
    """(residuals, lower factors and upper factors) of the twisted factorisations of B'B - value at all rows."""
    q, size = diagonal ** 2, len(diagonal)
    ratio = above / diagonal[:-1]
    tiny = np.finfo(float).tiny / EPS
    lower, upper = np.zeros(size - 1), np.zeros(size - 1)
    down, up = np.empty(size), np.empty(size)
    down[0], up[-1] = -value, q[-1] - value
    for i in range(size - 1):
        pivot = down[i] + q[i] or tiny
        lower[i] = q[i] * ratio[i] / pivot
        down[i + 1] = lower[i] * ratio[i] * down[i] - value
    for i in range(size - 2, -1, -1):
        pivot = above[i] ** 2 + up[i + 1] or tiny
        upper[i] = q[i] * ratio[i] / pivot
        up[i] = up[i + 1] * q[i] / pivot - value
    return np.abs(down + up + value), np.stack([lower, upper])


def twisted_vector(factors: np.ndarray, row: int) -> np.ndarray:
    """The unit vector that the factorisation twisted at ``row`` gives."""
    lower, upper = factors
    vector = np.zeros(lower.shape[0] + 1)
    vector[row] = 1.0
    for i in range(row - 1, -1, -1):
        vector[i] = -lower[i] * vector[i + 1]
    for i in range(row, len(upper)):
        vector[i + 1] = -upper[i] * vector[i]
    return vector / np.linalg.norm(vector)


def leading_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(squared singular values, right singular vectors as columns) of the ``count`` largest values above rounding level."""
    diagonal, above, right = bidiagonalize(matrix)
    size = max(np.abs(diagonal).max(initial=0.0), np.abs(above).max(initial=0.0))
    if size == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal = np.where(np.abs(diagonal) < EPS * size, EPS * size, diagonal)
    cuts = [0, *(np.flatnonzero(np.abs(above) <= EPS * size) + 1).tolist(), len(diagonal)]
    parts = [(value, first, last) for first, last in zip(cuts, cuts[1:], strict=False)
             for value in squared_values(diagonal[first:last], above[first:last - 1])]
    parts = sorted(parts, reverse=True)[:count]
    parts = [part for part in parts if part[0] > (len(matrix) * EPS * size) ** 2]
    vectors = np.zeros((len(matrix), len(parts)))
    for i, (value, first, last) in enumerate(parts):
        residuals, factors = twisted_vectors(diagonal[first:last], above[first:last - 1], value)
        near = [k for k in range(i) if parts[k][1] == first and parts[k][0] - value <= CLOSE * value]
        for row in np.argsort(residuals, kind="stable"):
            vector = twisted_vector(factors, int(row))
            for k in near * 2:
                vector = vector - vectors[first:last, k] * (vectors[first:last, k] @ vector)
            if np.linalg.norm(vector) > 0.1:
                break
        vectors[first:last, i] = vector / np.linalg.norm(vector)
    return np.array([value for value, _, _ in parts]), right @ vectors
