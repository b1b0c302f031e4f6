"""The largest eigenvalues of a symmetric matrix by contour integration.

A circle in the complex plane encloses an interval of eigenvalues.  Solving
with the shifted matrix at points on the circle and adding the solutions up
projects a random subspace onto the eigenvectors inside; Rayleigh-Ritz then
extracts them.  Counting the signs of pivots (the inertia of the shifted
matrix) tells how many there are, so none is missed.
"""

from __future__ import annotations

import numpy as np

NODES = 16
MOST_ROUNDS = 40


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    a = matrix.copy()
    size = len(a)
    for i in range(size - 2):
        v = a[i + 1 :, i].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[i + 1 :, i:] -= 2 * np.outer(v, v @ a[i + 1 :, i:])
        a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


class Inertia:
    """Counts eigenvalues above a shift from the pivots of the shifted matrix."""

    def __init__(self, matrix: np.ndarray):
        diagonal, beside = tridiagonal(matrix)
        self.rows = list(zip(diagonal.tolist(), [0.0, *np.square(beside).tolist()]))
        self.bound = float(np.abs(matrix).sum(axis=1).max())
        self.least_pivot = max(self.bound * 1e-30, 1e-300)

    def above(self, shift: float) -> int:
        count, pivot = 0, 1.0
        for diagonal, square in self.rows:
            pivot = diagonal - shift - square / pivot
            if abs(pivot) < self.least_pivot:
                pivot = -self.least_pivot
            count += pivot > 0
        return count

    def eigenvalue(self, place: int) -> float:
        """The eigenvalue in that place from the top, counted from 1."""
        low, high = -self.bound * 1.01, self.bound * 1.01
        for _ in range(100):
            middle = (low + high) / 2
            if middle in (low, high):
                break
            if self.above(middle) >= place:
                low = middle
            else:
                high = middle
        return (low + high) / 2


def project(matrix: np.ndarray, vectors: np.ndarray, low: float, high: float) -> np.ndarray:
    """``vectors`` without most of what lies outside the eigenvectors between ``low`` and ``high``."""
    centre, radius = (low + high) / 2, (high - low) / 2
    total = np.zeros_like(vectors)
    for node, weight in zip(*np.polynomial.legendre.leggauss(NODES)):
        point = radius * np.exp(1j * np.pi * (node + 1) / 2)
        shifted = (centre + point) * np.eye(len(matrix)) - matrix
        total += weight / 2 * (point * np.linalg.solve(shifted, vectors.astype(complex))).real
    return total


def largest_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` positive eigenvalues, largest first, and their unit eigenvectors as columns.

    Eigenvalues that cannot be told from zero in double precision are left out.
    """
    size = len(matrix)
    inertia = Inertia(matrix)
    rounding = inertia.bound * size * np.finfo(float).eps
    wanted = min(most, inertia.above(rounding)) if inertia.bound else 0
    if not wanted:
        return np.zeros(0), np.zeros((size, 0))
    # The interval must not end within a cluster of equal eigenvalues.
    last, inside = inertia.eigenvalue(wanted), wanted
    while inside < size:
        after = inertia.eigenvalue(inside + 1)
        if last - after > 1e3 * rounding:
            break
        last, inside = after, inside + 1
    else:
        after = last - max(abs(last), inertia.bound * 1e-3)
    low, top = (last + after) / 2, inertia.eigenvalue(1)
    high = top + 0.05 * (top - low)
    vectors = np.random.default_rng(7).standard_normal((size, min(size, 2 * inside + 2)))
    for _ in range(MOST_ROUNDS):
        basis, _ = np.linalg.qr(project(matrix, vectors, low, high))
        basis, _ = np.linalg.qr(basis)
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = (basis @ mixed)[:, ::-1]
        values = values[::-1]
        found = int((values > low).sum())
        error = np.abs(matrix @ vectors[:, :inside] - vectors[:, :inside] * values[:inside]).max()
        if found == inside and error <= 4 * rounding:
            break
    if found != inside:
        raise ArithmeticError(f"{inside} eigenvalues lie above {low}, but {found} were found")
    return values[:wanted], vectors[:, :wanted]
