"""Whitened embeddings against numpy's own decomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerflow.llm import whitening
from ledgerflow.llm.contour import Inertia, largest_eigenpairs


def symmetric(eigenvalues: list[float], seed: int = 3) -> np.ndarray:
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2))
    return (basis * eigenvalues) @ basis.T


@pytest.mark.parametrize("eigenvalues", [
    [5.0],
    [3.0, 3.0, 3.0],
    [9, 8, 7, 1e-3, 1e-4, 0, 0],
    [1e9, 1.0, 0.5, 0.1, 1e-3],
    list(np.linspace(1, 2, 60)),
    [7.0] * 20 + [6.0] * 20,
    [0.0] * 5,
])
def test_eigenpairs_equal_a_full_decomposition(eigenvalues):
    matrix = symmetric(eigenvalues)
    values, vectors = largest_eigenpairs(matrix, 16)
    expected = sorted(eigenvalues, reverse=True)
    scale = max(expected) or 1
    positive = sum(value > 1e-13 * scale for value in expected)
    assert len(values) == min(16, positive)
    assert np.allclose(values, expected[: len(values)], rtol=0, atol=1e-12 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max(initial=0) < 1e-12 * scale
    middle = (expected[0] + expected[-1]) / 2 + 1e-7
    assert Inertia(matrix).above(middle) == sum(value > middle for value in expected)


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(4)
    # A large shared mean and one almost constant dimension: squares of uncentred values would drown the variance.
    data = draw.standard_normal((400, 20)) @ draw.standard_normal((20, 20)) / 8 + 1000
    data[:, 3] = 500 + (np.arange(400) == 7) / 32
    rows = [(i, [float(np.float32(c)) for c in row], "x") for i, row in enumerate(data)]
    rows += [(1000 + i, rows[5][1], "x") for i in range(300)] + [(6, rows[9][1], "x")]
    odd = [(2000, None, "x"), (2001, [None] * 20, "x"), (2002, [math.inf] * 20, "x"), (2003, [math.nan] * 20, "x"),
           (2004, [], "x"), (2005, [1.0] * 3, "x"), (2006, [1e30] * 20, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string")
    found = whitening.whiten(table).collect()
    x = np.floor(np.array([row[1] for row in rows]) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, s = len(fit), fit.sum(axis=0)
    centred = fit - s / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert len(found) == len(rows) * 16
    by_row = {}
    for row in found:
        by_row.setdefault((row["vec_id"], row["deviation"]), {})[row["component"]] = row
    expected = (x - s / n) @ vectors / np.sqrt(values)
    signs = None
    for (vec_id, _, _), whole, line in zip(rows, x, expected):
        own = by_row[vec_id, int(np.square(n * whole - s).sum())]
        got = np.array([own[c]["whitened"] for c in range(1, 17)])
        signs = np.sign(got * line) if signs is None else signs
        assert np.allclose(got * signs, line, atol=1e-7)
        assert np.allclose([own[c]["explained"] for c in range(1, 17)], values / np.trace(centred.T @ centred / n))
    assert {row["n"] for row in found} == {n}
    assert found[0]["identity_error"] < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    two = whitening.whiten(spark.createDataFrame([(1, [0.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert sorted(round(row["whitened"], 9) for row in two) == [-1, 1] and {row["component"] for row in two} == {1}
