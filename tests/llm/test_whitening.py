"""Whitening of small made-up vectors against exact sums and a dense decomposition."""

import math
from collections import defaultdict

import numpy as np
import pytest

from extlog.llm import whitening

ROWS = "vec_id long, embedding array<float>, component string, n string"


def by_row(df):
    found = defaultdict(dict)
    for r in df.collect():
        found[r.vec_id][r.component] = r
    return found


def test_rows_match_a_dense_decomposition(spark):
    rng = np.random.default_rng(5)
    usable = (rng.normal(size=(300, 12)) * np.linspace(3, 0.2, 12) + 1).astype(np.float32)
    usable = np.vstack([usable, np.repeat(usable[:1], 200, axis=0)])  # many copies of one vector
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(usable)]
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [1e30] * 12, [1.0] * 5]
    rows += [(1000 + i, v, "x", "y") for i, v in enumerate(odd)]
    got = by_row(whitening.whitened(spark.createDataFrame(rows, ROWS)))
    assert set(got) == set(range(500))

    steps = np.floor(usable.astype(np.float64) * 256).astype(np.int64)
    fit = np.unique(steps, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T.astype(float), bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    placed = (steps - total / n) @ vectors[:, :4] / np.sqrt(values[:4])
    signs = np.sign([placed[0, c] * got[0][c + 1].whitened for c in range(4)])
    for i in range(500):
        assert list(got[i]) == [1, 2, 3, 4]
        for c in range(4):
            r = got[i][c + 1]
            assert r.n == n and r.deviation == sum((n * int(x) - int(t)) ** 2 for x, t in zip(steps[i], total))
            assert r.whitened == pytest.approx(signs[c] * placed[i, c], abs=1e-9)
            assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
            assert r.identity_error < 1e-9


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [1, 1 + 1e-9, 1 + 2e-9, 2, 2], [1, 1 + 1e-13, 0, 0, 1e-6], [7] * 5, [0] * 5,
    [1e12, 1e12 + 1e-2, 5, 1, 1e-3],
])
def test_close_eigenvalues_are_told_apart(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))[0].astype(np.longdouble)
    turn = turn @ (1.5 * np.eye(5) - 0.5 * turn.T @ turn)
    matrix = (turn * np.array(values, np.longdouble)) @ turn.T
    found, vectors = whitening.eigenvectors(matrix)
    assert np.allclose(found, sorted(values, reverse=True), rtol=1e-14, atol=1e-15 * max(values))
    exact = vectors.astype(np.longdouble)
    assert np.abs(exact.T @ exact - np.eye(5)).max() < 1e-15
    assert np.abs(matrix @ exact - exact * found).max() <= 1e-15 * max(values)


def test_few_or_equal_vectors_have_components_without_variance(spark):
    same = by_row(whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")))
    assert [(r.whitened, r.explained, r.identity_error, r.deviation) for r in same[1].values()] == [(None, None, None, 0)] * 2
    two = by_row(whitening.whitened(spark.createDataFrame([(1, [0.0, 0.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")))
    assert abs(two[1][1].whitened) == pytest.approx(1) and two[1][2].whitened is None
    assert two[1][1].explained == pytest.approx(1) and two[1][1].identity_error < 1e-12


def test_no_usable_vectors_give_no_rows(spark):
    assert whitening.whitened(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
    assert whitening.whitened(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).collect() == []


def test_large_deviations_stay_exact():
    steps = np.array([[2**40, -(2**40)], [2**61, 0]])
    near, far = whitening.squared_deviations(steps, 3, [2, 5])
    assert far is None and near is None
    assert whitening.squared_deviations(np.array([[2**29, 7]]), 3, [2, 5]) == [(3 * 2**29 - 2) ** 2 + 16**2]
