"""Whitened vectors against an eigendecomposition of the covariance, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from eventide.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def steps(vectors) -> np.ndarray:
    return np.floor(64 * np.asarray(vectors, np.float32).astype(float)).astype(int) + 1_000_000


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    x = (rng.standard_normal((300, 20)) * np.geomspace(8, 0.05, 20)) @ rng.standard_normal((20, 20)) + 5
    x[:, 3] = 2.0  # a direction without variance
    x[200:] = x[7]  # many copies of one vector
    odd = [(1000, None, "x"), (1001, [None] * 20, "x"), (1002, [float("nan")] * 20, "x"), (1003, [float("inf")] * 20, "x"), (1004, [], "x"), (1005, [1.0] * 3, "x"), (None, x[0].tolist(), "x")]
    table = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(x)] + odd, SCHEMA)
    found = whitening.whiten(table).collect()
    assert len(found) == 301 * 16 and found[0].identity_error < 1e-6

    points = steps(x)
    fitted = np.unique(points, axis=0)
    n, total = len(fitted), fitted.sum(0)
    centred = fitted - total / n
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    variance, directions = variance[::-1], directions[:, ::-1]
    got = np.zeros((300, 16))
    for r in found:
        if r.vec_id is not None:
            assert r.n == n and r.deviation == int(((n * points[r.vec_id] - total) ** 2).sum())
            assert r.explained == pytest.approx(variance[r.component - 1] / variance.sum(), rel=1e-6)
            got[r.vec_id, r.component - 1] = r.whitened
    expected = (points - total / n) @ directions[:, :16] / np.sqrt(variance[:16])
    expected *= np.sign((got * expected).sum(0))
    assert np.allclose(got, expected, atol=1e-5)


def test_few_directions_and_no_vectors(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0], "x") for i in range(5)], SCHEMA)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
    equal = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(5)], SCHEMA)
    for rows in (equal, equal.limit(0), equal.selectExpr("vec_id", "cast(null AS array<float>) AS embedding", "n")):
        found = whitening.whiten(rows)
        assert found.count() == 0 and found.columns[:2] == ["vec_id", "component"]
