"""Whitened vectors have the identity matrix as covariance. The vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from pluvio.llm import whitening

VECTORS = "vec_id long, embedding array<double>, deviation string, x string"


def usable_and_not(rng):
    spread = np.array([5.0, 2.0, 1.0, 0.5])
    rows = [(i, (rng.normal(size=4) * spread + 3).tolist()) for i in range(200)]
    rows += [(1000 + i, rows[0][1]) for i in range(100)]
    return rows, [(2000, None), (2001, [None] * 4), (2002, [float("nan"), 1.0, 1.0, 1.0]), (2003, [1.0])]


@pytest.mark.parametrize("by_count", [False, True])
def test_matches_plain_covariance(spark, by_count):
    rows, unusable = usable_and_not(np.random.default_rng(2))
    found = whitening.whiten(spark.createDataFrame([(*r, "", "") for r in rows + unusable], VECTORS), 3, by_count).collect()
    assert len(found) == 3 * len(rows)

    x = np.floor(np.array([v for _, v in rows]) * 64).astype(int) + 1_000_000
    fit = x if by_count else np.unique(x, axis=0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(variance[::-1][:3])
    got = np.zeros((len(rows), 3))
    place = {i: at for at, (i, _) in enumerate(rows)}
    for r in found:
        got[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == len(fit) and r.identity_error < 1e-9
        assert int(r.deviation) == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[place[r.vec_id]], fit.sum(axis=0)))
        assert r.explained == pytest.approx(variance[::-1][r.component - 1] / variance.sum(), rel=1e-9)
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got * signs, expected, atol=1e-8)


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "", "") for i in range(5)], VECTORS)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], "", "") for i in range(5)], VECTORS)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
