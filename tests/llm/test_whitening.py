"""Whitening against a plain covariance of all vectors."""

import math

import numpy as np
import pytest

from strata.llm.whitening import fit_whitening, identity_error, whiten

COLUMNS = "vec_id long, embedding array<float>, whitened string, i int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], COLUMNS)


def sample(n=400, width=7):
    pick = np.random.default_rng(2)
    return (pick.normal(size=(n, width)) @ pick.normal(size=(width, width)) + 30).astype(np.float32)


@pytest.mark.parametrize("most", [3, 32])
def test_matches_a_plain_covariance(spark, most):
    usable = sample()
    odd = [None, [], [1.0] * 6, [float("nan")] * 7, [None, *[1.0] * 6], [float("inf")] * 7, [1e30] * 7]
    vectors = frame(spark, [*usable.tolist(), *usable[:20].tolist(), *odd])
    x = np.floor(np.vstack([usable, usable[:20]]).astype(float) * 64).astype(int) + 1_000_000
    covariance = np.cov(x.T, bias=True)
    values, axes = (m[..., ::-1] for m in np.linalg.eigh(covariance))
    model = fit_whitening(vectors, most)
    assert model.n == 420 and model.sums == x.sum(axis=0).tolist()
    assert np.allclose(model.eigenvalues, values[:most]) and math.isclose(model.variance, np.trace(covariance))
    found = {r.vec_id: r for r in whiten(vectors, model).collect()}
    assert sorted(found) == list(range(420))
    expected = (x - x.mean(axis=0)) @ axes[:, :most] / np.sqrt(values[:most])
    got = np.array([found[i].whitened for i in range(420)])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert [found[i].deviation for i in range(420)] == ((420 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert identity_error(vectors, model) < 1e-9


def test_sums_beyond_64_bits(spark):
    large = [[float(2**46), 0.0], [float(-2**46), 1.0], [float(2**45), 5.0], [0.0, 7.0]] * 3
    x = [[int(a) * 64 + 1_000_000, int(b) * 64 + 1_000_000] for a, b in large]
    model = fit_whitening(frame(spark, large))
    n, (s, t) = 12, map(sum, zip(*x))
    exact = [[sum((n * v[i] - u) * (n * v[j] - w) for v in x) / n**3 for j, w in ((0, s), (1, t))] for i, u in ((0, s), (1, t))]
    assert np.allclose(model.eigenvalues[0], np.linalg.eigvalsh(exact)[-1], rtol=1e-12)
    assert {r.deviation for r in whiten(frame(spark, large), model).collect()} == {None}


def test_fewer_directions_than_dimensions(spark):
    vectors = frame(spark, [[float(i), 2.0 * i, 3.0] for i in range(5)])
    model = fit_whitening(vectors)
    assert len(model.eigenvalues) == 1 and identity_error(vectors, model) < 1e-9
    same = frame(spark, [[1.0, 2.0]] * 4)
    assert [r.whitened for r in whiten(same, fit_whitening(same)).collect()] == [[]] * 4


def test_nothing_to_fit(spark):
    for vectors in (frame(spark, []), frame(spark, [None, []])):
        model = fit_whitening(vectors)
        assert model.n == 0 and whiten(vectors, model).collect() == [] and identity_error(vectors, model) == 0
