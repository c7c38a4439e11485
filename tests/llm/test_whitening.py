"""Whitened components against an eigendecomposition of the covariance."""

import numpy as np
import pytest

from hostpulse.llm import whitening


def found(spark, vectors, components=4):
    rows = [(i, v, 0) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "id long, vector array<bigint>, n int")
    return sorted(whitening.whiten(frame, "id", "vector", components).collect())


@pytest.mark.parametrize("block", [1, 3, 16])
def test_components_match_an_eigendecomposition(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK", block)
    rng = np.random.default_rng(2)
    x = np.floor(rng.standard_normal((300, 7)) * [900, 500, 300, 100, 30, 9, 4] @ np.linalg.qr(rng.standard_normal((7, 7)))[0]).astype(int) + 1_000_000
    result = found(spark, x.tolist())
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = np.array([r.whitened for r in result])
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(result[0].explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    assert [r.deviation for r in result] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert all(r.n == 300 and r.identity_error < 1e-10 for r in result)


def test_as_many_components_as_directions(spark):
    flat = [[i, 2 * i, 5, -i * i] for i in range(40)]
    result = found(spark, flat)
    assert all(len(r.whitened) == len(r.explained) == 2 for r in result)
    assert np.allclose(np.cov(np.array([r.whitened for r in result]).T, bias=True), np.eye(2), atol=1e-9)
    for vectors in ([[3, 4]], [[3, 4]] * 5):
        assert [(r.n, r.deviation, r.whitened) for r in found(spark, vectors)] == [(len(vectors), 0, [])] * len(vectors)


def test_odd_vectors_are_left_out(spark):
    usable = [[1, 2], [5, 1], [2, 9], [2, 9]]
    result = found(spark, [*usable, None, [], [1, None], [1, 2, 3]])
    assert [r.id for r in result] == [0, 1, 2, 3] and {r.n for r in result} == {4}
    assert result[2].whitened == result[3].whitened
    assert found(spark, []) == [] and found(spark, [None, []]) == []
