"""Whitening against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from shiftpanel.llm import whitening


def direct(vectors):
    x = np.floor(np.array(vectors, float) * 1024).astype(np.int64) + 100_000
    n, total = len(x), x.sum(0)
    centred = (n * x - total) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    return centred, values[::-1], directions[:, ::-1], ((n * x - total) ** 2).sum(1)


def test_components_are_those_of_the_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(3, 0.2, 12)).tolist()
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1.0] * 5]
    df = spark.createDataFrame([(i, v, 7) for i, v in enumerate([*vectors, *odd])], "vec_id long, embedding array<double>, component int").repartition(4)
    got = whitening.whitened(df).orderBy("vec_id", "component").toPandas()
    centred, values, directions, deviation = direct(vectors)
    want = centred @ directions[:, :8] / np.sqrt(values[:8])
    found = got.whitened.to_numpy().reshape(-1, 8)
    assert np.abs(found * np.sign((found * want).sum(0)) - want).max() < 1e-9
    assert got.deviation.tolist() == np.repeat(deviation, 8).tolist()
    assert got.explained[:8].to_numpy() == pytest.approx(values[:8] / values.sum(), rel=1e-9)
    assert got.identity_error.max() < 1e-9 and set(got.n) == {300}


def test_repeated_variances_and_flat_directions(spark):
    """Corners of a cube have the same variance along every axis; the fourth entry never changes."""
    corners = [[float(i >> j & 1) for j in range(3)] + [5.0] for i in range(8)]
    df = spark.createDataFrame(list(enumerate(corners)), "vec_id long, embedding array<double>")
    got = whitening.whitened(df).toPandas()
    assert sorted(set(got.component)) == [1, 2, 3] and len(got) == 24
    assert got.explained.to_numpy() == pytest.approx(1 / 3) and got.identity_error.max() < 1e-9


def test_vectors_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whitened(same).count() == whitening.whitened(same.limit(0)).count() == 0
