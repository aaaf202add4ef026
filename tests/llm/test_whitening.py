"""Whitened embeddings against numpy's eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from quorum.llm.common import prepare_workers
from quorum.llm.whitening import GRID, OFFSET, leading_eigenpairs, minres, whiten


@pytest.mark.parametrize(("size", "decay"), [(1, 0), (10, 0), (64, 0), (150, 0.02), (400, 0.03)])
def test_leading_eigenpairs(size, decay):
    rng = np.random.default_rng(size)
    axes, _ = np.linalg.qr(rng.standard_normal((size, size)))
    values = np.exp(-decay * np.arange(size)) * (1 + 0.3 * rng.random(size))
    matrix = (axes * values) @ axes.T
    found, vectors = leading_eigenpairs(lambda w: matrix @ w, size, 32)
    assert np.allclose(found, np.sort(values)[::-1][:32], rtol=0, atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_minres_solves_small_systems_in_as_many_steps():
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((6, 6))
    matrix += matrix.T
    right = rng.standard_normal((6, 2))
    right[:, 1] = 0
    assert np.allclose(matrix @ minres(lambda x: matrix @ x, right, 6), right, atol=1e-8)


def test_whitened_values(spark):
    prepare_workers(spark)
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12))).astype(np.float32)
    good = np.vstack((good, good[:20]))  # repeated vectors
    rows = [(i % 310, v.tolist(), "x") for i, v in enumerate(good)]
    odd = [None, [], [1.0], [None] + [0.5] * 11, [float("nan")] + [0.5] * 11, [float("-inf")] + [0.5] * 11]
    df = spark.createDataFrame([*rows, *((1000 + i, v, "x") for i, v in enumerate(odd))], "vec_id long, embedding array<float>, n string")
    found = whiten(df, 5).toPandas()
    x = np.floor(good.astype(float) * GRID).astype(np.int64) + OFFSET
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 5 * n and (found["n"] == n).all() and found["identity_error"].max() < 1e-12
    deviations = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for i in range(5):
        own = found[found["component"] == i + 1]
        assert sorted(own["deviation"]) == sorted(deviations)
        assert np.allclose(own["explained"], values[i] / values.sum())
        want = centred @ axes[:, i] / np.sqrt(values[i])
        assert min(np.abs(np.sort(own["whitened"]) - np.sort(sign * want)).max() for sign in (1, -1)) < 1e-9


def test_tables_without_variance(spark):
    prepare_workers(spark)
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(same).count() == 0 and whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<double>")
    assert {(r.vec_id, r.component, round(abs(r.whitened), 9), round(r.explained, 9)) for r in whiten(line).collect()} == {(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)}


def test_large_entries_stay_exact(spark):
    prepare_workers(spark)
    rows = [(1, [1e6, 0.0]), (2, [-1e6, 1.0]), (3, [0.5, 3.0]), (4, [1e15, 0.0])]
    found = {r.vec_id: r.deviation for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1).collect()}
    x = [[int(c * GRID) for c in v] for _, v in rows]
    want = [sum((4 * a - s) ** 2 for a, s in zip(v, map(sum, zip(*x)))) for v in x]
    assert found == {i + 1: w if w < 1 << 63 else None for i, w in enumerate(want)}
