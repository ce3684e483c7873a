"""Centroid clustering and whitening against plain numpy, on small made-up vectors."""

import hashlib

import numpy as np
import pytest

from rivulet.llm import centroid_clusters, spectral, whitening

VECTORS = "vec_id long, embedding array<float>, cluster int, n long"
ODD = [None, [], [0.5], [None] + [0.1] * 63, [float("nan")] * 64, [float("inf")] + [0.1] * 63]


def plain_clusters(ids, x, rounds=10):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centroids = x[order[:8]]
    for _ in range(rounds + 1):
        distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest, used = distance.argmin(axis=1), centroids
        centroids = np.array([x[nearest == j].sum(axis=0) // (nearest == j).sum() if (nearest == j).any() else c for j, c in enumerate(centroids)])
    return nearest, distance.min(axis=1), used


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(2)
    x = np.float32(rng.normal(size=(400, 64)) * 0.1 + rng.integers(0, 5, (400, 1)) * rng.uniform(0.5, 1, 64))
    x[50:60] = x[50]  # ties
    return x


def rows_of(matrix):
    return [(i, x.tolist(), 9, 9) for i, x in enumerate(matrix)] + [(1000 + i, x, None, None) for i, x in enumerate(ODD)]


def test_clusters_equal_plain_rounds(spark, matrix, tmp_path):
    df = spark.createDataFrame(rows_of(matrix), VECTORS).repartition(7)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = centroid_clusters.clustered_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(1024 * matrix.astype(float)).astype(np.int64)
    nearest, distance, centroids = plain_clusters(range(len(x)), x)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = {
        (i, j, d, distance[nearest == j].sum(), distance.sum(), digest[j]) for i, (j, d) in enumerate(zip(nearest, distance, strict=True))
    }
    assert {tuple(r) for r in got} == expected and len(got) == len(x)


def test_few_equal_large_and_no_vectors(spark):
    def run(rows):
        return [tuple(r) for r in centroid_clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS))[0].collect()]

    assert run([(i, x, 1, 1) for i, x in enumerate(ODD)]) == []
    assert run([(5, [0.25] * 64, 1, 1)] * 3) == [(5, 0, 0)] * 3
    far = [1e6] + [0.0] * 63  # squared distances up to 2**60
    assert [r[2] for r in run([(1, far, 1, 1), (2, [0.0] * 64, 1, 1), (None, far, 1, 1)])] == [0, 0, 0]


def test_whitening_equals_eigenvectors_of_the_covariance(spark, matrix):
    whitened, error = whitening.whiten_vectors(spark.createDataFrame(rows_of(matrix), VECTORS).repartition(7))
    got = whitened.collect()
    x = np.floor(1024 * matrix.astype(float)).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - x.mean(axis=0)) @ axes[:, :8] / np.sqrt(values[:8])
    found = np.zeros_like(expected)
    for row in got:
        found[row.vec_id, row.component - 1] = row.whitened
        assert row.n == len(x) and row.deviation == ((len(x) * x[row.vec_id] - x.sum(axis=0)) ** 2).sum()
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
    assert len(got) == 8 * len(x) and error < 1e-9
    signs = np.sign((found * expected).sum(axis=0))
    assert np.abs(found * signs - expected).max() < 1e-8


def test_whitening_without_variance_and_without_vectors(spark):
    same, error = whitening.whiten_vectors(spark.createDataFrame([(1, [0.5, 1.0], 1, 1), (2, [0.5, 1.0], 1, 1)], VECTORS))
    assert {(r.whitened, r.explained, r.deviation) for r in same.collect()} == {(0.0, 0.0, 0)} and error == 0
    huge, _ = whitening.whiten_vectors(spark.createDataFrame([(1, [1e30, 1.0], 1, 1), (2, [0.5, 1.0], 1, 1)], VECTORS))
    assert {r.deviation for r in huge.collect()} == {2**63 - 1}
    assert whitening.whiten_vectors(spark.createDataFrame([(1, None, 1, 1)], VECTORS))[0].count() == 0


@pytest.mark.parametrize("values", [[3.0], [1, 1, 1, 1], [0, 1, 2], [0, 1, 2, 0, 1, 2], [1e-9, 1, 2, 1e3, 1e6, 1e6], [0, 0, 0, 5], [-2, 2]])
def test_axes_of_known_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(len(values)).normal(size=(len(values),) * 2))[0]
    a = turn @ np.diag(np.array(values, float)) @ turn.T
    found, axes = spectral.principal_axes(a)
    size = np.abs(values).max()
    assert np.abs(found - sorted(values, reverse=True)).max() < 1e-14 * size
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-14
    assert np.abs(a @ axes - axes * found).max() < 1e-14 * size
