"""Vector clusters against the same rounds in plain NumPy, and properties of the curve."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest

from tarn.llm.hilbert_clusters import candidates, cluster_vectors, embedding_clusters, hilbert_keys
from tarn.session import run_path
from tests.compare import data_dir


def plain_rounds(ids: list[int], x: np.ndarray, k: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = [hashlib.sha256(f"2:{i}".encode()).hexdigest() for i in ids]
    c = x[sorted(range(len(ids)), key=hashes.__getitem__)[:k]]
    for turn in range(rounds + 1):
        distances = ((x[:, None] - c[None]) ** 2).sum(2)
        cluster = distances.argmin(1)
        if turn < rounds:
            c = np.stack([x[cluster == j].sum(0) // (cluster == j).sum() if (cluster == j).any() else c[j] for j in range(len(c))])
    return cluster, distances[np.arange(len(x)), cluster], c


@pytest.mark.parametrize("dims, bits", [(2, 2), (2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_touch(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = hilbert_keys(cells, bits)
    assert len(set(keys)) == len(cells)
    walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_boxes_keep_every_nearest_centroid():
    rng = np.random.default_rng(3)
    centroids = rng.integers(-100, 100, (30, 3))
    sizes = []
    for _ in range(200):
        x = rng.integers(-100, 100, 3) + rng.integers(-8, 9, (20, 3))
        left = candidates(x.min(0), x.max(0), centroids)
        assert set(((x[:, None] - centroids) ** 2).sum(2).argmin(1)) <= set(left)
        sizes.append(len(left))
    assert np.mean(sizes) < 10


@pytest.mark.parametrize("scale", [1.0, 50_000.0])
def test_odd_rows(spark, scale):
    rng = np.random.default_rng(5)
    good = [(int(i), (rng.normal(size=3) * scale).tolist()) for i in range(300)] + [(7, [0.25, -0.25, 0.0])] * 40
    bad = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 2.0]), (903, [1.0, float("nan"), 0.0]), (904, [float("inf"), 0.0, 0.0]), (905, [])]
    rows = spark.createDataFrame([(*r, "extra") for r in good + bad], "vec_id long, embedding array<double>, x string")
    found, centroids = cluster_vectors(rows, run_path(spark, "cluster-test"), size=3, k=6, rounds=3)
    x = np.floor(256 * np.array([v for _, v in good])).astype(np.int64)
    cluster, distance, expected = plain_rounds([i for i, _ in good], x, 6, 3)
    assert (centroids == expected).all()
    want = zip([i for i, _ in good], cluster.tolist(), distance.tolist())
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_fewer_vectors_than_centroids_and_none(spark):
    rows = spark.createDataFrame([(1, [0.5, 1.0]), (None, [2.0, 2.0])], "vec_id long, embedding array<float>")
    found, centroids = cluster_vectors(rows, run_path(spark, "cluster-test"), size=2, k=5)
    assert len(centroids) == 2 and {r["distance"] for r in found.collect()} == {0}
    found, centroids = cluster_vectors(rows.limit(0), run_path(spark, "cluster-test"), size=2, k=5)
    assert len(centroids) == 0 and found.collect() == []


def test_embedding_clusters(spark):
    folder = data_dir("odd")
    rows = [r for r in spark.read.parquet(folder + "/embeddings.parquet").collect() if r["embedding"]]
    x = np.floor(256 * np.array([r["embedding"] for r in rows])).astype(np.int64)
    cluster, distance, centroids = plain_rounds([r["vec_id"] for r in rows], x, 40, 5)
    inertia = np.bincount(cluster, distance, 40).astype(int).tolist()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = {
        (r["vec_id"], c, d, inertia[c], sum(inertia), digests[c])
        for r, c, d in zip(rows, cluster.tolist(), distance.tolist())
    }
    assert {tuple(r) for r in embedding_clusters(spark, folder).collect()} == want
