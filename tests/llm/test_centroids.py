"""Clusters against a version that compares everything in every round."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from cranklog.llm import jobs
from cranklog.llm.centroids import cluster_vectors, loosening

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k=8, rounds=10):
    kept = [(i, np.floor(1024 * np.array(v, np.float64)).astype(np.int64)) for i, v, _ in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()]
    kept.sort(key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    data = np.array([v for _, v in kept])
    centroids = data[:k].copy()
    for turn in range(rounds + 1):
        distances = ((data[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if turn < rounds:
            for c in set(nearest):
                centroids[c] = data[nearest == c].sum(axis=0) // (nearest == c).sum()
    own = distances.min(axis=1)
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return sorted((kept[i][0], int(c), int(own[i]), int(own[nearest == c].sum()), int(own.sum()), names[c]) for i, c in enumerate(nearest))


def test_clusters_equal_plain_ones(spark, tmp_path):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 64))
    rows = [(i, (centres[i % 12] + rng.normal(scale=0.6, size=64)).astype(np.float32).tolist(), "x") for i in range(1500)]
    rows += [(2000 + i, rows[0][1], None) for i in range(50)]  # ties
    rows += [(3000, None, "x"), (3001, [], "x"), (3002, [1.0] * 63, "x"), (3003, [math.nan] + [0.0] * 63, "x")]
    rows += [(3004, [None] + [0.0] * 63, "x"), (3005, [math.inf] + [0.0] * 63, "x"), (3006, [0.0] * 64, "x"), (3007, [-0.0001] * 64, "x")]
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.vector_clusters(spark, str(tmp_path))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows)


def test_few_and_no_vectors(spark):
    rows = [(i, [float(i)] * 64, "x") for i in range(3)]
    assert sorted(r.distance for r in cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect()) == [0, 0, 0]
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    without_id = spark.createDataFrame([(None, [1e30] * 64, "x"), *rows], SCHEMA)
    assert cluster_vectors(without_id, k=2).count() == 4


def test_loosening_covers_every_point_and_beats_full_drift():
    rng = np.random.default_rng(1)
    old = rng.normal(size=(5, 3)) * 10
    new, radius = old + rng.normal(size=(5, 3)), np.full(5, 2.0)
    loose, drift = loosening(old, new, radius), np.linalg.norm(new - old, axis=1)
    for i in range(5):
        away = rng.normal(size=(2000, 3))
        points = old[i] + radius[i] * away / np.linalg.norm(away, axis=1)[:, None] * rng.random((2000, 1))
        for j in set(range(5)) - {i}:
            gain = np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)
            assert gain.max() <= loose[i]
        assert loose[i] <= max(np.delete(drift, i)) * 1.001
    assert (loose < [max(np.delete(drift, i)) * 0.99 for i in range(5)]).any()
