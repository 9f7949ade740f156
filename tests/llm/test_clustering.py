"""Clusters against plain k-means over Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from coinmill.llm import clustering

KIND = "vec_id long, embedding array<float>, cluster string"


def _plain(vectors, clusters, rounds):
    """k-means as defined, one vector at a time."""
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"2:{v[0]}".encode()).hexdigest(), v[1]))
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors]
    centroids = [[math.floor(256 * x) for x in v] for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in whole:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c
                     for g, c in zip(groups, centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in whole), centroids


@pytest.mark.parametrize("dims", [8, 3])
def test_equals_plain_k_means(spark, monkeypatch, dims):
    monkeypatch.setattr(clustering, "CHUNK_ROWS", 37)
    rng = random.Random(dims)
    floats = np.float32([[rng.gauss(c % 3, 0.4) for _ in range(dims)] for c in range(400)])
    vectors = list(enumerate(floats.astype(float).tolist()))
    vectors += [(i + 400, vectors[7][1]) for i in range(300)] + [vectors[3]] * 2  # copies
    vectors.append((900, [500_000.0] * dims))
    rows = [(*v, "x") for v in vectors]
    broken = [(-1, None, "x"), (-2, [math.nan] * dims, "x"), (-3, [math.inf] * dims, "x"),
              (-4, [None] * dims, "x"), (-5, [1.0] * (dims + 1), "x"), (-6, [], "x")]
    table = spark.createDataFrame(rows + broken, KIND).repartition(3)
    got, centroids = clustering.cluster_vectors(table, clusters=9, rounds=4, dims=dims)
    expected, last = _plain(vectors, 9, 4)
    assert sorted(map(tuple, got.collect())) == expected
    assert [r["centroid"] for r in centroids.orderBy("cluster").collect()] == last


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 2.0], ""), (None, [3.0, 4.0], "")], KIND)
    rows, centroids = clustering.cluster_vectors(two, clusters=5, dims=2)
    assert sorted(r["cluster"] for r in rows.collect()) == [0, 1]
    assert centroids.count() == 2
    rows, centroids = clustering.cluster_vectors(two.limit(0), clusters=5, dims=2)
    assert rows.count() == centroids.count() == 0
