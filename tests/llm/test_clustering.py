"""k-means against plain loops.  All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from forecourt.llm.clustering import Centroids, k_means, pivot_distances
from forecourt.llm.queries import cluster_embeddings


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def plain_k_means(vectors, start, rounds):
    centroids = [list(c) for c in start]
    for last in range(rounds + 1):
        near = [min(range(len(centroids)), key=lambda c: (squared(v, centroids[c]), c)) for v in vectors]
        if last == rounds:
            return near, centroids
        for c in range(len(centroids)):
            members = [v for v, n in zip(vectors, near) if n == c]
            if members:
                centroids[c] = [sum(x) // len(members) for x in zip(*members)]


@pytest.mark.parametrize("size", [3, 1_000, 1 << 25])
def test_bounds_never_hide_the_nearest(size):
    rng = np.random.default_rng(size)
    vectors = np.concatenate([rng.integers(-size, size + 1, (400, 5)), np.zeros((3, 5), np.int64)])
    values = np.concatenate([vectors[:7], vectors[:2], rng.integers(-size, size + 1, (2, 5))])
    centroids = Centroids(values, values[:6])
    nearest, distance, _ = centroids.assign(vectors, pivot_distances(vectors, centroids.pivots))
    for v, n, d in zip(vectors.tolist(), nearest, distance):
        assert (d, n) == min((squared(v, c), i) for i, c in enumerate(values.tolist()))


def test_bounds_spare_distances():
    rng = np.random.default_rng(2)
    values = rng.integers(-9_000, 9_000, (8, 64))
    vectors = np.repeat(values, 100, axis=0) + rng.integers(-50, 50, (800, 64))
    centroids = Centroids(values, values[:6])
    assert centroids.assign(vectors, pivot_distances(vectors, centroids.pivots))[2] < 800 * 8 / 3


def test_rounds_match_plain_loops(spark):
    rng = random.Random(1)
    vectors = [[rng.randrange(-40, 40) + 60 * (i % 3) for _ in range(4)] for i in range(200)] + [[1, 1, 1, 1]] * 30
    start = [*vectors[:4], vectors[0], [10_000] * 4]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "id int, vector array<long>, cluster_name string")
    near, centroids = plain_k_means(vectors, start, 6)
    assert near.count(5) == 0
    distances = [squared(v, centroids[n]) for v, n in zip(vectors, near)]
    got = k_means(df.repartition(3), start, 6).collect()
    assert sorted(map(tuple, got)) == [
        (i, "x", n, d, sum(x for x, m in zip(distances, near) if m == n), sum(distances), centroids[n])
        for i, (n, d) in enumerate(zip(near, distances))]


def test_embeddings_with_gaps_are_left_out(spark):
    rng = random.Random(3)
    good = {i: [rng.gauss(0, 1) for _ in range(64)] for i in range(40)}
    bad = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] + [1.0] * 63, [math.inf] * 64]
    rows = [*good.items(), *((100 + i, v) for i, v in enumerate(bad)), (5, good[5])]
    got = cluster_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in good.items()}
    members = [*vectors.items(), (5, vectors[5])]
    by_digest = sorted(members, key=lambda m: hashlib.sha256(f"3:{m[0]}".encode()).hexdigest())
    near, centroids = plain_k_means([v for _, v in members], [v for _, v in by_digest[:8]], 10)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert sorted((r["vec_id"], r["cluster"], r["distance"], r["centroid_sha256"]) for r in got) == sorted(
        (i, n, squared(v, centroids[n]), digests[n]) for (i, v), n in zip(members, near))
    assert cluster_embeddings(spark.createDataFrame(rows[40:47], "vec_id long, embedding array<double>")).collect() == []
