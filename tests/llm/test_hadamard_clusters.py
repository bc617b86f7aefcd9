"""Clusters of embeddings against a plain loop over all centroids."""

import hashlib
import math

import numpy as np
import pytest

from meterdrop.llm.hadamard_clusters import cluster_vectors, nearest, transform

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds):
    """vec_id -> (cluster, distance, centroid) by comparing every component in turn."""
    points = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows]
    ordered = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in points)
    centres = [v for _, v in ordered[:clusters]]

    def closest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, v in points:
            groups[closest(v)[1]].append(v)
        centres = [[sum(c) // len(g) for c in zip(*g)] if g else centre
                   for g, centre in zip(groups, centres)]
    return {i: (closest(v)[1], closest(v)[0], centres[closest(v)[1]]) for i, v in points}


@pytest.mark.parametrize("scale", [0.2, 16_000])
def test_clusters_equal_plain_loop(spark, scale):
    rng = np.random.default_rng(5)
    base = rng.uniform(-1, 1, (9, 64)) * scale
    points = np.concatenate([base[rng.integers(0, 9, 150)] + rng.normal(size=(150, 64)) * scale / 90,
                             base[:1].repeat(40, 0)]).clip(-scale, scale).astype(np.float32)
    good = [(7 * i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1, None), (2, []), (3, [1.0] * 63), (4, [None] + [0.0] * 63),
           (5, [float("nan")] * 64), (6, [float("-inf")] * 64), (8, [1e30] * 64)]
    data = spark.createDataFrame([(*r, "clash") for r in good + odd], SCHEMA).repartition(5)
    got = {r.vec_id: r for r in cluster_vectors(data, rounds=4).collect()}
    want = plain_clusters(good, 8, 4)
    assert got.keys() == want.keys()
    total = sum(d for _, d, _ in want.values())
    for i, (cluster, distance, centre) in want.items():
        row = got[i]
        assert (row.cluster, row.distance, row.inertia) == (cluster, distance, total)
        assert row.cluster_inertia == sum(d for c, d, _ in want.values() if c == cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest()


def test_ties_go_to_the_lower_number():
    points = np.zeros((1, 64))
    points[0, 0] = 1
    centres = np.zeros((3, 64))
    centres[1, 0], centres[2, 0] = 2, 2
    cluster, distance = nearest(transform(points), transform(centres))
    assert (cluster[0], distance[0]) == (0, 1)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(4, [0.5] * 64, ""), (4, [0.5] * 64, ""), (None, [0.5] * 64, "")],
                                SCHEMA)
    rows = cluster_vectors(one).collect()
    assert len(rows) == 3 and {r.distance for r in rows} == {0}
    assert cluster_vectors(one.limit(0)).count() == 0
    assert cluster_vectors(one.where("vec_id is null")).count() == 0
