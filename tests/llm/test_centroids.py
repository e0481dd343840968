"""Clusters against exact brute force, and the centroid tree against all distances."""

import hashlib
import math

import numpy as np
import pytest

from rfmlens.llm.centroids import CentroidTree, cluster_vectors


@pytest.mark.parametrize("count", [1, 2, 4, 5, 40, 300])
def test_tree_finds_the_nearest_and_the_smallest_number_of_ties(count):
    rng = np.random.default_rng(count)
    centroids = rng.integers(-3, 4, (count, 3)) * rng.choice([1, 1000], (count, 1))  # many ties and repeated centroids
    vectors = np.r_[rng.integers(-3, 4, (500, 3)), rng.integers(-4000, 4000, (500, 3)), centroids]
    number, distance = CentroidTree(centroids).nearest(vectors)
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def brute_force(rows, clusters, rounds, dims):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == dims and all(x is not None and abs(x) < 1e5 for x in v)]
    vectors = np.array([v for _, v in kept])
    first = sorted(range(len(kept)), key=lambda k: (hashlib.sha256(f"2:{kept[k][0]}".encode()).hexdigest(), kept[k][1]))[:clusters]
    centroids = vectors[first]
    for turn in range(rounds + 1):
        every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        number, distance = every.argmin(axis=1), every.min(axis=1)
        if turn < rounds:
            centroids = np.array([vectors[number == c].sum(axis=0) // (number == c).sum() if (number == c).any() else own for c, own in enumerate(centroids)])
    return sorted((kept[k][0], int(number[k]), int(distance[k]), int(distance[number == number[k]].sum()), int(distance.sum()), centroids[number[k]].tolist()) for k in range(len(kept)))


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(size=4).round(2).tolist()) for k in range(300)] + [(k, [0.5, -0.25, 0.0, 1.0]) for k in range(300, 500)]
    rows += [(7, [0.1, 0.2, 0.3, 0.4]), (7, [0.1, 0.2, 0.3, 0.4])]  # a repeated row
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0, 3.0]), (904, [1.0, math.nan, 2.0, 3.0]), (905, [1.0, -math.inf, 2.0, 3.0]), (906, [1e30, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows + odd], "vec_id long, embedding array<double>, cluster int, steps int").repartition(3)
    found = cluster_vectors(table, clusters=12, dims=4)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows + odd, 12, 5, 4)


def test_fewer_vectors_than_clusters_and_none(spark):
    table = spark.createDataFrame([(1, [0.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    assert {(r["vec_id"], r["distance"]) for r in cluster_vectors(table, dims=1).collect()} == {(1, 0), (2, 0)}
    assert cluster_vectors(table.where("false"), dims=1).count() == 0
