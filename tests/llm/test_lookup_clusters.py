"""Centroid clusters against a plain version; all vectors are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest

from feedpulse.llm import lookup_clusters, queries

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, values int"


def plain(rows, size=64, scale=64, k=16, rounds=3):
    usable = lambda v: v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    points = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if usable(v)]
    mark = lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(points, key=lambda p: (mark(p[0]), p[1]))[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in points:
            members.setdefault(near(v)[1], []).append(v)
        for j, vs in members.items():
            centroids[j] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(i, *near(v)) for i, v in points]
    inertia = Counter()
    for _, d, j in found:
        inertia[j] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, j, d, inertia[j], sum(inertia.values()), digest[j]) for i, d, j in found)


def vectors(n, seed=1):
    rng = random.Random(seed)
    # Quarters keep 64 * x whole, so that floors and ties are certain.
    return [(i, [rng.randrange(-8, 8) / 4 for _ in range(64)]) for i in range(n)]


@pytest.mark.parametrize("n", [1, 5, 300])
def test_equals_the_plain_version(spark, n):
    rows = vectors(n)
    rows += [rows[0]] * 3 + [(1000, None), (1001, []), (1002, [1.0] * 63), (1003, [1.0] * 63 + [None]), (1004, [1.0] * 63 + [float("nan")]), (1005, [float("-inf")] * 64)]
    found = lookup_clusters.clusters(spark.createDataFrame([(*r, 1, "own", 1) for r in rows], SCHEMA).repartition(4))
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_equal_vectors_leave_centroids_empty(spark):
    rows = [(i, [0.3] * 64) for i in range(40)]
    found = lookup_clusters.clusters(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.cluster, r.distance, r.inertia) for r in found} == {(0, 0, 0)} and len(found) == 40


def test_empty_table(spark):
    assert lookup_clusters.clusters(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_on_the_given_vectors(spark, odd_dir):
    found = queries.vector_clusters(spark, odd_dir)
    assert [(f.name, f.dataType.simpleString()) for f in found.schema] == [
        ("vec_id", "bigint"), ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"), ("centroid_sha256", "string")]
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    assert sorted(map(tuple, found.collect())) == plain(rows)
