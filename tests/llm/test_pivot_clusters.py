"""Clusters against exact distances of all vectors to all centroids."""

from __future__ import annotations

import hashlib
import math
import random

from carestar.llm.pivot_clusters import pivot_clusters

SCHEMA = "vec_id long, embedding array<float>, id string, `a.b` int"


def plain_clusters(rows, clusters, rounds, size):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (row[0] is None, hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [v for _, v in kept[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, members in groups.items():
            centroids[i] = [sum(part) // len(members) for part in zip(*members, strict=True)]
    return sorted((str(i), *nearest(v)[::-1]) for i, v in kept), centroids


def check(spark, rows, clusters=7, rounds=3, size=5):
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)
    found = pivot_clusters(table, clusters=clusters, rounds=rounds, size=size, seed=2)
    assigned, centroids = plain_clusters(rows, clusters, rounds, size)
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found.assigned.collect()) == assigned
    about = {r.cluster: r for r in found.centroids.collect()}
    assert [about[i].centroid for i in range(len(centroids))] == centroids
    for i, row in about.items():
        assert row.cluster_inertia == sum(d for _, c, d in assigned if c == i)
        assert row.inertia == sum(d for *_, d in assigned)


def test_same_as_all_distances(spark):
    pick = random.Random(3)
    rows = [(i, [pick.gauss(i % 4, 0.6) for _ in range(5)]) for i in range(300)]
    # Made up: unusable vectors, copies, a repeated id, rows without an id and far-off values.
    rows += [(400, None), (401, []), (402, [1.0] * 4), (403, [None] + [1.0] * 4), (404, [math.nan] + [1.0] * 4), (405, [math.inf] * 5)]
    rows += [(500 + i, [0.5] * 5) for i in range(40)] + [(7, [2.0] * 5), (None, [1.5] * 5), (None, [-1.5] * 5), (600, [60000.0] * 5)]
    check(spark, rows)


def test_ties_few_and_no_vectors(spark):
    # All components are whole numbers from 0 to 2, so that many distances are equal.
    check(spark, [(i, [float((i * p) % 3) for p in (1, 2, 4, 5, 7)]) for i in range(60)])
    check(spark, [(1, [1.0] * 5), (2, [1.0] * 5)])
    check(spark, [(1, None)])
