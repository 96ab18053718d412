"""Cluster vectors around centroids, with distances to fixed pivots as lower bounds (LAESA).

The distances of every vector to a few pivots are computed once and stored beside it.  By the triangle inequality, the
difference between a vector's and a centroid's distance to a pivot is a lower bound of the distance between the two.  In each round
only centroids whose bound is below the distance already found get an exact distance, in integers.

Vectors and centroids are integers, so sums and results do not depend on the order of rows or partitions.  A round reads the
stored table once and sends partial sums per task to the driver: as many numbers as the centroids have components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import stored

PIVOTS = 8
#: Components beyond this saturate, so that squared distances of up to 1024 components fit a long.
LARGEST = 1 << 25
#: Bounds are floats; so much is taken off them for rounding.
SLACK = 1e-6
BLOCK = 4096


def scaled_vectors(vectors: DataFrame, id_column: str, vector_column: str, size: int, scale: int) -> DataFrame:
    """``(id, parts)``: vectors of ``size`` finite components, as integers."""
    values = F.col(f"`{vector_column}`").cast("array<double>")
    usable = (F.size(values) == size) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    limit = float(LARGEST)
    parts = F.transform(values, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(limit)), F.lit(-limit))).cast("int"))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(f"`{id_column}`").alias("id"), parts.alias("parts"))


def rows_of(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def list_array(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(values).ravel())


def distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances of all vectors to a few others."""
    found = np.zeros((len(vectors), len(others)))
    for i, other in enumerate(others):
        found[:, i] = np.sqrt(((vectors - other) ** 2).sum(1).astype(float))
    return found


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(low, BLOCK)
                found = distances(rows_of(rows.column("parts"), pivots.shape[1]).astype(np.int64), pivots)
                yield pa.record_batch([*rows.columns, list_array(found)], names=["id", "parts", "pivots"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id {kind}, parts array<int>, pivots array<double>")


def nearest(vectors: np.ndarray, pivots: np.ndarray, centroids: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equals) and its squared distance.

    ``pivots`` and ``anchors`` hold the distances of vectors and centroids to the pivots.
    """
    bound = np.zeros((len(vectors), len(centroids)))
    for one, other in zip(pivots.T, anchors.T, strict=True):
        np.maximum(bound, np.abs(one[:, None] - other), out=bound)
    guess = bound.argmin(1)
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    every = np.arange(len(vectors))
    exact[every, guess] = ((vectors - centroids[guess]) ** 2).sum(1)
    reach = np.sqrt(exact[every, guess].astype(float)) * (1 + SLACK) + SLACK
    bound[every, guess] = np.inf
    row, centroid = np.nonzero(bound <= reach[:, None])
    for low in range(0, len(row), 4 * BLOCK):
        i, c = row[low : low + 4 * BLOCK], centroid[low : low + 4 * BLOCK]
        exact[i, c] = ((vectors[i] - centroids[c]) ** 2).sum(1)
    best = exact.argmin(1)
    return best, exact[every, best]


def assigned_blocks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, anchors: np.ndarray):
    """Rows, their vectors, clusters and squared distances."""
    size = centroids.shape[1]
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(low, BLOCK)
            vectors = rows_of(rows.column("parts"), size).astype(np.int64)
            yield rows, vectors, *nearest(vectors, rows_of(rows.column("pivots"), anchors.shape[1]), centroids, anchors)


def moved_centroids(table: DataFrame, centroids: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """The rounded-down mean of the vectors nearest to each centroid; one without vectors stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, vectors, cluster, _ in assigned_blocks(batches, centroids, anchors):
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            sums[present] += np.add.reduceat(vectors[order], first, axis=0)
            counts += np.bincount(cluster, minlength=len(centroids))
        yield pa.record_batch([np.arange(len(counts)), counts, list_array(sums)], names=["cluster", "n", "sums"])

    partial = table.mapInArrow(run, "cluster long, n long, sums array<long>")
    totals = partial.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at")
    moved = centroids.copy()
    for row in totals.agg(F.sum("n").alias("n"), F.sum("part").alias("part")).where("n > 0").collect():
        moved[row.cluster, row.at] = row.part // row.n
    return moved


class Clusters(NamedTuple):
    """``assigned``: (id, cluster, distance); ``centroids``: (cluster, centroid, cluster_inertia, inertia)."""

    assigned: DataFrame
    centroids: DataFrame


def pivot_clusters(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    size: int,
    scale: int = 256,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clusters:
    """Cluster all vectors of ``size`` finite components; other rows, NULL vectors among them, are left out.

    Components are multiplied by ``scale`` and rounded down.  The first centroids are the ``clusters`` vectors with the
    smallest SHA-256 of ``seed:id``, in that order (rows of equal id by their components; rows without an id come last).  Each
    round assigns every vector to its nearest centroid, of equals to the first, and moves the centroids to the rounded-down mean of
    their vectors; one without vectors stays.  Then vectors are assigned once more.  ``distance`` is squared; the inertias
    are its sums over the cluster and over all vectors, NULL beyond a long.  With fewer vectors than ``clusters`` each one
    starts a cluster.
    """
    spark = vectors.sparkSession
    usable = scaled_vectors(vectors, id_column, vector_column, size, scale)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = usable.orderBy(key.asc_nulls_last(), "parts").limit(clusters).collect()
    centroids = np.array([row.parts for row in first], np.int64).reshape(-1, size)
    pivots = spread(centroids)
    table = stored(with_pivot_distances(usable, pivots), "pivot-distances")
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(table, centroids, distances(centroids, pivots))
    anchors = distances(centroids, pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, cluster, distance in assigned_blocks(batches, centroids, anchors):
            yield pa.record_batch([rows.column("id"), cluster.astype(np.int32), distance], names=["id", "cluster", "distance"])

    kind = usable.schema["id"].dataType.simpleString()
    assigned = stored(table.mapInArrow(run, f"id {kind}, cluster int, distance long"), "clusters")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    inertia = dict.fromkeys(range(len(centroids)), 0) | {row.cluster: int(row.inertia) for row in sums}
    whole = sum(inertia.values())
    rows = [
        (i, [int(x) for x in centroid], *(x if x < 1 << 63 else None for x in (inertia[i], whole)))
        for i, centroid in enumerate(centroids)
    ]
    about = spark.createDataFrame(rows, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return Clusters(assigned.withColumnRenamed("id", id_column), about)


def spread(centroids: np.ndarray) -> np.ndarray:
    """Pivots among the first centroids: each the farthest from those chosen before."""
    if not len(centroids):
        return centroids
    chosen, gap = [0], distances(centroids, centroids[:1])[:, 0]
    while len(chosen) < PIVOTS and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(centroids, centroids[chosen[-1:]])[:, 0])
    return centroids[chosen]
