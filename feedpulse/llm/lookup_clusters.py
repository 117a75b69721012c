"""Centroid clustering of whole-number vectors by scalar lookup tables.

Components are scaled and floored to whole numbers.  In each round a task
tabulates the squared difference between every value that occurs in a dimension
and every centroid, so that distances are gathered from these tables and added
up.  Only sums and counts of each cluster leave a task, and they are exact.

Defined cases: vectors that are null, of another length, or hold null or
non-finite components take no part, and neither do those with a component of
two million or more, whose distances would not fit 64 bits.  Fewer vectors than
``k`` give fewer centroids.  Repeated rows count as often as they occur; rows
without an id are clustered, but start a centroid only where others run out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.storage import stored

LARGEST = 2**27


def scaled(vectors: DataFrame, vec_id: str, vector: str, size: int, scale: int) -> DataFrame:
    """(vec_id, values): usable vectors as whole numbers."""
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    return vectors.where((F.size(vector) == size) & usable).select(F.col(vec_id).alias("vec_id"), numbers.alias("values"))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the first among equals, and its squared distance."""
    distance = np.zeros((len(values), len(centroids)), np.int64)
    for x, c in zip(values.T, centroids.T):
        occurring, place = np.unique(x, return_inverse=True)
        distance += ((occurring[:, None] - c) ** 2)[place]
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(values)), cluster]


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of its vectors; without any it stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = centroids.shape
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            values = matrix(batch.column(0), size)
            cluster, _ = nearest(values, centroids)
            np.add.at(sums, cluster, values)
            counts += np.bincount(cluster, minlength=k)
        columns = [np.repeat(np.arange(k), size), np.tile(np.arange(size), k), sums.ravel(), np.repeat(counts, size)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "at", "total", "n"])

    parts = points.select("values").mapInArrow(run, "cluster long, at long, total long, n long")
    after = centroids.copy()
    # One number for each component of each centroid.
    for r in parts.groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        after[r.cluster, r.at] = r.total // r.n
    return after


def clusters(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 64, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    The vectors whose ids have the smallest seeded hashes are the first centroids.
    """
    points = stored(scaled(vectors, vec_id, vector, size, scale), "points")
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.select("values", start.alias("start")).orderBy(F.asc_nulls_last("start"), "values").limit(k).collect()
    centroids = np.array([r["values"] for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if first else 0):
        centroids = moved(points, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(matrix(batch.column(1), size), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = points.schema["vec_id"].dataType.simpleString()
    found = stored(points.mapInArrow(run, f"vec_id {kind}, cluster int, distance long"), "clusters")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    marks = [(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    marks = points.sparkSession.createDataFrame(marks, "cluster int, components string")
    total = found.agg(F.sum("distance")).first()[0] or 0
    per_cluster = sums.join(marks, "cluster").select("cluster", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), F.sha2("components", 256).alias("centroid_sha256"))
    # At most k rows.
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
