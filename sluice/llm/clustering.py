"""Centroid clustering in exact integers, with distance bounds that spare most vectors a full comparison.

Now and then every vector is compared with all centroids, and its distances are
written beside it.  In later rounds the centroids have moved, and those
distances are lower bounds once they are loosened by what the move can have
cost.  That is at most the way a centroid went, and mostly less.  The vectors
of a cluster lie in a sphere.  For a centroid that went from ``a`` to ``b``, a
vector x is nearer to b than to a by at most |b - a| times the cosine of the
angle at which x is seen from the middle of the way.  In the plane through a, b
and the sphere's centre, the sphere's edge gives the smallest such angle.
Vectors whose bounds leave a doubt are compared with every centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import kept
from sluice.sources.landed import read_table

#: Components below this size have squared distances that fit in 64 bits; below the second they are exact in floats.
LIMIT, FLOAT_LIMIT = 1 << 26, 1 << 21
#: Distances are written in round 1, and again whenever the round's number has grown by this factor.
MEASURE_EVERY = 4


def _integers(batches: Iterator[pa.RecordBatch], dimensions: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(1)
        sizes = np.diff(np.asarray(column.offsets, dtype=np.int64))
        fits = np.asarray(column.is_valid()) & (sizes == dimensions)
        column = column.filter(pa.array(fits))
        flat = column.flatten().cast(pa.float64())
        values = flat.to_numpy(zero_copy_only=False).reshape(-1, dimensions)  # a null component becomes nan
        whole = np.isfinite(values).all(axis=1)
        values = np.floor(values[whole] * scale)
        if len(values) and np.abs(values).max() >= LIMIT:
            raise ValueError(f"a component of {LIMIT // scale} or more is too large for exact distances")
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).filter(pa.array(fits)).filter(pa.array(whole)), _rows(values.astype("<i4"))], names=["vec_id", "vector"])


def whole_vectors(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Vectors of just ``dimensions`` finite components x, as (vec_id, vector): 32-bit integers floor(scale * x)."""
    return embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        partial(_integers, dimensions=dimensions, scale=scale), "vec_id long, vector binary")


def _rows(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as a binary value."""
    width = matrix.shape[1] * matrix.itemsize
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(matrix).tobytes())])


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    """The reverse of ``_rows``."""
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros((0, width), dtype=kind)
    at = int(np.frombuffer(offsets, dtype=np.int32)[column.offset])
    return np.frombuffer(data, dtype=kind, count=len(column) * width, offset=at).reshape(-1, width)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each centroid."""
    small = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < FLOAT_LIMIT
    x, c = (m.astype(np.float64 if small else np.int64) for m in (vectors, centroids))
    return ((x * x).sum(axis=1)[:, None] + (c * c).sum(axis=1) - 2 * (x @ c.T)).astype(np.int64)


def loosening(before: np.ndarray, after: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """By how much a vector of cluster i can have come nearer to centroid j, at [i, j].

    The cluster's vectors lie within ``radii[i]`` of its centroid ``before`` the move.
    """
    way = (after - before).astype(np.float64)
    length = np.linalg.norm(way, axis=1)
    to_centre = before[:, None, :] - (before + way / 2)[None]
    distance = np.linalg.norm(to_centre, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((to_centre * way).sum(axis=2) / (distance * length), -1, 1))
        spread = np.where(radii[:, None] < distance, np.arcsin(np.minimum(radii[:, None] / distance, 1)), np.pi)
    cosine = np.cos(np.clip(angle - spread, 0, np.pi / 2))
    return np.where(length > 0, length * np.nan_to_num(cosine, nan=1.0), 0.0)


def _measure(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Compare every vector with every centroid, and keep the distances."""
    for batch in batches:
        squares = squared_distances(_matrix(batch.column(1), "<i4", centroids.shape[1]), centroids)
        nearest = squares.argmin(axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(nearest, pa.int32()), pa.array(squares[np.arange(len(squares)), nearest]),
             _rows(np.sqrt(squares).astype("<f4"))], names=["vec_id", "vector", "cluster", "distance", "distances"])


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray, loose: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of a measured batch, with the number of the nearest centroid and the squared distance to it."""
    vectors = _matrix(batch.column(1), "<i4", centroids.shape[1])
    cluster = batch.column(2).to_numpy().astype(np.int64)
    distance = np.zeros(len(cluster), dtype=np.int64)
    for k in np.unique(cluster):
        distance[cluster == k] = squared_distances(vectors[cluster == k], centroids[k:k + 1])[:, 0]
    # The margin covers the rounding of stored distances and of the bounds.
    lower = _matrix(batch.column(4), "<f4", len(centroids)) * (1 - 1e-6) - loose[cluster] * (1 + 1e-9) - 1e-3
    lower[np.arange(len(cluster)), cluster] = np.inf
    doubtful = np.flatnonzero(lower.min(axis=1) <= np.sqrt(distance))
    squares = squared_distances(vectors[doubtful], centroids)
    cluster[doubtful] = squares.argmin(axis=1)
    distance[doubtful] = squares.min(axis=1, initial=np.iinfo(np.int64).max)
    return vectors, cluster, distance


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, loose: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Componentwise sum and count of each cluster's vectors in this task; the count is the last component."""
    total = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
    for batch in batches:
        vectors, cluster, _ = _nearest(batch, centroids, loose)
        for k in np.unique(cluster):
            mine = vectors[cluster == k]
            total[k, :-1] += mine.sum(axis=0, dtype=np.int64)
            total[k, -1] += len(mine)
    k, at = np.nonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(k, pa.int32()), pa.array(at, pa.int32()), pa.array(total[k, at])], names=["cluster", "at", "total"])


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, loose: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, cluster, distance = _nearest(batch, centroids, loose)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])


class Measured:
    """Vectors with their distances to the centroids of one round, and the radius of each cluster then.

    They are written only to be used for other centroids as well.
    """

    def __init__(self, vectors: DataFrame, centroids: np.ndarray, written: bool = True):
        self.centroids, self.radii = centroids, np.zeros(len(centroids))
        self.rows = vectors.mapInArrow(partial(_measure, centroids=centroids),
                                       "vec_id long, vector binary, cluster int, distance long, distances binary")
        if not written:
            return
        self.rows = kept(self.rows, "clustering")
        for k, farthest in self.rows.groupBy("cluster").agg(F.max("distance")).collect():
            self.radii[k] = np.sqrt(farthest) * (1 + 1e-9)

    def sums(self, centroids: np.ndarray) -> np.ndarray:
        found = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=object)
        parts = self.rows.mapInArrow(partial(_sums, centroids=centroids, loose=self._loose(centroids)), "cluster int, at int, total long")
        for k, at, total in parts.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
            found[k, at] = int(total)
        return found

    def assigned(self, centroids: np.ndarray) -> DataFrame:
        return self.rows.mapInArrow(partial(_assign, centroids=centroids, loose=self._loose(centroids)), "vec_id long, cluster int, distance long")

    def _loose(self, centroids: np.ndarray) -> np.ndarray:
        return loosening(self.centroids, centroids, self.radii)


def clusters(embeddings: DataFrame, order: Column, count: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024) -> DataFrame:
    """Cluster ``embeddings`` (vec_id, embedding) around ``count`` centroids in ``rounds`` rounds.

    Components are taken as integers floor(scale * x), so that every run gives
    the same clusters.  The first vectors in ``order``, an expression over
    vec_id, are the first centroids; equal ones are ordered by their
    components.  A vector belongs to the nearest centroid, of equally near ones
    to the smallest number.  A centroid without vectors stays where it is.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (sums of distance) and centroid_sha256, a hash of the centroid's
    components.  Vectors of other sizes and those with a null or non-finite
    component are left out; repeated rows are vectors of their own, and a null
    vec_id is kept.  Fewer vectors than ``count`` give fewer clusters, and none
    give no rows.  A component too large for exact distances raises.
    """
    vectors = whole_vectors(embeddings, dimensions, scale)
    seeds = vectors.orderBy(order.asc_nulls_last(), "vector").limit(count).collect()
    centroids = np.array([np.frombuffer(r["vector"], "<i4") for r in seeds], dtype=np.int64).reshape(-1, dimensions)
    measured, next_measure = Measured(vectors, centroids, written=False), 1
    for number in range(rounds):
        if number == next_measure:
            next_measure *= MEASURE_EVERY
            measured = Measured(vectors, centroids)
        sums = measured.sums(centroids)
        centroids = np.array([[int(s) // int(n) for s in row] if n else old.tolist() for old, row, n in
                              zip(centroids, sums[:, :-1], sums[:, -1])], dtype=np.int64).reshape(-1, dimensions)
    if rounds == 1:  # the first distances were not written, so they serve for the first centroids alone
        measured = Measured(vectors, centroids, written=False)
    assigned = kept(measured.assigned(centroids), "clustering")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    # One row for each cluster, so at most ``count``.
    summary = embeddings.sparkSession.createDataFrame(
        [(k, own, sum(r[1] for r in inertia), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
         for k, own in inertia], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Eight clusters of the corpus's embeddings, started from vectors that a hash of their ids picks."""
    return clusters(read_table(spark, base, "embeddings"), F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256))
