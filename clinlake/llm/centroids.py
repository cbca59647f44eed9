"""Centroid clustering of vectors in exact integer arithmetic, by a tournament of bisectors.

A vector is nearer to centroid b than to centroid a when it lies beyond the plane halfway between
them: ``2 x.(b - a) > b.b - a.a``.  Normals and thresholds of these planes are computed once a
round for every pair.  Each vector then takes k - 1 sign tests, in which the nearest centroid so
far meets the next one; on the plane itself the smaller number wins.  The distance is computed
for the winner alone.

Components are scaled and rounded down to integers, so that results don't depend on how rows are
dealt to tasks.  A task returns the sums of its own rows for each cluster.  Spark adds them up, and
only the k centroids pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tasks import map_arrow

LARGEST = 1 << 25  # of a scaled component: squared distances of up to 1,024 of them fit 64 bits
_SLICE = 1 << 14  # vectors handled at once


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals (k, k, d) and thresholds (k, k) of the planes between all pairs of centroids.

    ``x`` is strictly nearer to centroid b than to a when ``normals[a, b].x > thresholds[a, b]``.
    """
    squares = (centroids * centroids).sum(1)
    return 2 * (centroids[None, :, :] - centroids[:, None, :]), squares[None, :] - squares[:, None]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance to it; ties go to the smaller number."""
    normals, thresholds = bisectors(centroids)
    best = np.zeros(len(vectors), np.int64)
    for rival in range(1, len(centroids)):
        beyond = np.einsum("ij,ij->i", normals[best, rival], vectors) > thresholds[best, rival]
        best[beyond] = rival
    apart = vectors - centroids[best]
    return best, (apart * apart).sum(1)


def _slices(batches: Iterator[pa.RecordBatch], scale: int, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE):
            part = batch.slice(start, _SLICE)
            values = part.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield part, np.floor(values * scale).astype(np.int64).reshape(-1, size)


def _sums(batches: Iterator[pa.RecordBatch], scale: int, centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per cluster: how many vectors, their distances' sum and their componentwise sum."""
    k, size = centroids.shape
    count, inertia, total = np.zeros(k, np.int64), [0] * k, np.zeros((k, size), np.int64)
    for _, vectors in _slices(batches, scale, size):
        cluster, distance = nearest(vectors, centroids)
        count += np.bincount(cluster, minlength=k)
        for c in np.unique(cluster):
            total[c] += vectors[cluster == c].sum(0)
            inertia[c] += int(distance[cluster == c].sum(dtype=object))
    parts = np.column_stack([count.astype(object), np.array(inertia, object), total.astype(object)])
    for c in np.flatnonzero(count):
        yield pa.RecordBatch.from_arrays(
            [pa.array([c] * (size + 2), pa.int32()), pa.array(range(size + 2), pa.int32()),
             pa.array([str(v) for v in parts[c]])], ["cluster", "part", "value"])


def _assigned(batches: Iterator[pa.RecordBatch], scale: int, centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part, vectors in _slices(batches, scale, centroids.shape[1]):
        cluster, distance = nearest(vectors, centroids)
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                         ["id", "cluster", "distance"])


def _totals(rows: DataFrame, scale: int, centroids: np.ndarray) -> dict[int, list[int]]:
    """Count, inertia and sums of each cluster that has vectors; exact at any number of rows."""
    parts = map_arrow(rows.select("vector"), _sums, "cluster int, part int, value string", scale=scale, centroids=centroids)
    found = parts.groupBy("cluster", "part").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect()
    totals: dict[int, list[int]] = {}
    for r in sorted(found):
        totals.setdefault(r["cluster"], []).append(int(r["total"]))
    return totals


def cluster(vectors: DataFrame, start_order: Column, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign each vector to one of ``k`` centroids that ``rounds`` rounds have moved.

    Centroids start as the first ``k`` vectors by ``start_order``, a column over ``vectors``.  Each
    round moves those that have vectors to the mean, rounded down.  Returns (id, cluster, distance,
    cluster_inertia, inertia, centroid): the squared distance, its sums over the cluster and over
    all vectors, and the final centroid, all in scaled integers.

    Left out are vectors without exactly ``size`` components, with a null or non-finite one, or
    with one whose scaled size exceeds 2**25, as squared distances would not fit 64 bits.  Equal
    vectors and repeated ids are rows of their own.  With fewer than ``k`` vectors there are fewer
    centroids; without any, the result is empty.  Other columns are ignored.
    """
    spark, vector = vectors.sparkSession, F.col(f"`{vector_col}`")
    fits = (F.size(vector) == size) & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale <= LARGEST))
    rows = vectors.filter(F.coalesce(fits, F.lit(False))).select(
        F.col(f"`{id_col}`").alias("id"), vector.cast("array<double>").alias("vector"), start_order.alias("place"))
    first = rows.orderBy(F.asc_nulls_last("place"), "id", "vector").limit(k).collect()
    centroids = np.floor(np.array([r["vector"] for r in first], float).reshape(-1, size) * scale).astype(np.int64)
    id_type = rows.schema["id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"{id_col} {id_type}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid array<long>")
    for _ in range(rounds):
        for c, (count, _, *sums) in _totals(rows, scale, centroids).items():
            centroids[c] = [s // count for s in sums]
    totals = _totals(rows, scale, centroids)
    inertia = sum(t[1] for t in totals.values())
    clusters = spark.createDataFrame([(c, t[1], inertia, centroids[c].tolist()) for c, t in totals.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    assigned = map_arrow(rows.select("id", "vector"), _assigned, f"id {id_type}, cluster int, distance long",
                         scale=scale, centroids=centroids)
    return assigned.join(F.broadcast(clusters), "cluster").select(  # one row per centroid
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
