"""Clusters of vectors around centroids, exact in whole numbers.

The nearest centroid is found by the threshold algorithm. Every dimension has a
list of the centroids sorted by their value there. From a vector's own value
each list is walked outward, and centroids are compared in full as they appear.
The squared steps of all lists add up to a distance that no centroid still
unseen can undercut, so the walk ends once that exceeds the best distance.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import written

# Vectors compared together.
SLICE_ROWS = 4096


class CentroidLists:
    """Centroids, sorted once per dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each point's nearest centroid (ties: the smaller) and the squared distance to it."""
        count, width = self.centroids.shape
        dimensions = np.arange(width)
        above = np.stack([np.searchsorted(self.values[:, d], points[:, d]) for d in dimensions], axis=1)
        below = above - 1
        best = np.full(len(points), np.iinfo(np.int64).max)
        chosen = np.full(len(points), count)
        seen = np.zeros((len(points), count), dtype=bool)
        far = np.iinfo(np.int64).max
        who = np.arange(len(points))
        while len(who):
            x, low, high = points[who], below[who], above[who]
            step_down = np.where(low >= 0, x - self.values[np.maximum(low, 0), dimensions], far)
            step_up = np.where(high < count, self.values[np.minimum(high, count - 1), dimensions] - x, far)
            down = step_down <= step_up
            below[who], above[who] = low - down, high + ~down
            fresh = np.zeros((len(who), count), dtype=bool)
            fresh[np.arange(len(who))[:, None], self.order[np.where(down, low, high), dimensions]] = True
            fresh &= ~seen[who]
            seen[who] |= fresh
            for c in np.flatnonzero(fresh.any(axis=0)):
                rows = who[fresh[:, c]]
                distance = ((points[rows] - self.centroids[c]) ** 2).sum(axis=1)
                closer = (distance < best[rows]) | ((distance == best[rows]) & (c < chosen[rows]))
                best[rows[closer]], chosen[rows[closer]] = distance[closer], c
            frontier = (np.minimum(step_down, step_up) ** 2).sum(axis=1)
            who = who[(frontier <= best[who]) & ~seen[who].all(axis=1)]
        return chosen, best


def _slices(batches, width: int):
    """Ids and components of the vectors, some thousand at a time."""
    # Squared distances of larger components could pass the range of a long.
    largest = int((2 ** 62 / width) ** 0.5) // 2
    for batch in batches:
        for i in range(0, len(batch), SLICE_ROWS):
            part = batch.slice(i, SLICE_ROWS)
            points = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            if np.abs(points).max(initial=0) > largest:
                raise OverflowError(f"vector components beyond {largest} in whole steps can't be compared exactly")
            yield part.column(0), points


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: floored means of their vectors, or as they were without any."""
    lists, (count, width) = CentroidLists(centroids), centroids.shape

    def add_up(batches):
        sums, sizes = np.zeros((count, width), dtype=np.int64), np.zeros(count, dtype=np.int64)
        for _, rows in _slices(batches, width):
            chosen, _ = lists.nearest(rows)
            for c in np.unique(chosen):
                mine = rows[chosen == c]
                sums[c] += mine.sum(axis=0)
                sizes[c] += len(mine)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
             pa.array(sums[used].ravel()), pa.array(np.repeat(sizes[used], width))],
            ["cluster", "dimension", "total", "size"])

    parts = points.mapInArrow(add_up, "cluster long, dimension long, total long, size long")
    totals = parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("size").alias("size"))
    moved = centroids.copy()
    # One row per cluster and dimension, however many vectors there are.
    for row in totals.collect():
        moved[row["cluster"], row["dimension"]] = row["total"] // row["size"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, seed: int = 2,
                    steps: int = 256) -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds of k-means in whole steps of 1 / ``steps``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors take part if they have ``width`` components, none of them null or
    non-finite. The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``, fewer than ``clusters`` if there are not as many vectors.

    Returns ``vec_id``, ``cluster``, the squared ``distance`` to its centroid,
    the ``cluster_inertia`` and ``inertia`` these sum up to, and
    ``centroid_sha256`` of the centroid's components. Repeated rows and ids are
    vectors of their own; one without an id is never a first centroid unless
    others run out.
    """
    spark = vectors.sparkSession
    complete = (F.size("embedding") == width) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    points = written(vectors.filter(complete).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * steps)).alias("point")), "centroids")

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "point").limit(clusters).collect()
    centroids = np.array([row["point"] for row in first], dtype=np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        centroids = _moved(points, centroids)

    def assign(batches):
        lists = CentroidLists(centroids)
        for ids, rows in _slices(batches, width):
            chosen, distance = lists.nearest(rows)
            yield pa.RecordBatch.from_arrays([ids, pa.array(chosen.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = written(points.mapInArrow(assign, "vec_id long, cluster int, distance long"), "centroids")
    inertia = {row["cluster"]: row["inertia"] for row in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    facts = spark.createDataFrame(
        [(c, value, sum(inertia.values()), digests[c]) for c, value in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # At most one row per cluster.
    return assigned.join(F.broadcast(facts), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
