"""Clustering of vectors around centroids, with Orchard's search for the nearest one.

Every centroid has a list of all centroids by their distance from it. A search goes along the
list of the closest centroid so far and moves to another one's list as soon as that is closer.
It ends where the list's distances exceed twice the vector's own: nothing further on can be as
close. Vectors are whole numbers, so distances and means are exact and reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import narrow

#: Components are multiplied by SCALE, rounded down, and held within LIMIT so that squared distances fit 64 bits.
SCALE, LIMIT = 256, 2**27

#: Vectors that a search compares at once.
BLOCK = 4096


class Centroids:
    """Centroids with their neighbour lists."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        apart = ((vectors[:, None] - vectors[None]) ** 2).sum(axis=2)
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the smaller number on ties, and its squared distance."""
        k, every = len(self.vectors), np.arange(len(vectors))
        best = np.zeros(len(vectors), np.int64)
        distance = ((vectors - self.vectors[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(vectors), k), bool)
        visited[:, 0] = True
        place, searching = np.ones(len(vectors), np.int64), every
        while True:
            searching = searching[place[searching] < k]
            # Both sides are squared: twice the distance is four times its square.
            searching = searching[self.apart[best[searching], place[searching]] <= 4 * distance[searching]]
            if not len(searching):
                return best, distance
            other = self.neighbours[best[searching], place[searching]]
            place[searching] += 1
            new = ~visited[searching, other]
            at, other = searching[new], other[new]
            visited[at, other] = True
            found = ((vectors[at] - self.vectors[other]) ** 2).sum(axis=1)
            closer = (found < distance[at]) | ((found == distance[at]) & (other < best[at]))
            moved = at[closer]
            best[moved], distance[moved], place[moved] = other[closer], found[closer], 0


def whole_vectors(table: DataFrame, vector: str, size: int) -> DataFrame:
    """The rows of (id, vector) whose vector has size components, none null or not finite, scaled to whole numbers."""
    value = F.col(vector)
    is_sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(value, lambda x: F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), x.cast("double") * SCALE))).cast("long"))
    return table.where((F.size(value) == size) & is_sound).withColumn(vector, whole)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _totals(vectors: DataFrame, centroids: Centroids) -> dict[int, tuple[int, np.ndarray]]:
    """How many vectors each centroid is the nearest of, and their sum.

    Tasks sum their own vectors, Spark adds these up, and one row per component reaches the driver.
    """
    k, size = centroids.vectors.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0), size)
            for start in range(0, len(rows), BLOCK):
                block = rows[start : start + BLOCK]
                cluster, _ = centroids.nearest(block)
                np.add.at(totals, cluster, block)
                counts += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.record_batch({
            "cluster": np.repeat(used, size), "component": np.tile(np.arange(size), len(used)),
            "total": totals[used].ravel(), "n": np.repeat(counts[used], size)})

    sums = vectors.select("vector").mapInArrow(summed, "cluster long, component long, total long, n long") \
        .groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    found: dict[int, tuple[int, np.ndarray]] = {}
    for row in sums.collect():
        found.setdefault(row.cluster, (row.n, np.zeros(size, np.int64)))[1][row.component] = row.total
    return found


def fit_centroids(vectors: DataFrame, order: Column, clusters: int, size: int, rounds: int = 5) -> Centroids:
    """Centroids after some rounds, from the first vectors by order; fewer vectors give fewer centroids.

    vectors: vector (array<long>). A round takes each vector to its nearest centroid and puts every
    centroid at the mean of its vectors, rounded down. A centroid without vectors stays.
    """
    first = vectors.orderBy(order.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    centroids = Centroids(np.array([row.vector for row in first], np.int64).reshape(-1, size))
    for _ in range(rounds if first else 0):
        moved = centroids.vectors.copy()
        for cluster, (n, total) in _totals(vectors, centroids).items():
            moved[cluster] = total // n
        centroids = Centroids(moved)
    return centroids


def assigned(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """(id, cluster, distance): the nearest centroid of every vector and its squared distance."""
    size = centroids.vectors.shape[1]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                cluster, distance = centroids.nearest(_matrix(part.column(1), size))
                yield pa.record_batch({"id": part.column(0), "cluster": pc.cast(pa.array(cluster), pa.int32()), "distance": distance})

    return vectors.select("id", "vector").mapInArrow(nearest, "id long, cluster int, distance long")


def cluster_vectors(table: DataFrame, clusters: int = 40, size: int = 64, rounds: int = 5, seed: int = 2) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for every sound vector.

    table: vec_id, embedding. Vectors with another number of components, or with null or
    non-finite ones, are left out. The first centroids are vectors drawn by a hash of seed
    and vec_id. distance is squared; cluster_inertia and inertia sum it over a cluster and over all.
    Repeated rows count as often as they occur. A table without sound vectors gives no rows.
    """
    vectors = whole_vectors(narrow(table, "vec_id", "embedding"), "embedding", size).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = fit_centroids(vectors, drawn, clusters, size, rounds)
    found = assigned(vectors, centroids) if len(centroids.vectors) else vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    of_cluster = table.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), vector) for i, vector in enumerate(centroids.vectors.tolist())],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # As many rows as there are centroids.
    return found.join(F.broadcast(of_cluster), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
