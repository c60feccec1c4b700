import hashlib

import numpy as np

from orderlens.llm.centroid_clustering import Centroids, cluster_vectors

VECTORS = "vec_id long, embedding array<float>, cluster int, ID string"


def plain_clusters(rows, k, rounds, seed=2):
    """The same rounds with every distance worked out."""
    drawn = sorted(rows, key=lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1].tolist()))
    centroids = np.array([vector for _, vector in drawn[:k]])
    vectors = np.array([vector for _, vector in rows])
    for last in [False] * rounds + [True]:
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = apart.argmin(axis=1)
        if not last:
            for i in np.unique(cluster):
                centroids[i] = vectors[cluster == i].sum(axis=0) // (cluster == i).sum()
    return centroids, cluster, apart.min(axis=1)


def test_equals_all_distances(spark):
    rng = np.random.default_rng(1)
    # Few distinct values, so that many distances tie; one vector makes up a third of all rows.
    values = np.concatenate([rng.integers(-2, 3, (400, 4)) / 4, np.tile([0.25, 0, 0, -0.5], (200, 1)), rng.normal(size=(100, 4))]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 7, "x") for i, v in enumerate(values)], VECTORS).repartition(7)
    whole = np.floor(values.astype(np.float64) * 256).astype(np.int64)
    centroids, cluster, distance = plain_clusters(list(enumerate(whole)), 15, 4)
    found = sorted(cluster_vectors(table, 15, 4, 4).collect())
    assert [(r.vec_id, r.cluster, r.distance) for r in found] == list(zip(range(700), cluster.tolist(), distance.tolist()))
    assert all(r.centroid == centroids[r.cluster].tolist() for r in found)
    assert all(r.inertia == distance.sum() and r.cluster_inertia == distance[cluster == r.cluster].sum() for r in found)


def test_search_skips_far_centroids_but_finds_ties():
    rng = np.random.default_rng(5)
    for size in (1, 2, 8):
        centroids, vectors = rng.integers(-9, 10, (30, size)), rng.integers(-9, 10, (3000, size))
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        best, distance = Centroids(centroids).nearest(vectors)
        assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [0.5, 0.5]), (3, None), (4, []), (5, [1.0]), (6, [1.0, None]), (7, [nan, 1.0]),
            (8, [1.0, -inf]), (9, [1e30, -1e30])]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], VECTORS)
    found = cluster_vectors(table, 40, 2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (1, 0), (1, 0), (9, 0)]
    assert cluster_vectors(table.where("vec_id in (3, 7)"), 40, 2).collect() == []
    assert cluster_vectors(table.limit(0), 40, 2).columns[0] == "vec_id"
