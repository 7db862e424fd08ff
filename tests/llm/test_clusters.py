"""Clustering against a plain computation of every distance."""

import hashlib
import math

import numpy as np

from entitrail.llm.clusters import clustered, nearest


def plain(rows, k, rounds, dims):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    points = np.array([[math.floor(1024 * x) for x in v] for _, v in kept])
    order = sorted(range(len(kept)), key=lambda j: hashlib.sha256(f"3:{kept[j][0]}".encode()).hexdigest())
    centroids = points[order[:k]]
    for n in range(rounds + 1):
        apart = ((points[:, None] - centroids[None]) ** 2).sum(2)
        own = apart.argmin(1)
        if n < rounds:
            centroids = np.array([points[own == c].sum(0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(len(centroids))])
    best = apart.min(1)
    return sorted(
        (i, int(c), int(d), int(best[own == c].sum()), int(best.sum()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for (i, _), c, d in zip(kept, own, best)
    )


def test_clusters_equal_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) + i % 5).tolist()) for i in range(300)]
    rows += [(1000 + i, [0.5] * 6) for i in range(40)]  # copies, so that distances tie
    rows += [(2000, None), (2001, [1.0]), (2002, [1.0, None] * 3), (2003, [math.nan] * 6), (2004, [math.inf] * 6), (2005, [])]
    table = spark.createDataFrame([(i, v, i, "x") for i, v in rows], "vec_id long, embedding array<double>, id long, v string")
    assert sorted(tuple(r) for r in clustered(table, dims=6).collect()) == plain(rows, 8, 10, 6)


def test_fewer_vectors_than_centroids_and_none(spark):
    rows = [(1, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [5.0, -1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(tuple(r) for r in clustered(table, dims=2).collect()) == plain(rows, 8, 10, 2)
    assert clustered(table, dims=3).collect() == []


def test_bounds_never_exclude_the_nearest():
    rng = np.random.default_rng(8)
    for scale in (3, 1000, 1 << 26):
        points, centroids, pivots = (rng.integers(-scale, scale, (n, 5)) for n in (400, 9, 4))
        table = np.sqrt(((points[:, None] - pivots[None]) ** 2).sum(2).astype(float))
        apart = ((points[:, None] - centroids[None]) ** 2).sum(2)
        chosen, best = nearest(points, table, centroids, pivots)
        assert (chosen == apart.argmin(1)).all() and (best == apart.min(1)).all()
