"""Centroid clustering of whole-number vectors, with a table of pivot distances.

The distance of every vector to a few fixed pivots is stored once.  In each round
the triangle inequality turns them into a lower bound for the distance to every
centroid: a centroid can't be nearer than the difference between its own distance
to a pivot and the vector's.  Only centroids whose bound lies below the best
distance found get an exact one (LAESA; Mico, Oncina and Vidal, 1994).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitrail.session import written

#: Components are floor(SCALE * x); larger ones than this could overflow a squared distance of 64 bits.
SCALE, LARGEST = 1024, 1 << 27


def whole_vectors(vectors: DataFrame, dims: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v``: vectors of ``dims`` finite components as whole numbers; others are left out."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN counts as above infinity
    v = F.transform(vector_col, lambda x: F.floor(SCALE * x.cast("double")))
    too_large = F.exists("v", lambda x: F.abs(x) > LARGEST)
    return (
        vectors.where((F.size(vector_col) == dims) & finite)
        .select(F.col(id_col).alias("id"), v.alias("v"))
        .withColumn("v", F.when(too_large, F.raise_error(F.lit("a vector's component is too large"))).otherwise(F.col("v")))
    )


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy()
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distances to a point, or to one point each."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of every vector's nearest centroid (ties: the smaller number).

    ``to_pivots`` has the vectors' distances to the pivots.  Bounds are lowered
    a little for the rounding of their roots, so none excludes a nearest centroid.
    """
    own = np.sqrt(np.stack([_distances(centroids, p) for p in pivots], 1).astype(float))
    least = np.stack([np.abs(to_pivots - c).max(1) for c in own], 1)
    least = np.maximum(least * (1 - 1e-9) - 1e-6 * (1 + to_pivots.max(1, keepdims=True) * 1e-6), 0) ** 2
    chosen = least.argmin(1)
    best = _distances(vectors, centroids[chosen])
    for c, centroid in enumerate(centroids):
        left = np.flatnonzero((least[:, c] <= best) & (chosen != c))
        exact = _distances(vectors[left], centroid)
        nearer = (exact < best[left]) | ((exact == best[left]) & (c < chosen[left]))
        best[left[nearer]], chosen[left[nearer]] = exact[nearer], c
    return chosen, best


def _start(rows: DataFrame, k: int, seed: str) -> np.ndarray:
    """The vectors whose salted ids have the smallest hashes."""
    order = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([r["v"] for r in rows.orderBy(order, "v").limit(k).collect()], np.int64)


def clustered(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, seed: str = "3:",
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Every usable vector with its cluster after ``rounds`` rounds.

    Centroids start as the ``k`` vectors with the smallest SHA-256 of seed and id
    (fewer if there are fewer vectors) and are the pivots throughout.  A round
    assigns every vector to the nearest centroid and moves each centroid to its
    vectors' componentwise mean, rounded down; one without vectors stays.  Then
    vectors are assigned once more.

    Columns: the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distance summed over the cluster and over all), and
    ``centroid_sha256``.  Vectors that are null, have another length, or hold a
    null or non-finite component are left out.  Repeated rows count each time,
    null ids like any other.  Without usable vectors the result is empty.
    """
    rows = whole_vectors(vectors, dims, id_col, vector_col)
    pivots = _start(rows, k, seed)
    centroids = pivots.copy()

    def measure(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            v = _matrix(part.column("v"))
            table = np.sqrt(np.array([_distances(v, p) for p in pivots], float)).T if len(v) else v
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(table), pa.list_(pa.float64()))], ["id", "v", "to_pivots"])

    kind = rows.schema["id"].dataType.simpleString()
    table = written(rows.mapInArrow(measure, f"id {kind}, v array<long>, to_pivots array<double>"), "pivot-distances")

    def assigned(centroids: np.ndarray, keep: str, schema: str) -> DataFrame:
        def assign(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                if part.num_rows:
                    found = nearest(_matrix(part.column("v")), _matrix(part.column("to_pivots")), centroids, pivots)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(keep), pa.array(found[0], pa.int32()), pa.array(found[1])], [keep, "cluster", "distance"]
                    )

        return table.mapInArrow(assign, f"{schema}, cluster int, distance long")

    for _ in range(rounds if len(centroids) else 0):
        sums = [F.sum(F.col("v")[i]).alias(str(i)) for i in range(dims)]
        moved = assigned(centroids, "v", "v array<long>").groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums)
        centroids = centroids.copy()
        for r in moved.collect():  # one row per cluster
            centroids[r["cluster"]] = [r[str(i)] // r["n"] for i in range(dims)]

    final = written(assigned(centroids, "id", f"id {kind}"), "clusters")
    digests = [(c, hashlib.sha256(",".join(map(str, v)).encode()).hexdigest()) for c, v in enumerate(centroids.tolist())]
    digests = final.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = final.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.join(digests, "cluster").crossJoin(final.agg(F.sum("distance").alias("inertia")))
    return final.join(F.broadcast(inertia), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
