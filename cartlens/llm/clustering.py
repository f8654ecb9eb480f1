"""K-means in whole numbers, with a table of distances to fixed pivots.

The distances from every vector to a few pivots are stored once. How far a centroid is from
the same pivots then bounds its distance to each vector from below, by the triangle
inequality, at a fraction of the cost of measuring it. In each round only centroids that
could be the nearest are measured, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import scratch_dir

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
#: Components are multiplied by this and rounded down.
SCALE = 1024
SEED = 3
#: Vectors from which distances are stored; the first are the starting centroids.
PIVOTS = 16
#: Scaled components stay below this, so that sums of squares fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(column: pa.Array, dimensions: int = DIMENSIONS) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have a full vector of usable numbers, and these vectors, scaled to whole numbers."""
    full = pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False)
    places = np.flatnonzero(full.to_numpy(zero_copy_only=False))
    values = column.filter(full).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.floor(SCALE * values)
        usable = (np.abs(scaled) < LARGEST).all(1)  # false for nulls, which are NaN here
    return places[usable], scaled[usable].astype(np.int64)


def squares(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances to a point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, table: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and the squared distance to it."""
    known = np.sqrt(np.stack([squares(pivots, c) for c in centroids]).astype(float))
    bound = np.stack([np.abs(table - row).max(1) for row in known], 1)
    bound = np.floor(np.maximum(bound * (1 - 1e-12) - 1e-6, 0) ** 2)  # safe from rounding
    cluster = bound.argmin(1)
    apart = vectors - centroids[cluster]
    distance = np.einsum("ij,ij->i", apart, apart)
    for k, point in enumerate(centroids):
        open_rows = np.flatnonzero((bound[:, k] <= distance) & (cluster != k))
        found = squares(vectors[open_rows], point)
        better = (found < distance[open_rows]) | ((found == distance[open_rows]) & (k < cluster[open_rows]))
        cluster[open_rows[better]], distance[open_rows[better]] = k, found[better]
    return cluster, distance


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a stored batch, and their distances to the pivots."""
    n = batch.num_rows
    vectors, table = (np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(n, -1) for name, kind in (("vector", "<i4"), ("table", "<f8")))
    return vectors.astype(np.int64), table


def _moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down. One without vectors stays."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)  # the last column counts
        for held, table in map(_arrays, batches):
            cluster, _ = nearest(held, table, centroids, pivots)
            for k in range(len(centroids)):
                here = held[cluster == k]
                total[k, :-1] += here.sum(0)
                total[k, -1] += len(here)
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

    found = vectors.select("vector", "table").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(centroids.size + len(centroids), np.int64)  # one number for each component of a centroid
    total[found["place"].to_numpy()] = found["total"].to_numpy()
    total = total.reshape(len(centroids), -1)
    return np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids)


def cluster_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS) -> DataFrame:
    """Assign each vector to the nearest of some centroids, after so many rounds of moving these.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (its sums over the cluster and over all), and ``centroid_sha256``. Rows
    are left out if their vector is null, has another length, or has a null, infinite or
    NaN component or one of 131,072 or more. Centroids start as the vectors whose ids
    have the smallest digests; fewer vectors make fewer clusters, and null ids come last.
    Repeated rows count each time. Other columns are left out.
    """
    spark, path = rows.sparkSession, scratch_dir(rows.sparkSession, "clusters")

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = whole_vectors(batch["vector"], dimensions)
            yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(at)), pa.array([v.tobytes() for v in found.astype("<i4")], pa.binary())],
                                             ["vec_id", "vector"])

    scaled = (rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
              .mapInArrow(scale, "vec_id long, vector binary"))
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256)
    first = scaled.orderBy(digest.asc_nulls_last(), "vector").limit(max(PIVOTS, clusters)).toArrow()["vector"].to_pylist()
    pivots = np.frombuffer(b"".join(first), "<i4").reshape(-1, dimensions).astype(np.int64)
    centroids = pivots[:clusters]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.frombuffer(b"".join(batch["vector"].to_pylist()), "<i4").reshape(-1, dimensions).astype(np.int64)
            table = np.sqrt(np.stack([squares(held, p) for p in pivots], 1).astype("<f8"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([t.tobytes() for t in table], pa.binary())], ["vec_id", "vector", "table"])

    if not len(pivots):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    scaled.mapInArrow(measure, "vec_id long, vector binary, table binary").write.parquet(f"{path}/vectors")
    vectors = spark.read.parquet(f"{path}/vectors")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(*_arrays(batch), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    vectors.mapInArrow(assign, "vec_id long, cluster int, distance long").write.parquet(f"{path}/assigned")
    assigned = spark.read.parquet(f"{path}/assigned")
    sums = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    known = spark.createDataFrame([(k, n, sum(sums.values()), digests[k]) for k, n in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of each embedding, and how closely the clusters fit."""
    return cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
