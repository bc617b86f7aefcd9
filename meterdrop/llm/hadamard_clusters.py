"""Centroid clustering of embeddings in whole numbers, by Walsh-Hadamard coefficients.

Components become integers, and every vector is transformed once, exactly.  The
transform keeps squared distances (times the number of components) and gathers
most of them in its coarse coefficients.  A vector's distances to all centroids are
therefore summed coarse to fine: a centroid whose sum already exceeds a finished
distance is strictly worse and leaves the search, and the others are summed over
all coefficients.  Integers make every result exact, in any order of summation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterdrop.llm.common import slices, stage
from meterdrop.sources.tables import read_table

SIZE = 64        # components of a vector
SCALE = 1024
LARGEST = 1 << 14  # components beyond it could carry a squared distance out of 64 bits
LEVELS = [0, 4, 8, 16, 32, 64]


def _walsh_matrix(size: int) -> np.ndarray:
    """The Hadamard matrix of +1 and -1 with its rows by number of sign changes."""
    rows = np.ones((1, 1))
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows) != 0).sum(1), kind="stable")]


WALSH = _walsh_matrix(SIZE)
_SIGNS = WALSH.T.astype(int).tolist()


def transform(values: np.ndarray) -> np.ndarray:
    """Coefficients of each row, coarse to fine.  They stay below 2**31, so the
    product in doubles is exact."""
    return (values @ WALSH.T).astype(np.int64)


def nearest(coefficients: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equals, and its squared distance.

    Both sides are coefficients.  The centroid that leads after the coarsest level is
    finished first; its distance is the bar that others must not exceed.
    """
    rows = np.arange(len(coefficients))
    coarse = ((coefficients[:, None, :LEVELS[1]] - centroids[None, :, :LEVELS[1]]) ** 2).sum(2)
    leader = coarse.argmin(1)
    bar = ((coefficients - centroids[leader]) ** 2).sum(1)
    row, centre = np.nonzero(coarse <= bar[:, None])
    total = coarse[row, centre]
    for start, end in zip(LEVELS[1:], LEVELS[2:]):
        total = total + ((coefficients[row, start:end] - centroids[centre, start:end]) ** 2).sum(1)
        alive = total <= bar[row]
        row, centre, total = row[alive], centre[alive], total[alive]
    best = np.lexsort((centre, total, row))
    first = best[np.searchsorted(row[best], rows)]
    return centre[first], total[first] // SIZE


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, SIZE).astype(np.int64)


def integer_coefficients(embeddings: DataFrame) -> DataFrame:
    """vec_id and coefficients (64 little-endian 32-bit integers) of the usable vectors."""
    usable = F.expr(f"size(embedding) = {SIZE} and forall(embedding, x -> x is not null"
                    f" and not isnan(x) and abs(x) <= {LARGEST})")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            found = transform(np.floor(values * SCALE).reshape(-1, SIZE)).astype("<i4")
            yield pa.record_batch([batch.column(0), pa.array([r.tobytes() for r in found], pa.binary())],
                                  names=["vec_id", "coefficients"])

    return embeddings.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        run, "vec_id long, coefficients binary")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round.  Every task sums its own vectors per cluster."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in slices(batches, 4096):
            points = _matrix(batch.column(0))
            cluster, _ = nearest(points, centroids)
            np.add.at(sums, cluster, points)
            counts += np.bincount(cluster, minlength=len(centroids))
        yield pa.record_batch([pa.array(np.arange(len(centroids))), pa.array(counts),
                               pa.array(sums.tolist(), pa.list_(pa.int64()))],
                              names=["cluster", "n", "sums"])

    parts = vectors.select("coefficients").mapInArrow(run, "cluster long, n long, sums array<long>")
    totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(SIZE)]
    moved = centroids.copy()
    for found in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *totals).collect():
        if found.n:
            # The matrix is orthogonal: its transpose over 64 gives the sums of components.
            sums = [int(found[f"s{i}"]) for i in range(SIZE)]
            mean = [sum(map(mul, sums, column)) // (SIZE * found.n) for column in _SIGNS]
            moved[found.cluster] = transform(np.array([mean]))[0]
    return moved


def cluster_vectors(embeddings: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3
                    ) -> DataFrame:
    """vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.

    Rows of (vec_id, embedding) count when they hold exactly 64 components, none null,
    non-finite or beyond 16,384 in size; others are left out.  Components become
    floor(1024 x).  Clusters start as the vectors whose ids, behind the seed, have the
    smallest SHA-256; then `rounds` times every vector joins its nearest centroid, the
    lower number among equals, and every centroid moves to the floor of its vectors'
    mean.  An empty cluster stays where it is.  Rows repeating a vec_id, or without
    one, are clustered on their own; only rows with an id can start a cluster.  With
    fewer vectors than clusters there are fewer clusters, and no vectors give no rows.
    """
    vectors = stage(integer_coefficients(embeddings), "coefficients")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = vectors.where("vec_id is not null").orderBy(order, "coefficients").limit(clusters)
    centroids = np.array([np.frombuffer(r.coefficients, "<i4") for r in starts.collect()],
                         np.int64).reshape(-1, SIZE)
    for _ in range(rounds if len(centroids) else 0):
        moved = _moved(vectors, centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            cluster, distance = nearest(_matrix(batch.column(1)), centroids)
            yield pa.record_batch([batch.column(0), pa.array(cluster), pa.array(distance)],
                                  names=["vec_id", "cluster", "distance"])

    if not len(centroids):
        return vectors.limit(0).selectExpr(
            "vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia",
            "'' as centroid_sha256")
    found = stage(vectors.mapInArrow(run, "vec_id long, cluster long, distance long").selectExpr(
        "vec_id", "int(cluster) as cluster", "distance"), "clusters")
    components = (centroids @ WALSH).astype(np.int64) // SIZE
    digests = F.array(*(F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
                        for c in components.tolist()))
    inertias = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(
        F.sum("distance").alias("inertia")).collect()}
    by_cluster = F.array(*(F.lit(inertias.get(i, 0)).cast("long") for i in range(len(centroids))))
    return found.select(
        "vec_id", "cluster", "distance", by_cluster[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(inertias.values())).cast("long").alias("inertia"),
        digests[F.col("cluster")].alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in eight clusters."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
