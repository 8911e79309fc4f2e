"""Exact integer k-means over embeddings, assigned by bisector tournaments.

Components become integers, so sums, means and distances are exact and every run gives
the same clusters on any cluster. For each pair of centroids the plane halfway between
them is kept as an integer normal and threshold. A vector meets the centroids in order:
one sign test per centroid says which of two is nearer, and the loser is out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.llm.common import saved

#: Beyond this size of a scaled component, squared distances might not fit 64 bits.
LARGEST = 1 << 26


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, as an array of longs."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))


def usable(vector: Column, size: int, scale: int) -> Column:
    """Whether a vector has ``size`` components, all of them finite and within ``LARGEST`` once scaled."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(LARGEST / scale), F.lit(False)))
    return F.coalesce((F.size(vector) == size) & fits, F.lit(False))


class Bisectors:
    """``normals[i, j] @ x > thresholds[i, j]`` holds where centroid j is strictly nearer to x than centroid i."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(1)
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, the smaller one of equals, and the squared distance to it."""
        best = np.zeros(len(vectors), np.int64)
        for j in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", self.normals[best, j], vectors)
            best[side > self.thresholds[best, j]] = j
        apart = vectors - self.centroids[best]
        return best, (apart * apart).sum(1)


def _matrices(batches: Iterator[pa.RecordBatch], size: int, rows: int = 4096) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for a in range(0, batch.num_rows, rows):
            part = batch.slice(a, rows)
            yield part.column("vec_id"), part.column("parts").flatten().to_numpy().reshape(-1, size)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: floored means of their vectors; one without vectors stays where it is.

    Each task sums its own vectors, Spark adds these sums, and only one row for every
    centroid and component reaches the driver.
    """
    k, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bisectors = Bisectors(centroids)
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for _, x in _matrices(batches, size):
            best, _ = bisectors.nearest(x)
            np.add.at(sums, best, x)
            counts += np.bincount(best, minlength=k)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array(counts[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = vectors.mapInArrow(add, "cluster long, n long, sums array<long>")
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
              .groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(20,0)")).alias("total")))
    moved = centroids.copy()
    for r in totals.collect():
        moved[r["cluster"], r["place"]] = int(r["total"]) // r["n"]
    return moved


def cluster_vectors(vectors: DataFrame, first: Column, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every usable vector.

    The k vectors with the smallest values of ``first`` are the first centroids, in
    that order; with fewer vectors there are fewer clusters. Each of ``rounds`` rounds
    assigns all vectors and moves the centroids to their floored means; then all are
    assigned once more. Vectors that are null, of another size, or with a component that
    is null, not finite or beyond ``LARGEST`` are left out. Repeated rows count each and
    are all returned, rows with a null id too; an empty table gives an empty one; other
    columns are ignored.
    """
    spark = vectors.sparkSession
    rows = saved(vectors.where(usable(F.col(vector_col), size, scale)).select(
        F.col(id_col).cast("long").alias("vec_id"), whole_components(F.col(vector_col), scale).alias("parts"), first.alias("first")))
    start = rows.orderBy(F.asc_nulls_last("first"), "parts").limit(k).collect()
    centroids = np.array([r["parts"] for r in start], np.int64).reshape(-1, size)
    rows = rows.select("vec_id", "parts")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bisectors = Bisectors(centroids)
        for ids, x in _matrices(batches, size):
            best, distance = bisectors.nearest(x)
            yield pa.RecordBatch.from_arrays([ids, pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = saved(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    within = {r[0]: int(r[1]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)"))).collect()}
    about = [(c, Decimal(n), Decimal(sum(within.values())), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, n in within.items()]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid_sha256 string")
    # one row for each cluster
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", F.col("cluster_inertia").cast("long"), F.col("inertia").cast("long"), "centroid_sha256")
