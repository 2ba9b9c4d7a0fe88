"""Centroid clustering of integer vectors (k-means) with exact arithmetic.

Distances between a vector and fixed pivots never change, so they are found
once and stored with the vector.  For a pair of pivots p, q Ptolemy's
inequality gives

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

so a centroid c whose bound exceeds the distance to a known centroid is
farther away and needs no look at the vector's components.  Bounds are
rounded down by more than their floating-point error; whatever they leave is
compared by exact integer distances.

A round reads the stored vectors where they lie; only sums per cluster leave
the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from forecourt.operators.materialize import materialize

# Squared distances of vectors within this size fit 64 bits for up to 1,024 components.
LARGEST = 1 << 25
PIVOTS = 6
# Far above the error of the bounds, which take a dozen operations on numbers of 53 bits.
ROUNDING = 1e-12


@dataclass
class Centroids:
    """Current centroids, and the fixed pivots."""

    values: np.ndarray
    pivots: np.ndarray

    def assign(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Per vector the nearest centroid (of equal ones the first) and the
        squared distance, and how many distances it took."""
        lower = self.lower_bounds(to_pivots)
        nearest = lower.argmin(axis=1)
        distance = squared_distance(vectors, self.values[nearest])
        compared = len(vectors)
        for c, centroid in enumerate(self.values):
            left = np.flatnonzero((lower[:, c] <= distance) & (nearest != c))
            exact = squared_distance(vectors[left], centroid)
            compared += len(left)
            closer = (exact < distance[left]) | ((exact == distance[left]) & (c < nearest[left]))
            nearest[left[closer]], distance[left[closer]] = c, exact[closer]
        return nearest, distance, compared

    def lower_bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """At most the squared distance from every vector to every centroid."""
        of_centroids = pivot_distances(self.values, self.pivots)
        between = pivot_distances(self.pivots, self.pivots)
        bounds = np.zeros((len(to_pivots), len(self.values)))
        for p, q in combinations(range(len(self.pivots)), 2):
            if between[p, q] > 0:
                one, other = np.outer(to_pivots[:, p], of_centroids[:, q]), np.outer(to_pivots[:, q], of_centroids[:, p])
                sure = np.abs(one - other) - ROUNDING * (one + other)
                np.maximum(bounds, sure / between[p, q], out=bounds)
        return np.floor(bounds ** 2 * (1 - ROUNDING))


def squared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=1)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distance(vectors, p) for p in pivots], axis=1).astype(np.float64))


def matrix(lists: pa.Array, dtype: type) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(lists), -1)


def store_with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with ``to_pivots``, written out for all rounds to read."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = matrix(batch["vector"], np.int64)
                if np.abs(values).max() > LARGEST:
                    raise ValueError(f"a component is beyond {LARGEST}, so distances may not fit 64 bits")
                yield batch.append_column("to_pivots", pa.array(list(pivot_distances(values, pivots)), pa.list_(pa.float64())))

    schema = StructType([*vectors.schema, StructField("to_pivots", ArrayType(DoubleType()))])
    return materialize(vectors.mapInArrow(measured, schema), "pivot_distances")


def cluster_means(stored: DataFrame, centroids: Centroids) -> np.ndarray:
    """The floor of each cluster's mean; empty clusters keep their centroid."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(centroids.values)
        rows = np.zeros(len(total), np.int64)
        for batch in batches:
            if len(batch):
                vectors = matrix(batch["vector"], np.int64)
                nearest = centroids.assign(vectors, matrix(batch["to_pivots"], np.float64))[0]
                np.add.at(total, nearest, vectors)
                rows += np.bincount(nearest, minlength=len(rows))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows),
                                          pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = stored.select("vector", "to_pivots").mapInArrow(sums, "cluster int, n long, total array<long>")
    exact = (parts.select("cluster", "n", F.posexplode("total").alias("at", "part")).groupBy("cluster", "at")
                  .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(20,0)")).alias("total")))
    means = centroids.values.copy()
    for row in exact.where("n > 0").collect():
        means[row["cluster"], row["at"]] = int(row["total"]) // row["n"]
    return means


def k_means(vectors: DataFrame, start: list[list[int]], rounds: int = 10) -> DataFrame:
    """``vectors`` plus ``cluster``, the squared ``distance`` to its centroid,
    the sum of these over the cluster (``cluster_inertia``) and over all
    vectors (``inertia``), and the ``centroid``.

    ``vectors`` has integers in the array ``vector``, equally many in every
    row and none null, and any other columns.  ``start`` holds the first
    centroids.  Of equally near centroids the first is taken.  Equal vectors
    and repeated rows are separate members; without vectors the result is
    empty.
    """
    first = np.array(start, np.int64).reshape(len(start), -1)
    pivots = first[:PIVOTS]
    others = [f for f in vectors.schema if f.name != "vector"]
    stored = store_with_pivots(vectors, pivots)
    centroids = Centroids(first, pivots)
    for _ in range(rounds):
        centroids = Centroids(cluster_means(stored, centroids), pivots)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nearest, distance, _ = centroids.assign(matrix(batch["vector"], np.int64), matrix(batch["to_pivots"], np.float64))
                yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in others), pa.array(nearest, pa.int32()),
                                                  pa.array(distance)], [*(f.name for f in others), "cluster", "distance"])

    schema = StructType([*others, StructField("cluster", IntegerType()), StructField("distance", LongType())])
    members = materialize(stored.mapInArrow(assigned, schema), "clusters")
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = {r["cluster"]: r["cluster_inertia"] for r in inertia.collect()}
    clusters = vectors.sparkSession.createDataFrame(
        [(c, n, sum(totals.values()), centroids.values[c].tolist()) for c, n in totals.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return members.join(F.broadcast(clusters), "cluster").select(
        *(f.name for f in others), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
