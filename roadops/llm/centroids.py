"""Cluster vectors around centroids, measuring only the distances that could change an assignment.

Vectors and centroids are whole numbers, so that every run gives the same result.  A vector keeps
the distances to its nearest and second-nearest centroid from the round that last measured them.
In a later round the centroids have moved.  By the triangle inequality its own centroid is at most
as much farther away as it has moved since then, all rounds taken together, and the others at most
as much nearer.  As long as the first bound stays below the second, the assignment holds without
a look at the vector.  The norm of the total displacement never exceeds the sum of the single
steps, and it shrinks again when a centroid turns back; it needs the centroids of all rounds, which
are few.  Every other vector is measured against all centroids.

Each round writes the vectors with their bounds as a table in the shared work folder and deletes
the one before, so a lost executor costs one round at most.  Only sums for each centroid come to
the driver, and only vectors that change sides are summed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadops.llm.vectors import column, drop_written, matrix, whole_numbers, written

MADE = ("cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
FAR = np.iinfo(np.int64).max


def start_order(id_col: str) -> list[Column]:
    """An order of rows by chance that every run repeats; rows without an id come last."""
    return [F.sha2(F.concat(F.lit("1:"), column(id_col).cast("string")).cast("binary"), 256).asc_nulls_last()]


def held(history: np.ndarray, cluster: np.ndarray, seen: np.ndarray, own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the bounds prove that a vector's nearest centroid is still the same.

    ``history`` has the centroids of each round, the present one last; ``own`` and ``other`` are
    squared distances measured in round ``seen``.
    """
    moved = np.sqrt(((history[-1] - history).astype(float) ** 2).sum(axis=2))  # since each round, by centroid
    rest = np.zeros_like(moved)  # the farthest that any other centroid moved
    for j in range(moved.shape[1]):
        rest[:, j] = np.delete(moved, j, axis=1).max(axis=1, initial=0)
    first, second = np.sqrt(own.astype(float)), np.sqrt(other.astype(float))
    farther, nearer = moved[seen, cluster], rest[seen, cluster]
    rounding = 1e-12 * (first + second + farther + nearer)
    return (cluster >= 0) & (first + farther + rounding < second - nearer)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the lower of equally near ones, and its two least squared distances."""
    squares = np.empty((len(x), len(centroids)), np.int64)
    for j, c in enumerate(centroids):
        apart = x - c
        squares[:, j] = np.einsum("ij,ij->i", apart, apart)
    rows, best = np.arange(len(x)), squares.argmin(axis=1)
    own = squares[rows, best]
    squares[rows, best] = FAR
    return best, own, squares.min(axis=1, initial=FAR)


def _assigned(history: np.ndarray, last: bool):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector"), history.shape[2])
            before, seen, own, other = (batch.column(c).to_numpy().copy() for c in ("cluster", "seen", "own", "other"))
            cluster = before.copy()
            sure = held(history, cluster, seen, own, other)
            open_ = np.flatnonzero(~sure)
            cluster[open_], own[open_], other[open_] = nearest(x[open_], history[-1])
            seen[open_] = len(history) - 1
            if last:  # the others only have a bound so far
                apart = x[sure] - history[-1][cluster[sure]]
                own[sure] = np.einsum("ij,ij->i", apart, apart)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("vector"), *map(pa.array, (cluster, before, seen, own, other))],
                ["row", "vector", "cluster", "before", "seen", "own", "other"])
    return assign


def _moved(clusters: int, size: int):
    """What the vectors that changed sides add to their new centroids and take from the old ones."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(clusters, np.int64), np.zeros((clusters, size), np.int64)
        for batch in batches:
            x = matrix(batch.column("vector"), size)
            for side, sign in (("cluster", 1), ("before", -1)):
                of = batch.column(side).to_numpy()
                for j in np.unique(of[of >= 0]):
                    count[j] += sign * (of == j).sum()
                    sums[j] += sign * x[of == j].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(clusters, dtype=np.int32), size + 1)),
             pa.array(np.tile(np.arange(size + 1, dtype=np.int32), clusters)),
             pa.array(np.column_stack([sums, count]).ravel())], ["cluster", "place", "total"])
    return total


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, size: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's ``cluster`` and squared ``distance`` to its centroid, with the other columns.

    ``cluster_inertia`` and ``inertia`` are the distances summed over the cluster and over all, NULL
    if they exceed 64 bits; ``centroid_sha256`` tells the final centroids apart.  Components are taken
    as floor(scale * x).  The vectors whose ids have the least hashes are the first centroids, and
    each round replaces them by the rounded-down means of their vectors.

    Vectors that are NULL, hold a NULL or non-finite component or have another length are left out.
    Repeated rows are clustered each by itself; rows without an id are, too, but start no cluster
    unless too few have one.  With fewer vectors than ``clusters`` each starts its own; a cluster
    without vectors keeps its centroid.  Input columns with an output's name are replaced.
    """
    kept = whole_numbers(vectors, vector_col, scale, size, MADE)
    first = kept.select(F.col("row").getField(id_col).alias(id_col), "vector").orderBy(
        *start_order(id_col), "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, size)
    state = kept.selectExpr("row", "vector", "-1 AS cluster", "-1 AS before", "0 AS seen", "0L AS own", "0L AS other")
    if not len(centroids):
        return _result(state, centroids)

    history, path = centroids[None], None
    sums = np.zeros((len(centroids), size + 1), np.int64)  # the last place counts the vectors
    for k in range(rounds + 1):
        old = path
        state, path = written(state.mapInArrow(_assigned(history, k == rounds), state.schema), "centroids")
        if old:
            drop_written(vectors.sparkSession, old)
        if k < rounds:
            change = (state.where("cluster <> before").select("vector", "cluster", "before")
                      .mapInArrow(_moved(len(centroids), size), "cluster int, place int, total long")
                      .groupBy("cluster", "place").agg(F.sum("total").alias("total")))
            for r in change.collect():
                sums[r["cluster"], r["place"]] += r["total"]
            full = sums[:, -1] > 0
            centroids = centroids.copy()
            centroids[full] = sums[full, :-1] // sums[full, -1:]
            history = np.concatenate([history, centroids[None]])
    return _result(state, centroids)


def _result(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The rows with their clusters and the figures of each cluster, of which there are few."""
    inertia = {r[0]: r[1] for r in state.groupBy("cluster").agg(F.try_sum("own")).collect()}
    total = None if None in inertia.values() else sum(inertia.values())
    told = [(j, inertia.get(j), total if total is None or total <= FAR else None,
             hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(centroids.tolist())]
    figures = state.sparkSession.createDataFrame(told, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(figures, "cluster").select("row.*", "cluster", F.col("own").alias("distance"), *MADE[2:])
