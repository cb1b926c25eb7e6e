"""Clustering vectors around centroids, with bounds that spare most distances.

Vectors are whole numbers, so distances, means and ties are exact. Every vector
remembers its distance to each centroid when that was last worked out, and in
which round. By the triangle inequality a centroid is at least as far away as
it was then, less the way it has moved since. That way is measured in a straight
line from the centroid's place in that round, kept in a short history, as a
centroid that wanders back and forth has hardly moved. Only centroids that may
be nearer than the vector's own by this bound are compared again, exactly.

A round is one pass over the vectors, which stay where they are: only sums and
counts of the clusters are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.session import materialize

# Vectors that a task compares at a time.
BATCH = 8192
# Rounding of square roots is far below this share of a distance.
SLACK = 1e-9
# Components up to this size give squared distances that fit 64 bits for up to 64 components.
LARGEST = 2**27


def whole_numbers(vector: str, size: int, scale: float) -> Column:
    """The components times ``scale``, rounded down; null unless all ``size`` of them are finite and not too large."""
    def scaled(x: Column) -> Column:
        return x.cast("double") * scale

    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(scaled(x)) < LARGEST))
    return F.when((F.size(vector) == size) & fit, F.transform(vector, lambda x: F.floor(scaled(x)).cast("int")))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.asarray(column.flatten()).astype(kind, copy=False).reshape(len(column), -1)


def nearest(x: np.ndarray, known: np.ndarray, since: np.ndarray, history: np.ndarray) -> tuple[np.ndarray, ...]:
    """(cluster, distance, known, since) of vectors ``x`` in the round after ``history``'s last centroids were set.

    ``known`` holds squared distances to every centroid and ``since`` the rounds
    they are from; a round of -1 stands for none. Both come back brought up to date.
    """
    now, centroids = len(history) - 1, history[-1]
    moved = np.sqrt(((history - centroids).astype(float) ** 2).sum(2))  # round x centroid
    bound = np.sqrt(known) * (1 - SLACK) - moved[since, np.arange(len(centroids))] * (1 + SLACK)
    bound[since < 0] = -1
    # The centroid that was nearest most likely still is, so its distance is worked out first.
    own, rows = np.where(since < 0, np.inf, known).argmin(1), np.arange(len(x))
    known, since = known.copy(), since.copy()
    known[rows, own] = ((x - centroids[own]) ** 2).sum(1)
    since[rows, own] = now
    bound[rows, own] = np.inf
    row, other = np.nonzero(bound <= np.sqrt(known[rows, own])[:, None] * (1 + SLACK))
    known[row, other] = ((x[row] - centroids[other]) ** 2).sum(1)
    since[row, other] = now
    exact = np.where(since == now, known, np.iinfo(np.int64).max)
    cluster = exact.argmin(1)  # the first of equals
    return cluster, exact[rows, cluster], known, since


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH):
                batch = whole.slice(first, BATCH)
                found = nearest(_matrix(batch.column("vector"), np.int64), _matrix(batch.column("known"), np.int64),
                                _matrix(batch.column("since"), np.int32), history)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(a.ravel()), history.shape[1]).cast(pa.list_(kind))
                         for a, kind in zip(found[2:], (pa.int64(), pa.int32()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("vector"), *lists,
                     pa.array(found[0].astype(np.int32)), pa.array(found[1])],
                    names=["id", "vector", "known", "since", "cluster", "distance"])

    kind = dict(state.dtypes)["id"]
    return state.mapInArrow(
        assign, f"id {kind}, vector array<int>, known array<bigint>, since array<int>, cluster int, distance bigint")


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The componentwise means of all clusters, rounded down; a cluster without vectors keeps its centroid."""
    sums = [F.sum(F.get("vector", F.lit(i))) for i in range(centroids.shape[1])]
    out = centroids.copy()
    for cluster, n, *total in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        out[cluster] = [s // n for s in total]
    return out


def cluster_vectors(rows: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: float = 64.0,
                    id_column: str = "vec_id", vector_column: str = "embedding", seed: int = 1) -> DataFrame:
    """(id column, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid``) for every usable vector.

    Components are multiplied by ``scale`` and rounded down. The first
    centroids are vectors chosen by a hash of their ids; each round assigns all
    vectors to the nearest centroid, the first of equals, and moves it to their
    mean. ``distance`` is squared, the inertias are its sums over the cluster
    and over all vectors. Vectors that are null, have another ``size`` or hold
    null, infinite or huge components (``LARGEST`` after scaling) are left out.
    Rows that repeat an id are vectors of their own; a null id is an id like
    any other. With fewer vectors than ``clusters`` each starts a cluster, and
    without any the result is empty. Other columns are not read.
    """
    vectors = rows.select(F.col(id_column).alias("id"), whole_numbers(vector_column, size, scale).alias("vector"))
    vectors = vectors.filter(F.col("vector").isNotNull())
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(chance, "vector").limit(clusters).collect()
    found = f"{id_column} {dict(vectors.dtypes)['id']}, cluster int, distance bigint, cluster_inertia bigint, " \
            "inertia bigint, centroid array<bigint>"
    if not first:
        return rows.sparkSession.createDataFrame([], found)
    history = np.array([[r["vector"] for r in first]], np.int64)
    state = vectors.withColumns({"known": F.array_repeat(F.lit(0).cast("long"), len(first)),
                                 "since": F.array_repeat(F.lit(-1), len(first))})
    for _ in range(rounds):
        state = materialize(_assigned(state, history))
        history = np.concatenate([history, _means(state, history[-1])[None]])
    state = materialize(_assigned(state, history).select("id", "cluster", "distance"))
    sums = {r[0]: r[1] for r in state.groupBy("cluster").agg(F.sum("distance")).collect()}
    table = rows.sparkSession.createDataFrame(
        [(c, s, sum(sums.values()), history[-1][c].tolist()) for c, s in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return state.join(F.broadcast(table), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
