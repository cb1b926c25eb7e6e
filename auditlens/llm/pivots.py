"""Near-duplicate embeddings by a pivot-permutation index.

A vector is described by its nearest reference points, the pivots, in order.
Close vectors see nearly the same pivots first. Every vector is posted to
inverted lists, one per pair of its leading pivots, so two vectors meet in a
list exactly if they share at least two of them; a pair that meets in several
lists counts in the first one only. Cosines then verify the candidates.

Lists are compared in blocks of bounded size spread over tasks. Tasks return
per vector how many others it is linked to and one member of the group that its
links connect it to there; pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.llm.vectors import matrix, usable
from auditlens.operators.graph import connected_components
from auditlens.session import materialize

# Reference points and how many of them describe a vector.
PIVOTS, LEADING = 256, 6
# Pivots come from about this many distinct vectors, drawn by a hash, and are less
# alike than this cosine: the copies in a large group would otherwise supply many
# pivots that each of them sees in another order.
SAMPLE_ROWS, PIVOT_COSINE = 4096, 0.8
# Most vectors of one list that are compared with as many others at once.
BLOCK_ROWS = 2048


def separate(vectors: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` of the unit ``vectors``, each taken if it is far from all taken before."""
    nearest, taken = np.full(len(vectors), -1.0), []
    for i in range(len(vectors)):
        if nearest[i] < PIVOT_COSINE and len(taken) < PIVOTS:
            taken.append(i)
            nearest = np.maximum(nearest, vectors @ vectors[i])
    return vectors[taken]


def leading_pivots(vectors: np.ndarray, pivots: np.ndarray, leading: int = LEADING) -> np.ndarray:
    """Per row, the numbers of its ``leading`` nearest pivots by cosine, nearest first."""
    near = vectors @ pivots.T
    first = np.argpartition(-near, min(leading, near.shape[1]) - 1, axis=1)[:, :leading]
    order = np.argsort(-np.take_along_axis(near, first, axis=1), axis=1, kind="stable")
    return np.take_along_axis(first, order, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _earlier(near: np.ndarray, first: int, second: int) -> np.ndarray:
    """Per row of leading pivots, a mark for each that comes before ``second`` and is not ``first``.

    Two rows of the list (first, second) meet in no list before it exactly if they share no mark.
    """
    marks = np.zeros((len(near), second + 1), np.float32)
    np.put_along_axis(marks, np.minimum(near, second), 1, axis=1)
    marks[:, first] = 0
    return marks[:, :second]


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` for every i; ``root`` holds the smallest row of each row's group."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def near_duplicate_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    min_cosine: float = 0.98,
) -> DataFrame:
    """(id column, ``n_links``, ``component_id``, ``kept``) per row.

    Rows are linked when their labels are equal and not null and their cosine,
    in double precision, is at least ``min_cosine``. ``component_id`` is the
    smallest id reachable over links, ``kept`` marks the row that has it.
    Vectors that are null, zero or hold null or non-finite components have no
    links. Vectors must be equally long. Rows that repeat an id are vectors of
    their own with one component between them.
    """
    base = rows.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("v"))
    base = materialize(base.withColumn("v", F.when(usable("v") & F.col("label").isNotNull(), F.col("v").cast("array<double>"))))
    # Equal vectors are one class; links between classes count all their members.
    classes = materialize(base.filter(F.col("v").isNotNull()).groupBy("label", "v").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("size")).withColumn(
        "class", F.xxhash64("label", "v")))
    every = max(1, -(-classes.count() // SAMPLE_ROWS))
    drawn = classes.filter(F.pmod(F.xxhash64("v", F.lit("pivot")), F.lit(every)) == 0).select("class", "v").collect()
    out = base.select("id")
    if not drawn:
        return out.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                          F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    pivots = separate(_unit(np.array([r["v"] for r in sorted(drawn, key=lambda r: r["class"])], np.float64)))
    count = max(len(pivots), LEADING)
    if len(pivots) < LEADING:
        pivots = np.vstack([pivots, np.zeros((LEADING - len(pivots), pivots.shape[1]))])
    label_kind = dict(base.dtypes)["label"]

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = leading_pivots(_unit(matrix(batch.column("v"))), pivots)
            ordered = np.sort(near, axis=1)
            for i, j in combinations(range(LEADING), 2):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label"), pa.array(ordered[:, i] * count + ordered[:, j]), batch.column("class"),
                     batch.column("size"), batch.column("v"), pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))],
                    names=["label", "list", "class", "size", "v", "near"])

    posted = classes.select("label", "class", "size", "v").mapInArrow(
        post, f"label {label_kind}, list bigint, class bigint, size bigint, v array<double>, near array<int>")
    key = ["label", "list"]
    lengths = posted.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    listed = posted.join(lengths, key).withColumns({
        "blocks": blocks, "own": F.pmod(F.xxhash64("class", F.lit("block")), blocks).cast("int")})
    met = listed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({
        "low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(table: pa.Table) -> pa.Table:
        own, low, high = np.asarray(table["own"]), table["low"][0].as_py(), table["high"][0].as_py()
        vectors, near = _unit(matrix(table["v"])), matrix(table["near"]).astype(np.int64)
        names, sizes = np.asarray(table["class"]), np.asarray(table["size"])
        earlier = _earlier(near, *divmod(table["list"][0].as_py(), count))
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        links, root = np.zeros(len(own), np.int64), np.arange(len(own))
        for start in range(0, len(left), 256):
            part = left[start:start + 256]
            cosine = vectors[part] @ vectors[right].T
            linked = (cosine >= min_cosine - 1e-9) & (earlier[part] @ earlier[right].T == 0)
            if low == high:
                linked &= part[:, None] < right
            # Next to the limit the sum is taken again in an order that no block size changes.
            x, y = np.nonzero(linked & (cosine < min_cosine + 1e-9))
            linked[x, y] = np.einsum("ij,ij->i", vectors[part[x]], vectors[right[y]]) >= min_cosine
            links[part] += linked @ sizes[right]
            links[right] += sizes[part] @ linked
            x, y = np.nonzero(linked)
            _unite(root, part[x], right[y])
        said = np.flatnonzero(links)
        return pa.table({"class": pa.array(names[said]), "links": pa.array(links[said]), "hub": pa.array(names[root[said]])})

    found = materialize(met.groupBy("label", "list", "low", "high").applyInArrow(
        compare, "class bigint, links bigint, hub bigint"))
    linked = found.groupBy("class").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("class").alias("src"), F.col("hub").alias("dst")))
    joined = classes.join(linked, "class", "left").join(roots, F.col("class") == F.col("node"), "left").select(
        "label", "v", "first", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("component", "class").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    result = joined.join(smallest, "root").select("label", "v", "n_links", "component_id")
    return base.join(result, ["label", "v"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"))
