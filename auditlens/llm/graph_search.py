"""Nearest neighbours by inner product over robust-pruned directed graphs.

Vectors are dealt into shards and each shard gets a graph. Points enter it in
batches: a greedy search from the entry point proposes neighbours, and relaxed
distance pruning keeps a neighbour only if none kept before is closer to it by
the factor ``ALPHA``, which leaves short and long edges. A beam search then
answers every query in every shard and the best answers are merged.

Graphs are built by distance: one added component gives all vectors of a shard
the same length, so the nearest have the largest inner product. A shard holds
vectors of similar length only, as one far longer would drown the differences
between the others. Queries rank by the inner product itself. Copies of a vector are one point of the
graph that carries its smallest ids, so copies never crowd a beam.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.vectors import matrix, usable
from auditlens.session import materialize

# Points per shard, edges per point, beam widths when building and searching,
# and how much closer a kept neighbour must be to prune another.
SHARD_ROWS, DEGREE, BUILD_BEAM, SEARCH_BEAM, ALPHA = 8192, 32, 64, 160, 1.2
# Queries that one task answers in one shard.
QUERY_ROWS = 8192
BATCH = 256


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int,
                step: int = 4, by_product: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(point, squared distance) of the ``beam`` nearest points met per query, nearest first.

    Each round expands the ``step`` nearest points of every beam that are not
    yet expanded. Missing answers are point -1 at infinite distance. With
    ``by_product`` the largest inner product is nearest, and -2 times it the distance.
    """
    rows = np.arange(len(queries))[:, None]
    norms, own = (points**2).sum(axis=1), (queries**2).sum(axis=1)[:, None]
    if by_product:
        norms, own = np.zeros_like(norms), np.zeros_like(own)
    met = np.zeros((len(queries), len(points) + 1), bool)
    met[:, -1] = met[:, entry] = True
    found = np.full((len(queries), beam), -1)
    found[:, 0] = entry
    apart = np.full((len(queries), beam), np.inf, np.float32)
    apart[:, 0] = norms[entry] + own[:, 0] - 2 * queries @ points[entry]
    done = np.zeros(found.shape, bool)
    while True:
        waiting = np.where(done, np.inf, apart)
        pick = np.argsort(waiting, axis=1)[:, :step]
        live = np.isfinite(np.take_along_axis(waiting, pick, axis=1))
        if not live.any():
            return found, apart
        np.put_along_axis(done, pick, True, axis=1)
        near = edges[np.where(live, np.take_along_axis(found, pick, axis=1), -1)]
        near = np.where(live[:, :, None], near, -1).reshape(len(queries), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[met[rows, near]] = -1
        met[rows, near] = True
        away = norms[near] + own - 2 * np.einsum("qnd,qd->qn", points[near], queries)
        away[near < 0] = np.inf
        apart = np.hstack([apart, away.astype(np.float32)])
        found, done = np.hstack([found, near]), np.hstack([done, np.zeros(near.shape, bool)])
        best = np.argsort(apart, axis=1, kind="stable")[:, :beam]
        found, apart, done = (np.take_along_axis(x, best, axis=1) for x in (found, apart, done))


def robust_prune(points: np.ndarray, centres: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours per centre from rows of candidate points; -1 marks none."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    near = points[candidates]
    away = ((near - points[centres][:, None]) ** 2).sum(axis=2)
    away[(candidates < 0) | (candidates == centres[:, None])] = np.inf
    norms = (near**2).sum(axis=2)
    between = norms[:, :, None] + norms[:, None] - 2 * near @ near.transpose(0, 2, 1)
    rows, kept = np.arange(len(centres)), np.full((len(centres), DEGREE), -1)
    for slot in range(DEGREE):
        nearest = away.argmin(axis=1)
        live = np.isfinite(away[rows, nearest])
        if not live.any():
            break
        kept[live, slot] = candidates[rows, nearest][live]
        away[ALPHA**2 * between[rows, nearest] <= away] = np.inf
        away[rows, nearest] = np.inf
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """(neighbours of each point, entry point) of a shard's graph."""
    order = np.random.default_rng(7).permutation(len(points))
    entry = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    edges = np.full((len(points) + 1, DEGREE), -1)  # the last row stands for no point
    start = 0
    while start < len(order):
        # Batches grow with the graph, so early points see enough of each other.
        batch = order[start:start + min(BATCH, max(1, start))]
        start += len(batch)
        met, _ = beam_search(points, edges, entry, points[batch], BUILD_BEAM)
        edges[batch] = robust_prune(points, batch, np.hstack([met, edges[batch]]))
        # Offer the way back; a full point prunes its old and new neighbours together.
        source, target = np.repeat(batch, DEGREE), edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        while len(target):
            by = np.argsort(target, kind="stable")
            source, target = source[by], target[by]
            centres, first = np.unique(target, return_index=True)
            place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
            now = place < DEGREE
            offers = np.full((len(centres), DEGREE), -1)
            offers[np.searchsorted(centres, target[now]), place[now]] = source[now]
            joined = np.hstack([edges[centres], offers])
            room = (joined >= 0).sum(axis=1) <= DEGREE
            edges[centres[room]] = -np.sort(-joined[room], axis=1)[:, :DEGREE]
            if (~room).any():
                edges[centres[~room]] = robust_prune(points, centres[~room], joined[~room])
            source, target = source[~now], target[~now]
    return edges, entry


def _length_class(vector: str) -> Column:
    """A number that vectors share whose lengths differ by a factor of four at most."""
    longest = F.array_max(F.transform(vector, F.abs))
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x / longest) * (x / longest))
    return F.round((F.ln(longest) + F.ln(squares) / 2) / np.log(4.0)).cast("int")


def nearest_by_inner_product(
    rows: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(``query_id``, ``rank``, id column, ``score``): the ``k`` best rows found for every query row.

    Queries are the rows that ``is_query`` selects; all other rows are
    candidates for them. The score is the inner product of the original
    vectors in double precision; ties go to the smaller id. Vectors that are
    null, zero or hold null or non-finite components take no part, nor do null
    ids. Vectors must be equally long. A repeated id is found once per row.
    """
    base = rows.filter(usable(vector_column) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"), is_query.alias("asks"))
    # Of any number of copies, the k + 1 smallest ids are all that an answer can hold.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    points = materialize(base.select("id", "v").withColumn("n", copy).filter(F.col("n") <= k + 1).groupBy("v").agg(
        F.array_sort(F.collect_list("id")).alias("ids")).withColumn("length", _length_class("v")))
    asked = base.filter("asks").select("v").distinct()
    shards, dealt = 0, []
    for length, n in sorted(points.groupBy("length").count().collect()):
        own = -(-n // SHARD_ROWS)
        dealt += [F.lit(length), F.struct(F.lit(shards).alias("first"), F.lit(own).alias("n"))]
        shards += own
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    spread = F.xxhash64("v", F.lit("graph"))
    kind = dict(base.dtypes)["id"]
    if not shards:
        return base.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_column),
                           F.lit(0.0).alias("score")).limit(0)
    place = F.create_map(*dealt)[F.col("length")]

    def build(table: pa.Table) -> pa.Table:
        vectors = matrix(table["v"])
        vectors = vectors / np.abs(vectors).max()
        length = (vectors**2).sum(axis=1)
        added = np.sqrt(np.maximum(length.max() - length, 0))
        edges, entry = build_graph(np.hstack([vectors, added[:, None]]).astype(np.float32))
        ids = table["ids"].cast(pa.list_(table["ids"].type.value_type))
        table = table.set_column(table.schema.get_field_index("ids"), "ids", ids).drop_columns(["length"])
        return table.append_column(
            "edges", pa.array(list(edges[:-1].astype(np.int32)), pa.list_(pa.int32()))).append_column(
            "place", pa.array(np.arange(len(edges) - 1))).append_column("entry", pa.array([entry] * table.num_rows))

    graph = materialize(points.withColumn("shard", place["first"] + F.pmod(spread, place["n"])).groupBy("shard").applyInArrow(
        build, f"v array<double>, ids array<{kind}>, shard bigint, edges array<int>, place bigint, entry bigint"))

    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        schema = pa.schema([("v", pa.list_(pa.float64())), ("ids", pa.list_(shard["ids"].type.value_type)), ("score", pa.float64())])
        if not shard.num_rows or not queries.num_rows:
            return schema.empty_table()
        shard = shard.sort_by("place")
        vectors, asked = matrix(shard["v"]), matrix(queries["v"])
        points = (vectors / np.abs(vectors).max()).astype(np.float32)
        edges = np.vstack([matrix(shard["edges"]).astype(np.int64), np.full((1, DEGREE), -1)])
        sought = (asked / np.abs(asked).max(axis=1, keepdims=True)).astype(np.float32)
        query, point, score = [], [], []
        for start in range(0, len(asked), BATCH):
            found, _ = beam_search(points, edges, shard["entry"][0].as_py(), sought[start:start + BATCH], SEARCH_BEAM, by_product=True)
            row, column = np.nonzero(found[:, :2 * k + 2] >= 0)
            query.append(row + start)
            point.append(found[row, column])
            score.append((asked[query[-1]] * vectors[point[-1]]).sum(axis=1))
        query, point = np.concatenate(query), np.concatenate(point)
        return pa.table([queries["v"].take(pa.array(query)), shard["ids"].take(pa.array(point)).cast(schema.field("ids").type),
                         pa.array(np.concatenate(score))], schema=schema)

    left = graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.select("v", F.pmod(spread, F.lit(blocks)).cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard"))
    answers = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        search, f"v array<double>, ids array<{kind}>, score double")
    best = Window.partitionBy("v").orderBy(F.desc("score"), "id")
    answers = answers.select("v", "score", F.explode("ids").alias("id")).withColumn(
        "n", F.row_number().over(best)).filter(F.col("n") <= k + 1).drop("n")
    queries = base.filter("asks").select(F.col("id").alias("query_id"), "v")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return queries.join(answers, "v").filter(F.col("id") != F.col("query_id")).withColumn(
        "rank", F.row_number().over(own)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
