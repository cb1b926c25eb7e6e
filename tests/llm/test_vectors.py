"""Embedding operators against all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from auditlens.llm import graph_search, pivots

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [float("inf")] * 16, 1),
       (9005, [None] * 16, 1)]


def clustered(n: int) -> list[tuple]:
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(n // 6, 16))
    vectors = centres[rng.integers(0, len(centres), n)] + 0.04 * rng.normal(size=(n, 16))
    vectors[:40] = vectors[0]
    return [(i, [float(x) for x in v.astype(np.float32)], int(i % 3) if i % 50 else None) for i, v in enumerate(vectors)]


def test_pivot_index_finds_links_and_groups(spark):
    rows = clustered(600)
    got = {r["vec_id"]: r for r in pivots.near_duplicate_vectors(spark.createDataFrame(rows + ODD, SCHEMA)).collect()}
    x = np.array([r[1] for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = [r[2] for r in rows]
    links = {(i, j) for i, j in np.argwhere(x @ x.T >= 0.98) if i != j and label[i] is not None and label[i] == label[j]}
    want = np.bincount([i for i, _ in links], minlength=len(rows))
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum()
    group = np.arange(len(rows))
    for _ in range(20):
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    assert np.mean([got[i]["component_id"] == group[i] for i in range(len(rows))]) > 0.95
    assert all(got[r[0]]["n_links"] == 0 and got[r[0]]["kept"] for r in ODD)
    assert pivots.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chains_and_stars_of_links_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(pivots, "PIVOTS", pivots.LEADING)  # so few that all vectors meet
    axes, turns = np.eye(23), 0.15 * np.arange(20)
    star = [axes[0], *(0.985 * axes[0] + np.sqrt(1 - 0.985**2) * axes[3:])]
    chain = np.outer(np.cos(turns), axes[1]) + np.outer(np.sin(turns), axes[2])
    ids = np.random.default_rng(5).permutation(41)
    rows = [(int(i), [float(x) for x in v], 1) for i, v in zip(ids, [*star, *chain])]
    got = {r["vec_id"]: r for r in pivots.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i]["n_links"] for i in ids] == [20] + [1] * 20 + [1] + [2] * 18 + [1]
    assert {got[i]["component_id"] for i in ids[:21]} == {min(ids[:21])}
    assert {got[i]["component_id"] for i in ids[21:]} == {min(ids[21:])}
    assert sum(r["kept"] for r in got.values()) == 2


def test_links_are_found_where_a_third_are_near_copies(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[:500] = 0.995 * x[0] + np.sqrt(1 - 0.995**2) * x[:500]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, [float(c) for c in v], 1) for i, v in enumerate(x)]
    got = pivots.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    want = (x @ x.T >= 0.98).sum(axis=1) - 1
    found = np.array([r["n_links"] for r in sorted(got, key=lambda r: r["vec_id"])])
    assert want.sum() > 200_000 and (found <= want).all() and found.sum() >= 0.9 * want.sum(), found.sum() / want.sum()
    assert sum(r["kept"] for r in got) == 1001


def test_graph_search_recalls_the_nearest(spark):
    rows = clustered(3000)
    df = spark.createDataFrame(rows + ODD, SCHEMA)
    got = graph_search.nearest_by_inner_product(df, F.col("vec_id") % 20 == 0).collect()
    x = np.array([r[1] for r in rows], float)
    hits = 0
    for q in range(0, len(rows), 20):
        score = (x * x[q]).sum(axis=1)
        score[q] = -np.inf
        best = sorted(range(len(rows)), key=lambda i: (-score[i], i))[:20]
        mine = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert all(abs(r["score"] - score[r["vec_id"]]) < 1e-12 for r in mine)
        hits += len({r["vec_id"] for r in mine} & set(best))
    assert hits >= 0.9 * len(rows)
    few = graph_search.nearest_by_inner_product(spark.createDataFrame(rows[38:43], SCHEMA), F.col("vec_id") == 40)
    assert few.count() == 4
    assert graph_search.nearest_by_inner_product(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_one_very_long_vector_does_not_hide_the_others(spark):
    x = np.random.default_rng(4).normal(size=(1500, 16))
    x[7] *= 10_000
    df = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["vec_id"]) for r in graph_search.nearest_by_inner_product(df, F.col("vec_id") % 20 == 0).collect()}
    score = x @ x.T
    np.fill_diagonal(score, -np.inf)
    want = {(q, int(i)) for q in range(0, 1500, 20) for i in np.argsort(-score[q])[:20]}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)
