"""Clustering around centroids, against plain rounds over all distances."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from auditlens.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows: list[tuple], clusters: int, rounds: int, scale: float) -> dict:
    x = np.array([[math.floor(scale * float(np.float32(v))) for v in r[1]] for r in rows], np.int64)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), x[i].tolist()))
    c = x[order[:clusters]]
    for round_ in range(rounds + 1):
        distance = ((x[:, None] - c) ** 2).sum(2)
        own = distance.argmin(1)
        if round_ < rounds:
            c = np.array([x[own == j].sum(0) // (own == j).sum() if (own == j).any() else c[j] for j in range(len(c))])
    return {"own": own, "distance": distance[np.arange(len(x)), own], "centroids": c}


def test_equals_plain_rounds(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 8))[rng.integers(0, 40, 1500)] + 0.3 * rng.normal(size=(1500, 8))
    x[:500] = x[0]  # a third are copies of one vector
    rows = [(i, [float(v) for v in row], "x") for i, row in enumerate(x)]
    odd = [(9001, None, ""), (9002, [1.0] * 7, ""), (9003, [None] * 8, ""), (9004, [float("nan")] * 8, ""),
           (9005, [float("inf")] * 8, ""), (9006, [3e38] * 8, ""), (9007, [], "")]
    for rounds, scale in ((0, 64.0), (3, 64.0), (12, 2.0)):  # at scale 2 many distances are equal
        want = plain(rows, 16, rounds, scale)
        df = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
        got = sorted(centroids.cluster_vectors(df, 16, rounds, size=8, scale=scale).collect())
        assert [r["vec_id"] for r in got] == list(range(1500))
        assert [r["cluster"] for r in got] == want["own"].tolist()
        assert [r["distance"] for r in got] == want["distance"].tolist()
        assert {r["inertia"] for r in got} == {want["distance"].sum()}
        for r in got:
            assert r["centroid"] == want["centroids"][r["cluster"]].tolist()
            assert r["cluster_inertia"] == want["distance"][want["own"] == r["cluster"]].sum()


def test_bounds_spare_distances():
    rng = np.random.default_rng(4)
    groups = 1000 * rng.normal(size=(16, 64))
    x = (groups[rng.integers(0, 16, 4000)] + rng.normal(size=(4000, 64))).astype(np.int64)
    history = np.array([groups, groups + 3, groups], np.int64)
    known, since = np.zeros((4000, 16), np.int64), np.full((4000, 16), -1, np.int32)
    for last in (1, 2, 3):
        _, _, known, since = centroids.nearest(x, known, since, history[:last])
    assert (since == 2).sum() == 4000  # only the vectors' own centroids were looked at again


def test_few_or_no_vectors(spark):
    rows = [(None, [1.0, 2.0], ""), (3, [1.0, 2.0], ""), (3, [1.0, 2.0], "")]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), size=2).collect()
    assert [(r["cluster"], r["distance"], r["inertia"]) for r in got] == [(0, 0, 0)] * 3
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
