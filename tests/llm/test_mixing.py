"""Mixing sources: exact shares, whole passes and shards that can be read back."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from auditlens.llm import mixing


def test_targets_share_out_what_small_sources_cannot_give():
    assert mixing.target_words([100, 100, 100], [1, 1, 1], 1.5, 2) == [150, 150, 150]
    assert mixing.target_words([10, 1000], [3, 1], 1.5, 2) == [20, 1495]
    assert mixing.target_words([10, 20, 970], [3, 3, 1], 1.5, 2) == [20, 40, 1440]
    assert mixing.target_words([0, 50], [3, 1], 1.5, 2) == [0, 75]
    assert mixing.target_words([], [], 1.5, 2) == []


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000, 4097])
def test_permutations_send_every_index_somewhere_else(size):
    places = [mixing.permuted(np.arange(size), size, key) for key in range(3)]
    assert all(sorted(p) == list(range(size)) for p in places)
    assert size < 64 or len({tuple(p) for p in places}) == 3


def documents(spark):
    """A source with a third of all words, small ones, an unnamed one, and rows without words."""
    rng, rows = np.random.default_rng(3), []
    for i in range(400):
        source = None if i % 40 == 0 else "big" if i % 3 == 0 else f"s{i % 7}"
        n = int(rng.integers(0, 300)) if i % 11 else 0
        rows.append((i, " ".join(f"{i}-{j}" for j in range(n)) if n or i % 2 else None, source))
    rows += [(5000, "only three words", "tiny"), (5001, " \n ", "blank"), (7, rows[7][1], rows[7][2])]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_meets_its_targets_and_covers_documents_evenly(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 20)
    rows, df = documents(spark)
    measured = mixing.measured(df.repartition(5))
    sources = mixing.source_targets(measured)
    runs = mixing.mix(measured, sources, block_words=64).collect()
    texts, source_of = {r[0]: (r[1] or "").split() for r in rows}, {r[0]: r[2] for r in rows}

    taken, mixed, slots = Counter(), Counter(), defaultdict(list)
    for r in runs:
        words = texts[r["id"]][r["first"]:r["first"] + r["n_words"]]
        assert len(words) == r["n_words"]
        taken[source_of[r["id"]]] += r["n_words"]
        mixed.update((r["row"], r["first"] + j) for j in range(r["n_words"]))
        slots[r["shard"], r["slot"]].append((r["start"], r["n_words"]))
    table = {r["source"]: r for r in sources.collect()}
    assert {s: int(r["target"]) for s, r in table.items() if r["target"]} == dict(taken)
    assert max(mixed.values()) <= 2
    assert [r["source"] for r in sources.orderBy("number").collect()][-1] is None
    for parts in slots.values():  # runs fill a block without gaps
        parts.sort()
        assert [a for a, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
    shards = Counter(s for s, _ in slots)
    assert len(shards) > 16 and max(shards.values()) - min(shards.values()) <= 10


def test_reruns_agree_however_rows_are_dealt(spark):
    _, df = documents(spark)
    unique = df.dropDuplicates(["doc_id"])
    results = []
    for parts in (1, 6):
        measured = mixing.measured(unique.repartition(parts))
        results.append(sorted(mixing.mix(measured, mixing.source_targets(measured), 64).drop("row").collect()))
    assert results[0] == results[1] and results[0]


def test_no_words_no_mix(spark, no_documents):
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    for df in (no_documents, blank):
        measured = mixing.measured(df)
        assert mixing.mix(measured, mixing.source_targets(measured)).collect() == []
