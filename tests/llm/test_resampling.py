"""Drawing documents that look like a target corpus, against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from auditlens.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text: str | None, longest: int) -> list[str]:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs: list[tuple], target: list, percent: int, longest: int, buckets: int, least: int) -> list[tuple]:
    def bucket(gram):
        return zlib.crc32(gram.encode()) % buckets

    s = Counter(bucket(g) for _, text in docs for g in grams(text, longest))
    t = Counter(bucket(g) for text in target for g in grams(text, longest))
    gain = [math.floor(1000 * math.log((t[b] + 1.0) * (s.total() + buckets) / ((s[b] + 1.0) * (t.total() + buckets))))
            for b in range(buckets)]
    rows = []
    for number, text in docs:
        found = grams(text, longest)
        weight = sum(gain[bucket(g)] for g in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if number is None else number}".encode()).hexdigest()[:8], 16)
        rows.append([number, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = [r for r, (_, text) in zip(rows, docs) if len(grams(text, 1)) >= least]
    fit.sort(key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(fit[:len(fit) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=repr)


def test_equals_plain_scores_and_ranks(spark, odd_texts, monkeypatch):
    docs = list(enumerate(odd_texts * 9)) + [(None, "no id " * 30), (7, odd_texts[7]), (7, odd_texts[7])]
    target = [odd_texts[5], None, "", "Benchmark text, é漢字 50%"]
    rows = spark.createDataFrame([(i, t, -1, "x") for i, t in docs], "doc_id long, text string, score int, rank string")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, percent, chunk in ((1, 10, 1 << 20), (3, 60, 50)):
        monkeypatch.setattr(resampling, "CHUNK_BYTES", chunk)
        got = resampling.resample(rows.repartition(3), goal, percent, buckets=500, longest=longest).collect()
        assert sorted(map(tuple, got), key=repr) == expected(docs, target, percent, longest, 500, 20)


def test_equal_scores_go_by_id(spark, monkeypatch):
    monkeypatch.setattr(resampling.F, "log", lambda _: resampling.F.lit(1.0))  # the same luck for all
    rows = spark.createDataFrame([(i, "same words " * 10) for i in (5, -3, 2**62, 9, 9, None, -2**63, 4)], "doc_id long, text string")
    got = resampling.resample(rows, rows.select("text").limit(0), 60)
    assert sorted((r["rank"], r["doc_id"]) for r in got.collect() if r["rank"]) == [(1, -2**63), (2, -3), (3, 4), (4, 5)]


def test_without_documents_nothing_is_drawn(spark, no_documents):
    assert resampling.resample(no_documents, no_documents, 10).collect() == []
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [r["rank"] for r in resampling.resample(blank, no_documents, 100).collect()] == [None, None]


def test_runs_of_bytes_of_any_length():
    data = np.random.default_rng(1).integers(0, 256, 5000, np.uint8)
    starts = np.arange(0, 4000, 7)
    ends = starts + starts % 130
    got = resampling.crc32_of_runs(data, starts, ends)
    assert got.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def test_one_huge_word_and_one_huge_text():
    texts = pa.array(["a " * 1_500_000, "b" * 3_000_000, None, "c"])
    rows = np.concatenate([row for row, _, _ in resampling.features(texts, 1)])
    assert np.bincount(rows, minlength=4).tolist() == [1_500_000, 1, 0, 1]
