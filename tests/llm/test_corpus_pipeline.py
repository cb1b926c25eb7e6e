"""Stages of the corpus pipeline on repeated rows and missing ids. All texts are made up for the tests."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.conftest import DOCUMENTS, words


def test_one_row_of_each_group_of_near_copies_stays(spark):
    a, b, c, d = (" ".join(words(seed, 80)) for seed in range(20, 24))
    rows = [(1, a), (1, a), (2, a), (None, a), (3, b), (3, c), (None, d), (None, d), (None, " ".join(words(24, 80)))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], DOCUMENTS).repartition(3)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    got = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert len(got) == 5 and set(got) == {(1, a), (3, b), (3, c), (None, d), rows[-1]}
    passages = corpus_pipeline.drop_repeated_passages(spark, kept, "").collect()
    assert {(r["doc_id"], r["text"]) for r in passages} == set(got)


def _folder(docs, labels, path) -> str:
    docs.write.parquet(f"{path}/documents.parquet")
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_every_stage_takes_odd_rows(spark, odd_texts, tokenizers, tmp_path):
    insult = "you are pathetic scum and a moron, worthless trash "
    clean = [" ".join(words(seed, 60)) for seed in range(100, 140)]
    rows = [(i, t, "en", "s", None) for i, t in enumerate(odd_texts)] + [(None, odd_texts[9], None, None, -1)] * 2
    rows += [(1000 + i, t, "en", "s", 0) for i, t in enumerate(clean)]
    rows += [(2000 + i, f"{insult} {t}", "en", "s", 0) for i, t in enumerate(clean)]
    labels = spark.createDataFrame(
        [(1000 + i, 1, 0) for i in range(40)] + [(2000 + i, 1, 1) for i in range(40)] + [(None, None, None), (5, 1, None)],
        "doc_id long, quality int, toxic int")
    folder = _folder(spark.createDataFrame(rows, DOCUMENTS).repartition(3), labels, tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == corpus_pipeline.COLUMNS, name
        left = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert not any(2000 <= (i or 0) for i in left), name
        assert all(left[1000 + i] == t for i, t in enumerate(clean)), name
        assert 3 in left and left[16] == odd_texts[16]
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.collect()} == set(left)
    written = packed.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0]
    assert os.listdir(written) == ["stage4"]


def test_empty_tables_give_empty_results(spark, no_documents, tokenizers, tmp_path):
    folder = _folder(no_documents, spark.createDataFrame([], "doc_id long, quality int, toxic int"), tmp_path)
    assert corpus_pipeline.run(spark, folder).collect() == []
