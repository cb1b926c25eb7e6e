"""Text operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from auditlens.llm import line_windows, packing, passages, pieces, sharding, simhash, strings, toxicity
from auditlens.llm.hashing import text_slices


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeated_line_windows_go_but_their_first_place(odd_documents, no_documents, odd_texts):
    got = by_id(line_windows.drop_repeated_line_windows(odd_documents))
    seen = set()
    for i, text in enumerate(odd_texts):
        lines = (text or "").split("\n")
        solid, gone = [k for k, line in enumerate(lines) if line.strip(" ")], set()
        for a, b, c in zip(solid, solid[1:], solid[2:]):
            key = tuple(lines[k].strip(" ") for k in (a, b, c))
            gone |= set(range(a, c + 1)) if key in seen else set()
            seen.add(key)
        want = None if text is None else "\n".join(line for k, line in enumerate(lines) if k not in gone)
        assert (got[i]["text"], got[i]["n_removed"]) == (want, len(gone))
    assert got[12]["n_removed"] == 8
    assert line_windows.drop_repeated_line_windows(no_documents).count() == 0


def test_every_place_of_a_repeated_passage_goes(odd_documents, no_documents, odd_texts):
    window = 35
    got = by_id(passages.drop_repeated_passages(odd_documents, window=window))
    split = [(t or "").encode().split() for t in odd_texts]
    count = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    for i, own in enumerate(split):
        keep = [True] * len(own)
        for at in range(len(own) - window + 1):
            if count[tuple(own[at:at + window])] > 1:
                keep[at:at + window] = [False] * window
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(own), keep.count(False))
        assert (got[i]["text"] or "").encode().split() == [w for w, k in zip(own, keep) if k]
    assert got[5]["n_removed"] == 120 and got[8]["n_removed"] == 60 and got[0]["text"] is None
    assert passages.drop_repeated_passages(no_documents).count() == 0


def test_difference_covers_meet_every_pair_of_positions():
    for period, cover in passages.DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_rows_and_clashing_columns(spark):
    text = " ".join(str(i) for i in range(50))
    rows = [(1, text, 5), (1, text, 6), (1, "another text", 7), (None, text, 8), (None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed long")
    got = passages.drop_repeated_passages(docs).collect()
    assert sorted(r["n_removed"] for r in got) == [0, 0, 50, 50, 50]
    assert line_windows.drop_repeated_line_windows(docs).count() == 5
    assert simhash.near_duplicate_groups(docs).count() == 5
    assert sharding.assign_shards(docs, sharding.even_tree(4)).count() == 5


def test_rows_without_an_id_whose_text_hashes_clash_stay_apart(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    texts = spark.range(400_000).select(F.concat(F.lit("row "), "id").alias("text")).withColumn(
        "text", F.when(F.crc32("text") % 2 == 0, F.concat("text", F.lit(" " + passage))).otherwise(F.col("text")))
    clash = texts.groupBy(F.hash("text")).agg(F.collect_list("text").alias("texts")).filter(
        (F.size("texts") == 2) & (F.length(F.get("texts", F.lit(0))) != F.length(F.get("texts", F.lit(1)))))
    pairs = [t for r in clash.filter(F.abs(F.length(F.get("texts", F.lit(0))) - F.length(F.get("texts", F.lit(1)))) > 50)
             .limit(2).collect() for t in r["texts"]]
    assert len(pairs) == 4
    docs = spark.createDataFrame([(None, t) for t in pairs], "doc_id long, text string")
    got = sorted((r["text"], r["n_removed"]) for r in passages.drop_repeated_passages(docs).collect())
    assert got == sorted((" ".join(t.split()[:2]), 40 if passage in t else 0) for t in pairs)
    cut = strings.drop_repeated_strings(docs, length=100).collect()
    assert sorted(len(r["removed"]) for r in cut) == [0, 0, 1, 1]


def test_shards_are_gapless_and_a_new_region_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree(8)
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    grown = [*tree, sharding.Shard("new", "rack", 8)]
    rows = sharding.assign_shards(docs, tree).withColumn("grown", sharding.shard_of(F.col("doc_id"), grown)).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown"] in (r["shard"], 8)
    assert all(sorted(s) == list(range(len(s))) and 2100 < len(s) < 2900 for s in slots.values()) and len(slots) == 8
    assert 1900 < sum(r["grown"] == 8 for r in rows) < 2550


def test_weights_steer_shares_and_changes_stay_in_their_rack(spark):
    tree = [sharding.Shard("a", "r", 0, 3.0), sharding.Shard("a", "r", 1, 1.0), sharding.Shard("b", "r", 2, 4.0)]
    other = [sharding.Shard("a", "r", 0, 1.0), sharding.Shard("a", "r", 1, 3.0), tree[2]]
    docs = spark.range(20_000)
    rows = docs.select(sharding.shard_of(F.col("id"), tree).alias("x"), sharding.shard_of(F.col("id"), other).alias("y")).collect()
    share = Counter(r["x"] for r in rows)
    assert abs(share[0] / 20_000 - 3 / 8) < 0.02 and abs(share[2] / 20_000 - 1 / 2) < 0.02
    assert all((r["x"] == 2) == (r["y"] == 2) for r in rows)


def fingerprint_by_hand(text: str | None, n: int) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(odd_documents, no_documents, odd_texts):
    got = by_id(simhash.near_duplicate_groups(odd_documents))
    prints = [fingerprint_by_hand(t, 3) for t in odd_texts]
    assert [got[i]["fingerprint"] % 2**64 for i in range(len(prints))] == prints
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= 2) for x in prints]
    assert [got[i]["component_id"] for i in range(len(prints))] == group
    assert simhash.near_duplicate_groups(no_documents).count() == 0


def test_crowded_fingerprints_connect_like_all_pairs(spark):
    rng = np.random.default_rng(3)
    near = {0x0123456789ABCDEF ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (400, 2))}
    far = {int(x) for x in rng.integers(0, 2**62, 300)}
    values = sorted(near | far)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.fingerprint_links(df, 2).collect()
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    found = {v: root(v) for v in values}
    assert all(found[a] == found[b] for a in values for b in values if (a ^ b).bit_count() <= 2)


def test_word_ids_equal_the_tokenizers_when_words_are_forgotten(tokenizers, monkeypatch):
    monkeypatch.setattr(packing, "WORD_MEMORY", 5)
    path = f"{tokenizers}/word_bpe_49k.json"
    texts = ["The end. The END, it's", "", "J\u030c X \u00c9. e\u0301,", "a<|endoftext|>b <|ENDOFTEXT|>, A.B. ..", "the end\n\nof  The. , ."]
    encoder, library = packing.WordEncoder(path), Tokenizer.from_file(path)
    for _ in range(2):
        assert [i.tolist() for i in encoder.encode(pa.array(texts))] == [
            library.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_keeps_every_token_and_fills_sequences(odd_documents, no_documents, odd_texts, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    rows = packing.pack(packing.tokenized_pieces(odd_documents, path).checkpoint()).collect()
    tokenizer, size = Tokenizer.from_file(path), 2048
    want = []
    for i, text in enumerate(odd_texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(i, n, s, len(ids[s:s + size]), zlib.crc32(ids[s:s + size].tobytes()))
                 for n, s in enumerate(range(0, len(ids), size))]
    assert sorted(tuple(r)[:5] for r in rows) == want
    full = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == full[r["sequence_id"]]
        full[r["sequence_id"]] += r["length"]
    assert max(full.values()) <= size and len(full) <= -(-sum(full.values()) // size) + 1
    assert packing.pack(packing.tokenized_pieces(no_documents, path).checkpoint()).count() == 0


def test_pieces_equal_the_library_and_decode_to_the_text(odd_documents, odd_texts, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    encoded = pieces.encode_texts(odd_documents, path)
    got = by_id(pieces.decode_texts(encoded, path))
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, text in enumerate(odd_texts):
        assert got[i]["piece_ids"] == (None if text is None else library.encode(text))
        assert got[i]["text"] == text


def test_toxicity_is_learned_and_holds_on_other_rows(spark, no_documents):
    from tests.llm.conftest import words

    texts = [(i, " ".join(words(i, 40) + (["you", "zorgish"[: 5 + i % 3] + "x", "idiot"] if i % 5 == 0 else []))) for i in range(600)]
    docs = spark.createDataFrame([*texts, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = by_id(toxicity.fit_and_score(docs, labels))
    assert all(got[i]["predicted"] == int(i % 5 == 0) for i in range(300, 600))
    assert got[600]["score"] == got[601]["score"] < 0.3
    assert toxicity.fit_and_score(no_documents, labels).count() == 0


def test_toxic_words_of_a_small_language_vote(spark):
    from tests.llm.conftest import words

    # Made-up texts: one toxic row in 66 uses a word of its own.
    insult = {i: "malvado" if i % 330 == 0 else "idiot" for i in range(0, 2400, 5)}
    docs = spark.createDataFrame([(i, " ".join([*words(i, 30), insult.get(i, "")])) for i in range(2400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(2000)], "doc_id long, toxic int")
    got = by_id(toxicity.fit_and_score(docs, labels))
    assert [i for i in range(2000, 2400) if got[i]["predicted"]] == list(range(2000, 2400, 5))


def test_crowded_fingerprints_one_bit_apart_are_all_linked(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LONG_LIST", 0)  # every list is long
    values = sorted({int(x) for x in np.random.default_rng(6).integers(0, 2**9, 150)})
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = {(min(a, b), max(a, b)) for a, b in simhash.fingerprint_links(df, 1).collect()}
    assert links == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() == 1}


def test_long_runs_of_spaces_are_encoded_like_the_library(tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    texts = [" " * 100_000, " " * 37 + "x" + " " * 16 + "y  ", "b" * 5000, "ab " * 300]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [ids.tolist() for ids in pieces.PieceModel(path).encode(texts)] == [library.encode(t) for t in texts]


def test_strings_in_more_than_one_place_go_wherever_they_stand(spark, odd_documents, no_documents, odd_texts):
    length = 80
    data = [(t or "").encode() for t in odd_texts]
    places = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    got = {r["doc_id"]: r for r in strings.drop_repeated_strings(odd_documents, length=length).collect()}
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for at in range(len(d) - length + 1):
            if places[d[at:at + length]] > 1:
                gone[at:at + length] = b"\x01" * length
        assert got[i]["kept"] == bytes(b for b, g in zip(d, gone) if not g)
        assert got[i]["n_bytes"] == len(d)
        assert got[i]["removed"] == [(m.start(), m.end()) for m in re.finditer(b"\x01+", bytes(gone))]
    assert sum(len(r["removed"]) for r in got.values()) > 5
    assert strings.drop_repeated_strings(no_documents).collect() == []


def test_strings_of_copied_documents_are_not_compared_one_by_one(odd_texts):
    text = odd_texts[14]
    docs = [text, text, text.replace(" ", " new ", 1), text[:6000] + "old" + text[6000:]]
    part = next(text_slices(pa.array(docs)))
    starts, counts, names = strings._stretches(part, 200)
    assert counts.sum() == sum(len(d) - 199 for d in docs)
    assert len(starts) < counts.sum() / 30
    assert len(set(names[1].tolist())) < len(starts) / 3
