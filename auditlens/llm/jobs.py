"""The training-data operators over the tables of a corpus, one function per job.

Each takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import (
    centroids, graph_search, line_windows, mixing, packing, passages, pieces, pivots, resampling, sharding, simhash,
    strings, toxicity)
from auditlens.llm.rows import stored

SHARDS = 8


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def repeated_line_windows(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the lines that repeat an earlier passage of three lines."""
    out = line_windows.drop_repeated_line_windows(_table(spark, location, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_removed", "text")


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Every document's words left once windows of 35 words that stand in more than one place are gone."""
    out = passages.drop_repeated_passages(_table(spark, location, "documents").select("doc_id", "text"))
    kept = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(
        F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " ")))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, location: str) -> DataFrame:
    """Every document's bytes left once strings of 200 bytes that stand in more than one place are gone."""
    out = strings.drop_repeated_strings(_table(spark, location, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Every document's shard and place in it, and its shard once a ninth one is added as a region of its own."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = _table(spark, location, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    tree = sharding.even_tree(SHARDS)
    grown = [*tree, sharding.Shard("added region", "added rack", SHARDS)]
    placed = sharding.assign_shards(docs, tree, order_by=["text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        sharding.shard_of(F.col("doc_id"), grown).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, location, "documents"))
    return groups.select("doc_id", simhash.fingerprint_text(F.col("fingerprint")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest embeddings by inner product of every embedding whose id is divisible by 20."""
    rows = _table(spark, location, "embeddings")
    found = graph_search.nearest_by_inner_product(rows, F.col("vec_id") % 20 == 0)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's piece ids and the text decoded back from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.decode_texts(pieces.encode_texts(_table(spark, location, "documents"), model), model)


def near_duplicate_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding's links to near duplicates of the same label and the group they connect it to."""
    return pivots.near_duplicate_vectors(_table(spark, location, "embeddings"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept back from training: a quarter of all ids by their checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of the documents that are not held out."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    scored = toxicity.fit_and_score(docs, _table(spark, location, "labels").filter(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, location, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(stored(packing.tokenized_pieces(docs, tokenizer)))


def target_like_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's likeness to the benchmark texts and its rank if it is among the tenth drawn by it."""
    return resampling.resample(_table(spark, location, "documents"), _table(spark, location, "benchmark"), percent=10)


def mixed_sources(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document a mix of all sources takes that is half as large again as the corpus."""
    rows = mixing.measured(_table(spark, location, "documents"))
    sources = mixing.source_targets(rows)
    taken = mixing.mix(rows, sources).groupBy("row").agg(F.sum("n_words").alias("taken"))
    found = rows.join(F.broadcast(sources.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name")))
    return found.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def embedding_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding's cluster among 16, its squared distance from the centroid and the clusters' inertias."""
    found = centroids.cluster_vectors(_table(spark, location, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
