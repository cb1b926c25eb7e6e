"""From raw documents to packed training sequences.

Each stage works on everything its predecessor kept, written as Parquet in
between. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import jobs, line_windows, passages, simhash, toxicity
from auditlens.session import checkpoint_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of the documents table, with the length of the text as it now is."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject, unchanged."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~jobs.held_out())
    return toxicity.fit_and_score(docs.select(*COLUMNS), labels).filter(F.col("predicted") == 0).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier passage of three lines."""
    return _documents(line_windows.drop_repeated_line_windows(docs.select(*COLUMNS)))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, unchanged: the one with the smallest id.

    Documents without an id come after all others. Rows that are equal in
    everything are copies like any other, and so are documents without words.
    """
    # Unlike the id alone, the key is never null and tells rows apart that share an id.
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text", "lang", "source").alias("content"))
    keyed = docs.select(*COLUMNS, key.alias("key"))
    groups = simhash.near_duplicate_groups(keyed, id_column="key", shingle=3, max_distance=2)
    first = groups.select(F.col("component_id").alias("key")).distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that stand in more than one place."""
    return _documents(passages.drop_repeated_passages(docs.select(*COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces.

    What each stage keeps is written below the shared checkpoint folder, so a
    lost executor costs at most the stage at work, and removed once the next
    stage has read it.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs, written = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for number, (_, stage) in enumerate(STAGES):
        kept = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
        if written:
            _remove(spark, written)
        written = kept
    return docs
