"""Telling rows apart while a job sends results back to them.

A row is known by its id and a hash of its text. Rows equal in both are copies
of one document and get the same result. Rows without an id are known by their
text alone, through a second, longer hash in place of the id.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.session import materialize

ROW_ID, ROW_TEXT = "__row_id", "__row_text"
TEXT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def identified(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` with the two key columns added; the first is never null and keeps the order of whole-number ids.

    The number that stands in for a missing id is negative, so such rows come before those with an id.
    """
    kind = "bigint" if dict(docs.dtypes)[id_column] in ("tinyint", "smallint", "int", "bigint") else "string"
    missing = F.xxhash64(text_column).bitwiseOR(F.lit(-2**63))
    return docs.withColumns({
        ROW_ID: F.coalesce(F.col(id_column).cast(kind), missing.cast(kind)), ROW_TEXT: F.hash(text_column)})


def attach(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """``identified`` rows joined with ``results``, which has one row per key."""
    right = results.withColumnsRenamed({ROW_ID: "__result_id", ROW_TEXT: "__result_text"})
    same = F.col(ROW_ID).eqNullSafe(F.col("__result_id")) & F.col(ROW_TEXT).eqNullSafe(F.col("__result_text"))
    return docs.join(right, same, how).drop("__result_id", "__result_text")


def packed(text_column: str) -> Column:
    """A text column as compressed bytes, for a shuffle: about half of what Spark's own compression leaves."""

    @F.pandas_udf("binary")
    def compress(texts: pd.Series) -> pd.Series:
        codec = zstandard.ZstdCompressor()
        return pd.Series([None if t is None else codec.compress(t.encode()) for t in texts], dtype=object)

    return compress(text_column)


def unpacked(column: pa.Array) -> pa.Array:
    """The texts of a ``packed`` column."""
    codec = zstandard.ZstdDecompressor()
    return pa.array([None if t is None else codec.decompress(t).decode() for t in column.to_pylist()], pa.large_string())


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder with settings that suit rows with whole texts.

    Left alone, Spark deletes shuffle files when the driver's JVM happens to
    collect the plan they belong to, which can take until the end of a job, and
    hands Python so many texts at a time that their copies fill an executor.
    """
    conf = df.sparkSession.conf
    before = {name: conf.get(name) for name in TEXT_SETTINGS}
    for name, value in TEXT_SETTINGS.items():
        conf.set(name, value)
    try:
        return materialize(df.select("*"))  # the settings count for plans made while they are on
    finally:
        for name, value in before.items():
            conf.set(name, value)
