"""Skew-safe ordered windows over a key and a timestamp.

``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one task;
a service account that makes a third of the log would then be sorted by a
single core. These operators partition by (key, time bucket) instead, compute
the window inside each bucket, and repair what crosses bucket borders from
data that is small: at most a few rows per key and bucket.
Results equal the unbucketed windows exactly, ties included.

Keys may be null; all null keys form one group, as in a SQL window. The key is
carried as a (is-null, value) pair so that joins stay plain equi-joins on the
same columns the rows are already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from auditlens.functions.time import time_bucket
from auditlens.session import materialize

BUCKET = "_bucket"


def _key_pair(df: DataFrame, key: str, tag: str) -> tuple[DataFrame, list[str]]:
    """Add a non-null (is-null, value) pair standing for a nullable key."""
    isnull, value = f"_{tag}_isnull", f"_{tag}_value"
    dtype = df.schema[key].dataType
    default = F.lit(0).cast(dtype) if isinstance(dtype, NumericType) else F.lit("").cast(dtype)
    df = df.withColumn(isnull, F.col(key).isNull()).withColumn(value, F.coalesce(F.col(key), default))
    return df, [isnull, value]


def neighbour_times(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    bucket_seconds: int,
    prev_col: str = "prev_time",
    next_col: str = "next_time",
    drop_repeated: bool = False,
) -> DataFrame:
    """Add the previous and next ``ts`` of the same ``key``, ordered by (ts, tiebreak).

    Inside a bucket the neighbours come from the bucket's own window. Only a
    bucket's first and last rows can have neighbours in another bucket; those
    boundary rows (at most two per key and bucket) are ordered per key in a
    second, small window and put back beside the interior rows.

    With ``drop_repeated`` rows whose ``tiebreak`` equals that of the row before
    them are removed first: repeated deliveries of one event are identical, so
    they meet in the same bucket and are dropped without a separate shuffle.
    """
    df, k = _key_pair(df, key, "nk")
    df = df.withColumn(BUCKET, time_bucket(ts, bucket_seconds))
    w = Window.partitionBy(*k, BUCKET).orderBy(F.col(ts), F.col(tiebreak))
    if drop_repeated:
        df = (
            df.withColumn("_prev_tb", F.lag(tiebreak).over(w))
            .filter(F.col("_prev_tb").isNull() | (F.col("_prev_tb") != F.col(tiebreak)))
            .drop("_prev_tb")
        )
    df = df.withColumn("_prev_in", F.lag(ts).over(w)).withColumn("_next_in", F.lead(ts).over(w))
    keep = [c for c in df.columns if c not in {*k, BUCKET, "_prev_in", "_next_in"}]
    edge = F.col("_prev_in").isNull() | F.col("_next_in").isNull()

    interior = df.filter(~edge).select(
        *keep, F.col("_prev_in").alias(prev_col), F.col("_next_in").alias(next_col)
    )
    wb = Window.partitionBy(*k).orderBy(BUCKET, ts, tiebreak)
    boundary = df.filter(edge).select(
        *keep,
        F.coalesce(F.col("_prev_in"), F.lag(ts).over(wb)).alias(prev_col),
        F.coalesce(F.col("_next_in"), F.lead(ts).over(wb)).alias(next_col),
    )
    return interior.unionByName(boundary)


def running_starts(
    df: DataFrame,
    key: str,
    ts: str,
    is_start: Column,
    bucket_seconds: int,
    count_col: str = "start_count",
    start_col: str = "start_time",
    known: DataFrame | None = None,
) -> DataFrame:
    """Running count of start rows per ``key`` up to each row's ``ts``, ties included.

    ``count_col`` counts rows of the same key with ``is_start`` true and a time at
    or before the row's (a RANGE frame: rows at equal times share the count).
    ``start_col`` is the earliest time among the key's rows with the same count:
    the latest start at or before the row, or the key's first time while no
    start has happened yet.

    ``known`` continues keys from earlier rows that are not in ``df``: it holds
    ``key`` with the ``count_col`` and ``start_col`` of its latest one.
    """
    df, k = _key_pair(df, key, "rk")
    df = df.withColumn("_is_start", is_start).withColumn(BUCKET, time_bucket(ts, bucket_seconds))
    start_ts = F.when(F.col("_is_start"), F.col(ts))
    w = Window.partitionBy(*k, BUCKET).orderBy(F.col(ts))
    df = df.withColumn("_count_in", F.count(start_ts).over(w)).withColumn("_start_in", F.max(start_ts).over(w))
    # The bucketed rows feed both the per-bucket summary and the final join;
    # writing them once avoids computing the whole input twice.
    df = materialize(df)

    summary = df.groupBy(*k, BUCKET).agg(
        F.count(start_ts).alias("_n"), F.max(start_ts).alias("_last_start"), F.min(ts).alias("_first")
    )
    if known is not None:
        # Earlier rows stand for one more bucket, before all others.
        summary = summary.unionByName(_key_pair(known, key, "rk")[0].select(
            *k, F.lit(-2**63).cast("long").alias(BUCKET), F.col(count_col).alias("_n"),
            F.when(F.col(count_col) > 0, F.col(start_col)).alias("_last_start"), F.col(start_col).alias("_first")))
    before = Window.partitionBy(*k).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*k)
    summary = summary.select(
        *k, BUCKET,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_count_before"),
        F.max("_last_start").over(before).alias("_start_before"),
        F.min("_first").over(whole).alias("_key_first"),
    )
    out = df.join(summary, on=[*k, BUCKET], how="inner")
    return out.select(
        *[c for c in df.columns if c not in {*k, BUCKET, "_is_start", "_count_in", "_start_in"}],
        (F.col("_count_before") + F.col("_count_in")).cast("long").alias(count_col),
        F.coalesce("_start_in", "_start_before", "_key_first").alias(start_col),
    )


def running_row_number(
    df: DataFrame, key: str, ts: str, tiebreak: str, bucket_seconds: int, out_col: str = "row_no"
) -> DataFrame:
    """Position of each row among its ``key``'s rows ordered by (ts, tiebreak), from 1.

    The skew-safe form of ``row_number().over(partitionBy(key).orderBy(ts, tiebreak))``.
    """
    df, k = _key_pair(df, key, "rn")
    df = df.withColumn(BUCKET, time_bucket(ts, bucket_seconds))
    w = Window.partitionBy(*k, BUCKET).orderBy(F.col(ts), F.col(tiebreak))
    df = materialize(df.withColumn("_rn_in", F.row_number().over(w)))
    summary = df.groupBy(*k, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*k).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*k, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"))
    out = df.join(summary, on=[*k, BUCKET], how="inner")
    return out.select(
        *[c for c in df.columns if c not in {*k, BUCKET, "_rn_in"}],
        (F.col("_rows_before") + F.col("_rn_in")).cast("int").alias(out_col),
    )
