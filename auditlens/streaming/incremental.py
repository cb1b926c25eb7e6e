"""Merging newly landed log batches into stored model tables.

Sessions: neighbouring times are taken per e-mail and session counts per
system user, and a person has one e-mail, so every row of a session depends
only on rows of the same e-mail. The stored table is partitioned by a hash
bucket of the e-mail and by month; a batch recomputes the buckets its events
touch from the first month they fall in, continuing the sessions stored for the
months before, and overwrites those partitions. Of the months before, only the
time that follows a person's last event can change. Such times are stored
apart and settled on reading; as events are only ever added, the earliest holds.

Daily access counts: a batch recomputes the days its events fall on.

Quarantine: a batch's rows whose id was not landed before are validated and
split into clean and quarantined rows; repeated deliveries are passed on once.
Only landed rows within the batch's range of ids are looked through for that.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.plans.audit import EVENT_COLUMNS, flag_bad_events
from auditlens.plans.events import EVENT_SESSIONS_COLUMNS, access_events, sessionize
from auditlens.functions.time import month_start
from auditlens.plans.metrics import daily_access_counts
from auditlens.sources.tables import Tables
from auditlens.streaming.store import land_batch, landed

SESSION_BUCKETS = 64
BUCKET = "email_bucket"
MONTH = "event_month"
_TEXTS = {"user_email", "event_type", "project_name", "workbook_name", "view_name", "session_id"}
_TIMES = {"event_time", "prev_event_time", "next_event_time", "session_start"}
SESSIONS_SCHEMA = ", ".join(
    f"{c} {'string' if c in _TEXTS else 'timestamp_ntz' if c in _TIMES else 'date' if c == 'event_date' else 'bigint'}"
    for c in [*EVENT_SESSIONS_COLUMNS, "session_start"]) + f", {BUCKET} int, {MONTH} date"
FOLLOWED_SCHEMA = "event_id bigint, followed_at timestamp_ntz, batch_id bigint"


def _email_bucket(email: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.coalesce(email, F.lit("")), email.isNull()), F.lit(buckets)).cast("int")


def _actor_buckets(tables: Tables, buckets: int) -> DataFrame:
    """Bucket of every actor snapshot, by the e-mail of its person."""
    people = tables.system_users.select(F.col("id").alias("system_user_id"), "email")
    return tables.hist_users.select(F.col("id").alias("hist_actor_user_id"), "system_user_id").join(
        people, "system_user_id", "left"
    ).select("hist_actor_user_id", _email_bucket(F.col("email"), buckets).alias(BUCKET))


def _with_bucket(events: DataFrame, tables: Tables, buckets: int) -> DataFrame:
    none_bucket = _email_bucket(F.lit(None).cast("string"), buckets)
    return events.join(_actor_buckets(tables, buckets), "hist_actor_user_id", "left").withColumn(
        BUCKET, F.coalesce(F.col(BUCKET), none_bucket)
    )


def merge_sessions(
    tables: Tables, settings: Settings, batch: DataFrame, batch_id: int, log_store: str, table_path: str,
    buckets: int = SESSION_BUCKETS,
) -> None:
    """Land ``batch`` and rewrite the session buckets it touches."""
    spark = tables.spark
    land_batch(batch, log_store, batch_id)
    touched = _with_bucket(batch, tables, buckets).groupBy(BUCKET).agg(F.min("created_at").alias("since")).collect()
    if not touched:
        return
    since = datetime.combine(min(r["since"] for r in touched).date().replace(day=1), datetime.min.time())
    log = landed(spark, log_store).filter(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
    earlier = _stored_sessions(spark, table_path).filter(F.col(MONTH) < F.lit(since.date()))
    if len(touched) < buckets:
        numbers = [r[BUCKET] for r in touched]
        log = _with_bucket(log, tables, buckets).filter(F.col(BUCKET).isin(numbers)).drop(BUCKET)
        earlier = earlier.filter(F.col(BUCKET).isin(numbers))
    rows = sessionize(access_events(tables.with_table("historical_events", log), settings), settings, earlier)
    followed = rows.filter(F.col("carried") & F.col("next_event_time").isNotNull())
    followed.select("event_id", F.col("next_event_time").alias("followed_at")).write.mode("overwrite").parquet(
        f"{table_path.rstrip('/')}/followed/batch_id={batch_id}")
    rows = rows.filter(~F.col("carried")).select(
        *EVENT_SESSIONS_COLUMNS, "session_start", _email_bucket(F.col("user_email"), buckets).alias(BUCKET),
        month_start("event_date").alias(MONTH))
    (
        rows.hint("rebalance", BUCKET, MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET, MONTH).parquet(f"{table_path.rstrip('/')}/rows")
    )


def _stored_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored rows, before later events of the same people are taken into account."""
    path = f"{table_path.rstrip('/')}/rows"
    # Makes the folder if this is the first batch.
    spark.createDataFrame([], SESSIONS_SCHEMA).write.mode("ignore").partitionBy(BUCKET, MONTH).parquet(path)
    return spark.read.schema(SESSIONS_SCHEMA).parquet(path)


def read_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """The sessionized table as of the last batch."""
    rows = _stored_sessions(spark, table_path)
    followed = spark.read.schema(FOLLOWED_SCHEMA).parquet(f"{table_path.rstrip('/')}/followed").groupBy("event_id").agg(
        F.min("followed_at").alias("followed_at"))
    # Only a person's last event of a month can have been followed later than its month was written.
    settled = F.coalesce(month_start("next_event_time") == F.col(MONTH), F.lit(False))
    last = rows.filter(~settled).join(followed, "event_id", "left").withColumn(
        "next_event_time", F.least("next_event_time", "followed_at"))
    return rows.filter(settled).select(*EVENT_SESSIONS_COLUMNS).unionByName(last.select(*EVENT_SESSIONS_COLUMNS))


def merge_access_counts(
    tables: Tables, settings: Settings, batch: DataFrame, batch_id: int, log_store: str, table_path: str
) -> None:
    """Land ``batch`` and recompute the daily access counts of the days it touches."""
    spark = tables.spark
    land_batch(batch, log_store, batch_id)
    days = [r["d"] for r in batch.select(F.col("created_at").cast("date").alias("d")).distinct().collect()]
    if not days:
        return
    # The range reaches the files, which hold about one stretch of time each.
    log = landed(spark, log_store).filter(
        F.col("created_at").cast("date").isin(days) & (F.col("created_at") >= F.lit(min(days)).cast("timestamp_ntz"))
        & (F.col("created_at") < F.lit(max(days) + timedelta(days=1)).cast("timestamp_ntz")))
    counts = daily_access_counts(tables.with_table("historical_events", log), settings)
    (
        counts.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date").parquet(table_path)
    )


def read_access_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(
        "event_date", "accesses", "views", "exports", "subscriptions", "users"
    )


def merge_quarantine(
    tables: Tables, batch: DataFrame, batch_id: int, log_store: str, clean_path: str, quarantine_path: str
) -> None:
    """Validate the batch's new ids; write clean rows and quarantined rows for this batch."""
    spark = tables.spark
    land_batch(batch, log_store, batch_id)
    ids = batch.agg(F.min("id").alias("low"), F.max("id").alias("high")).first()
    seen = landed(spark, log_store, before_batch=batch_id).filter(F.col("id").between(ids["low"], ids["high"])).select("id")
    fresh = batch.select(*EVENT_COLUMNS).dropDuplicates(["id"]).join(seen, "id", "left_anti")
    flagged = flag_bad_events(fresh, tables).persist()
    flagged.filter(F.size("reasons") == 0).select(*EVENT_COLUMNS).write.mode("overwrite").parquet(
        f"{clean_path.rstrip('/')}/batch_id={batch_id}"
    )
    flagged.filter(F.size("reasons") > 0).select(*EVENT_COLUMNS, F.explode("reasons").alias("reason")).write.mode(
        "overwrite"
    ).parquet(f"{quarantine_path.rstrip('/')}/batch_id={batch_id}")
    flagged.unpersist()


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.option("basePath", quarantine_path).parquet(quarantine_path).select(
        F.col("id").alias("event_id"), "reason"
    )
