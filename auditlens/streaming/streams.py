"""Structured Streaming jobs over an audit log that arrives as Parquet files.

Each job reads new log files as they land (oldest first, a bounded number per
micro-batch), and hands every micro-batch to an idempotent merge. Progress is
kept in a checkpoint folder; after a stop the stream resumes from it, and a
micro-batch replayed after a failure rewrites the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from auditlens.config import Settings
from auditlens.sources.schemas import SCHEMAS
from auditlens.sources.tables import Tables
from auditlens.streaming import incremental as inc


def read_log_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The audit log as a stream of Parquet files, read with its declared schema."""
    return (
        spark.readStream.schema(SCHEMAS["historical_events"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _start(stream: DataFrame, checkpoint: str, handler, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_event_sessions(
    tables: Tables, settings: Settings, log_folder: str, state_dir: str, available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep ``{state_dir}/event_sessions`` equal to the sessionized table of all landed rows."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        inc.merge_sessions(tables, settings, batch, batch_id, f"{state_dir}/log", f"{state_dir}/event_sessions")

    stream = read_log_stream(tables.spark, log_folder, files_per_batch)
    return _start(stream, f"{state_dir}/_checkpoint", handle, available_now)


def stream_access_count(
    tables: Tables, settings: Settings, log_folder: str, state_dir: str, available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep ``{state_dir}/access_count`` equal to the daily access KPI of all landed rows."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        inc.merge_access_counts(tables, settings, batch, batch_id, f"{state_dir}/log", f"{state_dir}/access_count")

    stream = read_log_stream(tables.spark, log_folder, files_per_batch)
    return _start(stream, f"{state_dir}/_checkpoint", handle, available_now)


def stream_quarantine(
    tables: Tables, log_folder: str, state_dir: str, available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Validate arriving rows into ``{state_dir}/clean`` and ``{state_dir}/quarantine``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        inc.merge_quarantine(
            tables, batch, batch_id, f"{state_dir}/log", f"{state_dir}/clean", f"{state_dir}/quarantine"
        )

    stream = read_log_stream(tables.spark, log_folder, files_per_batch)
    return _start(stream, f"{state_dir}/_checkpoint", handle, available_now)
