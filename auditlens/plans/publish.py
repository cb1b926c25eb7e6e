"""Publishing the usage model: named views, a nightly refresh and per-domain extracts.

Published tables are written under one output folder. A refresh writes every
dataset into a fresh run folder and records a manifest only after all writes
succeeded; readers take the newest complete manifest, so a failed or stopped
run never replaces the previous night's tables, and a rerun with the same
input and as_of publishes identical rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.plans import audit, content, events, groups, model, users
from auditlens.plans.common import resolve_as_of
from auditlens.sources.tables import Tables

# Each published dataset, the plan that computes it, and the day column its
# files are partitioned by (None for undated tables).
MODEL_DATASETS: dict[str, tuple[Callable[[Tables, Settings], DataFrame], str | None]] = {
    "event_sessions": (events.event_sessions, "event_date"),
    "content_map": (content.content_map, None),
    "user_directory": (users.user_directory, None),
    "users_daily": (users.users_daily, "view_date"),
    "user_groups_daily": (groups.user_groups_daily, "view_date"),
    "group_domain_map": (groups.group_domain_map, None),
    "group_history": (model.group_history, "view_date"),
    "user_history": (model.user_history, "view_date"),
}


def register_views(tables: Tables, settings: Settings, prefix: str = "") -> DataFrame:
    """Expose every model dataset as a temporary view; returns the catalogue of views."""
    spark = tables.spark
    settings = settings.with_as_of(resolve_as_of(tables, settings))
    for name, (plan, _) in MODEL_DATASETS.items():
        plan(tables, settings).createOrReplaceTempView(f"{prefix}{name}")
    rows = [(f"{prefix}{name}", day) for name, (_, day) in MODEL_DATASETS.items()]
    return spark.createDataFrame(rows, "view_name string, partition_column string")


# Columns with nearly as many values as a day has rows: a dictionary of them only adds to the file.
VARIED_COLUMNS = [
    "event_id", "event_time", "prev_event_time", "next_event_time", "system_user_id", "user_id", "user_email",
    "user_create_date", "user_update_date", "user_last_login",
]
# Version 2 pages store ids, times and sorted texts as differences from the row before.
FILE_OPTIONS = {
    "compression": "zstd", "parquet.writer.version": "v2",
    **{f"parquet.enable.dictionary#{column}": "false" for column in VARIED_COLUMNS},
}


def _write(df: DataFrame, path: str, day: str | None) -> None:
    if day and day != "view_date":
        # Rebalancing keeps each day's files few and splits a day too large for one task.
        # Histories come dealt out by month, so each day is in few tasks already.
        df = df.hint("rebalance", day)
    if day:
        # A history repeats its people every day; in order of accounts they take the least space.
        df = df.sortWithinPartitions(day, *[c for c in ("user_id",) if c in df.columns])
    writer = df.write.mode("overwrite").options(**FILE_OPTIONS)
    (writer.partitionBy(day) if day else writer).parquet(path)


def publish(
    tables: Tables, settings: Settings, datasets: dict[str, tuple[Callable[[Tables, Settings], DataFrame], str | None]],
    out_dir: str, run_id: str | None = None,
) -> DataFrame:
    """Write ``datasets`` as one run; returns dataset row counts.

    Rows are counted from the written files, so the counts describe what was
    published.
    """
    spark = tables.spark
    as_of = resolve_as_of(tables, settings)
    settings = settings.with_as_of(as_of)
    run = run_id or f"{as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    run_dir = f"{out_dir.rstrip('/')}/runs/{run}"
    counts = []
    for name, (plan, day) in datasets.items():
        path = f"{run_dir}/{name}"
        _write(plan(tables, settings), path, day)
        counts.append((name, spark.read.parquet(path).count()))
    manifest = spark.createDataFrame(
        [(name, n, as_of, f"{run_dir}/{name}", run, datetime.now()) for name, n in counts],
        "dataset string, row_count bigint, as_of timestamp_ntz, path string, run string, published_at timestamp_ntz",
    )
    # The manifest is written last: its presence marks the run as complete.
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/manifests/{run}")
    return manifest.select("dataset", "row_count")


def nightly_refresh(tables: Tables, settings: Settings, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Recompute and publish every model dataset; returns dataset row counts."""
    return publish(tables, settings, MODEL_DATASETS, out_dir, run_id)


def published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete run of every dataset, with its path and as_of."""
    manifests = spark.read.parquet(f"{out_dir.rstrip('/')}/manifests/*")
    latest = manifests.groupBy("dataset").agg(F.max_by("run", F.struct("as_of", "published_at")).alias("run"))
    return manifests.join(latest, ["dataset", "run"]).select("dataset", "row_count", "as_of", "path", "run")


def read_published(spark: SparkSession, out_dir: str, dataset: str) -> DataFrame:
    row = published(spark, out_dir).filter(F.col("dataset") == dataset).first()
    if row is None:
        raise FileNotFoundError(f"no published {dataset} under {out_dir}")
    return spark.read.parquet(row["path"])


def publish_table(
    tables: Tables, settings: Settings, name: str, plan: Callable[[Tables, Settings], DataFrame], day: str | None,
    out_dir: str,
) -> DataFrame:
    """Publish the rows of ``plan`` as table ``name``, in files by ``day`` if given; returns the table as written."""
    rows = plan(tables, settings.with_as_of(resolve_as_of(tables, settings)))
    publish(tables, settings, {name: (lambda *_: rows, day)}, out_dir)
    return read_published(tables.spark, out_dir, name).select(*rows.columns)


def publish_dataset(tables: Tables, settings: Settings, name: str, out_dir: str) -> DataFrame:
    """Publish one dataset of the model; returns the table as written."""
    plan, day = MODEL_DATASETS[name]
    return publish_table(tables, settings, name, plan, day, out_dir)


def publish_checked_log(tables: Tables, settings: Settings, out_dir: str) -> DataFrame:
    """Publish the log as ``clean_events`` and ``quarantined_events``; returns the quarantined rows as written.

    Together the two tables hold every event id; a quarantined event has one
    row, with all its columns, for each rule it breaks.
    """
    clean, bad = audit.split_clean_and_quarantined(tables, settings)
    publish(tables, settings, {"clean_events": (lambda *_: clean, None), "quarantined_events": (lambda *_: bad, None)}, out_dir)
    return read_published(tables.spark, out_dir, "quarantined_events")


EXTRACT_COLUMNS = [
    "event_id", "project_domain", "system_user_id", "event_type", "event_time", "event_date", "project_id",
    "workbook_id", "view_id",
]


def department_extracts(tables: Tables, settings: Settings, out_dir: str) -> DataFrame:
    """Write one folder per content domain with its access events; returns the rows written.

    Folder names are Spark's partition values, escaped by Spark so any domain
    name (slashes, spaces, accents) is a safe path and reads back exactly.
    """
    rows = model.events_with_content(tables, settings).filter(F.col("project_domain").isNotNull())
    path = f"{out_dir.rstrip('/')}/department_extracts"
    rows.select(*EXTRACT_COLUMNS).hint("rebalance", "project_domain").write.mode("overwrite").partitionBy(
        "project_domain"
    ).parquet(path)
    # The declared schema fixes the folder value's type to text, so names such
    # as '2024' are not read back as numbers.
    schema = rows.select(*EXTRACT_COLUMNS).schema
    back = tables.spark.read.schema(schema).option("basePath", path).parquet(path)
    return back.select(*EXTRACT_COLUMNS)


def extract_rows(tables: Tables, settings: Settings) -> DataFrame:
    """Every access event with its content folders and its person's licence and departments that day.

    Licences and departments are reduced to one row per person and day before
    they meet the events, so no event is repeated.
    """
    active = events.access_events(tables, settings).select(
        "system_user_id", F.col("event_time").cast("date").alias("event_date")).distinct()
    licences = users.licensed_people(tables, settings).withColumn("group_domain", F.lit(None).cast("string"))
    departments = model.member_spans(tables, settings).filter(F.col("group_domain").isNotNull()).select(*licences.columns)
    people = model.on_days_of(active, licences.unionByName(departments), "event_date").groupBy(
        "system_user_id", "event_date").agg(F.array_sort(F.collect_set("group_domain")).alias("departments"))
    folders = content.content_map(tables, settings).select("project_id", "project_domain", "project_sub_domain")
    rows = events.event_sessions(tables, settings).join(folders, "project_id", "left").join(
        people, ["system_user_id", "event_date"], "left")
    return rows.select(
        "event_id", "event_time", "event_date", "event_type", "session_id", "system_user_id", "user_id", "user_email",
        "actor_site_id", "project_id", "project_name", "project_domain", "project_sub_domain", "workbook_id",
        "workbook_name", "view_id", "view_name", "datasource_hist_id", F.col("departments").isNotNull().alias("licensed_that_day"),
        F.coalesce("departments", F.array().cast("array<string>")).alias("departments"))


def usage_extract(tables: Tables, settings: Settings, out_dir: str) -> DataFrame:
    """Publish ``extract_rows`` as a table by day for others to analyse; returns the table as written.

    Readers see the previous table until the new one is complete.
    """
    publish(tables, settings, {"usage_extract": (extract_rows, "event_date")}, out_dir)
    order = ["event_id", "event_time", "event_date"]
    rows = read_published(tables.spark, out_dir, "usage_extract")
    return rows.select(*order, *[c for c in rows.columns if c not in order])
