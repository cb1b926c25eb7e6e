"""The sessionized fact table and the session views derived from it.

An access event is an event whose type has action ``Access``, on the main site
or on no site. Each one is resolved to its actor (site account, person, e-mail)
and content (project, workbook, view), given the times of the same e-mail's
previous and next access events, and numbered into sessions: a session starts
at a login, at a person's first event, or after more than the session gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.functions.time import day_of, epoch_seconds_ceil, micros_between
from auditlens.operators.ordered import neighbour_times, running_starts
from auditlens.plans.common import shared
from auditlens.sources.tables import Tables

EVENT_SESSIONS_COLUMNS = [
    "event_id", "system_user_id", "user_id", "user_email", "event_type", "event_time",
    "event_date", "prev_event_time", "next_event_time", "actor_site_id", "project_name",
    "project_id", "workbook_name", "workbook_id", "view_name", "view_id",
    "datasource_hist_id", "login_count", "session_id",
]


ACTOR_COLUMNS = [
    "event_id", "system_user_id", "user_id", "user_email", "event_type_id", "event_type", "event_time", "actor_site_id",
]


def acted_events(tables: Tables, settings: Settings) -> DataFrame:
    """Access events of the site (or of no site) with their actor resolved, their content still as snapshot ids.

    Repeated deliveries are still present; the sessionizer drops them where
    they meet. Unknown types are dropped by the inner join with the (broadcast,
    fixed-size) type table; missing actors stay with nulls. The growing
    dimensions are left to the planner, which broadcasts them only while their
    measured size is under the broadcast threshold.
    """
    types = tables.historical_event_types.filter(F.col("action_type") == settings.access_action)
    ev = tables.historical_events.filter(
        (F.col("hist_target_site_id") == settings.site_id) | F.col("hist_target_site_id").isNull()
    ).select(
        "id", "created_at", "historical_event_type_id", "hist_actor_user_id", "hist_actor_site_id",
        "hist_project_id", "hist_workbook_id", "hist_view_id", "hist_datasource_id",
    )
    ev = ev.join(
        types.select(F.col("type_id").alias("historical_event_type_id"), F.col("name").alias("event_type")),
        "historical_event_type_id",
    )
    actors = tables.hist_users.select(
        F.col("id").alias("hist_actor_user_id"), "user_id", "system_user_id"
    ).join(
        tables.system_users.select(F.col("id").alias("system_user_id"), F.col("email").alias("user_email")),
        "system_user_id",
        "left",
    )
    return ev.join(actors, "hist_actor_user_id", "left").withColumnsRenamed({
        "id": "event_id", "historical_event_type_id": "event_type_id", "created_at": "event_time",
        "hist_actor_site_id": "actor_site_id",
    }).select(*ACTOR_COLUMNS, "hist_project_id", "hist_workbook_id", "hist_view_id", "hist_datasource_id")


def with_content(ev: DataFrame, tables: Tables, repeated: bool = True) -> DataFrame:
    """``ev`` with its snapshot ids replaced by ids and names of content; missing content stays with nulls.

    Unless rows may be ``repeated``, a snapshot delivered twice doesn't repeat its events.
    """
    snapshots = {"project": tables.hist_projects, "workbook": tables.hist_workbooks, "view": tables.hist_views}
    for kind, rows in snapshots.items():
        content = (rows if repeated else rows.dropDuplicates(["id"])).select(
            F.col("id").alias(f"hist_{kind}_id"), f"{kind}_id", F.col("name").alias(f"{kind}_name"))
        ev = ev.join(content, f"hist_{kind}_id", "left").drop(f"hist_{kind}_id")
    return ev.withColumnRenamed("hist_datasource_id", "datasource_hist_id")


def access_events(tables: Tables, settings: Settings) -> DataFrame:
    """``acted_events`` with their content."""
    return with_content(acted_events(tables, settings), tables)


def sessionized_events(tables: Tables, settings: Settings) -> DataFrame:
    """Every distinct access event with neighbours, ``login_count`` and ``session_id``.

    Keeps ``event_type_id`` for the metrics; ``event_sessions`` drops it. Names of
    content are looked up last, so that they are not shuffled with the events.
    """
    return with_content(sessionize(acted_events(tables, settings), settings).drop("session_start"), tables, repeated=False)


def sessionize(ev: DataFrame, settings: Settings, earlier: DataFrame | None = None) -> DataFrame:
    """Access events with neighbours, ``login_count``, ``session_start`` and ``session_id``.

    Neighbouring times are taken per e-mail (all missing e-mails form one
    group) and sessions are counted per system user, so two shuffles are
    needed; both are split by time bucket so no key is confined to one task.

    ``earlier`` holds rows of this function's form that all lie before ``ev``.
    Sessions are then continued from them, and each e-mail's last earlier event
    comes back beside the new ones, ``carried``, with the time that now follows it.
    """
    known = None
    if earlier is not None:
        last = earlier.groupBy("user_email").agg(
            F.max(F.struct("event_time", "event_id", "system_user_id")).alias("last")).select("user_email", "last.*")
        ev = ev.withColumn("carried", F.lit(False)).unionByName(
            last.withColumn("carried", F.lit(True)), allowMissingColumns=True)
        known = earlier.groupBy("system_user_id").agg(
            F.max_by(F.struct("login_count", "session_start"), "event_time").alias("last")).select("system_user_id", "last.*")
    ev = neighbour_times(
        ev, "user_email", "event_time", "event_id", settings.time_bucket_seconds,
        prev_col="prev_event_time", next_col="next_event_time", drop_repeated=True,
    )
    starts = (
        (F.col("event_type") == settings.login_type_name)
        | F.col("prev_event_time").isNull()
        | (micros_between("prev_event_time", "event_time") > F.lit(settings.session_gap_seconds * 1_000_000))
    )
    ev = running_starts(
        ev, "system_user_id", "event_time", starts if earlier is None else starts & ~F.col("carried"),
        settings.time_bucket_seconds, count_col="login_count", start_col="session_start", known=known,
    )
    session_id = F.concat(
        epoch_seconds_ceil("session_start").cast("string"),
        F.coalesce(F.col("system_user_id").cast("string"), F.lit("")),
    )
    return ev.withColumn("event_date", day_of("event_time")).withColumn("session_id", session_id)


def event_sessions(tables: Tables, settings: Settings) -> DataFrame:
    """The sessionized fact table, one row per distinct access event."""
    return sessionized_events(tables, settings).select(*EVENT_SESSIONS_COLUMNS)


def access_kinds(df: DataFrame, settings: Settings) -> DataFrame:
    """Add ``access_kind`` (view, export, subscription) from ``event_type_id``; null for logins."""
    kinds = settings.access_kinds
    kind = F.lit(None).cast("string")
    for type_id in sorted(kinds, reverse=True):
        kind = F.when(F.col("event_type_id") == type_id, F.lit(kinds[type_id])).otherwise(kind)
    return df.withColumn("access_kind", kind)


def access_rows(tables: Tables, settings: Settings) -> DataFrame:
    """Distinct accesses (not logins) with their ``event_date`` and ``access_kind``, without sessions.

    Columns a metric does not use are pruned from the shuffle and the scan.
    """
    rows = access_events(tables, settings).filter(F.col("event_type_id").isin(settings.access_type_ids))
    return access_kinds(rows.dropDuplicates(["event_id"]).withColumn("event_date", day_of("event_time")), settings)


def sessions_by_user(tables: Tables, settings: Settings) -> DataFrame:
    """``sessionize_by_user`` with each event's workbook and view."""
    ev = (
        access_events(tables, settings)
        .filter(F.col("system_user_id").isNotNull())
        .select("event_id", "system_user_id", "event_time", "event_type", "event_type_id", "workbook_id", "view_id")
        .dropDuplicates(["event_id"])
    )
    ev = neighbour_times(
        ev, "system_user_id", "event_time", "event_id", settings.time_bucket_seconds,
        prev_col="prev_event_time", next_col="_next",
    ).drop("_next")
    starts = (
        (F.col("event_type") == settings.login_type_name)
        | F.col("prev_event_time").isNull()
        | (micros_between("prev_event_time", "event_time") > F.lit(settings.session_gap_seconds * 1_000_000))
    )
    ev = running_starts(
        ev, "system_user_id", "event_time", starts, settings.time_bucket_seconds,
        count_col="session_no", start_col="session_start",
    )
    return ev.select(
        "event_id", "system_user_id", "event_time", "event_type", "prev_event_time", "session_no",
        "session_start", "event_type_id", "workbook_id", "view_id",
    )


def sessionize_by_user(tables: Tables, settings: Settings) -> DataFrame:
    """Sessions numbered with gaps measured per system user rather than per e-mail.

    Events without a system user are left out. Each person is one partition
    key, split by time bucket, so the busiest account is spread over many tasks.
    """
    return sessions_by_user(tables, settings).drop("workbook_id", "view_id")


def session_summary(tables: Tables, settings: Settings) -> DataFrame:
    """One row per (system user, session) with its span, length and event counts."""
    rows = sessions_by_user(tables, settings)
    view_types = [t for t, k in settings.access_kinds.items() if k == "view"]
    out = rows.groupBy("system_user_id", "session_no").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == settings.login_type_name).alias("logins"),
        F.count_if(F.col("event_type_id").isin(view_types)).alias("views"),
        F.count_distinct("workbook_id").alias("distinct_workbooks"),
    )
    return out.select(
        "system_user_id", "session_no", "session_start", "session_end",
        F.floor(micros_between("session_start", "session_end") / F.lit(1_000_000)).cast("long").alias(
            "duration_seconds"
        ),
        "events", "logins", "views", "distinct_workbooks",
    )


DURATION_BANDS = [(0, 0, "0"), (1, 59, "1-59"), (60, 299, "60-299"), (300, 899, "300-899"),
                  (900, 1799, "900-1799"), (1800, 3599, "1800-3599")]


def session_length_distribution(
    tables: Tables, settings: Settings, service_user_ids: tuple[int, ...] = (101,)
) -> DataFrame:
    """Sessions by duration band, split into people and the service account(s)."""
    s = session_summary(tables, settings)
    band = F.lit("3600+")
    for lo, hi, label in reversed(DURATION_BANDS):
        band = F.when(F.col("duration_seconds").between(lo, hi), F.lit(label)).otherwise(band)
    kind = F.when(F.col("system_user_id").isin(list(service_user_ids)), "service").otherwise("person")
    out = s.groupBy(band.alias("band"), kind.alias("actor_kind")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").cast("long").alias("events")
    )
    return out.withColumn("mean_events", F.col("events").cast("double") / F.col("sessions"))


