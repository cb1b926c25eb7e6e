"""What sessions show: how many are open at once and how people get to content and from view to view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.functions.time import epoch_micros, micros_between, time_bucket
from auditlens.plans.common import shared
from auditlens.plans.events import access_kinds, session_summary, sessions_by_user
from auditlens.session import materialize
from auditlens.sources.tables import Tables


def peak_concurrency(tables: Tables, settings: Settings) -> DataFrame:
    """The most sessions open at one instant of each day, and the first such instant.

    A session is open from its first to its last event, both included. The
    sweep over starts and ends runs in short spans of time side by side; each
    begins with the sessions that the spans before it left open.
    """
    sessions = session_summary(tables, settings).select("session_start", "session_end")
    days = F.explode(F.sequence(F.col("session_start").cast("date"), F.col("session_end").cast("date")))
    touched = sessions.withColumn("day", days)
    opened = F.struct(F.greatest("session_start", F.col("day").cast("timestamp_ntz")).alias("at"),
                      F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = F.struct(F.col("session_end").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    ends_today = F.col("session_end").cast("date") == F.col("day")
    steps = touched.select("day", F.inline(F.when(ends_today, F.array(opened, closed)).otherwise(F.array(opened))))
    instants = materialize(
        steps.groupBy("day", time_bucket("at", settings.time_bucket_seconds).alias("span"), "at")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))

    earlier = Window.partitionBy("day").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    left_open = instants.groupBy("day", "span").agg(F.sum(F.col("opened") - F.col("closed")).alias("net")).select(
        "day", "span", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("left_open"))
    # A session that ends at an instant is still open then.
    within = Window.partitionBy("day", "span").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_now = F.sum(F.col("opened") - F.col("closed")).over(within) + F.col("closed")
    swept = instants.withColumn("open", open_now).join(left_open, ["day", "span"]).withColumn(
        "open", F.col("open") + F.col("left_open"))
    peak = F.max(F.struct("open", (-epoch_micros("at")).alias("earliest"), "at"))
    return swept.groupBy("day").agg(F.sum("opened").alias("sessions"), peak.alias("peak")).select(
        "day", "sessions", F.col("peak.open").alias("peak_sessions"), F.col("peak.at").alias("peak_time"))


def session_funnel(tables: Tables, settings: Settings) -> DataFrame:
    """Per session, when its person logged in, first viewed and first exported content, and how long that took.

    The first events come from one aggregation; only views of sessions with an
    export are related to it again, to count those before it.
    """
    session = ["system_user_id", "session_no"]
    rows = access_kinds(shared(tables, settings, sessions_by_user), settings)
    place = F.struct("event_time", "event_id", "workbook_id")
    firsts = rows.groupBy(*session).agg(
        F.min(F.when(F.col("event_type") == settings.login_type_name, F.col("event_time"))).alias("login_time"),
        F.min(F.when(F.col("access_kind") == "view", place)).alias("view"),
        F.min(F.when(F.col("access_kind") == "export", place)).alias("export"))
    both = firsts.filter(F.col("view") < F.col("export")).select(*session, "export")
    before = rows.filter(F.col("access_kind") == "view").join(both, session).filter(place < F.col("export")).groupBy(
        *session).agg(F.count(F.lit(1)).alias("before"))

    def seconds_to(moment: str):
        return F.floor(micros_between("login_time", moment) / F.lit(1_000_000)).cast("long")

    return firsts.join(before, session, "left").select(
        *session, "login_time", F.col("view.event_time").alias("first_view_time"),
        F.col("view.workbook_id").alias("view_workbook_id"), F.col("export.event_time").alias("first_export_time"),
        F.col("export.workbook_id").alias("export_workbook_id"),
        F.when(F.col("export").isNotNull(), F.coalesce("before", F.lit(0))).cast("long").alias("views_before_export"),
        seconds_to("view.event_time").alias("seconds_to_view"), seconds_to("export.event_time").alias("seconds_to_export"))


def view_transitions(tables: Tables, settings: Settings, view_type: int = 2) -> DataFrame:
    """Which view people open after another within a session; a null target is the session's last view.

    Opening the same view again is a reload and no step. A session is read in
    short spans of time side by side, each followed by the first view of the
    next span, so a session without end is no single task.
    """
    session, order = ["system_user_id", "session_no"], ["event_time", "event_id"]
    opened = shared(tables, settings, sessions_by_user).filter(
        (F.col("event_type_id") == view_type) & F.col("view_id").isNotNull()
    ).select(*session, *order, "view_id", time_bucket("event_time", settings.time_bucket_seconds).alias("span"))
    after = opened.groupBy(*session, "span").agg(F.min_by("view_id", F.struct(*order)).alias("first")).select(
        *session, "span", F.lead("first").over(Window.partitionBy(*session).orderBy("span")).alias("after"))
    within = F.lead("view_id").over(Window.partitionBy(*session, "span").orderBy(*order))
    steps = opened.withColumn("within", within).join(after, [*session, "span"]).select(
        *session, F.col("view_id").alias("from_view_id"),
        F.coalesce("within", "after").alias("to_view_id")).filter(~F.col("from_view_id").eqNullSafe(F.col("to_view_id")))
    counts = steps.groupBy("from_view_id", "to_view_id").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct(*session).alias("sessions"),
        F.count_distinct("system_user_id").alias("users"))
    return counts.withColumn(
        "share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_view_id")))
