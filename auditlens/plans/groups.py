"""Group departments, the membership change log and the daily membership history.

Membership is keyed by (e-mail, group name): a renamed group starts a new
series under its new name. Add and remove events carry a snapshot of the
group, so events before a rename keep the former name.

Two behaviours are offered. ``user_groups_daily`` follows the documented
intent: the last change of a day wins and the state before the calendar is
carried into it. ``user_groups_daily_as_written`` reproduces the statement the
model was first written as: the first change of a day wins, changes before the
calendar are not carried in, and a segment's state is taken from whichever of
the person's groups started a segment with the same number first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.functions.text import domain_of, has_delimiter
from auditlens.functions.time import day_of
from auditlens.operators.history import (
    clamp_intervals,
    count_by_day,
    expand_days,
    keep_one_per_day,
    merge_spans,
    opening_state,
    seed_unchanged,
    validity_intervals,
)
from auditlens.operators.ordered import running_row_number
from auditlens.plans.common import as_of_date, distinct_events, log_start
from auditlens.session import materialize
from auditlens.sources.tables import Tables

ADDED, REMOVED = "ADDED", "REMOVED"
SEED, EVENT = 0, 1
KEY = ["user_email", "group_name"]
IDENTITY = ["user_email", "group_name", "group_id", "system_user_id", "user_id"]
USER_GROUPS_DAILY_COLUMNS = [
    "view_date", "system_user_id", "user_email", "user_id", "group_name", "group_id", "update_type",
]


def group_domain_map(tables: Tables, settings: Settings) -> DataFrame:
    """Department of each site group named ``<department> - <role>``."""
    g = tables.site_groups.filter(
        (F.col("site_id") == settings.site_id) & has_delimiter("name", settings.domain_delimiter)
    )
    return g.select(
        F.col("id").alias("group_id"),
        F.col("name").alias("group_name"),
        domain_of("name", settings.domain_delimiter).alias("group_domain"),
    )


def membership_events(tables: Tables, settings: Settings) -> DataFrame:
    """Add and remove events of the site, with the group name valid at the time."""
    types = [settings.group_add_type, settings.group_remove_type]
    ev = distinct_events(
        tables, "created_at", "historical_event_type_id", "hist_target_user_id", "hist_target_site_id", "hist_group_id"
    ).filter(F.col("historical_event_type_id").isin(types) & (F.col("hist_target_site_id") == settings.site_id))
    snaps = tables.hist_users.select(F.col("id").alias("hist_target_user_id"), "user_id", "system_user_id")
    people = tables.system_users.select(F.col("id").alias("system_user_id"), F.col("email").alias("user_email"))
    groups = tables.hist_groups.select(F.col("id").alias("hist_group_id"), "group_id", F.col("name").alias("group_name"))
    rows = ev.join(snaps, "hist_target_user_id").join(people, "system_user_id").join(groups, "hist_group_id")
    kind = F.when(F.col("historical_event_type_id") == settings.group_add_type, ADDED).otherwise(REMOVED)
    return rows.select(
        F.col("id").alias("event_id"),
        F.col("created_at").alias("change_time"),
        day_of("created_at").alias("change_date"),
        kind.alias("update_type"),
        "user_email", "system_user_id", "user_id", "group_name", "group_id",
    )


def group_change_log(tables: Tables, settings: Settings) -> DataFrame:
    """``membership_events`` numbered per e-mail and group name."""
    # One nullable text key standing for the (e-mail, group name) pair; JSON
    # keeps a null field distinct from any text.
    keyed = membership_events(tables, settings).withColumn("_key", F.to_json(F.struct("user_email", "group_name")))
    return running_row_number(
        keyed, "_key", "change_time", "event_id", settings.time_bucket_seconds, out_col="change_seq"
    ).drop("_key")


def current_memberships(tables: Tables, settings: Settings) -> DataFrame:
    """Members of the site's groups as they are now, with e-mail and group name."""
    return (
        tables.group_users.filter(F.col("site_id") == settings.site_id)
        .select("user_id", "group_id")
        .join(tables.users.select(F.col("id").alias("user_id"), "system_user_id"), "user_id")
        .join(tables.system_users.select(F.col("id").alias("system_user_id"), F.col("email").alias("user_email")),
              "system_user_id")
        .join(tables.site_groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name")), "group_id")
        .filter(F.col("user_email").isNotNull() & F.col("group_name").isNotNull())
    )


def membership_changes(tables: Tables, settings: Settings) -> DataFrame:
    """Change rows keyed by (e-mail, group name): events plus seeds at the start of the log."""
    start = log_start(tables)
    log = group_change_log(tables, settings).filter(F.col("user_email").isNotNull() & F.col("group_name").isNotNull())
    cols = ["update_type", *IDENTITY, "change_time", "origin", "event_id"]
    events = log.select("update_type", *IDENTITY, "change_time", F.lit(EVENT).alias("origin"), "event_id")
    seed_cols = {"origin": F.lit(SEED), "event_id": F.lit(None).cast("long")}
    opened = opening_state(log, KEY, "change_seq", "update_type", REMOVED, ADDED, start, seed_cols).select(*cols)
    current = current_memberships(tables, settings)
    unchanged = seed_unchanged(current, log, KEY, "update_type", ADDED, start, seed_cols).select(*cols)
    return (
        events.unionByName(opened).unionByName(unchanged)
        .select(*cols)
        .withColumn("change_date", day_of("change_time"))
    )


def calendar_start(end: date, settings: Settings) -> F.Column:
    return F.add_months(F.lit(end), -settings.group_lookback_months)


def membership_spans(tables: Tables, settings: Settings, end: date) -> tuple[DataFrame, DataFrame]:
    """(membership spans of every key, last change of a day winning; all identities of every key)."""
    changes = membership_changes(tables, settings)
    kept = keep_one_per_day(
        changes, KEY, "change_date",
        [F.col("change_time").desc(), F.col("origin").desc(), F.col("event_id").desc_nulls_last()],
    )
    identities = changes.select(*IDENTITY).distinct()
    return validity_intervals(kept, KEY, "change_date", end).filter(F.col("update_type") == ADDED), identities


def user_groups_daily(tables: Tables, settings: Settings) -> DataFrame:
    """Daily memberships over the lookback calendar, last change of a day winning."""
    end = as_of_date(tables, settings)
    return membership_days(*membership_spans(tables, settings, end), settings, end)


def membership_days(spans: DataFrame, identities: DataFrame, settings: Settings, end: date) -> DataFrame:
    """One row per day and identity of every membership span (key, valid_from, valid_to) in the calendar up to ``end``."""
    spans = clamp_intervals(spans, calendar_start(end, settings), end).select(*KEY, "valid_from", "valid_to")
    rows = expand_days(spans.join(identities, KEY), "view_date", partition_keys=KEY)
    return rows.withColumn("update_type", F.lit(ADDED)).select(*USER_GROUPS_DAILY_COLUMNS)


def user_groups_daily_as_written(tables: Tables, settings: Settings) -> DataFrame:
    """Daily memberships computed the way the original statement does.

    Segments are numbered per (e-mail, group) at each in-calendar change day,
    and segment n of every group of a person takes the state of the person's
    earliest segment n (ties to the smaller group name).
    """
    end = as_of_date(tables, settings)
    cal_start = calendar_start(end, settings)
    changes = membership_changes(tables, settings)
    kept = keep_one_per_day(
        changes, KEY, "change_date",
        [F.col("change_time").asc(), F.col("origin").asc(), F.col("event_id").asc_nulls_first()],
    )
    identities = changes.select(*IDENTITY).distinct()
    in_cal = kept.filter((F.col("change_date") >= cal_start) & (F.col("change_date") <= F.lit(end)))
    seg = in_cal.withColumn("segment", F.row_number().over(Window.partitionBy(*KEY).orderBy("change_date")))
    leader = seg.groupBy("user_email", "segment").agg(
        F.min(F.struct("change_date", "group_name", "update_type")).alias("_first")
    ).select("user_email", "segment", F.col("_first.update_type").alias("segment_state"))
    spans = (
        validity_intervals(seg, KEY, "change_date", end)
        .join(leader, ["user_email", "segment"])
        .filter(F.col("segment_state") == ADDED)
    )
    spans = clamp_intervals(spans, cal_start, end).select(*KEY, "valid_from", "valid_to")
    rows = expand_days(spans.join(identities, KEY), "view_date", partition_keys=KEY)
    return rows.withColumn("update_type", F.lit(ADDED)).select(*USER_GROUPS_DAILY_COLUMNS)


def membership_intervals(tables: Tables, settings: Settings) -> DataFrame:
    """Unbroken runs of membership days per identity and group."""
    end = as_of_date(tables, settings)
    spans, identities = membership_spans(tables, settings, end)
    runs = merge_spans(clamp_intervals(spans, calendar_start(end, settings), end), KEY)
    return runs.join(identities, KEY).select(
        *IDENTITY, "valid_from", "valid_to", (F.datediff("valid_to", "valid_from") + 1).cast("int").alias("days"))


def group_size_daily(tables: Tables, settings: Settings) -> DataFrame:
    """Members, accounts and group ids per group name and day."""
    held = materialize(membership_intervals(tables, settings))
    return count_by_day(
        held, ["group_name"], {"members": "user_email", "accounts": "user_id", "group_ids": "group_id"}, "view_date")
