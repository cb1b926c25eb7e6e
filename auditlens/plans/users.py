"""The user directory and the daily licence history.

A person is licensed on a day when the last licence change known for their
e-mail up to that day grants a licensed role. Changes come from site-role
change events, whose target snapshot carries the new role; current accounts
add an anchor at ``as_of``; accounts that never changed, and e-mails whose
first change removes the licence, are assumed licensed from the start of the
log.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.functions.time import day_of
from auditlens.operators.history import (
    anchor_current,
    clamp_intervals,
    count_by_day,
    expand_days,
    flag_day,
    keep_one_per_day,
    merge_spans,
    opening_state,
    seed_unchanged,
    validity_intervals,
)
from auditlens.operators.ordered import running_row_number
from auditlens.plans.common import as_of_date, distinct_events, log_start, resolve_as_of
from auditlens.session import materialize
from auditlens.sources.tables import Tables

LICENSED, UNLICENSED = "Licenced", "Unlicenced"
# Origin of a change row; at equal times the anchor beats an event, which beats a seed.
SEED, EVENT, ANCHOR = 0, 1, 2

USERS_DAILY_COLUMNS = ["view_date", "licence_status", "user_email", "system_user_id", "user_id", "current_date_flag"]


def user_directory(tables: Tables, settings: Settings) -> DataFrame:
    """Current site accounts whose person has an e-mail, with their group count."""
    counts = (
        tables.group_users.filter(F.col("site_id") == settings.site_id)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("groups_count"))
    )
    people = tables.system_users.filter(F.col("email").isNotNull()).select(
        F.col("id").alias("system_user_id"), F.col("email").alias("user_email"), "friendly_name"
    )
    accounts = tables.users.filter(F.col("site_id") == settings.site_id).select(
        F.col("id").alias("user_id"), "system_user_id", "created_at", "updated_at", "login_at"
    )
    out = accounts.join(people, "system_user_id").join(counts, "user_id", "left")
    return out.select(
        "user_id", "user_email", "friendly_name", "system_user_id", "groups_count",
        F.col("created_at").alias("user_create_date"),
        F.col("updated_at").alias("user_update_date"),
        F.col("login_at").alias("user_last_login"),
    )


def licence_events(tables: Tables, settings: Settings) -> DataFrame:
    """Site-role change events of the site as licence states."""
    ev = distinct_events(tables, "created_at", "historical_event_type_id", "hist_target_user_id", "hist_target_site_id")
    ev = ev.filter(
        (F.col("historical_event_type_id") == settings.licence_event_type)
        & (F.col("hist_target_site_id") == settings.site_id)
    )
    snaps = tables.hist_users.filter(F.col("site_role_id").isNotNull()).select(
        F.col("id").alias("hist_target_user_id"), "user_id", "system_user_id", "site_role_id"
    )
    people = tables.system_users.select(F.col("id").alias("system_user_id"), F.col("email").alias("user_email"))
    rows = ev.join(snaps, "hist_target_user_id").join(people, "system_user_id")
    status = F.when(F.col("site_role_id").isin(list(settings.unlicensed_role_ids)), UNLICENSED).otherwise(LICENSED)
    return rows.select(
        F.col("id").alias("event_id"),
        F.col("created_at").alias("change_time"),
        day_of("created_at").alias("change_date"),
        status.alias("licence_status"),
        "user_email",
        "system_user_id",
        "user_id",
    )


def licence_change_log(tables: Tables, settings: Settings) -> DataFrame:
    """``licence_events`` numbered per e-mail."""
    return running_row_number(
        licence_events(tables, settings), "user_email", "change_time", "event_id", settings.time_bucket_seconds,
        out_col="change_seq"
    )


def licensed_accounts(tables: Tables, settings: Settings) -> DataFrame:
    """Current site accounts with a licensed (non-null, not unlicensed) role, with e-mail."""
    people = tables.system_users.select(F.col("id").alias("system_user_id"), F.col("email").alias("user_email"))
    return (
        tables.users.filter(
            (F.col("site_id") == settings.site_id)
            & F.col("site_role_id").isNotNull()
            & ~F.col("site_role_id").isin(list(settings.unlicensed_role_ids))
        )
        .select(F.col("id").alias("user_id"), "system_user_id")
        .join(people, "system_user_id")
    )


def licence_changes(tables: Tables, settings: Settings) -> DataFrame:
    """All change rows keyed by e-mail: events, the as_of anchor and the seeds."""
    as_of = resolve_as_of(tables, settings)
    start = log_start(tables)
    log = licence_change_log(tables, settings)
    seed_cols = {"origin": F.lit(SEED), "event_id": F.lit(None).cast("long")}
    events = log.withColumn("origin", F.lit(EVENT))
    accounts = licensed_accounts(tables, settings)
    anchor = anchor_current(accounts, "licence_status", LICENSED, as_of,
                            {"origin": F.lit(ANCHOR), "event_id": F.lit(None).cast("long")})
    unchanged = seed_unchanged(accounts, log, ["system_user_id"], "licence_status", LICENSED, start, seed_cols)
    opened = opening_state(log, ["user_email"], "change_seq", "licence_status", UNLICENSED, LICENSED, start,
                           seed_cols)
    cols = ["licence_status", "user_email", "system_user_id", "user_id", "change_time", "origin", "event_id"]
    events, anchor, unchanged, opened = (d.select(*cols) for d in (events, anchor, unchanged, opened))
    return (
        events.unionByName(anchor).unionByName(unchanged).unionByName(opened)
        .filter(F.col("user_email").isNotNull())
        .withColumn("change_date", day_of("change_time"))
    )


def licensed_spans(tables: Tables, settings: Settings, end: date) -> tuple[DataFrame, DataFrame]:
    """(licensed spans of every e-mail, all identities of every e-mail)."""
    key = ["user_email"]
    changes = licence_changes(tables, settings)
    kept = keep_one_per_day(
        changes, key, "change_date",
        [F.col("change_time").desc(), F.col("origin").desc(), F.col("event_id").desc_nulls_last()],
    )
    # Every identity that appears among an e-mail's change rows shares its timeline.
    identities = changes.select("user_email", "system_user_id", "user_id").distinct()
    return validity_intervals(kept, key, "change_date", end).filter(F.col("licence_status") == LICENSED), identities


def users_daily(tables: Tables, settings: Settings) -> DataFrame:
    """One row per licensed identity (e-mail, system user, account) and day."""
    end = as_of_date(tables, settings)
    return licensed_days(*licensed_spans(tables, settings, end), settings, end)


def licensed_days(spans: DataFrame, identities: DataFrame, settings: Settings, end: date) -> DataFrame:
    """One row per day and identity of every licensed span (user_email, valid_from, valid_to) up to ``end``.

    Further columns of ``identities`` come last.
    """
    more = [c for c in identities.columns if c not in USERS_DAILY_COLUMNS]
    lowest = identities.groupBy("user_email").agg(F.min("user_id").alias("_lowest_user"))
    spans = clamp_intervals(spans, settings.licence_calendar_start, end).select("user_email", "valid_from", "valid_to")
    rows = expand_days(
        spans.join(identities, "user_email").join(lowest, "user_email"),
        "view_date",
        partition_keys=["user_email"],
    )
    flag = flag_day(F.col("view_date"), end, F.col("user_id"), F.col("_lowest_user"))
    return rows.select(
        "view_date", F.lit(LICENSED).alias("licence_status"), "user_email", "system_user_id", "user_id",
        flag.alias("current_date_flag"), *more
    )


def licence_intervals(tables: Tables, settings: Settings) -> DataFrame:
    """Unbroken runs of licensed days per identity."""
    end = as_of_date(tables, settings)
    spans, identities = licensed_spans(tables, settings, end)
    runs = merge_spans(clamp_intervals(spans, settings.licence_calendar_start, end), ["user_email"])
    return runs.join(identities, "user_email").select(
        "user_email", "system_user_id", "user_id", "valid_from", "valid_to",
        (F.datediff("valid_to", "valid_from") + 1).cast("int").alias("days"))


def licensed_people(tables: Tables, settings: Settings) -> DataFrame:
    """Unbroken runs of licensed days per system user, whatever their e-mails and accounts."""
    return merge_spans(licence_intervals(tables, settings), ["system_user_id"])


def licence_state_as_of(tables: Tables, settings: Settings, day) -> DataFrame:
    """Who held a licence on ``day``, with the first day of their current run."""
    runs = licence_intervals(tables, settings).filter(
        (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to") >= F.lit(day))
    )
    return runs.select("user_email", "system_user_id", "user_id", F.col("valid_from").alias("licensed_since"))


def daily_licence_counts(tables: Tables, settings: Settings) -> DataFrame:
    """Licensed e-mails and accounts per day, with e-mails granted and revoked that day."""
    held = materialize(licence_intervals(tables, settings))
    counts = count_by_day(held, [], {"licensed_emails": "user_email", "licensed_accounts": "user_id"}, "view_date")
    # An e-mail is granted on day d when it is licensed on d but not on d - 1;
    # revoked on d when licensed on d - 1 but not on d (counted on days present).
    runs = held.select("user_email", "valid_from", "valid_to").distinct()
    granted = runs.groupBy(F.col("valid_from").alias("view_date")).agg(F.count(F.lit(1)).alias("granted"))
    revoked = runs.groupBy(F.date_add("valid_to", 1).alias("view_date")).agg(F.count(F.lit(1)).alias("revoked"))
    out = counts.join(granted, "view_date", "left").join(revoked, "view_date", "left")
    return out.select(
        "view_date", "licensed_emails", "licensed_accounts",
        F.coalesce("granted", F.lit(0)).cast("long").alias("granted"),
        F.coalesce("revoked", F.lit(0)).cast("long").alias("revoked"),
    )
