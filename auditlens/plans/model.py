"""Joins of the logical model: each dataset related to the others.

Reductions come before joins wherever a join would otherwise multiply rows:
a person in three groups must not count three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.functions.time import day_of
from auditlens.plans.content import content_map
from auditlens.plans.events import access_events, event_sessions
from auditlens.plans.groups import group_domain_map, membership_intervals, user_groups_daily
from auditlens.plans.common import as_of_date, shared
from auditlens.plans.users import (
    licence_intervals,
    licensed_days,
    licensed_people,
    licensed_spans,
    user_directory,
    users_daily,
)
from auditlens.sources.tables import Tables


DIRECTORY_COLUMNS = ["friendly_name", "groups_count", "user_create_date", "user_update_date", "user_last_login"]


def group_history(tables: Tables, settings: Settings) -> DataFrame:
    """Daily memberships with the group's current name and department."""
    domains = F.broadcast(
        group_domain_map(tables, settings).select(
            "group_id", F.col("group_name").alias("current_group_name"), "group_domain"
        )
    )
    return user_groups_daily(tables, settings).join(domains, "group_id", "left").select(
        "view_date", "system_user_id", "user_email", "user_id", "group_name", "group_id", "update_type",
        "current_group_name", "group_domain",
    )


def user_history(tables: Tables, settings: Settings) -> DataFrame:
    """Licensed user-days with the account's directory entry, which is found before the days are written out."""
    directory = user_directory(tables, settings).select("user_id", *DIRECTORY_COLUMNS)
    end = as_of_date(tables, settings)
    spans, identities = licensed_spans(tables, settings, end)
    return licensed_days(spans, identities.join(directory, "user_id", "left"), settings, end)


def events_with_content(tables: Tables, settings: Settings) -> DataFrame:
    """Sessionized events with the domain, sub-domain and level of their project."""
    cmap = content_map(tables, settings).select("project_id", "project_domain", "project_sub_domain", "project_level")
    return event_sessions(tables, settings).join(cmap, "project_id", "left").select(
        "event_id", "system_user_id", "event_type", "event_time", "event_date", "project_id", "workbook_id",
        "view_id", "project_domain", "project_sub_domain", "project_level",
    )


def events_with_sources(tables: Tables, settings: Settings) -> DataFrame:
    """Every access event with the name of its actor's site and the data source it touched.

    Names are those of the snapshot an event refers to. Sessions are not
    needed, so they are not computed.
    """
    rows = access_events(tables, settings).select(
        "event_id", "system_user_id", "event_type", "event_time", "actor_site_id", "datasource_hist_id").distinct()
    sites = tables.hist_sites.select(F.col("id").alias("actor_site_id"), F.col("name").alias("site_name"))
    sources = tables.hist_datasources.select(
        F.col("id").alias("datasource_hist_id"), "datasource_id", F.col("name").alias("datasource_name"))
    return rows.join(sites, "actor_site_id", "left").join(sources, "datasource_hist_id", "left").select(
        "event_id", "system_user_id", "event_type", "event_time", day_of("event_time").alias("event_date"), "site_name",
        "datasource_id", "datasource_name")


def on_days_of(days: DataFrame, spans: DataFrame, day: str, how: str = "inner") -> DataFrame:
    """``days`` joined to the spans of the same system user that hold their ``day``."""
    spans = spans.withColumnRenamed("system_user_id", "_person")
    holds = (F.col("system_user_id") == F.col("_person")) & F.col(day).between(F.col("valid_from"), F.col("valid_to"))
    return days.join(spans, holds, how)


def events_with_users(tables: Tables, settings: Settings) -> DataFrame:
    """Sessionized events marked with whether their person held a licence that day."""
    ev = event_sessions(tables, settings).select("event_id", "system_user_id", "user_id", "event_date", "event_type")
    # The runs of one person never overlap, so no event is repeated.
    return on_days_of(ev, licensed_people(tables, settings), "event_date", "left").select(
        "event_id", "system_user_id", "user_id", "event_date", "event_type",
        F.col("_person").isNotNull().alias("licensed_that_day"),
    )


def member_spans(tables: Tables, settings: Settings) -> DataFrame:
    """The spans (system_user_id, group_name, group_domain, valid_from, valid_to) of ``users_with_groups`` with a group.

    Licence and membership spans of an account are cut to the days they share,
    so neither is expanded into days. Spans may overlap.
    """
    licences = licence_intervals(tables, settings).select("user_id", "system_user_id", "valid_from", "valid_to")
    groups = membership_intervals(tables, settings).select(
        F.col("user_id").alias("_account"), "group_name", "group_id", F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to")).distinct()
    domains = F.broadcast(group_domain_map(tables, settings).select("group_id", "group_domain"))
    both = (F.col("user_id") == F.col("_account")) & (F.col("valid_from") <= F.col("_to")) & (F.col("_from") <= F.col("valid_to"))
    return licences.join(groups, both).join(domains, "group_id", "left").select(
        "system_user_id", "group_name", "group_domain", F.greatest("valid_from", "_from").alias("valid_from"),
        F.least("valid_to", "_to").alias("valid_to"))


def users_with_groups(tables: Tables, settings: Settings) -> DataFrame:
    """Licensed user-days joined to the same day's memberships, one row per membership."""
    domains = F.broadcast(group_domain_map(tables, settings).select("group_id", "group_domain"))
    groups = shared(tables, settings, user_groups_daily).select("user_id", "view_date", "group_name", "group_id")
    return (
        shared(tables, settings, users_daily)
        .select("view_date", "user_id", "system_user_id", "user_email")
        .join(groups, ["user_id", "view_date"], "left")
        .join(domains, "group_id", "left")
        .select("view_date", "user_id", "system_user_id", "user_email", "group_name", "group_id", "group_domain")
    )


def domain_audience(tables: Tables, settings: Settings) -> DataFrame:
    """Licensed users per day who belong to a department owning a top-level folder."""
    owned = content_map(tables, settings).select(F.col("project_domain").alias("domain")).distinct()
    members = users_with_groups(tables, settings).filter(F.col("group_domain").isNotNull()).select(
        "view_date", "user_id", F.col("group_domain").alias("domain")
    )
    return members.join(owned, "domain", "left_semi").select("view_date", "user_id", "domain").distinct()
