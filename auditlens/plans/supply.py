"""What is on offer and what it achieves: the content catalogue, creators and workbooks without an owner."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.plans.common import as_of_date, distinct_events
from auditlens.plans.content import content_map
from auditlens.plans.events import access_rows
from auditlens.plans.users import users_daily
from auditlens.session import materialize
from auditlens.sources.tables import Tables

PUBLISH_TYPES = {"workbook": 10, "datasource": 11}


def content_catalogue(tables: Tables, settings: Settings) -> DataFrame:
    """One row per workbook and data source with its current name, folder, last publication and last use.

    The log is reduced to one row per content snapshot before it meets the
    names, so heavily used content stays spread over all tasks. Events of any
    site place an item in a folder; only accesses of the main site count as use.
    """
    log = distinct_events(
        tables, "created_at", "historical_event_type_id", "hist_target_site_id", "hist_project_id", "hist_workbook_id",
        "hist_datasource_id")
    access_types = tables.historical_event_types.filter(
        (F.col("action_type") == settings.access_action) & F.col("type_id").isin(settings.access_type_ids)
    ).select(F.col("type_id").alias("historical_event_type_id"), F.lit(True).alias("is_access"))
    projects = tables.hist_projects.select(F.col("id").alias("hist_project_id"), "project_id")
    here = (F.col("hist_target_site_id") == settings.site_id) | F.col("hist_target_site_id").isNull()
    items = F.array(*[F.struct(F.lit(kind).alias("content_type"), F.col(f"hist_{kind}_id").alias("snapshot"),
                               F.lit(publish).alias("publish_type")) for kind, publish in PUBLISH_TYPES.items()])
    mentions = (
        log.join(access_types, "historical_event_type_id", "left").join(projects, "hist_project_id", "left")
        .select("id", "created_at", "historical_event_type_id", "project_id", (F.col("is_access") & here).alias("used"),
                F.inline(items))
        .filter(F.col("snapshot").isNotNull()))
    placed = F.when(F.col("project_id").isNotNull(), F.struct("created_at", "id", "project_id"))
    published = F.col("historical_event_type_id") == F.col("publish_type")
    by_snapshot = mentions.groupBy("content_type", "snapshot").agg(
        F.max(placed).alias("placed"), F.max(F.when(published, F.col("created_at"))).alias("published_at"),
        F.max(F.when(F.col("used"), F.col("created_at"))).alias("last_access"))

    snapshots = [
        tables.table(f"hist_{kind}s").select(
            F.lit(kind).alias("content_type"), F.col("id").alias("snapshot"), F.col(f"{kind}_id").alias("content_id"), "name")
        for kind in PUBLISH_TYPES]
    named = F.when(F.col("name").isNotNull(), F.struct("snapshot", "name"))
    catalogue = snapshots[0].unionByName(snapshots[1]).join(by_snapshot, ["content_type", "snapshot"], "left").groupBy(
        "content_type", "content_id").agg(
        F.max(named)["name"].alias("name"), F.max("placed")["project_id"].alias("project_id"),
        F.max("published_at").alias("published_at"), F.max("last_access").alias("last_access"))
    folders = content_map(tables, settings).select("project_id", "project_domain", "project_sub_domain")
    return catalogue.join(folders, "project_id", "left").select(
        "content_type", "content_id", "name", "project_id", "project_domain", "project_sub_domain", "published_at",
        "last_access")


def workbook_publishers(tables: Tables, settings: Settings) -> DataFrame:
    """(workbook_id, system_user_id, latest): each person who published a workbook, with when they last did."""
    log = distinct_events(
        tables, "created_at", "historical_event_type_id", "hist_target_site_id", "hist_workbook_id", "hist_actor_user_id")
    here = (F.col("hist_target_site_id") == settings.site_id) | F.col("hist_target_site_id").isNull()
    workbooks = tables.hist_workbooks.select(F.col("id").alias("hist_workbook_id"), "workbook_id")
    people = tables.hist_users.select(F.col("id").alias("hist_actor_user_id"), "system_user_id")
    return (
        log.filter((F.col("historical_event_type_id") == PUBLISH_TYPES["workbook"]) & here)
        .join(workbooks, "hist_workbook_id").join(people, "hist_actor_user_id")
        .groupBy("workbook_id", "system_user_id").agg(F.max(F.struct("created_at", "id")).alias("latest")))


def workbook_creators(publishers: DataFrame) -> DataFrame:
    """(workbook_id, creator_id): the person who published each workbook last."""
    return publishers.groupBy("workbook_id").agg(F.max_by("system_user_id", "latest").alias("creator_id"))


def _use_by_person(accesses: DataFrame) -> DataFrame:
    """Accesses per workbook and person; one row per workbook holds those without a person."""
    return accesses.filter(F.col("workbook_id").isNotNull()).groupBy("workbook_id", "system_user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("event_time").alias("last"))


def creator_impact(tables: Tables, settings: Settings) -> DataFrame:
    """Per creator, how many of their workbooks others use, how often and by how many people."""
    creators = workbook_creators(workbook_publishers(tables, settings))
    use = creators.join(_use_by_person(access_rows(tables, settings)), "workbook_id", "left")
    own = F.col("system_user_id").eqNullSafe(F.col("creator_id"))
    others = F.col("n").isNotNull() & ~own
    return use.groupBy("creator_id").agg(
        F.count_distinct("workbook_id").alias("workbooks"),
        F.count_distinct(F.when(others, F.col("workbook_id"))).alias("used_workbooks"),
        F.coalesce(F.sum(F.when(others, F.col("n"))), F.lit(0)).alias("accesses"),
        F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias("own_accesses"),
        F.count_distinct(F.when(others, F.col("system_user_id"))).alias("users"),
        F.max(F.when(others, F.col("last"))).alias("last_access"),
    ).withColumnRenamed("creator_id", "system_user_id")


def orphaned_workbooks(tables: Tables, settings: Settings, days: int = 90) -> DataFrame:
    """Workbooks that others used in the last ``days`` days though their creator holds no licence any more.

    ``successor_id`` is the licensed person who published the workbook last.
    Creators without an e-mail are left out: the licence history does not know them.
    """
    today = as_of_date(tables, settings)
    publishers = materialize(workbook_publishers(tables, settings))
    licences = materialize(users_daily(tables, settings).groupBy("system_user_id").agg(
        F.max("view_date").alias("licensed_until")))
    licensed = licences.filter(F.col("licensed_until") == F.lit(today)).select("system_user_id")
    known = tables.system_users.filter(F.col("email").isNotNull()).select(F.col("id").alias("creator_id"))
    orphans = (
        workbook_creators(publishers).join(known, "creator_id")
        .join(licences.withColumnRenamed("system_user_id", "creator_id"), "creator_id", "left")
        .filter(F.col("licensed_until").isNull() | (F.col("licensed_until") < F.lit(today))))
    recent = access_rows(tables, settings).filter(F.col("event_date").between(F.lit(today - timedelta(days=days)), F.lit(today)))
    use = orphans.join(_use_by_person(recent), "workbook_id").filter(
        ~F.col("system_user_id").eqNullSafe(F.col("creator_id")))
    successors = publishers.join(licensed, "system_user_id").groupBy("workbook_id").agg(
        F.max_by("system_user_id", "latest").alias("successor_id"))
    return use.groupBy("workbook_id", "creator_id", "licensed_until").agg(
        F.sum("n").alias("accesses"), F.count("system_user_id").alias("users")
    ).join(successors, "workbook_id", "left")
