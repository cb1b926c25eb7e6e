"""The folder tree: the five-level content map and full paths at any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.operators.hierarchy import ancestor_chains, flatten_levels
from auditlens.plans.events import access_rows
from auditlens.sources.tables import Tables


def content_map(tables: Tables, settings: Settings) -> DataFrame:
    """Site projects down to ``max_depth`` with their domain (root) and sub-domain (level 2)."""
    nodes = tables.projects.filter(F.col("site_id") == settings.site_id).select(
        "id", "name", F.col("parent_project_id").alias("parent_id")
    )
    flat = flatten_levels(nodes, settings.max_depth)
    return flat.select(
        F.col("id").alias("project_id"),
        F.col("domain").alias("project_domain"),
        F.col("sub_domain").alias("project_sub_domain"),
        F.col("name").alias("project_name"),
        F.col("level").cast("int").alias("project_level"),
    )


def project_chains(tables: Tables) -> DataFrame:
    """Every project of any site reachable from a root, with its ancestors."""
    nodes = tables.projects.select("id", "name", "site_id", F.col("parent_project_id").alias("parent_id"))
    return ancestor_chains(nodes)


def project_paths(tables: Tables, settings: Settings) -> DataFrame:
    """Full folder paths at any depth, root first, with whether the chain stays on one site."""
    return project_chains(tables).select(
        F.col("id").alias("project_id"), "depth", "root_id", "root_name", "path", "site_id", "same_site"
    )


def project_subtree_usage(tables: Tables, settings: Settings) -> DataFrame:
    """Accesses of each project and of its whole subtree, with distinct users.

    Accesses are first reduced to one row per (project, user) so that the
    expansion to ancestors multiplies only those rows, by the depth.
    """
    chains = project_chains(tables).select("id", "ancestors").cache()
    per_user = access_rows(tables, settings).filter(F.col("project_id").isNotNull()).groupBy(
        "project_id", "system_user_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    # Each project stands for itself and each of its ancestors.
    lineage = chains.select(
        F.col("id").alias("project_id"),
        F.explode(F.concat(F.col("ancestors"), F.array(F.col("id")))).alias("owner_id"),
    )
    rolled = per_user.join(lineage, "project_id")
    subtree = rolled.groupBy("owner_id").agg(
        F.sum("n").alias("subtree_accesses"), F.count_distinct("system_user_id").alias("subtree_users")
    )
    own = per_user.groupBy("project_id").agg(F.sum("n").alias("own_accesses"))
    descendants = chains.select(F.explode("ancestors").alias("owner_id")).groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("descendants")
    )
    out = (
        chains.select(F.col("id").alias("project_id"))
        .join(own, "project_id", "left")
        .join(subtree.withColumnRenamed("owner_id", "project_id"), "project_id", "left")
        .join(descendants.withColumnRenamed("owner_id", "project_id"), "project_id", "left")
    )
    return out.select(
        "project_id",
        F.coalesce("own_accesses", F.lit(0)).cast("long").alias("own_accesses"),
        F.coalesce("subtree_accesses", F.lit(0)).cast("long").alias("subtree_accesses"),
        F.coalesce("subtree_users", F.lit(0)).cast("long").alias("subtree_users"),
        F.coalesce("descendants", F.lit(0)).cast("long").alias("descendants"),
    )


def unused_content(tables: Tables, settings: Settings, since) -> DataFrame:
    """Mapped projects with no access of their own on or after ``since``."""
    acc = access_rows(tables, settings).filter(F.col("project_id").isNotNull())
    recent = acc.filter(F.col("event_date") >= F.lit(since)).select("project_id").distinct()
    last = acc.groupBy("project_id").agg(F.max("event_time").alias("last_access"))
    cmap = content_map(tables, settings)
    return (
        cmap.join(recent, "project_id", "left_anti")
        .join(last, "project_id", "left")
        .select("project_id", "project_name", "project_domain", "project_level", "last_access")
    )
