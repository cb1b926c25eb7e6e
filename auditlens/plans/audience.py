"""Workbooks related through their audiences: co-usage, near duplicates and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.operators.graph import connected_components
from auditlens.operators.pairs import co_membership, minhash_candidates, minhash_signatures
from auditlens.plans.events import access_rows
from auditlens.session import materialize
from auditlens.sources.tables import Tables


def workbook_audiences(tables: Tables, settings: Settings) -> DataFrame:
    """Distinct (workbook_id, system_user_id) of access rows."""
    return materialize(
        access_rows(tables, settings)
        .filter(F.col("workbook_id").isNotNull() & F.col("system_user_id").isNotNull())
        .select("workbook_id", "system_user_id")
        .distinct()
    )


def workbook_co_usage(tables: Tables, settings: Settings, min_common: int = 3) -> DataFrame:
    """Workbook pairs sharing at least ``min_common`` people, with their Jaccard similarity."""
    aud = workbook_audiences(tables, settings)
    sizes = aud.groupBy("workbook_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = co_membership(aud, "workbook_id", "system_user_id", min_common)
    out = (
        pairs.join(sizes.select(F.col("workbook_id").alias("item_a"), F.col("n").alias("users_a")), "item_a")
        .join(sizes.select(F.col("workbook_id").alias("item_b"), F.col("n").alias("users_b")), "item_b")
    )
    return out.select(
        F.col("item_a").alias("workbook_a"), F.col("item_b").alias("workbook_b"), "users_a", "users_b",
        F.col("common").alias("common_users"),
        (F.col("common") / (F.col("users_a") + F.col("users_b") - F.col("common"))).cast("double").alias("jaccard"),
    )


def similar_workbooks(
    tables: Tables, settings: Settings, threshold: float = 0.5, min_users: int = 5,
    num_hashes: int = 256, rows_per_band: int = 4,
) -> DataFrame:
    """Workbook pairs with Jaccard similarity of audiences at least ``threshold``.

    Candidates come from MinHash banding (64 bands of 4 rows: a pair at 0.5
    similarity meets with probability 0.98, one at 0.1 with 0.006), so the
    audiences of unrelated workbooks are never compared. Each candidate's
    similarity is then computed exactly from the shared people.
    """
    aud = workbook_audiences(tables, settings)
    sizes = aud.groupBy("workbook_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_users)
    aud = materialize(aud.join(sizes.select("workbook_id"), "workbook_id"))
    cands = minhash_candidates(minhash_signatures(aud, "workbook_id", "system_user_id", num_hashes), num_hashes,
                               rows_per_band)
    ua = aud.select(F.col("workbook_id").alias("item_a"), "system_user_id")
    ub = aud.select(F.col("workbook_id").alias("item_b"), "system_user_id")
    common = cands.join(ua, "item_a").join(ub, ["item_b", "system_user_id"]).groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("common")
    )
    sa = sizes.select(F.col("workbook_id").alias("item_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("workbook_id").alias("item_b"), F.col("n").alias("nb"))
    scored = common.join(sa, "item_a").join(sb, "item_b").withColumn(
        "est_jaccard", (F.col("common") / (F.col("na") + F.col("nb") - F.col("common"))).cast("double")
    )
    return scored.filter(F.col("est_jaccard") >= threshold).select(
        F.col("item_a").alias("workbook_a"), F.col("item_b").alias("workbook_b"), "est_jaccard"
    )


def content_communities(tables: Tables, settings: Settings, min_common: int = 3) -> DataFrame:
    """Connected components of the co-usage graph: component id is its smallest workbook id."""
    edges = workbook_co_usage(tables, settings, min_common).select(
        F.col("workbook_a").alias("src"), F.col("workbook_b").alias("dst")
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("workbook_id"), F.col("component").alias("component_id"), "component_size"
    )
