"""Approximate and bounded-memory versions of the reach and traffic metrics.

Distinct counts use HyperLogLog++ sketches, which merge across tasks, so a
day or view with any number of accesses costs a fixed few kilobytes of state.
At 1% relative error the sketch has 16384 registers, which keeps small
counts (a quiet day, a rarely used view) exact in practice.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.plans.events import access_rows
from auditlens.plans.metrics import activity_calendar
from auditlens.sources.tables import Tables


def approx_daily_active_users(tables: Tables, settings: Settings, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active people per day; 0 on days without access."""
    first, last = activity_calendar(tables, settings)
    est = (
        access_rows(tables, settings)
        .filter(F.col("system_user_id").isNotNull())
        .groupBy(F.col("event_date").alias("day"))
        .agg(F.approx_count_distinct("system_user_id", rsd).alias("approx_dau"))
    )
    days = tables.spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return days.join(est, "day", "left").select(
        "day", F.coalesce(F.col("approx_dau"), F.lit(0)).cast("double").alias("approx_dau")
    )


def approx_view_reach(tables: Tables, settings: Settings, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per view in one pass, with exact access counts."""
    return (
        access_rows(tables, settings)
        .filter(F.col("view_id").isNotNull())
        .groupBy("view_id")
        .agg(
            F.approx_count_distinct("system_user_id", rsd).cast("double").alias("approx_users"),
            F.count(F.lit(1)).alias("accesses"),
        )
    )


def heavy_hitter_views(tables: Tables, settings: Settings, share: float = 0.001) -> DataFrame:
    """Views that take at least ``share`` of all view accesses, with their access counts.

    Counting per view is a hash aggregation with map-side combining: each
    task holds one counter per view it has seen and spills when memory runs
    short, so memory stays bounded per task; the counts are exact, which is
    within any error bound.
    """
    acc = access_rows(tables, settings).filter(F.col("view_id").isNotNull())
    counts = acc.groupBy("view_id").agg(F.count(F.lit(1)).alias("approx_accesses"))
    total = acc.agg(F.count(F.lit(1)).alias("total")).withColumn("_all", F.lit(1))
    return counts.withColumn("_all", F.lit(1)).join(F.broadcast(total), "_all").filter(
        F.col("approx_accesses") >= F.col("total") * F.lit(share)
    ).select("view_id", "approx_accesses")


