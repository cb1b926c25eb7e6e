"""What a publication changes in the use of a workbook."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.config import Settings
from auditlens.functions.time import time_bucket
from auditlens.plans.common import distinct_events
from auditlens.plans.events import access_rows
from auditlens.sources.tables import Tables


def release_impact(tables: Tables, settings: Settings, publish_type: int = 10, days: int = 28) -> DataFrame:
    """Accesses and users of a workbook in the ``days`` days before and after each of its publications.

    Publications and accesses meet by workbook and stretch of ``days`` days: an
    access can only matter to publications of its own stretch and the two beside it.
    """
    log = distinct_events(tables, "created_at", "historical_event_type_id", "hist_target_site_id", "hist_workbook_id")
    here = (F.col("hist_target_site_id") == settings.site_id) | F.col("hist_target_site_id").isNull()
    snapshots = tables.hist_workbooks.select(F.col("id").alias("hist_workbook_id"), "workbook_id")
    published = log.filter((F.col("historical_event_type_id") == publish_type) & here).join(snapshots, "hist_workbook_id").select(
        F.col("id").alias("event_id"), "workbook_id", F.col("created_at").alias("published_at"))

    accesses = access_rows(tables, settings).filter(F.col("workbook_id").isNotNull()).select(
        "workbook_id", F.col("event_time").alias("at"), "system_user_id", F.lit(True).alias("access"))
    # A person's first access to a workbook counts once more, as their arrival.
    arrivals = accesses.filter(F.col("system_user_id").isNotNull()).groupBy("workbook_id", "system_user_id").agg(
        F.min("at").alias("at")).withColumn("access", F.lit(False))
    moments = accesses.unionByName(arrivals)

    stretch, span = days * 86_400, F.lit(timedelta(days=days))
    near = published.withColumn("stretch", F.explode(F.array(
        *[time_bucket("published_at", stretch) + i for i in (-1, 0, 1)])))
    pairs = near.join(moments.withColumn("stretch", time_bucket("at", stretch)), ["workbook_id", "stretch"]).filter(
        (F.col("at") != F.col("published_at")) & F.col("at").between(F.col("published_at") - span, F.col("published_at") + span))
    before = F.col("access") & (F.col("at") < F.col("published_at"))
    after = F.col("access") & (F.col("at") > F.col("published_at"))
    user = F.col("system_user_id")
    found = pairs.groupBy("event_id").agg(
        F.count_if(before).alias("accesses_before"), F.count_if(after).alias("accesses_after"),
        F.count_distinct(F.when(before, user)).alias("users_before"), F.count_distinct(F.when(after, user)).alias("users_after"),
        F.count_if(~F.col("access") & (F.col("at") > F.col("published_at"))).alias("new_users"))
    first, last = tables.log_bounds()
    complete = (F.col("published_at") - span >= F.lit(first)) & (F.col("published_at") + span <= F.lit(last))
    counts = ("accesses_before", "accesses_after", "users_before", "users_after", "new_users")
    return published.join(found, "event_id", "left").select(
        "event_id", "workbook_id", "published_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], complete.alias("complete"))
