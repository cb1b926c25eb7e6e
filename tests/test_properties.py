"""Properties that hold for any input: group independence and bounded percentages."""

from __future__ import annotations

from pyspark.sql import functions as F

from auditlens import jobs
from tests.tables import write_extract
from tests.test_histories import AS_OF, _group_extract


def test_one_groups_events_never_change_another_group(spark, scratch):
    full = _group_extract(spark, f"{scratch}/full")
    log = spark.read.parquet(f"{full}/historical_events.parquet")
    without_g2 = [tuple(r) for r in log.filter(F.coalesce(F.col("hist_group_id"), F.lit(0)) != 12).collect()]
    tables = {name: [tuple(r) for r in spark.read.parquet(f"{full}/{name}.parquet").collect()]
              for name in ("system_users", "users", "hist_users", "site_groups", "hist_groups", "group_users")}
    reduced = write_extract(spark, f"{scratch}/reduced", historical_events=without_g2, **tables)

    def others(location):
        rows = jobs.user_groups_daily(spark, location, AS_OF).filter(F.col("group_name") != "g2")
        return sorted(rows.collect())

    assert others(full) == others(reduced)


def test_percentages_stay_between_0_and_100(spark, data_dir):
    location = f"{data_dir}/sf0.001"
    for df, col in ((jobs.engagement_pct(spark, location), "engagement_pct"),
                    (jobs.domain_penetration(spark, location), "penetration_pct"),
                    (jobs.department_engagement(spark, location), "engagement_pct")):
        r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
        assert r.lo is None or (0 <= r.lo and r.hi <= 100)
