"""Plan shape: built-in expressions only, no cartesian products, pushdown to the scan."""

from __future__ import annotations

import pytest

from auditlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["event_sessions", "users_daily", "user_groups_daily", "engagement_pct",
                                  "daily_active_users", "view_load_percentiles"])
def test_no_python_and_no_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    from auditlens.config import DEFAULT
    from auditlens.plans.events import access_events
    from auditlens.sources.tables import Tables

    plan = _plan(access_events(Tables(spark, f"{data_dir}/sf0.001"), DEFAULT))
    assert "Or(EqualTo(hist_target_site_id,5),IsNull(hist_target_site_id))" in plan
    scans = [line.split("FileScan parquet [")[1].split("]")[0] for line in plan.splitlines()
             if "FileScan parquet" in line and "historical_events.parquet" in line]
    assert scans and all("details" not in cols and "worker" not in cols for cols in scans)
