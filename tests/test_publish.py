"""Publishing: reruns give identical tables; extracts keep any domain name readable."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from auditlens import jobs
from auditlens.plans.publish import published, read_published
from auditlens.sources.tables import Tables
from tests.tables import event, write_extract


def test_refresh_twice_publishes_identical_tables(spark, data_dir, scratch):
    location = f"{data_dir}/sf0.001"
    first = sorted(jobs.nightly_refresh(spark, location, out_dir=scratch).collect())
    users_1 = sorted(read_published(spark, scratch, "users_daily").collect())
    second = sorted(jobs.nightly_refresh(spark, location, out_dir=scratch).collect())
    users_2 = sorted(read_published(spark, scratch, "users_daily").collect())
    assert first == second and users_1 == users_2
    assert {r.dataset for r in published(spark, scratch).collect()} == {r.dataset for r in first}
    assert dict((r.dataset, r.row_count) for r in first)["users_daily"] == jobs.users_daily(spark, location).count()


@pytest.mark.parametrize("name, job", [
    ("event_sessions", jobs.publish_event_sessions), ("users_daily", jobs.publish_users_daily),
    ("user_groups_daily", jobs.publish_user_groups_daily), ("content_map", jobs.publish_content_map),
    ("dedupe_events", jobs.publish_distinct_log), ("quarantine_bad_events", jobs.publish_checked_log),
])
def test_published_tables_hold_the_rows_of_their_plan_after_every_run(spark, data_dir, scratch, name, job):
    location = f"{data_dir}/odd"
    plan = getattr(jobs, name)(spark, location)
    want = sorted(map(repr, plan.collect()))
    for _ in range(2):
        written = job(spark, location, out_dir=scratch)
        assert written.dtypes == plan.dtypes
        assert sorted(map(repr, written.collect())) == want


def test_clean_and_quarantined_events_cover_the_log(spark, data_dir, scratch):
    jobs.publish_checked_log(spark, f"{data_dir}/odd", out_dir=scratch)
    clean, bad = ([r.id for r in read_published(spark, scratch, name).select("id").distinct().collect()]
                  for name in ("clean_events", "quarantined_events"))
    log = {r.id for r in Tables(spark, f"{data_dir}/odd").historical_events.select("id").collect()}
    assert len(clean) + len(bad) == len(log) and {*clean, *bad} == log and bad


def test_a_days_people_are_stored_compactly_in_order_of_accounts(spark, data_dir, scratch):
    jobs.publish_users_daily(spark, f"{data_dir}/sf0.001", out_dir=scratch)
    files = list(Path(scratch).glob("runs/*/users_daily/view_date=2024-06-03/*.parquet"))
    assert files and all(".zstd." in file.name for file in files)
    for file in files:
        accounts = [r["user_id"] for r in spark.read.parquet(str(file)).collect()]
        assert accounts == sorted(accounts)


def test_registered_views_return_their_datasets(spark, data_dir):
    location = f"{data_dir}/sf0.001"
    names = [r.view_name for r in jobs.register_views(spark, location).collect()]
    assert {"event_sessions", "users_daily", "content_map"} <= set(names)
    assert sorted(map(repr, spark.table("content_map").collect())) == sorted(map(repr, jobs.content_map(spark, location).collect()))
    for name in names:
        spark.catalog.dropTempView(name)


def test_ordered_sessions_list_people_in_order_with_unknown_ones_last(spark, data_dir):
    rows = jobs.event_sessions(spark, f"{data_dir}/odd", ordered=True).select("system_user_id", "event_time").collect()
    assert rows == sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1])) and rows[-1][0] is None


def test_extracts_keep_unusual_domain_names(spark, scratch):
    t0 = datetime(2024, 1, 1)
    # Made-up folders whose names are hard to use as paths.
    names = ["Sales/EMEA", "2024", "Marketing ", "R&D: Labs", "Logística"]
    projects = [(i + 1, n, 5, None, None, t0) for i, n in enumerate(names)]
    people = [(1, "u1", "one@example.test", "One")]
    snaps = [(10, 100, 1, 1)]
    hist_projects = [(50 + i, i + 1, n) for i, n in enumerate(names)]
    log = [event(i + 1, f"2024-01-0{i + 1} 10:00:00", 2, actor=10, project=50 + i) for i in range(len(names))]
    location = write_extract(spark, f"{scratch}/extract", historical_events=log, system_users=people,
                             hist_users=snaps, projects=projects, hist_projects=hist_projects)
    rows = jobs.department_extracts(spark, location, out_dir=f"{scratch}/out").collect()
    assert sorted(r.project_domain for r in rows) == sorted(names)
    again = jobs.department_extracts(spark, location, out_dir=f"{scratch}/out").collect()
    assert sorted(again) == sorted(rows)


def test_declared_schema_rejects_missing_columns(spark, scratch):
    from auditlens.sources.tables import SchemaMismatch

    spark.createDataFrame([(1, "x")], "id long, name string").write.parquet(f"{scratch}/hist_views.parquet")
    with pytest.raises(SchemaMismatch):
        Tables(spark, scratch).hist_views
