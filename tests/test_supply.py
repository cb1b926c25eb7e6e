"""Content supply and view paths in hand-worked cases. People and logs are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from auditlens import jobs
from auditlens.config import Settings
from tests.tables import event, write_extract

PEOPLE = [(1, "u1", "one@example.test", "One"), (2, "u2", "two@example.test", "Two"), (3, "u3", None, "Three")]
SNAPSHOTS = [(10, 100, 1, 8), (20, 200, 2, 1), (30, 300, 3, 1)]
T0 = datetime(2024, 1, 1)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_a_workbook_counts_for_its_latest_publisher_only(spark, scratch):
    log = [
        event(1, "2024-11-01 08:00:00", 10, actor=20, workbook=70), event(2, "2024-11-02 08:00:00", 10, actor=10, workbook=71),
        event(3, "2024-11-01 08:00:00", 10, actor=20, workbook=80),
        event(4, "2024-10-30 09:00:00", 2, actor=20, workbook=70), event(5, "2024-12-01 09:00:00", 4, actor=20, workbook=71),
        event(6, "2024-12-01 10:00:00", 2, actor=10, workbook=71), event(7, "2024-12-02 10:00:00", 2, workbook=71),
        event(8, "2024-12-31 10:00:00", 1, actor=20), event(9, "2024-12-01 10:00:00", 2, actor=20, workbook=80),
    ]
    accounts = [(100, 1, 5, 8, T0, T0, None), (200, 2, 5, 1, T0, T0, None)]
    location = write_extract(
        spark, scratch, historical_events=[*log, log[4]], system_users=PEOPLE, hist_users=SNAPSHOTS, users=accounts,
        hist_workbooks=[(70, 7, "Sales"), (71, 7, None), (80, 8, "Idle")])
    impact = by(jobs.creator_impact(spark, location), "system_user_id")
    assert tuple(impact[1]) == (1, 1, 1, 3, 1, 1, datetime(2024, 12, 2, 10))
    assert tuple(impact[2]) == (2, 1, 0, 0, 1, 0, None)
    orphans = jobs.orphaned_workbooks(spark, location, Settings(as_of=datetime(2025, 1, 1))).collect()
    assert [tuple(r) for r in orphans] == [(7, 1, None, 3, 1, 2)]


def test_catalogue_keeps_renamed_moved_and_unused_items_as_one_row(spark, scratch):
    log = [
        event(1, "2024-02-01 08:00:00", 10, actor=20, workbook=70, project=50),
        event(2, "2024-02-03 08:00:00", 2, actor=20, workbook=71, project=51),
        event(3, "2024-02-05 08:00:00", 2, actor=20, workbook=71, project=99, target_site=7),
        event(4, "2024-02-04 08:00:00", 9, actor=20, workbook=70),
    ]
    location = write_extract(
        spark, f"{scratch}/extract", historical_events=log, system_users=PEOPLE, hist_users=SNAPSHOTS,
        projects=[(1, "Sales", 5, None, None, T0), (2, "Plans", 5, 1, None, T0)], hist_projects=[(50, 1, "Sales"), (51, 2, "Plans")],
        hist_workbooks=[(70, 7, "Old name "), (71, 7, "New name"), (72, 7, None)], hist_datasources=[(60, 7, None)])
    for _ in range(2):
        rows = by(jobs.content_catalogue(spark, location, out_dir=f"{scratch}/out"), "content_type")
        assert tuple(rows["workbook"]) == (
            "workbook", 7, "New name", 2, "Sales", "Plans", datetime(2024, 2, 1, 8), datetime(2024, 2, 3, 8))
        assert tuple(rows["datasource"]) == ("datasource", 7, None, None, None, None, None, None)


def test_reloads_are_no_steps_and_sessions_end_in_null(spark, scratch):
    views = [(90, 1, "A"), (91, 2, "B"), (92, 1, "A again")]
    opened = [("09:58", 90), ("10:01", 92), ("10:20", 91), ("10:21", None), ("10:59", 91), ("11:02", 90), ("13:00", 90)]
    log = [event(i, f"2024-03-01 {at}:00", 2, actor=10, view=view) for i, (at, view) in enumerate(opened)]
    log.append(event(50, "2024-03-01 10:40:00", 5, actor=10, view=90))
    location = write_extract(
        spark, scratch, historical_events=log, system_users=PEOPLE, hist_users=SNAPSHOTS, hist_views=views)
    for seconds in (60, 3600, 10**7):
        got = jobs.view_transitions(spark, location, Settings(time_bucket_seconds=seconds)).collect()
        assert {(r.from_view_id, r.to_view_id): tuple(r)[2:] for r in got} == {
            (1, 2): (1, 1, 1, 1 / 3), (2, 1): (1, 1, 1, 1.0), (1, None): (2, 2, 1, 2 / 3)}
