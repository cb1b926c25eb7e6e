"""Hand-worked cases of the period breakdowns. People, groups and events are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from auditlens import jobs
from auditlens.config import DEFAULT
from auditlens.plans.metrics import content_usage
from auditlens.sources.tables import Tables
from tests.tables import event, write_extract

SETTINGS = DEFAULT.with_as_of(datetime(2024, 4, 2))
JAN, Q1 = date(2024, 1, 1), date(2024, 1, 1)


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory) -> str:
    t0 = datetime(2024, 1, 1)
    # Ann is in three groups of two departments, Bob in one group, Cy in none.
    people = [(i, f"u{i}", f"{n}@example.test", n) for i, n in ((1, "ann"), (2, "bob"), (3, "cy"))]
    accounts = [(100 + i, i, 5, 1, t0, t0, None) for i in (1, 2, 3)]
    groups = [(1, "Sales - Reader", 5), (2, "Sales - Editor", 5), (3, "Ops - Reader", 5)]
    memberships = [(1, 1, 101, 5), (2, 2, 101, 5), (3, 3, 101, 5), (4, 1, 102, 5)]
    projects = [(1, "Sales", 5, None, None, t0), (2, "Leads", 5, 1, None, t0), (3, "Finance", 5, None, None, t0)]
    log = [
        event(1, "2024-01-01 09:00:00", 1, actor=11),
        event(2, "2024-01-02 09:00:00", 2, actor=11, project=1, workbook=71),
        event(3, "2024-01-02 10:00:00", 4, actor=11, project=2, workbook=71),
        event(4, "2024-02-05 10:00:00", 7, actor=13, project=2, workbook=72),
        event(5, "2024-02-05 10:00:00", 3, actor=None, project=None),
        event(5, "2024-02-05 10:00:00", 3, actor=None, project=None),
        event(6, "2024-04-01 10:00:00", 2, actor=12, project=3, workbook=73),
    ]
    return write_extract(
        spark, str(tmp_path_factory.mktemp("extract")), historical_events=log, system_users=people, users=accounts,
        hist_users=[(10 + i, 100 + i, i, 1) for i in (1, 2, 3)], site_groups=groups, hist_groups=[],
        group_users=memberships, projects=projects, hist_projects=[(i, i, n) for i, n in ((1, "Sales"), (2, "Leads"), (3, "Finance"))],
        hist_workbooks=[(i, i, f"w{i}") for i in (71, 72, 73)])


def _rows(df, *keys: str) -> dict:
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_a_person_in_three_groups_is_engaged_once(spark, extract):
    got = _rows(jobs.engagement_breakdown(spark, extract, SETTINGS), "period", "period_start", "level", "name")

    def counts(*key):
        return got[key]["members"], got[key]["engaged"]

    assert counts("month", JAN, "all", None) == (3, 1)
    assert counts("month", JAN, "department", "Sales") == (2, 1)
    assert counts("month", JAN, "department", "Ops") == (1, 1)
    assert counts("month", JAN, "group", "Sales - Editor") == (1, 1)
    assert counts("quarter", Q1, "all", None) == (3, 2)
    assert counts("all", None, "all", None) == (3, 3)
    assert counts("week", date(2024, 1, 8), "all", None) == (3, 0)
    assert got["all", None, "department", "Sales"]["engagement_pct"] == 100.0


def test_accesses_add_up_and_users_are_counted_anew(spark, extract):
    got = _rows(jobs.access_breakdown(spark, extract, SETTINGS), "period", "period_start", "dimension", "value")

    def counts(*key):
        row = got[key]
        return row["accesses"], row["views"], row["exports"], row["subscriptions"], row["users"]

    assert counts("day", date(2024, 1, 2), "total", None) == (2, 1, 1, 0, 1)
    assert counts("day", date(2024, 2, 5), "total", None) == (2, 1, 0, 1, 1)
    assert counts("quarter", Q1, "project_domain", "Sales") == (3, 1, 1, 1, 2)
    assert counts("all", None, "project_domain", None) == (1, 1, 0, 0, 0)
    assert counts("all", None, "actor_site", "5") == (4, 2, 1, 1, 3)
    assert counts("all", None, "total", None) == (5, 3, 1, 1, 3)


def test_content_directly_in_a_domain_is_no_subtotal(spark, extract):
    keys = ("period", "level", "project_domain", "project_sub_domain")
    got = _rows(jobs.domain_content_usage(spark, extract, SETTINGS).filter("period = 'all'"), *keys)
    assert {k[1:]: (r["accesses"], r["users"], r["workbooks"]) for k, r in got.items()} == {
        ("domain", "Sales", None): (3, 2, 2), ("sub_domain", "Sales", None): (1, 1, 1), ("sub_domain", "Sales", "Leads"): (2, 2, 2),
        ("domain", "Finance", None): (1, 1, 1), ("sub_domain", "Finance", None): (1, 1, 1),
        ("domain", None, None): (1, 0, 0), ("sub_domain", None, None): (1, 0, 0)}


def test_workbooks_reach_only_their_own_departments_audience(spark, extract):
    keys = ("period", "period_start", "domain", "workbook_id")
    got = _rows(jobs.workbook_penetration(spark, extract, SETTINGS), *keys)
    assert {k: (r["audience"], r["reached"]) for k, r in got.items() if k[0] != "month"} == {
        ("quarter", Q1, "Sales", None): (2, 1), ("quarter", Q1, "Sales", 71): (2, 1), ("quarter", Q1, "Sales", 72): (2, 0),
        ("quarter", date(2024, 4, 1), "Sales", None): (2, 0),
        ("all", None, "Sales", None): (2, 1), ("all", None, "Sales", 71): (2, 1), ("all", None, "Sales", 72): (2, 0)}


def test_activity_keeps_idle_people_and_unlicensed_days_out(spark, extract):
    got = _rows(jobs.user_activity_by_period(spark, extract, SETTINGS).filter("period = 'quarter'"), "period_start", "system_user_id")
    ann, bob = got[Q1, 1], got[Q1, 2]
    assert (ann["accesses"], ann["sessions"], ann["active_days"], ann["licensed_days"]) == (2, 3, 1, 91)
    assert (bob["accesses"], bob["sessions"], bob["last_access"], bob["licensed_days"]) == (0, 0, None, 91)


def test_content_usage_covers_the_whole_range(spark, extract):
    got = content_usage(Tables(spark, extract), SETTINGS, period="all").collect()
    assert sorted(map(tuple, got)) == [
        (None, 71, "Sales", 2, 1), (None, 72, "Sales", 1, 1), (None, 73, "Finance", 1, 1)]
