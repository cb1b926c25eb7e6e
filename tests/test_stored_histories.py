"""Histories that advance by runs equal those computed at once, after every run and after restarts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time

import pytest
from pyspark.sql import functions as F

from auditlens.config import DEFAULT
from auditlens.plans import groups, users
from auditlens.sources.tables import Tables
from auditlens.streaming import histories
from tests.tables import event, write_extract

BATCH = {"licences": (histories.LICENCES, histories.read_users_daily, users.users_daily),
         "memberships": (histories.MEMBERSHIPS, histories.read_user_groups_daily, groups.user_groups_daily)}


def _up_to(tables: Tables, night: date) -> int:
    before = F.col("created_at") < F.lit(datetime.combine(night, time()))
    return tables.historical_events.filter(before).agg(F.max("id")).first()[0]


def _at_once(plan, tables: Tables, night: date) -> list:
    seen = tables.historical_events.filter(F.col("id") <= _up_to(tables, night))
    settings = DEFAULT.with_as_of(datetime.combine(night, time()))
    return sorted(plan(tables.with_table("historical_events", seen), settings).collect())


@pytest.mark.parametrize("name", BATCH)
@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_runs_add_up_and_can_be_restarted(spark, data_dir, scratch, name, extract):
    history, read, plan = BATCH[name]
    tables, store = Tables(spark, f"{data_dir}/{extract}"), f"{scratch}/store"
    histories.start(spark, history, store)
    nights = [date(2024, 3, 1), date(2024, 8, 17), date(2024, 8, 18), date(2025, 1, 1)]
    for night in nights[:2]:
        histories.advance(history, tables, DEFAULT, store, night, _up_to(tables, night))
    assert sorted(read(tables, DEFAULT, store).collect()) == _at_once(plan, tables, nights[1])
    for night in nights[1:]:  # the second run again, as after a stop
        histories.advance(history, tables, DEFAULT, store, night, _up_to(tables, night))
    assert sorted(read(tables, DEFAULT, store).collect()) == _at_once(plan, tables, nights[-1])


@pytest.mark.parametrize("name", BATCH)
def test_a_run_does_not_broadcast_all_people(spark, data_dir, scratch, name):
    history, plans = BATCH[name][0], []

    def changes(tables, settings):
        rows = history.changes(tables, settings)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    tables, store, night = Tables(spark, f"{data_dir}/sf0.001"), f"{scratch}/store", date(2025, 1, 1)
    histories.start(spark, history, store)
    histories.advance(replace(history, changes=changes), tables, DEFAULT, store, night, _up_to(tables, night))
    assert plans[0].count("SortMergeJoin") == 2


def _broadcast_joins(rows) -> int:
    return rows._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin")


@pytest.mark.parametrize("name", BATCH)
def test_a_run_does_not_broadcast_the_keys_it_changes(spark, data_dir, scratch, monkeypatch, name):
    history, write, joins = BATCH[name][0], histories._write, {}

    def planned(rows, store, part, run):
        joins[part] = _broadcast_joins(rows)
        write(rows, store, part, run)

    tables, store, night = Tables(spark, f"{data_dir}/sf0.001"), f"{scratch}/store", date(2025, 1, 1)
    histories.start(spark, history, store)
    monkeypatch.setattr(histories, "_write", planned)
    histories.advance(history, tables, DEFAULT, store, night, _up_to(tables, night))
    assert joins["timelines"] == 0


def test_reading_memberships_broadcasts_only_the_groups(spark, data_dir, scratch):
    tables, store, night = Tables(spark, f"{data_dir}/sf0.001"), f"{scratch}/store", date(2025, 1, 1)
    histories.start(spark, histories.MEMBERSHIPS, store)
    histories.advance(histories.MEMBERSHIPS, tables, DEFAULT, store, night, _up_to(tables, night))
    # Current memberships are read twice: for their spans and for their identities.
    assert _broadcast_joins(histories.read_user_groups_daily(tables, DEFAULT, store)) == 2


def test_a_run_rewrites_only_the_keys_it_changes(spark, scratch):
    # Made-up people: Ann and Bob share an e-mail, Cy never changes, Di loses her licence on the last day.
    t0 = datetime(2024, 1, 1)
    people = [(1, "a", "team@example.test", None), (2, "b", "team@example.test", None), (3, "c", "cy@example.test", None),
              (4, "d", "di@example.test", None)]
    roles = [(10, 101, 1, 8), (11, 101, 1, 2), (40, 104, 4, 8)]  # snapshots that carry the new role
    log = [event(1, "2024-01-01 08:00:00", 1, actor=10), event(2, "2024-01-03 08:00:00", 18, target=10),
           event(3, "2024-01-05 08:00:00", 18, target=11), event(4, "2024-01-06 08:00:00", 18, target=40)]
    location = write_extract(spark, f"{scratch}/extract", historical_events=log, system_users=people, hist_users=roles,
                             users=[(100 + i, i, 5, 1, t0, t0, None) for i in (1, 2, 3)])
    tables, store, history = Tables(spark, location), f"{scratch}/store", histories.LICENCES
    histories.start(spark, history, store)
    for night in (date(2024, 1, 4), date(2024, 1, 6), date(2024, 1, 7)):
        histories.advance(history, tables, DEFAULT, store, night, _up_to(tables, night))
        got = sorted(histories.read_users_daily(tables, DEFAULT, store).collect())
        assert got == _at_once(users.users_daily, tables, night)
    assert {r["user_email"] for r in spark.read.parquet(f"{store}/timelines/run=2024-01-07").collect()} == {"di@example.test"}
    flagged = [r["user_email"] for r in got if r["current_date_flag"]]
    assert sorted(flagged) == ["cy@example.test", "team@example.test"]
