"""Daily licence and membership histories on hand-worked cases."""

from __future__ import annotations

from datetime import date, datetime

from auditlens import jobs
from auditlens.config import Settings
from tests.tables import event, write_extract

AS_OF = Settings(as_of=datetime(2024, 1, 6, 12))
START = event(1, "2024-01-01 00:00:00", 9, actor=None)


def _days(rows, key):
    out = {}
    for r in rows:
        out.setdefault(key(r), set()).add(r.view_date.day)
    return out


# Made-up people A-H: system user s, account 100 + s, snapshots 10s+1 (role 1) and 10s+8 (role 8).
LICENCE_PEOPLE = {"A": (1, True), "B": (2, False), "C": (3, True), "D": (4, True), "E": (5, True),
                  "F": (6, False), "G": (7, False), "H": (8, True)}


def _licence_extract(spark, folder):
    system_users, users, hist_users = [], [], []
    for name, (s, licensed) in LICENCE_PEOPLE.items():
        email = None if name == "H" else f"{name.lower()}@example.test"
        system_users.append((s, name, email, name))
        users.append((100 + s, s, 5, 1 if licensed else 8, datetime(2023, 1, 1), datetime(2023, 1, 1), None))
        hist_users += [(10 * s + 1, 100 + s, s, 1), (10 * s + 8, 100 + s, s, 8)]
    on, off = (lambda s: 10 * s + 1), (lambda s: 10 * s + 8)
    log = [
        START,
        event(10, "2024-01-03 09:00:00", 18, actor=99, target=off(2)),
        event(11, "2024-01-04 09:00:00", 18, actor=99, target=on(3)),
        event(12, "2024-01-02 09:00:00", 18, actor=99, target=on(4)),
        event(13, "2024-01-02 17:00:00", 18, actor=99, target=off(4)),
        event(14, "2024-01-05 09:00:00", 18, actor=99, target=on(4)),
        event(15, "2024-01-03 09:00:00", 18, actor=99, target=off(5)),
        event(16, "2024-01-04 09:00:00", 18, actor=99, target=on(6)),
        event(17, "2024-01-01 09:00:00", 18, actor=99, target=off(7)),
    ]
    return write_extract(spark, folder, historical_events=log, system_users=system_users, users=users,
                         hist_users=hist_users)


def test_licence_history_cases(spark, scratch):
    rows = jobs.users_daily(spark, _licence_extract(spark, scratch), AS_OF).collect()
    days = _days(rows, lambda r: r.user_email[0].upper())
    assert days == {"A": {1, 2, 3, 4, 5, 6}, "B": {1, 2}, "C": {4, 5, 6}, "D": {5, 6}, "E": {1, 2, 6},
                    "F": {4, 5, 6}}
    flagged = {r.user_email[0].upper() for r in rows if r.current_date_flag == 1}
    assert flagged == {"A", "C", "D", "E", "F"}
    assert all(r.view_date == date(2024, 1, 6) for r in rows if r.current_date_flag == 1)


def test_licence_intervals_expand_back_to_days(spark, scratch):
    location = _licence_extract(spark, scratch)
    daily = {(r.user_email, r.view_date) for r in jobs.users_daily(spark, location, AS_OF).collect()}
    runs = jobs.licence_intervals(spark, location, AS_OF).collect()
    expanded = set()
    for r in runs:
        assert r.days == (r.valid_to - r.valid_from).days + 1
        for k in range(r.days):
            expanded.add((r.user_email, date.fromordinal(r.valid_from.toordinal() + k)))
    assert expanded == daily
    e_runs = sorted((r.valid_from.day, r.valid_to.day) for r in runs if r.user_email.startswith("e"))
    assert e_runs == [(1, 2), (6, 6)]


# Made-up members for the group cases; each is a different person.
GROUP_PEOPLE = ["A", "B", "C", "D", "E", "F"]
GROUPS = [(1, "g1", 5), (2, "g2", 5), (3, "New", 5)]
HIST_GROUPS = [(11, 1, "g1"), (12, 2, "g2"), (13, 3, "New"), (14, 3, "Old")]


def _group_extract(spark, folder):
    system_users = [(i + 1, p, f"{p.lower()}@example.test", p) for i, p in enumerate(GROUP_PEOPLE)]
    users = [(100 + s, s, 5, 1, datetime(2023, 1, 1), datetime(2023, 1, 1), None) for s, *_ in system_users]
    hist_users = [(10 * s, 100 + s, s, 1) for s, *_ in system_users]
    members = [(1, 1, 101, 5), (2, 2, 105, 5), (3, 3, 106, 5)]
    log = [
        START,
        event(20, "2024-01-03 09:00:00", 43, actor=99, target=20, group=11),
        event(21, "2024-01-02 09:00:00", 42, actor=99, target=30, group=11),
        event(22, "2024-01-02 17:00:00", 43, actor=99, target=30, group=11),
        event(23, "2024-01-01 09:00:00", 43, actor=99, target=40, group=11),
        event(24, "2024-01-02 09:00:00", 42, actor=99, target=50, group=11),
        event(25, "2024-01-03 09:00:00", 43, actor=99, target=50, group=11),
        event(26, "2024-01-02 09:00:00", 42, actor=99, target=50, group=12),
        event(27, "2024-01-04 09:00:00", 42, actor=99, target=50, group=12),
        event(28, "2024-01-03 09:00:00", 42, actor=99, target=60, group=14),
    ]
    return write_extract(spark, folder, historical_events=log, system_users=system_users, users=users,
                         hist_users=hist_users, site_groups=GROUPS, hist_groups=HIST_GROUPS, group_users=members)


def test_group_history_intended_and_as_written(spark, scratch):
    location = _group_extract(spark, scratch)
    def key(r):
        return r.user_email[0].upper(), r.group_name

    intended = _days(jobs.user_groups_daily(spark, location, AS_OF).collect(), key)
    written = _days(jobs.user_groups_daily_as_written(spark, location, AS_OF).collect(), key)
    assert intended == {
        ("A", "g1"): {1, 2, 3, 4, 5, 6}, ("B", "g1"): {1, 2}, ("E", "g1"): {2}, ("E", "g2"): {2, 3, 4, 5, 6},
        ("F", "Old"): {3, 4, 5, 6}, ("F", "New"): {1, 2, 3, 4, 5, 6},
    }
    assert written == {
        ("A", "g1"): {1, 2, 3, 4, 5, 6}, ("B", "g1"): {1, 2}, ("C", "g1"): {2, 3, 4, 5, 6},
        ("D", "g1"): {1, 2, 3, 4, 5, 6}, ("E", "g1"): {2}, ("E", "g2"): {2, 3},
        ("F", "Old"): {3, 4, 5, 6}, ("F", "New"): {1, 2, 3, 4, 5, 6},
    }


def test_state_before_the_calendar_is_carried_in_only_as_intended(spark, scratch):
    location = _group_extract(spark, scratch)
    late = Settings(as_of=datetime(2024, 11, 15, 12))
    a_rows = [r for r in jobs.user_groups_daily(spark, location, late).collect() if r.user_email.startswith("a")]
    assert len(a_rows) == 306
    assert min(r.view_date for r in a_rows) == date(2024, 1, 15)
    written = jobs.user_groups_daily_as_written(spark, location, late).collect()
    assert not [r for r in written if r.user_email.startswith("a")]
