"""Sessionizing: boundaries, ties, logins, missing e-mails and the session id."""

from __future__ import annotations

from auditlens import jobs
from tests.tables import event, write_extract

# Made-up people for the test: 7 has an e-mail, 8 and 9 have none.
PEOPLE = [(7, "u7", "seven@example.test", "Seven"), (8, "u8", None, "Eight"), (9, "u9", None, "Nine")]
SNAPSHOTS = [(70, 700, 7, 1), (80, 800, 8, 1), (90, 900, 9, 1)]
LOG = [
    event(1, "2024-01-01 10:00:00.250000", 2, actor=70),
    event(2, "2024-01-01 10:30:00.250000", 2, actor=70),
    event(3, "2024-01-01 11:00:00.250001", 2, actor=70),
    event(4, "2024-01-01 11:05:00", 2, actor=70),
    event(5, "2024-01-01 11:05:00", 1, actor=70),
    event(6, "2024-01-01 11:30:00", 10, actor=70),
    event(7, "2024-01-01 11:50:00", 2, actor=70),
    event(8, "2024-01-01 12:00:00.100000", 1, actor=70),
    event(9, "2024-01-01 12:00:00.900000", 1, actor=70),
    event(10, "2024-01-01 10:00:00", 2, actor=80),
    event(11, "2024-01-01 10:10:00", 2, actor=90),
    event(12, "2024-01-01 11:00:00", 2, actor=None),
    event(13, "2024-01-01 11:00:00", 2, actor=70, target_site=7),
]
# A repeated delivery of event 7, identical in every column.
LOG.append(LOG[6])

EXPECTED = {
    1: (1, "17041032017"), 2: (1, "17041032017"), 3: (2, "17041068017"), 4: (3, "17041071007"),
    5: (3, "17041071007"), 7: (4, "17041098007"), 8: (5, "17041104017"), 9: (6, "17041104017"),
    10: (1, "17041032008"), 11: (0, "17041038009"), 12: (1, "1704106800"),
}


def _extract(spark, scratch):
    return write_extract(spark, scratch, historical_events=LOG, system_users=PEOPLE, hist_users=SNAPSHOTS)


def test_session_numbers_and_ids(spark, scratch):
    rows = jobs.event_sessions(spark, _extract(spark, scratch)).collect()
    got = {r.event_id: (r.login_count, r.session_id) for r in rows}
    assert got == EXPECTED


def test_neighbours_follow_email_partition(spark, scratch):
    rows = {r.event_id: r for r in jobs.event_sessions(spark, _extract(spark, scratch)).collect()}
    assert str(rows[4].prev_event_time) == "2024-01-01 11:00:00.250001"
    assert str(rows[5].prev_event_time) == "2024-01-01 11:05:00"
    assert str(rows[11].prev_event_time) == "2024-01-01 10:00:00"
    assert str(rows[12].prev_event_time) == "2024-01-01 10:10:00"
    assert rows[9].next_event_time is None
    assert str(rows[7].next_event_time) == "2024-01-01 12:00:00.100000"


def test_bucket_width_does_not_change_results(spark, scratch):
    from auditlens.config import Settings

    location = _extract(spark, scratch)
    base = sorted(jobs.event_sessions(spark, location).collect())
    for seconds in (1, 60, 86_400, 10**7):
        assert sorted(jobs.event_sessions(spark, location, Settings(time_bucket_seconds=seconds)).collect()) == base


def test_sessionize_by_user_measures_gaps_per_person(spark, scratch):
    rows = {r.event_id: r for r in jobs.sessionize_by_user(spark, _extract(spark, scratch)).collect()}
    assert 12 not in rows
    assert rows[11].prev_event_time is None and rows[11].session_no == 1
    assert rows[4].session_no == rows[5].session_no == 3
    assert str(rows[9].session_start) == "2024-01-01 12:00:00.900000"
