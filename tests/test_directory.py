"""The user directory on hand-worked accounts, all made up for the test."""

from __future__ import annotations

from datetime import datetime

from auditlens import jobs
from tests.tables import write_extract


def test_directory_lists_site_accounts_with_an_email(spark, scratch):
    made, login = datetime(2024, 1, 1), datetime(2024, 3, 1)
    location = write_extract(
        spark, scratch,
        system_users=[(1, "ann", "ann@example.com", "Ann"), (2, "bob", None, "Bob"), (3, "cy", "cy@example.com", None)],
        users=[(11, 1, 5, 1, made, made, login), (12, 2, 5, 1, made, made, None), (13, 3, 5, 8, made, made, None),
               (14, 1, 7, 1, made, made, None)],
        group_users=[(1, 50, 11, 5), (2, 51, 11, 5), (3, 52, 11, 7)],
    )
    rows = {r["user_id"]: r for r in jobs.user_directory(spark, location).collect()}
    assert set(rows) == {11, 13}  # no e-mail and another site stay out
    assert (rows[11]["groups_count"], rows[13]["groups_count"]) == (2, None)
    assert rows[11]["user_last_login"] == login and rows[13]["friendly_name"] is None
