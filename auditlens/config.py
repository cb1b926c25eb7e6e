"""Settings of the usage model.

The statements the model is built from take no parameters; their literals are
the defaults here so that each can be changed per deployment.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime

# Access event types and the kind of access each one is: views, exports and
# subscription e-mails. Login (type 1) is an Access event but no access.
DEFAULT_ACCESS_KINDS: dict[int, str] = {
    2: "view",
    3: "view",
    4: "export",
    5: "export",
    6: "export",
    7: "subscription",
}


@dataclass(frozen=True)
class Settings:
    """Parameters shared by every dataset and metric.

    ``as_of`` is the moment the current-state tables were read. ``None`` means
    the midnight after the last logged event, which is what a nightly refresh
    that runs after the day closes sees.
    """

    site_id: int = 5
    access_action: str = "Access"
    login_type_name: str = "Login"
    login_type_id: int = 1
    session_gap_seconds: int = 30 * 60
    max_depth: int = 5
    unlicensed_role_ids: tuple[int, ...] = (8,)
    licence_event_type: int = 18
    group_add_type: int = 42
    group_remove_type: int = 43
    licence_calendar_start: date = date(2015, 1, 1)
    group_lookback_months: int = 10
    domain_delimiter: str = " - "
    as_of: datetime | None = None
    access_kinds: dict[int, str] = field(default_factory=lambda: dict(DEFAULT_ACCESS_KINDS))
    # Width of the time buckets that split one person's events across tasks in
    # the skew-safe window operators. An hour keeps the busiest account's rows
    # spread over thousands of tasks while a sparse user's bucket summary stays
    # no larger than its events.
    time_bucket_seconds: int = 3600

    def with_as_of(self, as_of: datetime | None) -> "Settings":
        return replace(self, as_of=as_of)

    @property
    def access_type_ids(self) -> list[int]:
        return sorted(self.access_kinds)


DEFAULT = Settings()
