"""Building small repository extracts for tests.

Every table is written with its declared schema; tables a test does not fill
are written empty, so the jobs can read a complete extract.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from auditlens.sources.schemas import SCHEMAS

# The event types of a server, as its type table lists them.
EVENT_TYPES = [
    (1, "Login", "Access"), (2, "Access View", "Access"), (3, "Access Data Source", "Access"),
    (4, "Download Workbook", "Access"), (5, "Export View Image", "Access"), (6, "Export Crosstab", "Access"),
    (7, "Send Subscription Email", "Access"), (9, "Logout", "Session"), (10, "Publish Workbook", "Publish"),
    (18, "Change Site Role", "Update"), (30, "Refresh Extract", "Refresh"),
    (31, "Refresh Extract Failed", "Refresh"), (42, "Add User to Group", "Update"),
    (43, "Remove User from Group", "Update"),
]


def event(
    id: int, at: str, type_id: int, actor: int | None = None, target: int | None = None,
    target_site: int | None = 5, project: int | None = None, workbook: int | None = None,
    view: int | None = None, group: int | None = None, duration: int | None = None,
    failure: bool | None = False,
) -> tuple:
    """One audit-log row in declared column order."""
    return (
        id, datetime.fromisoformat(at), type_id, actor, 5 if actor is not None else None, target, target_site,
        project, workbook, view, None, group, duration, failure, "worker-1", None,
    )


def write_extract(spark: SparkSession, folder: str, **tables: list[tuple]) -> str:
    rows = {"historical_event_types": EVENT_TYPES, **tables}
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
