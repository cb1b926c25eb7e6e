"""Declared schemas of the twelve repository tables the model reads, and of two tables of names.

Timestamps are wall-clock times without zone, as the metadata database stores
them; ids are 64-bit, type and role codes 32-bit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


L, I, S, T, B = LongType(), IntegerType(), StringType(), TimestampNTZType(), BooleanType()

SCHEMAS: dict[str, StructType] = {
    "historical_events": _schema(
        ("id", L), ("created_at", T), ("historical_event_type_id", I),
        ("hist_actor_user_id", L), ("hist_actor_site_id", L),
        ("hist_target_user_id", L), ("hist_target_site_id", L),
        ("hist_project_id", L), ("hist_workbook_id", L), ("hist_view_id", L),
        ("hist_datasource_id", L), ("hist_group_id", L),
        ("duration_in_ms", L), ("is_failure", B), ("worker", S), ("details", S),
    ),
    "historical_event_types": _schema(("type_id", I), ("name", S), ("action_type", S)),
    "hist_users": _schema(("id", L), ("user_id", L), ("system_user_id", L), ("site_role_id", I)),
    "system_users": _schema(("id", L), ("name", S), ("email", S), ("friendly_name", S)),
    "users": _schema(
        ("id", L), ("system_user_id", L), ("site_id", L), ("site_role_id", I),
        ("created_at", T), ("updated_at", T), ("login_at", T),
    ),
    "site_groups": _schema(("id", L), ("name", S), ("site_id", L)),
    "hist_groups": _schema(("id", L), ("group_id", L), ("name", S)),
    "group_users": _schema(("id", L), ("group_id", L), ("user_id", L), ("site_id", L)),
    "projects": _schema(
        ("id", L), ("name", S), ("site_id", L), ("parent_project_id", L),
        ("owner_id", L), ("created_at", T),
    ),
    "hist_projects": _schema(("id", L), ("project_id", L), ("name", S)),
    "hist_workbooks": _schema(("id", L), ("workbook_id", L), ("name", S)),
    "hist_views": _schema(("id", L), ("view_id", L), ("name", S)),
    "hist_datasources": _schema(("id", L), ("datasource_id", L), ("name", S)),
    "hist_sites": _schema(("id", L), ("name", S)),
}

# Names of data sources and sites; an extract without them serves every job that does not ask for these names.
NAME_TABLES = frozenset({"hist_datasources", "hist_sites"})
TABLE_NAMES: list[str] = [name for name in SCHEMAS if name not in NAME_TABLES]

# Tables whose size does not grow with the log (event types, sites, groups and
# their snapshots): they hold tens of rows and are safe to broadcast.
FIXED_SIZE_TABLES = frozenset({"historical_event_types", "site_groups", "hist_groups", "hist_sites"})
