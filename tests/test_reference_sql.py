"""Every job that has reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from auditlens import jobs
from auditlens.config import DEFAULT
from auditlens.plans import events, groups, users
from auditlens.plans.common import resolve_as_of
from auditlens.plans.reference_sql import available, input_datasets, reference_sql
from auditlens.sources.tables import Tables
from tests.compare import assert_same_rows, duckdb_over

# Datasets that hand-worked cases test; statements that build on them read the library's rows.
INPUTS = {
    "sessionized_events": events.sessionized_events, "event_sessions": events.event_sessions,
    "user_directory": users.user_directory, "users_daily": users.users_daily,
    "user_groups_daily": groups.user_groups_daily,
}
CHECKED = [name for name in available() if hasattr(jobs, name)]


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, data_dir, extract, name):
    location = f"{data_dir}/{extract}"
    df = getattr(jobs, name)(spark, location)
    con, tables = duckdb_over(location), Tables(spark, location)
    settings = DEFAULT.with_as_of(resolve_as_of(tables, DEFAULT))
    for dataset in input_datasets(name):
        con.register(dataset, INPUTS[dataset](tables, settings).toArrow())
    assert_same_rows(df, con, reference_sql(name))
