"""Licences and memberships are related to accesses as spans, not as a row for every day."""

from __future__ import annotations

import pytest

from auditlens.config import DEFAULT
from auditlens.plans import breakdowns, groups, metrics, model, publish, users
from auditlens.sources.tables import Tables


@pytest.mark.parametrize("plan", [
    model.events_with_users, metrics.engagement_pct, breakdowns.engagement_breakdown,
    breakdowns.user_activity_by_period, publish.extract_rows,
], ids=lambda plan: plan.__name__)
def test_no_history_is_expanded_into_days(spark, data_dir, monkeypatch, plan):
    monkeypatch.setattr(users, "expand_days", None)
    monkeypatch.setattr(groups, "expand_days", None)
    assert plan(Tables(spark, f"{data_dir}/sf0.001"), DEFAULT).count() > 0


def test_directory_entries_are_found_before_days_are_written_out(spark, data_dir):
    rows = model.user_history(Tables(spark, f"{data_dir}/sf0.001"), DEFAULT)
    steps = rows._jdf.queryExecution().optimizedPlan().toString()
    assert steps.index("Generate explode") < steps.index("Join")
