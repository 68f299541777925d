"""Plan shapes of every job: no pair-producing joins and no Python evaluation in the plan."""

from __future__ import annotations

import pytest
from table_results import data_dir

from quarry.__main__ import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", sorted(jobs()))
def test_plan_has_no_pair_joins_or_python(spark, name):
    df = jobs()[name](spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, f"{name}: {found}"


def test_merge_plan_prunes_columns_and_shuffles_by_event_id(spark):
    from quarry.plans import mart

    plan = mart.Mart(spark, data_dir("sf0.001")).email_events_merge()._jdf.queryExecution().executedPlan().toString()
    assert "bounce_reason" not in plan and "url" not in plan
    assert "hashpartitioning(event_id" in plan
