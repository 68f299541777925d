"""Engagement reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from table_results import compare_with_sql, data_dir

from quarry.plans import engagement


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(engagement.ENGAGEMENT_SQL))
def test_job_matches_sql(spark, name, folder):
    if folder == "odd" and name in ("campaign_engagement_funnel", "subscriber_last_activity", "late_event_report"):
        pytest.skip("the closed-form fact statement does not cover time-changing corrections")
    d = data_dir(folder)
    compare_with_sql(getattr(engagement, f"{name}_job")(spark, d), d, engagement.ENGAGEMENT_SQL[name])
