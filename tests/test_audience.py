"""Audience reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from table_results import compare_with_sql, data_dir

from quarry.plans import audience


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(audience.AUDIENCE_SQL))
def test_job_matches_sql(spark, name, folder):
    d = data_dir(folder)
    compare_with_sql(getattr(audience, f"{name}_job")(spark, d), d, audience.AUDIENCE_SQL[name])
