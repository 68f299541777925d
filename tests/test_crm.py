"""CRM cleaning and profiling jobs against DuckDB statements of the same results, on regular and odd rows."""

from __future__ import annotations

import pytest
from table_results import compare_with_sql, data_dir

from quarry.plans import crm


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(crm.CRM_SQL))
def test_job_matches_sql(spark, name, folder):
    d = data_dir(folder)
    compare_with_sql(getattr(crm, f"{name}_job")(spark, d), d, crm.CRM_SQL[name], ordered=(name == "page_of_campaigns"))
