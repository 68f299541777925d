"""Single-model jobs leave a stored table behind that holds what they return."""

from __future__ import annotations

import pytest
from table_results import assert_same_rows, data_dir, rows_of

from quarry.plans import mart


@pytest.mark.parametrize("name,database", [("stage_leads", "email_mart_staging"), ("dim_person", "email_mart_marts"), ("email_events_daily", "email_mart_marts")])
def test_job_stores_its_table_and_a_rerun_changes_nothing(spark, name, database):
    job = getattr(mart, f"{name}_job")
    first = rows_of(job(spark, data_dir("sf0.001")))
    assert first
    assert_same_rows(rows_of(spark.table(f"{database}.{name}")), first)
    job(spark, data_dir("sf0.001"))
    assert_same_rows(rows_of(spark.table(f"{database}.{name}")), first)
