"""The email mart against DuckDB statements of the same results, plus the merge rule against a direct simulation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from table_results import assert_same_rows, compare_with_sql, data_dir, rows_of

from quarry.operators.incremental import DatedFact
from quarry.plans import mart

SQL_CHECKED = sorted(mart.MART_SQL)


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("folder", ["sf0.01"])
def test_model_matches_sql(spark, name, folder):
    d = data_dir(folder)
    df = getattr(mart, f"{name}_job")(spark, d)
    compare_with_sql(df, d, mart.MART_SQL[name])


@pytest.mark.parametrize("name", [n for n in SQL_CHECKED if n not in ("email_events_merge", "email_events_daily", "audit_event_id_duplicates", "audit_daily_grain_violations", "audit_orphan_campaigns_14d", "mart_quality_report", "daily_mart_build")])
def test_model_matches_sql_on_odd_rows(spark, name):
    d = data_dir("odd")
    df = getattr(mart, f"{name}_job")(spark, d)
    compare_with_sql(df, d, mart.MART_SQL[name])


def simulate_merge(staged_rows, lookback=dt.timedelta(days=3)):
    """The merge rule applied one landing day at a time, in plain Python."""
    by_day = {}
    for r in staged_rows:
        by_day.setdefault(r["loaded_at"].date(), []).append(r)
    target = {}
    for day in sorted(by_day):
        times = [r["event_ts"] for r in target.values() if r["event_ts"] is not None]
        m = max(times) if times else None
        kept = [r for r in by_day[day] if m is None or (r["event_ts"] is not None and r["event_ts"] >= m - lookback)]
        latest = {}
        for r in kept:
            if r["event_id"] not in latest or r["loaded_at"] > latest[r["event_id"]]["loaded_at"]:
                latest[r["event_id"]] = r
        target.update(latest)
    return sorted((tuple(r[c] for c in mart.FACT_COLUMNS) for r in target.values()), key=lambda t: t[0])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_merge_equals_day_by_day_simulation(spark, folder):
    d = data_dir(folder)
    staged = mart.stage_email_events_job(spark, d).collect()
    expected = simulate_merge([r.asDict() for r in staged])
    actual = sorted(rows_of(mart.email_events_merge_job(spark, d)), key=lambda t: t[0])
    assert actual == expected


def _files(folder) -> set[str]:
    return {str(p.relative_to(folder)) for p in folder.rglob("part-*")}


def test_stored_fact_matches_one_pass_and_rerun_writes_nothing(spark, tmp_path):
    d = data_dir("odd")
    staged = mart.event_batches(mart.stage_email_events_job(spark, d))
    days = sorted(r[0] for r in staged.select("landing_date").distinct().collect())
    fact = DatedFact(spark, str(tmp_path / "fact"), mart.EVENT_SPEC)
    cut = days[len(days) // 2]
    fact.merge(staged.filter(F.col("landing_date") <= cut), mart.FACT_COLUMNS)
    first = _files(tmp_path)
    fact.merge(staged.filter(F.col("landing_date") <= cut), mart.FACT_COLUMNS)
    assert _files(tmp_path) == first
    fact.merge(staged, mart.FACT_COLUMNS)
    expected = sorted(rows_of(mart.email_events_merge_job(spark, d)), key=lambda t: t[0])
    assert sorted(rows_of(fact.read().select(*mart.FACT_COLUMNS)), key=lambda t: t[0]) == expected


def refreshed_days(rows: list[dict]) -> dict:
    """Per event date the last landing day that touched it, merging day by day in plain Python."""
    by_day: dict = {}
    for r in rows:
        by_day.setdefault(r["loaded_at"].date(), []).append(r)
    target, touched = {}, {}
    for day in sorted(by_day):
        latest_time = max((r["event_ts"] for r in target.values() if r["event_ts"]), default=None)
        kept = [r for r in by_day[day] if latest_time is None or (r["event_ts"] and r["event_ts"] >= latest_time - mart.LOOKBACK)]
        latest = {r["event_id"]: {c: r[c] for c in mart.FACT_COLUMNS} for r in sorted(kept, key=lambda r: r["loaded_at"])}
        for key, new in latest.items():
            old = target.get(key)
            if old != new:
                for r in (old, new):
                    if r is not None:
                        touched[r["event_ts"].date() if r["event_ts"] else None] = day
            target[key] = new
    return touched


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_incremental_daily_table_equals_a_rebuild(spark, folder):
    d = data_dir(folder)
    got = mart.email_events_daily_incremental_job(spark, d).cache()
    full = mart.email_events_daily(mart.email_events_merge_job(spark, d), mart.dim_campaign_job(spark, d))
    assert got.columns == [*full.columns, "refreshed_on"]
    assert_same_rows(rows_of(got.drop("refreshed_on")), rows_of(full))
    expected = refreshed_days([r.asDict() for r in mart.stage_email_events_job(spark, d).collect()])
    days = {r.event_date: r.refreshed_on for r in got.select("event_date", "refreshed_on").distinct().collect()}
    assert days == {date: day for date, day in expected.items() if date in days}


def test_quality_report_has_25_checks_and_finds_planted_defects(spark):
    rows = {(r.model, r.column_name, r.test): r for r in mart.mart_quality_report_job(spark, data_dir("odd")).collect()}
    assert len(rows) == 25
    assert rows[("stage_email_events", "event_id", "unique")].failures > 0
    assert rows[("email_events_merge", "event_id", "unique")].status == "pass"
