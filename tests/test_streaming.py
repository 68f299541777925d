"""The streaming refresh on a small landing folder written here: one file per landing day."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from table_results import assert_same_rows, rows_of

from quarry.operators.incremental import DatedFact
from quarry.plans import mart
from quarry.sources.schemas import RAW_CAMPAIGNS, RAW_EMAIL_EVENTS
from quarry.streaming.upsert import stream_upsert

FIELDS = RAW_EMAIL_EVENTS.fieldNames()


def _event(eid, etype, ts, campaign, loaded, unique="true", division="North"):
    row = dict.fromkeys(FIELDS)
    row.update(event_id=eid, event_type=etype, event_ts=ts, subscriber_key="sub_1", campaign_id=campaign, division=division, is_unique=unique, loaded_at=loaded)
    return row


# Made-up email events over three landing days: a resend, late corrections inside the
# three-day lookback (one moves its event to another day), an event too old to be merged
# and one with an unparsable time.
DAYS = {
    dt.date(2024, 5, 1): [
        _event("e1", "SEND", "2024-05-01 08:00:00", "C1", dt.datetime(2024, 5, 1, 9)),
        _event("e2", "open", "2024-05-01 08:30:00", "C1", dt.datetime(2024, 5, 1, 10)),
        _event("e3", "CLICK", "not a date", "", dt.datetime(2024, 5, 1, 11)),
    ],
    dt.date(2024, 5, 2): [
        _event("e2", "OPEN", "2024-05-01 08:30:00", "C1", dt.datetime(2024, 5, 2, 9), unique="false"),
        _event("e4", "DELIVERED", "2024-05-02 07:00:00", "ORPHAN_1", dt.datetime(2024, 5, 2, 9)),
        # A correction that moves an event to the day before.
        _event("e1", "SEND", "2024-04-30 23:00:00", "C1", dt.datetime(2024, 5, 2, 10)),
    ],
    dt.date(2024, 5, 3): [
        _event("e5", "BOUNCE", "2024-04-20 07:00:00", "C1", dt.datetime(2024, 5, 3, 9)),
        _event("e6", "SEND", "2024-05-03T06:00:00.123", "C1", dt.datetime(2024, 5, 3, 9)),
    ],
}


def _write_day(folder, day, rows, stamp):
    table = pa.Table.from_pylist(rows, schema=pa.schema([(f, pa.timestamp("us") if f == "loaded_at" else pa.string()) for f in FIELDS]))
    path = os.path.join(folder, f"{day.isoformat()}.parquet")
    pq.write_table(table, path)
    os.utime(path, (stamp, stamp))


def test_stream_matches_batch_merge_and_resumes(spark, tmp_path):
    feed = tmp_path / "landing"
    feed.mkdir()
    campaigns = spark.createDataFrame(
        [("C1", "Spring", "North", "Promotion", "2024-04-01", "2024-06-01", "Completed", "2024-01-01 00:00:00", "2024-01-02 00:00:00", "mail", "email", "spring", "")],
        RAW_CAMPAIGNS,
    )
    dim = mart.dim_campaign(mart.stage_campaigns(campaigns))
    root = str(tmp_path)
    args = (RAW_EMAIL_EVENTS, f"{root}/fact", f"{root}/daily", f"{root}/ckpt", dim)
    days = sorted(DAYS)
    _write_day(str(feed), days[0], DAYS[days[0]], 1_700_000_000)
    _write_day(str(feed), days[1], DAYS[days[1]], 1_700_000_100)
    stream_upsert(spark, str(feed), *args, files_per_trigger=1)
    _write_day(str(feed), days[2], DAYS[days[2]], 1_700_000_200)
    stream_upsert(spark, str(feed), *args, files_per_trigger=1)

    raw = spark.createDataFrame([r for d in days for r in DAYS[d]], RAW_EMAIL_EVENTS)
    expected = mart.email_events_merge(spark, mart.stage_email_events(raw))
    fact = DatedFact(spark, f"{root}/fact", mart.EVENT_SPEC)
    assert fact.loads().count() == 3
    got = rows_of(fact.read().select(*mart.FACT_COLUMNS))
    assert_same_rows(got, rows_of(expected))
    ids = {r[0]: r for r in got}
    assert "e5" not in ids and ids["e2"][7] is False and ids["e3"][2] is None
    assert ids["e1"][2] == dt.datetime(2024, 4, 30, 23)
    assert_same_rows(rows_of(mart.read_email_events_daily(spark, f"{root}/daily").drop("refreshed_on")), rows_of(mart.email_events_daily(expected, dim)))
