"""Property tests on generated rows: the one-pass merge against a day-by-day simulation,
and exact rates against decimal arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions import rate_pct
from quarry.operators.incremental import MergeSpec, merge_batches

SPEC = MergeSpec(key="k", ts="ts", order="loaded", batch="b")
BASE = dt.datetime(2024, 3, 1)

event = st.tuples(
    st.sampled_from(["a", "b", "c", "d", "e"]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=240)),  # event time in hours
    st.integers(min_value=0, max_value=9),  # landing day
    st.integers(min_value=0, max_value=23),  # landing hour
)


def simulate(rows):
    by_day = {}
    for k, ts, day, hour in rows:
        by_day.setdefault(day, []).append((k, ts, day * 24 + hour))
    target = {}
    for day in sorted(by_day):
        times = [t for t in target.values() if t is not None]
        m = max(times) if times else None
        latest = {}
        for k, ts, loaded in by_day[day]:
            if m is None or (ts is not None and ts >= m - 72):
                if k not in latest or loaded > latest[k][1]:
                    latest[k] = (ts, loaded)
        target.update({k: v[0] for k, v in latest.items()})
    return target


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=30, unique_by=lambda e: (e[0], e[2], e[3])))
def test_one_pass_merge_equals_day_by_day(spark, rows):
    data = [
        (k, None if ts is None else BASE + dt.timedelta(hours=ts), BASE + dt.timedelta(hours=day * 24 + hour), (BASE + dt.timedelta(days=day)).date())
        for k, ts, day, hour in rows
    ]
    df = spark.createDataFrame(data, "k string, ts timestamp_ntz, loaded timestamp_ntz, b date")
    got = {r.k: r.ts for r in merge_batches(spark, None, df, SPEC, ["k", "ts"]).collect()}
    expected = {k: None if ts is None else BASE + dt.timedelta(hours=ts) for k, ts in simulate(rows).items()}
    assert got == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1, max_size=50))
def test_rate_matches_decimal_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(rate_pct("a", "b")).collect()]
    for (a, b), g in zip(pairs, got):
        if b == 0:
            assert g is None
        else:
            assert g == float((Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
