"""Operators on small tables built here, including odd rows: NULLs, ties, copies, bad text."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions import lenient_bool, lenient_date, lenient_timestamp, normalize_text, rate_pct, seeded_hash, tokenize
from quarry.operators import aggregates as A
from quarry.operators import cleaning as C
from quarry.operators import windows as W
from quarry.operators.incremental import MergeSpec, merge_batches


def test_rate_rounds_half_away_from_zero_and_null_on_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0), (201, 200), (1, 200)], "a long, b long")
    got = [r[0] for r in df.select(rate_pct("a", "b")).collect()]
    assert got == [12.5, 33.33, 66.67, None, 100.5, 0.5]


def test_lenient_parsing(spark):
    df = spark.createDataFrame(
        [("2024-01-05 10:11:12.123456789",), ("2024-01-05T10:11:12",), ("2024-02-30",), ("not a date",), ("",), (None,), ("2024-1-5",), ("31/12/2024 10:00",)],
        "s string",
    )
    got = [r[0] for r in df.select(lenient_timestamp("s")).collect()]
    assert got == [dt.datetime(2024, 1, 5, 10, 11, 12, 123456), dt.datetime(2024, 1, 5, 10, 11, 12), None, None, None, None, None, None]
    dates = spark.createDataFrame([("2024-03-01",), ("03/01/2024",), ("02/30/2024",), ("n/a",)], "s string")
    assert [r[0] for r in dates.select(lenient_date("s")).collect()] == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None]


def test_lenient_bool_tokens(spark):
    df = spark.createDataFrame([("TRUE",), ("t",), ("Yes",), ("0",), ("off",), ("maybe",), ("",), (None,), (" true",)], "s string")
    assert [r[0] for r in df.select(lenient_bool("s")).collect()] == [True, True, True, False, False, None, None, None, None]


def test_tokens_and_normalized_text(spark):
    # Made-up message text for the test.
    df = spark.createDataFrame([("Don't café £5 😀 x_y",), ("",)], "t string")
    rows = df.select(tokenize("t"), normalize_text("t")).collect()
    assert rows[0][0] == ["don", "t", "café", "5", "x_y"]
    assert rows[0][1] == "dont caf 5 xy"
    assert rows[1][0] == []


def test_seeded_hash_matches_python(spark):
    import hashlib

    got = spark.createDataFrame([(7,)], "id long").select(seeded_hash(1, "id")).first()[0]
    assert got == int(hashlib.md5(b"1:7").hexdigest()[:8], 16)


def test_bucketize_leaves_gaps_and_null_unlabelled(spark):
    df = spark.createDataFrame([(2.0,), (6.5,), (7.0,), (None,), (11.0,)], "x double")
    bands = [(None, 2.999, "a"), (3, 6, "b"), (7, 10, "c"), (11, None, "d")]
    assert [r[0] for r in df.select(C.bucketize("x", bands)).collect()] == ["a", None, "c", None, "d"]


def test_drop_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 50.0)], "id int, x double")
    assert sorted(r.id for r in C.drop_where(df, F.col("x") > 10).collect()) == [1, 2]


def test_describe_numeric_matches_numpy(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, None]
    df = spark.createDataFrame([("g", v) for v in vals], "k string, x double")
    r = A.describe_numeric(df, ["x"], "k").first()
    arr = np.array([v for v in vals if v is not None])
    assert r["count"] == len(arr) and r["mean"] == pytest.approx(arr.mean())
    assert r["std"] == pytest.approx(arr.std(ddof=1))
    assert [r["q25"], r["q50"], r["q75"]] == pytest.approx(list(np.percentile(arr, [25, 50, 75])))


def test_histogram_constant_group_and_max_in_last_bin(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 0.0), ("b", 10.0), ("b", 5.0)], "k string, x double")
    rows = {(r.k, r.bin): r for r in A.histogram(df, "x", 10, "k").collect()}
    assert rows[("a", 1)].n == 2 and rows[("a", 2)].n == 0 and rows[("a", 2)].lower == 1.0
    assert rows[("b", 10)].n == 1 and rows[("b", 6)].n == 1 and rows[("b", 1)].n == 1
    assert len(rows) == 20


def test_box_stats_whiskers_and_outliers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = A.box_stats(df, "x").first()
    q1, q3 = np.percentile(vals, [25, 75])
    assert (r.q1, r.q3) == (q1, q3)
    assert r.upper_whisker == 4.0 and r.lower_whisker == 1.0 and r.outliers == 1


def test_kernel_density_matches_direct_sum(spark):
    xs = [0.0, 0.5, 1.0, 2.5, 2.5, 4.0]
    df = spark.createDataFrame([("c", x) for x in xs], "k string, x double")
    out = sorted(A.kernel_density(df, "x", "k", points=50).collect(), key=lambda r: r.point)
    arr = np.array(xs)
    h = arr.std(ddof=1) * len(arr) ** -0.2
    grid = np.linspace(arr.min() - (arr.max() - arr.min()) / 2, arr.max() + (arr.max() - arr.min()) / 2, 50)
    dens = [np.exp(-(((g - arr) / h) ** 2) / 2).sum() / (len(arr) * h * math.sqrt(2 * math.pi)) for g in grid]
    assert [r.x for r in out] == pytest.approx(list(grid))
    assert [r.density for r in out] == pytest.approx(dens)


def test_central_tendency_smallest_mode(spark):
    df = spark.createDataFrame([(x,) for x in [3, 1, 3, 1, 2]], "x long")
    r = A.central_tendency(df, "x").first()
    assert (r["mean"], r["median"], r["mode"]) == (2.0, 2.0, 1)


def test_keep_best_per_key_tie_goes_to_first_in_order(spark):
    df = spark.createDataFrame([("a", 5, "z"), ("a", 5, "b"), ("a", 3, "a"), ("b", None, "c")], "k string, score int, id string")
    got = {r.k: r.id for r in W.keep_best_per_key(df, "k", [("score", False), ("id", True)]).collect()}
    assert got == {"a": "b", "b": "c"}


def test_surrogate_keys_are_consecutive(spark):
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=(i * 37) % 500)) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz")
    got = W.assign_surrogate_keys(df, ["ts", "id"], rows_per_partition=37).collect()
    expected = {id_: n for n, (id_, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1)}
    assert {r.id: r.seq for r in got} == expected


def test_resample_copies_previous_row_including_null(spark):
    df = spark.createDataFrame([("i", dt.date(2024, 1, 1), 1.0), ("i", dt.date(2024, 1, 2), None), ("i", dt.date(2024, 1, 5), 3.0)], "k string, d date, v double")
    got = sorted((r.d.day, r.v, r.is_filled) for r in W.resample_ffill(df, "k", "d", ["v"]).collect())
    assert got == [(1, 1.0, False), (2, None, False), (3, None, True), (4, None, True), (5, 3.0, False)]


def test_rolling_mean_needs_full_window(spark):
    df = spark.createDataFrame([("i", d, v) for d, v in enumerate([1.0, 2.0, None, 4.0, 5.0, 6.0])], "k string, d int, v double")
    got = [r.mean_2 for r in sorted(W.rolling_mean(df, "k", "d", "v", [2]).collect(), key=lambda r: r.d)]
    assert got == [None, 1.5, None, None, 4.5, 5.5]


def test_merge_with_a_correction_that_lowers_the_maximum(spark):
    spec = MergeSpec(key="k", ts="ts", order="loaded", batch="b")
    t = dt.datetime
    rows = [
        ("x", t(2024, 1, 20), t(2024, 1, 20), dt.date(2024, 1, 20)),
        ("y", t(2024, 1, 10), t(2024, 1, 20), dt.date(2024, 1, 20)),
        # The event holding the maximum is corrected to an earlier time inside the lookback...
        ("x", t(2024, 1, 18), t(2024, 1, 21), dt.date(2024, 1, 21)),
        # ...so on the third day the cutoff is 3 days before the 18th and this event is kept,
        # although it is older than 3 days before the first maximum.
        ("z", t(2024, 1, 15), t(2024, 1, 22), dt.date(2024, 1, 22)),
        # An old correction outside the lookback is skipped.
        ("y", t(2024, 1, 1), t(2024, 1, 22), dt.date(2024, 1, 22)),
    ]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, loaded timestamp_ntz, b date")
    got = {r.k: r.ts for r in merge_batches(spark, None, df, spec, ["k", "ts"]).collect()}
    assert got == {"x": t(2024, 1, 18), "y": t(2024, 1, 10), "z": t(2024, 1, 15)}


def test_value_counts_shares(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    got = {r.v: (r.n, r.share, r.share_with_null) for r in A.value_counts(df, "v").collect()}
    assert got == {"a": (2, 2 / 3, 0.5), "b": (1, 1 / 3, 0.25), None: (1, None, 0.25)}


def test_field_helpers(spark):
    from quarry.functions.fields import (
        compose_key,
        extract_coordinates,
        flag_any_tag,
        parse_timestamps,
        percent_label,
        range_label_to_number,
        ratio,
        slice_field,
    )

    df = spark.createDataFrame(
        [(1, "123", "01M015", "12 Main St (40.71, -73.99)", "7-10", ["keras", "r"], "8/4/2016 9:52", 5.0, 0.0)],
        "csd int, code string, dbn string, addr string, band string, tags array<string>, t string, a double, b double",
    )
    lat, lon = extract_coordinates("addr")
    r = df.select(
        compose_key([("csd", 2), ("code", 2)]).alias("key"),
        slice_field("dbn", 0, 2).alias("district"),
        slice_field("dbn", 2, 3).alias("borough"),
        slice_field("dbn", -3, -1).alias("tail"),
        lat.alias("lat"),
        lon.alias("lon"),
        range_label_to_number("band", {"7-10": 9}).alias("years"),
        flag_any_tag("tags", ["keras", "cnn"]).alias("dl"),
        parse_timestamps("t", ["yyyy-MM-dd HH:mm", "M/d/yyyy H:mm"]).alias("ts"),
        ratio("a", "b").alias("r0"),
        ratio("a", "b", zero_as_one=True).alias("r1"),
        percent_label(F.lit(12.5)).alias("pct"),
    ).first()
    assert r.key == "01123" and r.district == "01" and r.borough == "M" and r.tail == "01"
    assert (r.lat, r.lon) == (40.71, -73.99)
    assert r.years == 9.0 and r.dl == 1
    assert r.ts == dt.datetime(2016, 8, 4, 9, 52)
    assert r.r0 is None and r.r1 == 5.0 and r.pct == "12.50%"


def test_random_member_assignment_is_stable_and_uniform_enough(spark):
    from quarry.operators.relational import assign_random_member

    events = spark.range(2000).withColumnRenamed("id", "event_id")
    members = spark.createDataFrame([(f"N{i}",) for i in range(5)], "name string")
    out = assign_random_member(events, "event_id", members, "name", 7, "member")
    counts = {r.member: r["count"] for r in out.groupBy("member").count().collect()}
    assert set(counts) == {f"N{i}" for i in range(5)} and min(counts.values()) > 300
    again = assign_random_member(events, "event_id", members, "name", 7, "member")
    assert out.orderBy("event_id").collect() == again.orderBy("event_id").collect()


def test_null_group_keys_form_their_own_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("BUY", 2.0), ("BUY", 4.0), ("BUY", 9.0)], "t string, x double")
    desc = {r.t: (r["count"], r.q50) for r in A.describe_numeric(df, ["x"], "t").collect()}
    assert desc == {None: (2, 2.0), "BUY": (3, 4.0)}
    box = {r.t: r.median for r in A.box_stats(df, "x", "t").collect()}
    assert box == {None: 2.0, "BUY": 4.0}
    hist = A.histogram(df, "x", 10, "t").filter(F.col("t").isNull()).collect()
    assert len(hist) == 10 and sum(r.n for r in hist) == 2
    ct = {r.t: r.median for r in A.central_tendency(df, "x", "t").collect()}
    assert ct == {None: 2.0, "BUY": 4.0}


def test_value_counts_within_groups(spark):
    df = spark.createDataFrame([("x", "a"), ("x", "a"), ("x", None), ("y", "b"), (None, "a")], "g string, v string")
    got = {(r.g, r.v): (r.n, r.share, r.share_with_null) for r in A.value_counts(df, "v", "g").collect()}
    assert got == {("x", "a"): (2, 1.0, 2 / 3), ("x", None): (1, None, 1 / 3), ("y", "b"): (1, 1.0, 1.0), (None, "a"): (1, 1.0, 1.0)}


def test_surrogate_keys_fill_defaults(spark):
    df = spark.createDataFrame([(2, None), (1, "kept")], "id long, note string")
    got = {r.id: (r.seq, r.note, r.source) for r in W.assign_surrogate_keys(df, ["id"], defaults={"note": F.lit("none"), "source": F.lit("load")}).collect()}
    assert got == {1: (1, "kept", "load"), 2: (2, "none", "load")}


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_shuffle_partitions(spark, partitions):
    from table_results import data_dir, rows_of

    from quarry.plans import mart, trading

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        d = data_dir("odd")
        merged = sorted(rows_of(mart.email_events_merge_job(spark, d)), key=lambda r: r[0])
        numbered = sorted(rows_of(trading.number_trades_job(spark, d)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected_merged = sorted(rows_of(mart.email_events_merge_job(spark, d)), key=lambda r: r[0])
    expected_numbered = sorted(rows_of(trading.number_trades_job(spark, d)))
    assert merged == expected_merged and numbered == expected_numbered
