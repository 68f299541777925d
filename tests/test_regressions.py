"""Cases that once gave wrong rows: missing values, odd characters, large counts, split batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.dates import lenient_date, lenient_timestamp, unpadded_us_timestamp
from quarry.functions.numeric import rate_pct
from quarry.functions.text import tokenize
from quarry.operators.incremental import DatedFact
from quarry.operators.relational import cascade_delete
from quarry.operators.windows import assign_surrogate_keys, keep_best_per_key
from quarry.plans import mart
from quarry.sources.schemas import RAW_EMAIL_EVENTS


def test_cascade_delete_keeps_rows_without_a_parent_once(spark):
    parents = spark.createDataFrame([(1, "x"), (2, "y")], "id int, country string")
    children = spark.createDataFrame([(10, 1), (11, 2), (12, None)], "child int, id int")
    _, _, remaining = cascade_delete(parents, [(children, "id", "id")], F.col("country") == "x")
    assert sorted(r.child for r in remaining[1].collect()) == [11, 12]


def test_a_missing_score_never_wins(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", 5, 2), ("b", None, 3)], "k string, score int, id int")
    assert {r.k: r.id for r in keep_best_per_key(rows, "k", [("score", False)]).collect()} == {"a": 2, "b": 3}


def test_rates_of_large_counts_are_exact(spark):
    pairs = [(10**12 + 7 * i * i, 3 * 10**12 + 11 * i + 1) for i in range(500)]
    got = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a long, b long").select("i", rate_pct("a", "b").alias("r")).collect()
    assert all(r.r == (20000 * pairs[r.i][0] + pairs[r.i][1]) // (2 * pairs[r.i][1]) / 100 for r in got)


def test_text_is_split_before_it_is_lowered(spark):
    row = spark.createDataFrame([("İstanbul Ok",)], "t string").select(tokenize("t").alias("t")).first()
    assert len(row.t) == 2 and row.t[1] == "ok"


def test_times_with_a_trailing_line_break_are_no_times(spark):
    row = spark.createDataFrame([("2024-01-05\n", "8/4/2016 9:52\n")], "a string, b string")
    assert list(row.select(lenient_date("a"), lenient_timestamp("a"), unpadded_us_timestamp("b")).first()) == [None] * 3


def test_numbers_have_no_gaps_over_many_large_ranges(spark):
    rows = spark.range(300_000, numPartitions=8).select(F.xxhash64("id").alias("t"), "id")
    got = assign_surrogate_keys(rows, ["t", "id"], rows_per_partition=5000)
    assert got.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq")).first()[:] == (1, 300_000, 300_000)


@pytest.mark.parametrize("swap", [False, True])
def test_a_day_in_two_files_gives_the_same_fact(spark, tmp_path, swap):
    def event(eid, ts, day, hour, unique="true"):  # made-up email events
        row = dict.fromkeys(RAW_EMAIL_EVENTS.fieldNames())
        return row | {"event_id": eid, "event_type": "OPEN", "event_ts": ts, "is_unique": unique, "loaded_at": dt.datetime(2024, 5, day, hour)}

    first = [event("a", "2024-05-01 08:00:00", 1, 9), event("b", "2024-05-01 08:00:00", 1, 9)]
    early = [event("a", "2024-05-01 08:00:00", 2, 9, "false"), event("c", "2024-05-02 08:00:00", 2, 9)]
    late = [event("a", "2024-05-01 08:00:00", 2, 11), event("d", "2024-04-28 09:00:00", 2, 11)]

    def staged(rows):
        return mart.event_batches(mart.stage_email_events(spark.createDataFrame(rows, RAW_EMAIL_EVENTS)))

    for file in (first, *((late, early) if swap else (early, late)), late):
        # a new object each time, as after a restart; the last file comes a second time
        fact = DatedFact(spark, str(tmp_path / "fact"), mart.EVENT_SPEC)
        fact.merge(staged(file), mart.FACT_COLUMNS)
    assert fact.loads().count() == 2
    DatedFact(spark, str(tmp_path / "whole"), mart.EVENT_SPEC).merge(staged(first + early + late), mart.FACT_COLUMNS)
    split, whole = (DatedFact(spark, str(tmp_path / name), mart.EVENT_SPEC).read() for name in ("fact", "whole"))
    assert sorted(map(str, split.collect())) == sorted(map(str, whole.collect()))


def test_a_batch_rewrites_only_its_dates_and_a_file_of_an_older_day_counts(spark, tmp_path):
    def staged(*events):  # made-up email events: id, event time, landing day
        rows = [dict.fromkeys(RAW_EMAIL_EVENTS.fieldNames()) | {"event_id": e, "event_type": "OPEN", "event_ts": ts, "loaded_at": dt.datetime(2024, 5, day, 12)} for e, ts, day in events]
        return mart.event_batches(mart.stage_email_events(spark.createDataFrame(rows, RAW_EMAIL_EVENTS)))

    def files(date):
        return {p.name for p in (tmp_path / "rows" / f"event_date={date}").glob("part-*")}

    fact = DatedFact(spark, str(tmp_path), mart.EVENT_SPEC)
    fact.merge(staged(("a", "2024-04-30 08:00:00", 1), ("b", "2024-05-01 08:00:00", 1)), mart.FACT_COLUMNS)
    first = files("2024-04-30")
    fact.merge(staged(("b", "2024-05-02 08:00:00", 3), ("c", "2024-05-03 08:00:00", 3)), mart.FACT_COLUMNS)
    assert files("2024-04-30") == first
    # b has left 1 May; a file of 2 May comes late, with an old version of b
    fact.merge(staged(("d", "2024-05-01 09:00:00", 2), ("b", "2024-05-01 08:30:00", 2)), mart.FACT_COLUMNS)
    assert files("2024-04-30") == first
    got = {r.event_id: str(r.event_ts) for r in fact.read().collect()}
    assert got == {"a": "2024-04-30 08:00:00", "b": "2024-05-02 08:00:00", "c": "2024-05-03 08:00:00", "d": "2024-05-01 09:00:00"}


def test_a_merge_names_its_dates_and_only_their_files_are_read_for_the_metrics(spark, tmp_path):
    def staged(*events):  # made-up email events: id, event time, landing day
        rows = [dict.fromkeys(RAW_EMAIL_EVENTS.fieldNames()) | {"event_id": e, "event_type": "OPEN", "event_ts": ts, "loaded_at": dt.datetime(2024, 5, day, 12)} for e, ts, day in events]
        return mart.event_batches(mart.stage_email_events(spark.createDataFrame(rows, RAW_EMAIL_EVENTS)))

    fact = DatedFact(spark, str(tmp_path), mart.EVENT_SPEC)
    fact.merge(staged(("a", "2024-04-30 08:00:00", 1), ("b", "2024-05-01 08:00:00", 1), ("e", "no time", 1)), mart.FACT_COLUMNS)
    changed = fact.merge(staged(("b", "2024-05-02 08:00:00", 3), ("a", "2024-04-30 08:00:00", 3)), mart.FACT_COLUMNS)
    assert sorted(changed) == [dt.date(2024, 5, 1), dt.date(2024, 5, 2)]
    folders = {file.split("/")[-2] for file in fact.files(dates=[*changed, None]).inputFiles()}
    assert folders == {"event_date=2024-05-01", "event_date=2024-05-02", "event_date=__HIVE_DEFAULT_PARTITION__"}
