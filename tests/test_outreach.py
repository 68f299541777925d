"""Person profiles against plain Python, credited responses against SQL, and the fairness of test mailings."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import sqrt

import pytest
from table_results import assert_same_rows, compare_with_sql, data_dir, rows_of

from quarry.plans.audience import current_events, feed_events
from quarry.plans.mart import Mart
from quarry.plans.outreach import (
    RESPONSE_ATTRIBUTION_SQL,
    assign_test_campaigns,
    assign_test_campaigns_job,
    person_profile_job,
    response_attribution,
    response_attribution_job,
)
from quarry.plans.people import unified_people_job


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_profiles_equal_plain_python(spark, folder):
    mart = Mart(spark, data_dir(folder))
    master = {(r.person_type, r.person_id): (r.master_type, r.master_id, r.records) for r in unified_people_job(spark, data_dir(folder)).collect()}
    owner, left, campaigns, events = {}, set(), defaultdict(set), defaultdict(list)
    for r in mart.dim_person().collect():
        person = master[r.person_type, r.person_id]
        if r.email:
            owner[r.email.lower()] = person
        if r.unsubscribed_at is not None:
            left.add(person)
    for r in mart.raw("campaign_members").collect():
        person = master.get(("LEAD", r.lead_id) if r.contact_id is None else ("CONTACT", r.contact_id))
        if r.campaign_id and person:
            campaigns[person].add(r.campaign_id)
    for r in current_events(feed_events(mart)).collect():
        if r.email in owner:
            events[owner[r.email]].append((r.event_type, r.event_ts))
    expected = []
    for person in set(master.values()):
        kinds = Counter(kind for kind, _ in events[person])
        engaged = [at for kind, at in events[person] if kind in ("OPEN", "CLICK") and at is not None]
        expected.append((*person, len(campaigns[person]), kinds["SEND"], kinds["OPEN"], kinds["CLICK"], max(engaged, default=None), person in left or kinds["UNSUBSCRIBE"] > 0))
    assert_same_rows(rows_of(person_profile_job(spark, data_dir(folder))), expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_credited_responses_equal_sql(spark, folder):
    compare_with_sql(response_attribution_job(spark, data_dir(folder)), data_dir(folder), RESPONSE_ATTRIBUTION_SQL)


def test_the_latest_touch_before_a_response_gets_the_credit(spark):
    def at(hour: int) -> str:
        return f"2024-01-01 {hour:02}:00:00"

    people = spark.createDataFrame([("CONTACT", "1", "A@x"), ("LEAD", "1", "b@x"), ("LEAD", "2", "")], "person_type string, person_id string, email string")
    members = spark.createDataFrame(
        [("m1", "c", "1", None, True, at(5)), ("m1", "c", "1", None, True, at(5)), ("m2", "c", None, "1", True, at(5)), ("m3", None, None, "2", True, at(5)), ("m4", "c", "1", None, False, at(9)), ("m5", "c", "9", None, True, at(9))],
        "campaign_member_id string, campaign_id string, contact_id string, lead_id string, has_responded boolean, updated_at string",
    ).withColumn("updated_at", _time("updated_at"))
    events = spark.createDataFrame(
        [("OPEN", at(4), "a@x", "z"), ("CLICK", at(5), "a@x", None), ("OPEN", at(5), "a@x", "y"), ("OPEN", at(5), "a@x", "x"), ("OPEN", at(6), "a@x", "a"), ("SEND", at(5), "b@x", "a"), ("OPEN", at(6), "b@x", "a")],
        "event_type string, event_ts string, email string, campaign_id string",
    ).withColumn("event_ts", _time("event_ts"))
    found = {r.campaign_member_id: (r.credited_campaign_id, r.touched_at and r.touched_at.hour) for r in response_attribution(members, people, events).collect()}
    assert found == {"m1": ("x", 5), "m2": (None, None), "m3": (None, None), "m5": (None, None)}


def _time(column: str):
    from pyspark.sql import functions as F

    return F.col(column).cast("timestamp_ntz")


def test_test_mailings_are_fair_and_repeatable(spark):
    mart = Mart(spark, data_dir("sf0.01"))
    picks = rows_of(assign_test_campaigns_job(spark, data_dir("sf0.01")))
    people = [(r.person_type, r.person_id) for r in mart.dim_person().collect() if r.email and not r.is_unsubscribed]
    candidates = {r.campaign_id for r in mart.raw("campaigns").collect()}
    assert sorted(p[:2] for p in picks) == sorted(people)
    for group in (picks, [p for p in picks if p[0] == "LEAD"], [p for p in picks if p[0] == "CONTACT"]):
        fair, counts = len(group) / len(candidates), Counter(p[2] for p in group)
        assert set(counts) <= candidates
        assert all(abs(counts[c] - fair) <= 6 * sqrt(fair) + 6 for c in candidates)
    again = assign_test_campaigns(mart.dim_person().repartition(7), mart.raw("campaigns").repartition(3))
    assert sorted(rows_of(again)) == sorted(picks)
    other = assign_test_campaigns(mart.dim_person(), mart.raw("campaigns"), seed=43)
    assert sorted(rows_of(other)) != sorted(picks)
    with pytest.raises(ValueError, match="no campaign"):
        assign_test_campaigns(mart.dim_person(), mart.raw("campaigns").limit(0))
