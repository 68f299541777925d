"""What marketing asks about people: one profile per person, what made them respond, and test mailings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import empty_to_null
from quarry.operators.relational import assign_random_member
from quarry.plans.audience import _CURRENT_SQL, current_events, feed_events
from quarry.plans.mart import DIM_PERSON_SQL, Mart
from quarry.plans.people import unified_people

PERSON = ["person_type", "person_id"]
MASTER = ["master_type", "master_id"]


def _member_person() -> list[Column]:
    """The person that a campaign membership names: its contact, or its lead where it has none."""
    return [F.when(F.col("contact_id").isNotNull(), "CONTACT").otherwise("LEAD").alias("person_type"), F.coalesce("contact_id", "lead_id").alias("person_id")]


def person_profile(people: DataFrame, dim_person: DataFrame, members: DataFrame, events: DataFrame) -> DataFrame:
    """One row per real person, over all of its CRM records.

    ``people`` names the master of every record, as ``unified_people`` returns it; ``events`` holds the
    current version of each event. Records that share an address are one person, so every address, and
    with it every event, belongs to one person only.
    """
    records = dim_person.select(*PERSON, empty_to_null(F.lower("email")).alias("email"), F.col("unsubscribed_at").isNotNull().alias("left"))
    records = people.join(records, PERSON)
    per_person = records.groupBy(*MASTER).agg(F.max("records").alias("records"), F.max("left").alias("left"))

    joined = members.where("campaign_id <> ''").select("campaign_id", *_member_person()).distinct().join(people.select(*PERSON, *MASTER), PERSON)
    campaigns = joined.select(*MASTER, "campaign_id").distinct().groupBy(*MASTER).agg(F.count(F.lit(1)).alias("campaigns"))

    kind = F.col("event_type")
    per_address = events.where("email is not null").groupBy("email").agg(
        *[F.count_if(kind == code).alias(name) for name, code in (("sends", "SEND"), ("opens", "OPEN"), ("clicks", "CLICK"), ("leaves", "UNSUBSCRIBE"))],
        F.max(F.when(kind.isin("OPEN", "CLICK"), F.col("event_ts"))).alias("last_engaged_at"),
    )
    engaged = records.where("email is not null").select(*MASTER, "email").distinct().join(per_address, "email").groupBy(*MASTER).agg(
        *[F.sum(name).alias(name) for name in ("sends", "opens", "clicks", "leaves")], F.max("last_engaged_at").alias("last_engaged_at")
    )
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("campaigns", "sends", "opens", "clicks")]
    return per_person.join(campaigns, MASTER, "left").join(engaged, MASTER, "left").select(
        *MASTER, "records", *counts, "last_engaged_at", (F.col("left") | (F.coalesce("leaves", F.lit(0)) > 0)).alias("is_unsubscribed")
    )


def response_attribution(members: DataFrame, dim_person: DataFrame, events: DataFrame) -> DataFrame:
    """The last open or click of each person before it responded to a campaign.

    A response without an address, a time or an earlier touch stays, with nothing credited. Responses
    and touches of an address are put in one order of time, so no response meets all touches.
    """
    answered = members.where("has_responded").distinct().select("campaign_member_id", "campaign_id", F.col("updated_at").alias("at"), *_member_person())
    addresses = dim_person.select(*PERSON, empty_to_null(F.lower("email")).alias("email")).groupBy(*PERSON).agg(F.min("email").alias("email"))
    answered = answered.join(addresses, PERSON, "left").select("email", "at", "campaign_member_id", "campaign_id")
    can_match = F.col("email").isNotNull() & F.col("at").isNotNull()

    # min leaves out NULL, so a touch without a campaign is credited only if it is alone at its time
    touches = events.where("event_type in ('OPEN', 'CLICK') and email is not null and event_ts is not null")
    touches = touches.groupBy("email", F.col("event_ts").alias("at")).agg(F.min("campaign_id").alias("credited"))
    touches = touches.select("email", "at", F.struct(F.col("credited").alias("campaign_id"), "at").alias("touch"))
    line = answered.where(can_match).withColumn("is_response", F.lit(1)).unionByName(touches.withColumn("is_response", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy("email").orderBy("at", "is_response").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = line.withColumn("touch", F.last("touch", ignorenulls=True).over(so_far)).where("is_response = 1")
    out = credited.unionByName(answered.where(~can_match), allowMissingColumns=True)
    return out.select("campaign_member_id", "campaign_id", F.col("touch.campaign_id").alias("credited_campaign_id"), F.col("touch.at").alias("touched_at"))


def assign_test_campaigns(dim_person: DataFrame, campaigns: DataFrame, seed: int = 42) -> DataFrame:
    """One random campaign for everybody who has an address and is not unsubscribed.

    The pick depends on the seed, the person and the set of campaigns only. Fails without a campaign.
    """
    candidates = campaigns.where("campaign_id is not null").select("campaign_id").distinct()
    if candidates.isEmpty():
        raise ValueError("there is no campaign to assign")
    recipients = dim_person.where("email <> '' and not coalesce(is_unsubscribed, false)").select(*PERSON, F.concat_ws(":", *PERSON).alias("person"))
    return assign_random_member(recipients, "person", candidates, "campaign_id", seed, "campaign_id").select(*PERSON, "campaign_id")


def person_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = Mart(spark, data_dir)
    people = unified_people(mart.raw("contacts"), mart.raw("leads"))
    return person_profile(people, mart.dim_person(), mart.raw("campaign_members"), current_events(feed_events(mart)))


def response_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = Mart(spark, data_dir)
    return response_attribution(mart.raw("campaign_members"), mart.dim_person(), current_events(feed_events(mart)))


def assign_test_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = Mart(spark, data_dir)
    return assign_test_campaigns(mart.dim_person(), mart.raw("campaigns"))


RESPONSE_ATTRIBUTION_SQL = f"""
WITH e AS ({_CURRENT_SQL}), p AS (SELECT DISTINCT person_type, person_id, nullif(lower(email), '') AS email FROM ({DIM_PERSON_SQL})),
r AS (SELECT DISTINCT * FROM campaign_members WHERE has_responded),
m AS (SELECT r.*, p.email FROM r LEFT JOIN p ON p.person_type = CASE WHEN contact_id IS NULL THEN 'LEAD' ELSE 'CONTACT' END AND p.person_id = coalesce(contact_id, lead_id)),
t AS (SELECT m.campaign_member_id, e.campaign_id, e.event_ts FROM m JOIN e ON m.email = e.email AND e.event_ts <= m.updated_at AND e.event_type IN ('OPEN', 'CLICK')
      QUALIFY row_number() OVER (PARTITION BY m.campaign_member_id ORDER BY e.event_ts DESC, e.campaign_id ASC NULLS LAST) = 1)
SELECT m.campaign_member_id, m.campaign_id, t.campaign_id, t.event_ts FROM m LEFT JOIN t USING (campaign_member_id)
"""

OUTREACH_SQL = {"response_attribution": RESPONSE_ATTRIBUTION_SQL}
