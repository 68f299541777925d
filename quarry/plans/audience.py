"""Who the emails reach: events of both feeds matched to the people of the CRM by address.

Addresses compare without regard to case and are not trimmed; a missing or empty one matches
nobody. Events are counted per address before they meet people, so a person who receives
very many emails costs one row in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import empty_to_null
from quarry.plans.mart import DIM_PERSON_SQL, STAGED_EVENTS_SQL, Mart, stage_email_events

FEEDS = ("email_events", "crm_email_events")


def feed_events(mart: Mart) -> DataFrame:
    """Staged events of both feeds, with the name of their feed and NULL for empty addresses."""
    feeds = [stage_email_events(mart.raw(name)).withColumn("feed", F.lit(name)) for name in FEEDS]
    return feeds[0].unionByName(feeds[1]).withColumn("email", empty_to_null("email"))


def current_events(events: DataFrame) -> DataFrame:
    """The version of each event that landed last."""
    row = F.struct("event_type", "event_ts", "email", "campaign_id")
    return events.groupBy("feed", "event_id").agg(F.max_by(row, "loaded_at").alias("row")).select("feed", "event_id", "row.*")


def _people(dim_person: DataFrame) -> DataFrame:
    return dim_person.withColumn("email", empty_to_null(F.lower("email")))


def person_email_activity(events: DataFrame, dim_person: DataFrame) -> DataFrame:
    """People, opens, clicks and unsubscribes per person type and status.

    An event counts once in a group, however many people of the group share its address.
    """
    group, types = ["person_type", "person_status"], {"opens": "OPEN", "clicks": "CLICK", "unsubscribes": "UNSUBSCRIBE"}
    people = _people(dim_person).select(*group, "email")
    per_address = (
        current_events(events)
        .where(F.col("email").isNotNull() & F.col("event_type").isin(*types.values()))
        .groupBy("email")
        .agg(*[F.count_if(F.col("event_type") == code).alias(name) for name, code in types.items()])
    )
    reached = people.where("email is not null").distinct().join(per_address, "email").select(*group, F.lit(0).alias("persons"), *types)
    counted = people.groupBy(*group).agg(F.count(F.lit(1)).alias("persons")).select(*group, "persons", *[F.lit(0).alias(name) for name in types])
    return counted.unionByName(reached).groupBy(*group).agg(*[F.sum(name).alias(name) for name in ("persons", *types)])


def sends_after_unsubscribe(events: DataFrame, dim_person: DataFrame) -> DataFrame:
    """Every email sent to an address after it had unsubscribed, by an event or in the CRM."""
    current = current_events(events).where("email is not null and event_ts is not null")
    left = current.where("event_type = 'UNSUBSCRIBE'").select("email", F.col("event_ts").alias("unsubscribed_at"))
    left = left.unionByName(_people(dim_person).where("email is not null and unsubscribed_at is not null").select("email", "unsubscribed_at"))
    first = left.groupBy("email").agg(F.min("unsubscribed_at").alias("unsubscribed_at"))
    sends = current.where("event_type = 'SEND'")
    return sends.join(first, "email").where("event_ts > unsubscribed_at").select("feed", "event_id", "email", "campaign_id", "event_ts", "unsubscribed_at")


def campaign_audience_coverage(events: DataFrame, members: DataFrame, dim_person: DataFrame) -> DataFrame:
    """Per campaign: its members, those its emails reached, and recipients who are not members."""
    has_contact = F.col("contact_id").isNotNull()
    distinct_members = members.select(
        "campaign_id",
        F.when(has_contact, "CONTACT").otherwise("LEAD").alias("person_type"),
        F.coalesce("contact_id", "lead_id").alias("person_id"),
    ).distinct()
    steps = {"sent": "SEND", "opened": "OPEN", "clicked": "CLICK"}
    addressed = distinct_members.join(_people(dim_person).select("person_type", "person_id", "email"), ["person_type", "person_id"], "left")
    listed = addressed.select("campaign_id", "email", F.col("person_id").isNotNull().cast("long").alias("members"), *[F.lit(0).alias(s) for s in steps])

    def happened(code: str) -> Column:
        return F.coalesce(F.col("event_type") == code, F.lit(False)).cast("int")

    mailed = events.select("campaign_id", "email", F.lit(0).alias("members"), *[happened(code).alias(s) for s, code in steps.items()])
    both = listed.unionByName(mailed).where("campaign_id <> ''")
    per_address = both.groupBy("campaign_id", "email").agg(F.sum("members").alias("members"), *[F.max(s).alias(s) for s in steps])
    known = F.col("email").isNotNull()
    return per_address.groupBy("campaign_id").agg(
        F.sum("members").alias("members"),
        F.sum(F.when(known, F.col("members")).otherwise(0)).alias("members_with_address"),
        *[F.sum(F.when(known, F.col("members") * F.col(s)).otherwise(0)).alias(f"members_{s}") for s in steps],
        F.count_if(known & (F.col("sent") == 1) & (F.col("members") == 0)).alias("outside_recipients"),
    )


def person_email_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = Mart(spark, data_dir)
    return person_email_activity(feed_events(mart), mart.dim_person())


def sends_after_unsubscribe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = Mart(spark, data_dir)
    return sends_after_unsubscribe(feed_events(mart), mart.dim_person())


def campaign_audience_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = Mart(spark, data_dir)
    return campaign_audience_coverage(feed_events(mart), mart.raw("campaign_members"), mart.dim_person())


_EVENTS_SQL = " UNION ALL ".join(f"SELECT '{feed}' AS feed, * FROM ({STAGED_EVENTS_SQL.replace('FROM email_events', f'FROM {feed}')})" for feed in FEEDS)
_CURRENT_SQL = f"SELECT * FROM ({_EVENTS_SQL}) QUALIFY row_number() OVER (PARTITION BY feed, event_id ORDER BY loaded_at DESC) = 1"

PERSON_EMAIL_ACTIVITY_SQL = f"""
WITH e AS ({_CURRENT_SQL}), p AS ({DIM_PERSON_SQL}),
hits AS (SELECT DISTINCT p.person_type, p.person_status, e.feed, e.event_id, e.event_type
         FROM p JOIN e ON lower(p.email) = e.email AND e.email <> ''),
n AS (SELECT person_type, person_status, count(*) FILTER (WHERE event_type = 'OPEN') AS opens,
        count(*) FILTER (WHERE event_type = 'CLICK') AS clicks, count(*) FILTER (WHERE event_type = 'UNSUBSCRIBE') AS unsubscribes
      FROM hits GROUP BY 1, 2),
g AS (SELECT person_type, person_status, count(*) AS persons FROM p GROUP BY 1, 2)
SELECT g.*, coalesce(opens, 0), coalesce(clicks, 0), coalesce(unsubscribes, 0)
FROM g LEFT JOIN n ON g.person_type = n.person_type AND g.person_status IS NOT DISTINCT FROM n.person_status
"""

SENDS_AFTER_UNSUBSCRIBE_SQL = f"""
WITH e AS ({_CURRENT_SQL}), p AS ({DIM_PERSON_SQL}),
u AS (SELECT email, min(t) AS t FROM (SELECT email, event_ts AS t FROM e WHERE event_type = 'UNSUBSCRIBE'
      UNION ALL SELECT lower(email), unsubscribed_at FROM p) WHERE email <> '' GROUP BY 1)
SELECT feed, event_id, e.email, campaign_id, event_ts, u.t FROM e JOIN u ON e.email = u.email
WHERE event_type = 'SEND' AND event_ts > u.t
"""

CAMPAIGN_AUDIENCE_COVERAGE_SQL = f"""
WITH e AS ({_EVENTS_SQL}), p AS ({DIM_PERSON_SQL}),
ids AS (SELECT campaign_id FROM campaign_members WHERE campaign_id <> '' UNION SELECT campaign_id FROM e WHERE campaign_id <> ''),
m AS (SELECT DISTINCT campaign_id, CASE WHEN contact_id IS NULL THEN 'LEAD' ELSE 'CONTACT' END AS person_type,
        coalesce(contact_id, lead_id) AS person_id FROM campaign_members WHERE contact_id IS NOT NULL OR lead_id IS NOT NULL),
a AS (SELECT m.*, nullif(lower(p.email), '') AS email FROM m LEFT JOIN p USING (person_type, person_id)),
s AS (SELECT DISTINCT campaign_id, email, event_type FROM e WHERE email <> ''),
n AS (SELECT campaign_id, count(*) AS members, count(email) AS members_with_address,
        count(*) FILTER (WHERE (campaign_id, email, 'SEND') IN (SELECT (campaign_id, email, event_type) FROM s)) AS members_sent,
        count(*) FILTER (WHERE (campaign_id, email, 'OPEN') IN (SELECT (campaign_id, email, event_type) FROM s)) AS members_opened,
        count(*) FILTER (WHERE (campaign_id, email, 'CLICK') IN (SELECT (campaign_id, email, event_type) FROM s)) AS members_clicked
      FROM a GROUP BY 1),
o AS (SELECT campaign_id, count(*) AS outside FROM s ANTI JOIN a USING (campaign_id, email) WHERE event_type = 'SEND' GROUP BY 1)
SELECT campaign_id, coalesce(members, 0), coalesce(members_with_address, 0), coalesce(members_sent, 0),
  coalesce(members_opened, 0), coalesce(members_clicked, 0), coalesce(outside, 0)
FROM ids LEFT JOIN n USING (campaign_id) LEFT JOIN o USING (campaign_id)
"""

AUDIENCE_SQL = {
    "person_email_activity": PERSON_EMAIL_ACTIVITY_SQL,
    "sends_after_unsubscribe": SENDS_AFTER_UNSUBSCRIBE_SQL,
    "campaign_audience_coverage": CAMPAIGN_AUDIENCE_COVERAGE_SQL,
}
