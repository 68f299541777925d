"""Engagement reports over the email mart: the per-campaign funnel of distinct
subscribers, each subscriber's last open and click, and the breakdown of bounces by
category and division."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import rate_pct, safe_ratio
from quarry.operators.incremental import batch_cutoffs
from quarry.plans.mart import AS_OF, EVENT_SPEC, Mart, event_batches

FUNNEL_STEPS = [("sent", "SEND"), ("delivered", "DELIVERED"), ("opened", "OPEN"), ("clicked", "CLICK")]


def campaign_engagement_funnel(fact: DataFrame) -> DataFrame:
    """Per campaign: distinct subscribers reaching each step and the step-to-step rates.

    Distinct counts are planned by Spark as two aggregation phases, the first keyed by
    (campaign, subscriber), so a campaign with many subscribers is spread over tasks.
    """
    t = F.col("event_type")
    counts = fact.groupBy("campaign_id").agg(
        *[F.count_distinct(F.when(t == code, F.col("subscriber_key"))).alias(name) for name, code in FUNNEL_STEPS]
    )
    return counts.select(
        "campaign_id",
        *[name for name, _ in FUNNEL_STEPS],
        rate_pct("delivered", "sent").alias("delivered_pct"),
        rate_pct("opened", "delivered").alias("open_pct"),
        rate_pct("clicked", "opened").alias("click_pct"),
    )


def bounce_reason_summary(stg_events: DataFrame) -> DataFrame:
    """Staged bounce rows per bounce category and division, with their share of all bounces."""
    bounces = stg_events.filter(F.col("event_type") == "BOUNCE")
    counts = bounces.groupBy("bounce_category", "division").agg(F.count(F.lit(1)).alias("bounces"))
    total = counts.select(F.sum("bounces")).scalar()
    return counts.withColumn("share", safe_ratio(F.col("bounces"), total))


def subscriber_last_activity(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Per subscriber: latest open and click up to the as-of date and the whole days since.

    Events after the as-of date are ignored; a subscriber with neither stays out.
    """
    t = F.col("event_type")
    cutoff = F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")
    recent = fact.filter(F.col("subscriber_key").isNotNull() & (F.col("event_ts") < cutoff) & t.isin("OPEN", "CLICK"))
    last = recent.groupBy("subscriber_key").agg(
        F.max(F.when(t == "OPEN", F.col("event_ts"))).alias("last_open_ts"),
        F.max(F.when(t == "CLICK", F.col("event_ts"))).alias("last_click_ts"),
    )
    day = F.lit(as_of)
    return last.select(
        "subscriber_key",
        "last_open_ts",
        "last_click_ts",
        F.datediff(day, F.to_date("last_open_ts")).alias("days_since_open"),
        F.datediff(day, F.to_date("last_click_ts")).alias("days_since_click"),
    )


def subscriber_last_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscriber_last_activity(Mart(spark, data_dir).email_events_merge(), AS_OF)


def late_event_report(spark: SparkSession, stg_events: DataFrame) -> DataFrame:
    """Per landing day: rows landed, and rows the merge leaves out because their event time
    is older than the lookback allows or missing."""
    batches = event_batches(stg_events)
    cutoffs = batch_cutoffs(spark, None, batches, EVENT_SPEC)
    schema = "landing_date date, _max_before timestamp_ntz"
    # One row per landing day.
    cut = spark.createDataFrame(cutoffs, schema)
    lookback = F.make_dt_interval(F.lit(EVENT_SPEC.lookback.days), F.lit(0), F.lit(0), F.lit(EVENT_SPEC.lookback.seconds))
    joined = batches.join(F.broadcast(cut), "landing_date")
    active = F.col("_max_before").isNotNull()
    return joined.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(active & F.col("event_ts").isNotNull() & (F.col("event_ts") < F.col("_max_before") - lookback)).alias("skipped_late"),
        F.count_if(active & F.col("event_ts").isNull()).alias("skipped_without_time"),
    )


def late_event_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_event_report(spark, Mart(spark, data_dir).stage_email_events())


def campaign_engagement_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_engagement_funnel(Mart(spark, data_dir).email_events_merge())


def bounce_reason_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounce_reason_summary(Mart(spark, data_dir).stage_email_events())


def _rate(a: str, b: str) -> str:
    return f"CASE WHEN {b} = 0 THEN NULL ELSE ((20000 * {a} + {b}) // (2 * {b})) / 100.0 END"


def _funnel_sql() -> str:
    from quarry.plans.mart import EVENT_FACT_SQL

    steps = ",\n  ".join(f"count(DISTINCT CASE WHEN event_type = '{code}' THEN subscriber_key END) AS {name}" for name, code in FUNNEL_STEPS)
    return f"""
WITH c AS (SELECT campaign_id,
  {steps}
FROM ({EVENT_FACT_SQL}) GROUP BY campaign_id)
SELECT *, {_rate('delivered', 'sent')} AS delivered_pct, {_rate('opened', 'delivered')} AS open_pct,
  {_rate('clicked', 'opened')} AS click_pct FROM c
"""


CAMPAIGN_ENGAGEMENT_FUNNEL_SQL = _funnel_sql()

BOUNCE_REASON_SUMMARY_SQL = """
SELECT bounce_category, division, count(*) AS bounces, count(*) / sum(count(*)) OVER () AS share
FROM email_events WHERE upper(event_type) = 'BOUNCE' GROUP BY 1, 2
"""

def _last_activity_sql() -> str:
    from quarry.plans.mart import EVENT_FACT_SQL

    return f"""
WITH l AS (SELECT subscriber_key, max(event_ts) FILTER (WHERE event_type = 'OPEN') AS last_open_ts,
             max(event_ts) FILTER (WHERE event_type = 'CLICK') AS last_click_ts
           FROM ({EVENT_FACT_SQL}) WHERE subscriber_key IS NOT NULL AND event_ts < TIMESTAMP '2025-01-01'
             AND event_type IN ('OPEN', 'CLICK') GROUP BY 1)
SELECT subscriber_key, last_open_ts, last_click_ts,
  CAST(DATE '2024-12-31' - CAST(last_open_ts AS DATE) AS INTEGER) AS days_since_open,
  CAST(DATE '2024-12-31' - CAST(last_click_ts AS DATE) AS INTEGER) AS days_since_click
FROM l
"""


SUBSCRIBER_LAST_ACTIVITY_SQL = _last_activity_sql()

def _late_sql() -> str:
    from quarry.plans.mart import STAGED_EVENTS_SQL

    return f"""
WITH b AS (SELECT *, CAST(loaded_at AS DATE) AS landing_date FROM ({STAGED_EVENTS_SQL})),
m AS (SELECT landing_date, max(event_ts) AS mx FROM b GROUP BY 1),
c AS (SELECT landing_date, max(mx) OVER (ORDER BY landing_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM m)
SELECT landing_date, count(*) AS rows,
  count(*) FILTER (WHERE before IS NOT NULL AND event_ts IS NOT NULL AND event_ts < before - INTERVAL 3 DAY) AS skipped_late,
  count(*) FILTER (WHERE before IS NOT NULL AND event_ts IS NULL) AS skipped_without_time
FROM b JOIN c USING (landing_date) GROUP BY 1
"""


LATE_EVENT_REPORT_SQL = _late_sql()

ENGAGEMENT_SQL = {
    "late_event_report": LATE_EVENT_REPORT_SQL,
    "subscriber_last_activity": SUBSCRIBER_LAST_ACTIVITY_SQL,
    "campaign_engagement_funnel": CAMPAIGN_ENGAGEMENT_FUNNEL_SQL,
    "bounce_reason_summary": BOUNCE_REASON_SUMMARY_SQL,
}
