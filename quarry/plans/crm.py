"""Cleaning and profiling jobs over the CRM and email-platform exports.

Each ``*_job(spark, data_dir)`` reads raw tables of ``data_dir`` and returns one result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import calendar_fields, first_year, lenient_date, lenient_timestamp, lower_email, phone_digits
from quarry.functions.text import empty_to_null
from quarry.operators.aggregates import describe_categorical, duplicate_keys, profile_table, value_counts
from quarry.operators.cleaning import non_null_counts, recode, top_value_shares
from quarry.operators.ordering import slice_rows
from quarry.operators.relational import union_sources
from quarry.operators.windows import keep_best_per_key
from quarry.plans.mart import stage_contacts
from quarry.tables import read_table

# Lead-source labels and the channel code each maps to (exact, case-sensitive).
LEAD_SOURCE_CHANNELS = {"Web": "web", "Referral": "referral", "Event": "event", "Paid Search": "paid", "Partner": "partner"}
CATEGORICAL_CAMPAIGN_COLUMNS = ["division", "campaign_type", "status", "utm_medium", "journey_name"]


def clean_contact_fields(df: DataFrame, id_col: str) -> DataFrame:
    """Empty to NULL, lower-case email, digits-only phone; text is not trimmed."""
    return df.select(
        F.col(id_col).alias("id"),
        lower_email("email").alias("email"),
        phone_digits("phone").alias("phone_digits"),
        empty_to_null("first_name").alias("first_name"),
        empty_to_null("last_name").alias("last_name"),
    )


def clean_contact_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    contacts = clean_contact_fields(read_table(spark, data_dir, "contacts"), "contact_id")
    leads = clean_contact_fields(read_table(spark, data_dir, "leads"), "lead_id")
    out = union_sources([(contacts, "contact"), (leads, "lead")])
    return out.select("source", "id", "email", "phone_digits", "first_name", "last_name")


def duplicate_contact_emails_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses (ignoring case) held by more than one staged contact."""
    staged = stage_contacts(read_table(spark, data_dir, "contacts")).filter(F.col("email").isNotNull() & (F.col("email") != ""))
    return duplicate_keys(staged.select("email"), "email").select("email", "n", "surplus")


def keep_latest_contact_per_email_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One contact per lower-cased email: latest updated_at, smallest id on a tie."""
    contacts = read_table(spark, data_dir, "contacts").select(
        F.lower("email").alias("email"), "contact_id", "updated_at"
    ).filter(F.col("email").isNotNull() & (F.col("email") != ""))
    return keep_best_per_key(contacts, "email", [("updated_at", False), ("contact_id", True)]).select("email", "contact_id", "updated_at")


def profile_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_table(read_table(spark, data_dir, "contacts"))


def describe_categorical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_categorical(read_table(spark, data_dir, "campaigns"), CATEGORICAL_CAMPAIGN_COLUMNS)


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(read_table(spark, data_dir, "email_events"), "division")


def drop_constant_campaign_columns_job(spark: SparkSession, data_dir: str, max_share: float = 0.95) -> DataFrame:
    """Campaign columns whose most frequent value (NULL included) holds at least ``max_share`` of rows."""
    shares = top_value_shares(read_table(spark, data_dir, "campaigns"))
    return shares.filter(F.col("top_share") >= max_share)


def drop_sparse_member_columns_job(spark: SparkSession, data_dir: str, min_non_null: int = 500) -> DataFrame:
    """Member columns with their non-NULL counts and whether they reach ``min_non_null``."""
    counts = non_null_counts(read_table(spark, data_dir, "campaign_members"))
    return counts.select("column_name", "non_null", (F.col("non_null") >= min_non_null).alias("kept"))


def recode_lead_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    leads = read_table(spark, data_dir, "leads")
    return leads.select(
        "lead_id",
        recode("lead_source", LEAD_SOURCE_CHANNELS, "null").alias("channel"),
        recode("lead_source", LEAD_SOURCE_CHANNELS, "keep").alias("channel_or_raw"),
    )


def extract_campaign_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    campaigns = read_table(spark, data_dir, "campaigns")
    return campaigns.select("campaign_id", "campaign_name", first_year("campaign_name").alias("year"))


def flag_quota_bounces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce rows flagged when the reason contains ``quota`` or ``exceeded`` (case-sensitive)."""
    events = read_table(spark, data_dir, "email_events").filter(F.upper("event_type") == "BOUNCE")
    return events.select("event_id", "loaded_at", F.col("bounce_reason").rlike("quota|exceeded").alias("flag"))


def page_of_campaigns_job(spark: SparkSession, data_dir: str, first: int = 11, last: int = 20) -> DataFrame:
    """Positions ``first`` to ``last`` (1-based) by start date (missing last), id, update text."""
    raw = read_table(spark, data_dir, "campaigns")
    staged = raw.select("campaign_id", lenient_date("start_date").alias("start_date"), F.col("updated_at").alias("_updated_text"))
    order = [F.col("start_date").asc_nulls_last(), F.col("campaign_id").asc_nulls_last(), F.col("_updated_text").asc_nulls_last()]
    page = slice_rows(staged, order, first - 1, last, position="position")
    return page.select("position", "campaign_id", "start_date")


def event_calendar_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "email_events")
    ts = lenient_timestamp("event_ts")
    fields = calendar_fields(ts)
    return events.select("event_id", "loaded_at", *[expr.alias(name) for name, expr in fields.items()])


# ---------------------------------------------------------------- DuckDB statements of the results, for tests

_CONTACT_COLUMNS = [
    ("contact_id", "string"), ("account_id", "string"), ("email", "string"), ("phone", "string"),
    ("first_name", "string"), ("last_name", "string"), ("lifecycle_stage", "string"), ("opt_in_status", "string"),
    ("unsubscribed_at", "timestamp_ntz"), ("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"),
]
_CAMPAIGN_COLUMNS = [
    "campaign_id", "campaign_name", "division", "campaign_type", "start_date", "end_date", "status", "created_at",
    "updated_at", "utm_source", "utm_medium", "utm_campaign", "journey_name",
]
_MEMBER_COLUMNS = [
    "campaign_member_id", "campaign_id", "member_type", "lead_id", "contact_id", "status", "has_responded",
    "created_at", "updated_at",
]

CLEAN_CONTACT_FIELDS_SQL = r"""
SELECT 'contact' AS source, contact_id AS id, lower(nullif(email, '')) AS email,
  CASE WHEN phone IS NULL OR phone = '' THEN NULL ELSE regexp_replace(phone, '[^0-9]', '', 'g') END AS phone_digits,
  nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name FROM contacts
UNION ALL
SELECT 'lead', lead_id, lower(nullif(email, '')),
  CASE WHEN phone IS NULL OR phone = '' THEN NULL ELSE regexp_replace(phone, '[^0-9]', '', 'g') END,
  nullif(first_name, ''), nullif(last_name, '') FROM leads
"""

DUPLICATE_CONTACT_EMAILS_SQL = """
SELECT lower(email) AS email, count(*) AS n, count(*) - 1 AS surplus FROM contacts
WHERE email IS NOT NULL AND email <> '' GROUP BY 1 HAVING count(*) > 1
"""

KEEP_LATEST_CONTACT_PER_EMAIL_SQL = """
SELECT lower(email) AS email, contact_id, updated_at FROM contacts WHERE email IS NOT NULL AND email <> ''
QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY updated_at DESC, contact_id) = 1
"""

PROFILE_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i} AS position, '{t}' AS data_type, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS row_count FROM contacts"
    for i, (c, t) in enumerate(_CONTACT_COLUMNS)
)

DESCRIBE_CATEGORICAL_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, (SELECT count({c}) FROM campaigns) AS count,
  (SELECT count(DISTINCT {c}) FROM campaigns) AS "unique",
  (SELECT {c} FROM campaigns WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT count(*) FROM campaigns WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS freq"""
    for c in CATEGORICAL_CAMPAIGN_COLUMNS
)

VALUE_COUNTS_SQL = """
SELECT division, count(*) AS n,
  CASE WHEN division IS NULL THEN NULL ELSE count(*) / sum(count(*)) FILTER (WHERE division IS NOT NULL) OVER () END AS share,
  count(*) / sum(count(*)) OVER () AS share_with_null
FROM email_events GROUP BY division
"""

DROP_CONSTANT_CAMPAIGN_COLUMNS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (SELECT max(n) FROM (SELECT count(*) AS n FROM campaigns GROUP BY {c})) / "
    f"(SELECT count(*) FROM campaigns) AS top_share"
    for c in _CAMPAIGN_COLUMNS
) + "\n) WHERE top_share >= 0.95"

DROP_SPARSE_MEMBER_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count({c}) >= 500 AS kept FROM campaign_members"
    for c in _MEMBER_COLUMNS
)

RECODE_LEAD_SOURCE_SQL = """
SELECT lead_id,
  CASE lead_source WHEN 'Web' THEN 'web' WHEN 'Referral' THEN 'referral' WHEN 'Event' THEN 'event'
    WHEN 'Paid Search' THEN 'paid' WHEN 'Partner' THEN 'partner' END AS channel,
  coalesce(CASE lead_source WHEN 'Web' THEN 'web' WHEN 'Referral' THEN 'referral' WHEN 'Event' THEN 'event'
    WHEN 'Paid Search' THEN 'paid' WHEN 'Partner' THEN 'partner' END, lead_source) AS channel_or_raw
FROM leads
"""

EXTRACT_CAMPAIGN_YEAR_SQL = r"""
SELECT campaign_id, campaign_name, CAST(nullif(regexp_extract(campaign_name, '(\d{4})', 1), '') AS INTEGER) AS year
FROM campaigns
"""

FLAG_QUOTA_BOUNCES_SQL = """
SELECT event_id, loaded_at, regexp_matches(bounce_reason, 'quota|exceeded') AS flag
FROM email_events WHERE upper(event_type) = 'BOUNCE'
"""

PAGE_OF_CAMPAIGNS_SQL = r"""
WITH s AS (
  SELECT campaign_id, updated_at,
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(start_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(start_date, '%m/%d/%Y')::DATE END AS start_date
  FROM campaigns),
n AS (SELECT CAST(row_number() OVER (ORDER BY start_date ASC NULLS LAST, campaign_id ASC NULLS LAST, updated_at ASC NULLS LAST) AS INTEGER) AS position,
        campaign_id, start_date FROM s)
SELECT * FROM n WHERE position BETWEEN 11 AND 20
"""

EVENT_CALENDAR_FIELDS_SQL = r"""
WITH e AS (
  SELECT event_id, loaded_at,
    CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?')
         THEN try_cast(event_ts AS TIMESTAMP) END AS ts
  FROM email_events)
SELECT event_id, loaded_at, CAST(ts AS DATE) AS event_date, CAST(hour(ts) AS INTEGER) AS hour,
  CAST(month(ts) AS INTEGER) AS month, CAST(isodow(ts) - 1 AS INTEGER) AS weekday, CAST(quarter(ts) AS INTEGER) AS quarter,
  isodow(ts) >= 6 AS is_weekend, hour(ts) >= 7 AND hour(ts) < 19 AS is_daytime
FROM e
"""

CRM_SQL = {
    "clean_contact_fields": CLEAN_CONTACT_FIELDS_SQL,
    "duplicate_contact_emails": DUPLICATE_CONTACT_EMAILS_SQL,
    "keep_latest_contact_per_email": KEEP_LATEST_CONTACT_PER_EMAIL_SQL,
    "profile_table": PROFILE_TABLE_SQL,
    "describe_categorical": DESCRIBE_CATEGORICAL_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "drop_constant_campaign_columns": DROP_CONSTANT_CAMPAIGN_COLUMNS_SQL,
    "drop_sparse_member_columns": DROP_SPARSE_MEMBER_COLUMNS_SQL,
    "recode_lead_source": RECODE_LEAD_SOURCE_SQL,
    "extract_campaign_year": EXTRACT_CAMPAIGN_YEAR_SQL,
    "flag_quota_bounces": FLAG_QUOTA_BOUNCES_SQL,
    "page_of_campaigns": PAGE_OF_CAMPAIGNS_SQL,
    "event_calendar_fields": EVENT_CALENDAR_FIELDS_SQL,
}
