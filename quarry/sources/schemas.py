"""Declared schemas of the raw inputs. Raw tables are read with these, never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TYPES: dict[str, DataType] = {
    "string": StringType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """A schema from ``name type, name type, ...`` with the simple type names above."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, TYPES[type_name], True))
    return StructType(fields)


RAW_EMAIL_EVENTS = _schema(
    "event_id string, event_type string, event_ts string, subscriber_key string, email string, "
    "campaign_id string, division string, message_id string, send_id string, url string, "
    "device_type string, is_unique string, bounce_category string, bounce_reason string, "
    "journey_name string, loaded_at timestamp_ntz"
)
RAW_CAMPAIGNS = _schema(
    "campaign_id string, campaign_name string, division string, campaign_type string, "
    "start_date string, end_date string, status string, created_at string, updated_at string, "
    "utm_source string, utm_medium string, utm_campaign string, journey_name string"
)
RAW_CAMPAIGN_MEMBERS = _schema(
    "campaign_member_id string, campaign_id string, member_type string, lead_id string, "
    "contact_id string, status string, has_responded boolean, created_at timestamp_ntz, "
    "updated_at timestamp_ntz"
)
RAW_CONTACTS = _schema(
    "contact_id string, account_id string, email string, phone string, first_name string, "
    "last_name string, lifecycle_stage string, opt_in_status string, unsubscribed_at timestamp_ntz, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
RAW_LEADS = _schema(
    "lead_id string, account_id string, email string, phone string, first_name string, "
    "last_name string, lead_source string, status string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, is_converted boolean, converted_contact_id string, "
    "opt_in_status string, unsubscribed_at timestamp_ntz"
)

RAW_SCHEMAS = {
    "email_events": RAW_EMAIL_EVENTS,
    "campaigns": RAW_CAMPAIGNS,
    "campaign_members": RAW_CAMPAIGN_MEMBERS,
    "contacts": RAW_CONTACTS,
    "leads": RAW_LEADS,
}
