"""The email-marketing mart: staging models, dimensions, the incremental event fact, the
daily metrics, data-quality models, audits and the 25 data tests.

Lineage: raw events -> stage_email_events -> email_events_merge -> email_events_daily ->
audits; raw campaigns -> stage_campaigns -> dim_campaign -> email_events_daily; members ->
stage_campaign_members -> campaign_membership_metrics; contacts and leads -> stage_* ->
dim_person.

Model functions take and return DataFrames. The ``*_job`` functions take a session and
the folder holding the raw tables and return the model's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import lenient_bool, lenient_date, lenient_timestamp, lower_email, phone_digits, rate_pct
from quarry.functions.text import empty_to_null
from quarry.operators.incremental import TOUCHED, DatedFact, MergeSpec, merge_batches, replace_dates
from quarry.operators.quality import Check, check_accepted_values, check_not_null, check_relationship, check_unique, quality_report
from quarry.operators.relational import enrich_left, find_orphans
from quarry.session import list_dir, scratch_path
from quarry.sources.files import materialize
from quarry.tables import read_table

EVENT_TYPES = ("SEND", "DELIVERED", "OPEN", "CLICK", "BOUNCE", "UNSUBSCRIBE")
CAMPAIGN_STATUSES = ("Planned", "In Progress", "Completed", "Cancelled")
MEMBER_TYPES = ("LEAD", "CONTACT")
PERSON_TYPES = ("CONTACT", "LEAD")
AS_OF = dt.date(2024, 12, 31)
LOOKBACK = dt.timedelta(days=3)

FACT_COLUMNS = [
    "event_id",
    "event_type",
    "event_ts",
    "subscriber_key",
    "campaign_id",
    "division",
    "message_id",
    "is_unique",
]
EVENT_SPEC = MergeSpec(key="event_id", ts="event_ts", order="loaded_at", batch="landing_date", lookback=LOOKBACK)


# ---------------------------------------------------------------- staging models


def stage_email_events(raw: DataFrame) -> DataFrame:
    """Type raw events leniently; every raw row is kept, copies included."""
    return raw.select(
        "event_id",
        F.upper("event_type").alias("event_type"),
        lenient_timestamp("event_ts").alias("event_ts"),
        "subscriber_key",
        F.lower("email").alias("email"),
        empty_to_null("campaign_id").alias("campaign_id"),
        "division",
        "message_id",
        "send_id",
        "url",
        "device_type",
        lenient_bool("is_unique").alias("is_unique"),
        "bounce_category",
        "bounce_reason",
        "journey_name",
        "loaded_at",
    )


def stage_campaigns(raw: DataFrame) -> DataFrame:
    """Lenient dates and timestamps; everything else exactly as exported."""
    return raw.select(
        "campaign_id",
        "campaign_name",
        "division",
        "campaign_type",
        lenient_date("start_date").alias("start_date"),
        lenient_date("end_date").alias("end_date"),
        "status",
        lenient_timestamp("created_at").alias("created_at"),
        lenient_timestamp("updated_at").alias("updated_at"),
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "journey_name",
    )


def stage_campaign_members(raw: DataFrame) -> DataFrame:
    """Upper-case member type, person id (contact, else lead) and a both-ids flag."""
    return raw.select(
        "campaign_member_id",
        "campaign_id",
        F.upper("member_type").alias("member_type"),
        "lead_id",
        "contact_id",
        "status",
        "has_responded",
        "created_at",
        "updated_at",
        F.coalesce("contact_id", "lead_id").alias("person_id"),
        (F.col("contact_id").isNotNull() & F.col("lead_id").isNotNull()).alias("has_both_contact_and_lead"),
    )


def _person_fields() -> list:
    return [
        lower_email("email").alias("email"),
        phone_digits("phone").alias("phone_digits"),
        empty_to_null("first_name").alias("first_name"),
        empty_to_null("last_name").alias("last_name"),
    ]


def stage_contacts(raw: DataFrame) -> DataFrame:
    """Cleaned email, phone digits and names, plus an unsubscribed flag."""
    email, phone, first, last = _person_fields()
    return raw.select(
        "contact_id",
        "account_id",
        email,
        phone,
        first,
        last,
        "lifecycle_stage",
        "opt_in_status",
        "unsubscribed_at",
        "created_at",
        "updated_at",
        F.col("unsubscribed_at").isNotNull().alias("is_unsubscribed"),
    )


def stage_leads(raw: DataFrame) -> DataFrame:
    """As contacts, keeping lead source, status and conversion fields."""
    email, phone, first, last = _person_fields()
    return raw.select(
        "lead_id",
        "account_id",
        email,
        phone,
        first,
        last,
        "lead_source",
        "status",
        "created_at",
        "updated_at",
        "is_converted",
        F.col("converted_contact_id").cast("string").alias("converted_contact_id"),
        "opt_in_status",
        "unsubscribed_at",
        F.col("unsubscribed_at").isNotNull().alias("is_unsubscribed"),
    )


# ---------------------------------------------------------------- dimensions


def dim_campaign(stg_campaigns: DataFrame) -> DataFrame:
    """Eight attributes of every staged campaign row; repeated ids stay repeated."""
    return stg_campaigns.select(
        "campaign_id", "campaign_name", "division", "campaign_type", "status", "utm_source", "utm_medium", "journey_name"
    )


def dim_person(stg_contacts: DataFrame, stg_leads: DataFrame) -> DataFrame:
    """Contacts and leads stacked in sixteen shared columns; no merging of converted leads."""
    null_s = F.lit(None).cast("string")
    contacts = stg_contacts.select(
        F.col("contact_id").alias("person_id"),
        F.lit("CONTACT").alias("person_type"),
        "account_id",
        "email",
        "phone_digits",
        "first_name",
        "last_name",
        null_s.alias("lead_source"),
        F.col("lifecycle_stage").alias("person_status"),
        "opt_in_status",
        "unsubscribed_at",
        "is_unsubscribed",
        F.lit(None).cast("boolean").alias("is_converted"),
        null_s.alias("converted_contact_id"),
        "created_at",
        "updated_at",
    )
    leads = stg_leads.select(
        F.col("lead_id").alias("person_id"),
        F.lit("LEAD").alias("person_type"),
        "account_id",
        "email",
        "phone_digits",
        "first_name",
        "last_name",
        "lead_source",
        F.col("status").alias("person_status"),
        "opt_in_status",
        "unsubscribed_at",
        "is_unsubscribed",
        "is_converted",
        "converted_contact_id",
        "created_at",
        "updated_at",
    )
    return contacts.unionByName(leads)


# ---------------------------------------------------------------- facts


def event_batches(stg_events: DataFrame) -> DataFrame:
    """Staged events tagged with their landing day, the unit of one incremental batch."""
    return stg_events.withColumn("landing_date", F.to_date("loaded_at"))


def email_events_merge(spark: SparkSession, stg_events: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """The event fact after merging every landing day in order into ``target`` (empty by default)."""
    return merge_batches(spark, target, event_batches(stg_events), EVENT_SPEC, FACT_COLUMNS)


def backfill_email_events(fact: DatedFact, stg_events: DataFrame) -> DataFrame:
    """Bring events that the incremental merge missed into the stored fact; report the changes per event date."""
    report = fact.repair(event_batches(stg_events), FACT_COLUMNS)
    return report.withColumnsRenamed({"before": "events_before", "after": "events_after"})


def email_events_daily(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per event date, campaign and division: type counts, unique opens and clicks, rates,
    campaign context and an orphan flag. NULL keys form their own groups.

    The aggregate runs before the join, so the join sees one row per group; a hot
    campaign is combined map-side by the partial aggregate.
    """
    t = F.col("event_type")
    uniq = F.col("is_unique")
    daily = (
        fact.withColumn("event_date", F.to_date("event_ts"))
        .groupBy("event_date", "campaign_id", "division")
        .agg(
            F.count_if(t == "SEND").alias("sends"),
            F.count_if(t == "DELIVERED").alias("delivered"),
            F.count_if(t == "OPEN").alias("opens"),
            F.count_if(t == "CLICK").alias("clicks"),
            F.count_if(t == "BOUNCE").alias("bounces"),
            F.count_if(t == "UNSUBSCRIBE").alias("unsubscribes"),
            F.count_if((t == "OPEN") & uniq).alias("opens_unique"),
            F.count_if((t == "CLICK") & uniq).alias("clicks_unique"),
        )
        .withColumn("open_rate_pct", rate_pct("opens", "delivered"))
        .withColumn("ctr_pct", rate_pct("clicks", "delivered"))
        .withColumn("bounce_rate_pct", rate_pct("bounces", "sends"))
        .withColumn("unsub_rate_pct", rate_pct("unsubscribes", "delivered"))
    )
    ctx = dim.select("campaign_id", "campaign_name", "campaign_type", F.col("status").alias("campaign_status"))
    out = enrich_left(daily, ctx, "campaign_id", ["campaign_name", "campaign_type", "campaign_status"], "is_orphan_campaign_id")
    return out.select(
        "event_date",
        "campaign_id",
        "division",
        "sends",
        "delivered",
        "opens",
        "clicks",
        "bounces",
        "unsubscribes",
        "opens_unique",
        "clicks_unique",
        "open_rate_pct",
        "ctr_pct",
        "bounce_rate_pct",
        "unsub_rate_pct",
        "campaign_name",
        "campaign_type",
        "campaign_status",
        "is_orphan_campaign_id",
    )


def refresh_email_events_daily(fact: DatedFact, dim: DataFrame, path: str) -> DataFrame:
    """Bring a stored daily table up to date with the event fact, and return it.

    Only dates that the fact has changed since their last refresh are computed anew; the files of
    all others stay as they are. ``refreshed_on`` is the last landing day that touched a date.
    """
    spark = dim.sparkSession
    files = fact.files()
    touched = files.where(F.col(TOUCHED).isNotNull()).select("event_date", TOUCHED)
    if list_dir(spark, path):
        done = spark.read.parquet(path).where(F.col(TOUCHED).isNotNull()).select(F.col("event_date").alias("day"), F.col(TOUCHED).alias("done"))
        touched = touched.join(done, F.col("event_date").eqNullSafe(F.col("day")) & (F.col(TOUCHED) == F.col("done")), "left_anti")
    rebuild_daily_dates(fact, dim, path, [r["event_date"] for r in touched.collect()])
    return read_email_events_daily(spark, path)


def rebuild_daily_dates(fact: DatedFact, dim: DataFrame, path: str, dates: list[dt.date | None]) -> None:
    """Compute the stored daily metrics of some dates of the event fact anew."""
    if not dates:
        return
    files = fact.files(dates=dates)
    marks = files.where(F.col(TOUCHED).isNotNull()).select("event_date", TOUCHED)
    day = marks.select(F.col("event_date").alias("day"), F.col(TOUCHED).alias("refreshed_on"))
    fresh = email_events_daily(files.where(F.col(TOUCHED).isNull()), dim)
    fresh = fresh.join(F.broadcast(day), F.col("event_date").eqNullSafe(F.col("day"))).drop("day")
    replace_dates(fresh, marks, path)


def read_email_events_daily(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a stored daily table, with the event date in front."""
    rows = spark.read.parquet(path).where(F.col(TOUCHED).isNull())
    return rows.select("event_date", *[c for c in rows.columns if c not in ("event_date", TOUCHED)])


def email_events_daily_incremental(spark: SparkSession, stg_events: DataFrame, dim: DataFrame, root: str, single_days: int = 2) -> DataFrame:
    """Merge all landing days into a stored fact and keep its daily table current on the way.

    History is merged at once and the last ``single_days`` landing days one by one, as a
    scheduled load would; the result does not depend on how the days are grouped.
    """
    batches = event_batches(stg_events)
    days = sorted(r[0] for r in batches.select("landing_date").distinct().collect())
    fact = DatedFact(spark, f"{root}/fact", EVENT_SPEC)
    history = max(len(days) - single_days, 1)
    for group in [days[:history], *([day] for day in days[history:])]:
        fact.merge(batches.where(F.col("landing_date").between(group[0], group[-1])), FACT_COLUMNS)
        daily = refresh_email_events_daily(fact, dim, f"{root}/daily")
    return daily


def campaign_membership_metrics(stg_members: DataFrame) -> DataFrame:
    """Per campaign, member type and status: rows, responders, response rate, both-id rows."""
    return (
        stg_members.groupBy("campaign_id", "member_type", "status")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_if(F.col("has_responded")).alias("responded_members"),
            F.count_if(F.col("has_both_contact_and_lead")).alias("dq_both_contact_and_lead"),
        )
        .select(
            "campaign_id",
            "member_type",
            "status",
            "members",
            "responded_members",
            rate_pct("responded_members", "members").alias("responded_rate_pct"),
            "dq_both_contact_and_lead",
        )
    )


# ---------------------------------------------------------------- data-quality models and audits


def campaign_id_coverage(stg_events: DataFrame, stg_campaigns: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One row: events (counted once per matching campaign row), NULL and orphan campaign ids.

    Events are counted per campaign id before the join, so the join is between two small
    tables whatever the number of events.
    """
    per_id = stg_events.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_n"))
    matches = stg_campaigns.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_k"))
    j = per_id.join(matches, "campaign_id", "left")
    n = F.col("_n")
    agg = j.agg(
        F.sum(n * F.coalesce(F.col("_k"), F.lit(1))).cast("long").alias("total_events"),
        F.coalesce(F.sum(F.when(F.col("campaign_id").isNull(), n)), F.lit(0)).cast("long").alias("null_campaign_id_events"),
        F.coalesce(F.sum(F.when(F.col("campaign_id").isNotNull() & F.col("_k").isNull(), n)), F.lit(0))
        .cast("long")
        .alias("orphan_campaign_id_events"),
    )
    return agg.select(
        F.lit(as_of).alias("as_of_date"),
        F.coalesce("total_events", F.lit(0).cast("long")).alias("total_events"),
        "null_campaign_id_events",
        "orphan_campaign_id_events",
        rate_pct("null_campaign_id_events", "total_events").alias("pct_null_campaign_id"),
        rate_pct("orphan_campaign_id_events", "total_events").alias("pct_orphan_campaign_id"),
    )


def orphan_campaign_ids(stg_events: DataFrame, stg_campaigns: DataFrame, limit: int = 500) -> DataFrame:
    """The unknown campaign ids with the most events (top ``limit``)."""
    per_id = stg_events.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("orphan_event_count")
    )
    orphans = find_orphans(per_id, stg_campaigns, "campaign_id")
    return orphans.orderBy(F.desc("orphan_event_count"), F.asc("campaign_id")).limit(limit)


def audit_event_id_duplicates(fact: DataFrame) -> DataFrame:
    """Event ids stored more than once (a NULL id counts as a value)."""
    return fact.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def audit_daily_grain_violations(daily: DataFrame) -> DataFrame:
    """Repeated (event_date, campaign_id, division) rows of the daily metrics."""
    return (
        daily.groupBy("event_date", "campaign_id", "division")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def audit_orphan_campaigns(daily: DataFrame, as_of: dt.date = AS_OF, days: int = 14) -> DataFrame:
    """Per event date from ``as_of - days`` on: daily rows, orphan rows and their percentage."""
    start = as_of - dt.timedelta(days=days)
    return (
        daily.filter(F.col("event_date") >= F.lit(start))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("row_ct"),
            F.count_if(F.col("is_orphan_campaign_id")).alias("orphan_row_ct"),
        )
        .withColumn("orphan_pct", rate_pct("orphan_row_ct", "row_ct"))
    )


MART_CHECKS = [
    Check("stage_email_events", "event_id", "not_null"),
    Check("stage_email_events", "event_id", "unique"),
    Check("stage_email_events", "event_type", "accepted", EVENT_TYPES),
    Check("stage_campaigns", "campaign_id", "not_null"),
    Check("stage_campaigns", "campaign_id", "unique"),
    Check("stage_campaigns", "status", "accepted", CAMPAIGN_STATUSES),
    Check("stage_campaign_members", "campaign_member_id", "not_null"),
    Check("stage_campaign_members", "campaign_member_id", "unique"),
    Check("stage_campaign_members", "campaign_id", "not_null"),
    Check("stage_campaign_members", "member_type", "accepted", MEMBER_TYPES),
    Check("stage_campaign_members", "campaign_id", "relationship", parent="stage_campaigns", parent_column="campaign_id"),
    Check("stage_contacts", "contact_id", "not_null"),
    Check("stage_contacts", "contact_id", "unique"),
    Check("stage_leads", "lead_id", "not_null"),
    Check("stage_leads", "lead_id", "unique"),
    Check("dim_campaign", "campaign_id", "not_null"),
    Check("dim_campaign", "campaign_id", "unique"),
    Check("dim_person", "person_id", "not_null"),
    Check("dim_person", "person_type", "accepted", PERSON_TYPES),
    Check("email_events_merge", "event_id", "not_null"),
    Check("email_events_merge", "event_id", "unique"),
    Check("email_events_merge", "event_type", "accepted", EVENT_TYPES),
    Check("email_events_daily", "event_date", "not_null"),
    Check("campaign_membership_metrics", "campaign_id", "not_null"),
    Check("campaign_membership_metrics", "campaign_id", "relationship", parent="dim_campaign", parent_column="campaign_id"),
]


# ---------------------------------------------------------------- model graph


class Mart:
    """Lazy model graph over one folder of raw tables."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def stage_email_events(self):
        return self._memo("stage_email_events", lambda: stage_email_events(self.raw("email_events")))

    def stage_campaigns(self):
        return self._memo("stage_campaigns", lambda: stage_campaigns(self.raw("campaigns")))

    def stage_campaign_members(self):
        return self._memo("stage_campaign_members", lambda: stage_campaign_members(self.raw("campaign_members")))

    def stage_contacts(self):
        return self._memo("stage_contacts", lambda: stage_contacts(self.raw("contacts")))

    def stage_leads(self):
        return self._memo("stage_leads", lambda: stage_leads(self.raw("leads")))

    def dim_campaign(self):
        return self._memo("dim_campaign", lambda: dim_campaign(self.stage_campaigns()))

    def dim_person(self):
        return self._memo("dim_person", lambda: dim_person(self.stage_contacts(), self.stage_leads()))

    def email_events_merge(self):
        return self._memo("email_events_merge", lambda: email_events_merge(self.spark, self.stage_email_events()))

    def email_events_daily(self):
        return self._memo("email_events_daily", lambda: email_events_daily(self.email_events_merge(), self.dim_campaign()))

    def campaign_membership_metrics(self):
        return self._memo(
            "campaign_membership_metrics", lambda: campaign_membership_metrics(self.stage_campaign_members())
        )

    def campaign_id_coverage(self):
        return self._memo(
            "campaign_id_coverage",
            lambda: campaign_id_coverage(self.stage_email_events(), self.stage_campaigns(), self.as_of),
        )

    def orphan_campaign_ids(self):
        return self._memo("orphan_campaign_ids", lambda: orphan_campaign_ids(self.stage_email_events(), self.stage_campaigns()))

    def audit_event_id_duplicates(self):
        return self._memo("audit_event_id_duplicates", lambda: audit_event_id_duplicates(self.email_events_merge()))

    def audit_daily_grain_violations(self):
        return self._memo("audit_daily_grain_violations", lambda: audit_daily_grain_violations(self.email_events_daily()))

    def audit_orphan_campaigns_14d(self):
        return self._memo("audit_orphan_campaigns_14d", lambda: audit_orphan_campaigns(self.email_events_daily(), self.as_of))

    def tested_models(self) -> dict[str, DataFrame]:
        names = {c.model for c in MART_CHECKS} | {c.parent for c in MART_CHECKS if c.parent}
        return {n: getattr(self, n)() for n in names}

    def mart_quality_report(self):
        return self._memo("mart_quality_report", lambda: quality_report(MART_CHECKS, self.tested_models()))


# Layer of each model in the warehouse, in build order.
MODEL_LAYERS = [
    ("stage_email_events", "staging"),
    ("stage_campaigns", "staging"),
    ("stage_campaign_members", "staging"),
    ("stage_contacts", "staging"),
    ("stage_leads", "staging"),
    ("dim_campaign", "marts"),
    ("dim_person", "marts"),
    ("email_events_merge", "marts"),
    ("email_events_daily", "marts"),
    ("campaign_membership_metrics", "marts"),
    ("campaign_id_coverage", "marts"),
    ("orphan_campaign_ids", "marts"),
    ("audit_event_id_duplicates", "audit"),
    ("audit_daily_grain_violations", "audit"),
    ("audit_orphan_campaigns_14d", "audit"),
    ("mart_quality_report", "audit"),
]


def daily_mart_build(spark: SparkSession, data_dir: str, warehouse: str, as_of: dt.date = AS_OF, database_prefix: str = "email_mart_") -> DataFrame:
    """Build every model into ``warehouse/<layer>/<model>`` and return the row count of each.

    Each layer is a database (``<prefix>staging``, ``<prefix>marts``, ``<prefix>audit``)
    holding the models as external Parquet tables.

    Each model is written once and read back, so downstream models start from stored
    tables instead of recomputing their inputs. The event fact is merged into
    files by event date: a rerun after a failure changes nothing that is already merged.
    Failing data tests are reported, not raised.
    """
    warehouse = warehouse.rstrip("/")
    mart = Mart(spark, data_dir, as_of)
    written: dict[str, DataFrame] = {}

    def store(name: str, layer: str, df: DataFrame) -> DataFrame:
        written[name] = materialize(
            df, name, "table", f"{warehouse}/{layer}/{name}", database=f"{database_prefix}{layer}", database_location=f"{warehouse}/{layer}"
        )
        mart._cache[name] = written[name]
        return written[name]

    for name in ("stage_email_events", "stage_campaigns", "stage_campaign_members", "stage_contacts", "stage_leads"):
        store(name, "staging", getattr(mart, name)())
    for name in ("dim_campaign", "dim_person"):
        store(name, "marts", getattr(mart, name)())

    fact = DatedFact(spark, f"{warehouse}/marts/email_events_merge", EVENT_SPEC)
    fact.merge(event_batches(written["stage_email_events"]), FACT_COLUMNS)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database_prefix}marts` LOCATION '{warehouse}/marts'")
    written["email_events_merge"] = fact.read()
    columns = ", ".join(FACT_COLUMNS)
    spark.sql(f"CREATE OR REPLACE VIEW `{database_prefix}marts`.`email_events_merge` AS SELECT {columns} FROM parquet.`{fact.path}` WHERE {TOUCHED} IS NULL")
    mart._cache["email_events_merge"] = written["email_events_merge"]

    for name, layer in MODEL_LAYERS:
        if name not in written:
            store(name, layer, getattr(mart, name)())

    parts = [written[name].select(F.lit(name).alias("model"), F.count(F.lit(1)).alias("rows")) for name, _ in MODEL_LAYERS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs over a data folder


def store_model(mart: Mart, name: str) -> DataFrame:
    """Write one model as a table of its layer's database and return the stored rows."""
    layer = dict(MODEL_LAYERS)[name]
    folder = scratch_path(mart.spark, f"mart_{layer}")
    return materialize(getattr(mart, name)(), name, "table", f"{folder}/{name}", database=f"email_mart_{layer}", database_location=folder)


def stage_email_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_model(Mart(spark, data_dir), "stage_email_events")


def stage_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_model(Mart(spark, data_dir), "stage_campaigns")


def stage_campaign_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_model(Mart(spark, data_dir), "stage_campaign_members")


def stage_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_model(Mart(spark, data_dir), "stage_contacts")


def stage_leads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_model(Mart(spark, data_dir), "stage_leads")


def dim_campaign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_model(Mart(spark, data_dir), "dim_campaign")


def dim_person_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_model(Mart(spark, data_dir), "dim_person")


def email_events_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landing days into a stored event fact and read it back."""
    mart = Mart(spark, data_dir)
    fact = DatedFact(spark, scratch_path(spark, "email_events_merge"), EVENT_SPEC)
    fact.merge(event_batches(mart.stage_email_events()), FACT_COLUMNS)
    stored = fact.read()
    return mart.email_events_merge() if stored is None else stored


def email_events_daily_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = Mart(spark, data_dir)
    return email_events_daily_incremental(spark, mart.stage_email_events(), mart.dim_campaign(), scratch_path(spark, "daily_incremental"))


def email_events_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_model(Mart(spark, data_dir), "email_events_daily")


def campaign_membership_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_model(Mart(spark, data_dir), "campaign_membership_metrics")


def campaign_id_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mart(spark, data_dir).campaign_id_coverage()


def orphan_campaign_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mart(spark, data_dir).orphan_campaign_ids()


def audit_event_id_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mart(spark, data_dir).audit_event_id_duplicates()


def audit_daily_grain_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mart(spark, data_dir).audit_daily_grain_violations()


def audit_orphan_campaigns_14d_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mart(spark, data_dir).audit_orphan_campaigns_14d()


def mart_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mart(spark, data_dir).mart_quality_report()


def daily_mart_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_mart_build(spark, data_dir, scratch_path(spark, "mart"))


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged members without a campaign id."""
    return check_not_null(Mart(spark, data_dir).stage_campaign_members(), "campaign_id").select(
        "campaign_member_id", "member_type"
    )


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids occurring more than once among staged raw events."""
    return check_unique(Mart(spark, data_dir).stage_email_events(), "event_id")


def check_accepted_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged event types outside the accepted list."""
    return check_accepted_values(Mart(spark, data_dir).stage_email_events(), "event_type", EVENT_TYPES)


def check_relationship_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged members whose campaign id has no staged campaign."""
    mart = Mart(spark, data_dir)
    return check_relationship(mart.stage_campaign_members(), "campaign_id", mart.stage_campaigns(), "campaign_id").select(
        "campaign_member_id", "campaign_id"
    )


# ---------------------------------------------------------------- DuckDB statements of the results, for tests
# Each statement reads the raw tables as views named after them and states what the
# matching model returns. The event fact is written in closed form: the target's maximum
# before a landing day is the running maximum of earlier days' event times, which holds
# when no correction changes an event's time (the incremental operator also handles that).

STAGED_EVENTS_SQL = r"""
SELECT event_id, upper(event_type) AS event_type,
  CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?')
       THEN try_cast(event_ts AS TIMESTAMP) END AS event_ts,
  subscriber_key, lower(email) AS email, nullif(campaign_id, '') AS campaign_id, division, message_id,
  send_id, url, device_type,
  CASE WHEN lower(is_unique) IN ('true','t','yes','y','on','1') THEN true
       WHEN lower(is_unique) IN ('false','f','no','n','off','0') THEN false END AS is_unique,
  bounce_category, bounce_reason, journey_name, loaded_at
FROM email_events
"""

STAGED_CAMPAIGNS_SQL = r"""
SELECT campaign_id, campaign_name, division, campaign_type,
  CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(start_date, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(start_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(start_date, '%m/%d/%Y')::DATE END AS start_date,
  CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(end_date, '%Y-%m-%d')::DATE
       WHEN regexp_full_match(end_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(end_date, '%m/%d/%Y')::DATE END AS end_date,
  status,
  CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?')
       THEN try_cast(created_at AS TIMESTAMP) END AS created_at,
  CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?')
       THEN try_cast(updated_at AS TIMESTAMP) END AS updated_at,
  utm_source, utm_medium, utm_campaign, journey_name
FROM campaigns
"""

STAGED_MEMBERS_SQL = """
SELECT campaign_member_id, campaign_id, upper(member_type) AS member_type, lead_id, contact_id, status,
  has_responded, created_at, updated_at, coalesce(contact_id, lead_id) AS person_id,
  (contact_id IS NOT NULL AND lead_id IS NOT NULL) AS has_both_contact_and_lead
FROM campaign_members
"""

STAGED_CONTACTS_SQL = r"""
SELECT contact_id, account_id, lower(nullif(email, '')) AS email,
  CASE WHEN phone IS NULL OR phone = '' THEN NULL ELSE regexp_replace(phone, '[^0-9]', '', 'g') END AS phone_digits,
  nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, lifecycle_stage, opt_in_status,
  unsubscribed_at, created_at, updated_at, unsubscribed_at IS NOT NULL AS is_unsubscribed
FROM contacts
"""

STAGED_LEADS_SQL = r"""
SELECT lead_id, account_id, lower(nullif(email, '')) AS email,
  CASE WHEN phone IS NULL OR phone = '' THEN NULL ELSE regexp_replace(phone, '[^0-9]', '', 'g') END AS phone_digits,
  nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, lead_source, status, created_at, updated_at,
  is_converted, converted_contact_id, opt_in_status, unsubscribed_at, unsubscribed_at IS NOT NULL AS is_unsubscribed
FROM leads
"""

DIM_CAMPAIGN_SQL = f"""
SELECT campaign_id, campaign_name, division, campaign_type, status, utm_source, utm_medium, journey_name
FROM ({STAGED_CAMPAIGNS_SQL})
"""

DIM_PERSON_SQL = f"""
SELECT contact_id AS person_id, 'CONTACT' AS person_type, account_id, email, phone_digits, first_name, last_name,
  NULL::VARCHAR AS lead_source, lifecycle_stage AS person_status, opt_in_status, unsubscribed_at, is_unsubscribed,
  NULL::BOOLEAN AS is_converted, NULL::VARCHAR AS converted_contact_id, created_at, updated_at
FROM ({STAGED_CONTACTS_SQL})
UNION ALL
SELECT lead_id, 'LEAD', account_id, email, phone_digits, first_name, last_name, lead_source, status, opt_in_status,
  unsubscribed_at, is_unsubscribed, is_converted, converted_contact_id, created_at, updated_at
FROM ({STAGED_LEADS_SQL})
"""

EVENT_FACT_SQL = f"""
WITH batches AS (SELECT *, CAST(loaded_at AS DATE) AS landing_date FROM ({STAGED_EVENTS_SQL})),
day_max AS (SELECT landing_date, max(event_ts) AS m FROM batches GROUP BY landing_date),
cut AS (SELECT landing_date,
          max(m) OVER (ORDER BY landing_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
        FROM day_max),
kept AS (SELECT b.* FROM batches b JOIN cut USING (landing_date)
         WHERE cut.before IS NULL OR b.event_ts >= cut.before - INTERVAL 3 DAY)
SELECT event_id, event_type, event_ts, subscriber_key, campaign_id, division, message_id, is_unique
FROM kept QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC) = 1
"""


def _rate_sql(a: str, b: str) -> str:
    return f"CASE WHEN {b} = 0 THEN NULL ELSE ((20000 * {a} + {b}) // (2 * {b})) / 100.0 END"


EMAIL_EVENTS_DAILY_SQL = f"""
WITH fact AS ({EVENT_FACT_SQL}),
daily AS (
  SELECT CAST(event_ts AS DATE) AS event_date, campaign_id, division,
    count(*) FILTER (WHERE event_type = 'SEND') AS sends,
    count(*) FILTER (WHERE event_type = 'DELIVERED') AS delivered,
    count(*) FILTER (WHERE event_type = 'OPEN') AS opens,
    count(*) FILTER (WHERE event_type = 'CLICK') AS clicks,
    count(*) FILTER (WHERE event_type = 'BOUNCE') AS bounces,
    count(*) FILTER (WHERE event_type = 'UNSUBSCRIBE') AS unsubscribes,
    count(*) FILTER (WHERE event_type = 'OPEN' AND is_unique) AS opens_unique,
    count(*) FILTER (WHERE event_type = 'CLICK' AND is_unique) AS clicks_unique
  FROM fact GROUP BY ALL),
dim AS (SELECT campaign_id, campaign_name, campaign_type, status, true AS matched FROM ({DIM_CAMPAIGN_SQL}))
SELECT d.event_date, d.campaign_id, d.division, sends, delivered, opens, clicks, bounces, unsubscribes,
  opens_unique, clicks_unique,
  {_rate_sql('opens', 'delivered')} AS open_rate_pct,
  {_rate_sql('clicks', 'delivered')} AS ctr_pct,
  {_rate_sql('bounces', 'sends')} AS bounce_rate_pct,
  {_rate_sql('unsubscribes', 'delivered')} AS unsub_rate_pct,
  c.campaign_name, c.campaign_type, c.status AS campaign_status,
  (d.campaign_id IS NOT NULL AND c.matched IS NULL) AS is_orphan_campaign_id
FROM daily d LEFT JOIN dim c ON d.campaign_id = c.campaign_id
"""

CAMPAIGN_MEMBERSHIP_METRICS_SQL = f"""
SELECT campaign_id, member_type, status, count(*) AS members,
  count(*) FILTER (WHERE has_responded) AS responded_members,
  {_rate_sql('count(*) FILTER (WHERE has_responded)', 'count(*)')} AS responded_rate_pct,
  count(*) FILTER (WHERE has_both_contact_and_lead) AS dq_both_contact_and_lead
FROM ({STAGED_MEMBERS_SQL}) GROUP BY ALL
"""

CAMPAIGN_ID_COVERAGE_SQL = f"""
WITH j AS (SELECT e.campaign_id, c.campaign_id AS matched
           FROM ({STAGED_EVENTS_SQL}) e LEFT JOIN ({STAGED_CAMPAIGNS_SQL}) c ON e.campaign_id = c.campaign_id),
t AS (SELECT count(*) AS total_events,
        count(*) FILTER (WHERE campaign_id IS NULL) AS null_campaign_id_events,
        count(*) FILTER (WHERE campaign_id IS NOT NULL AND matched IS NULL) AS orphan_campaign_id_events FROM j)
SELECT DATE '2024-12-31' AS as_of_date, total_events, null_campaign_id_events, orphan_campaign_id_events,
  {_rate_sql('null_campaign_id_events', 'total_events')} AS pct_null_campaign_id,
  {_rate_sql('orphan_campaign_id_events', 'total_events')} AS pct_orphan_campaign_id
FROM t
"""

ORPHAN_CAMPAIGN_IDS_SQL = f"""
SELECT campaign_id, count(*) AS orphan_event_count
FROM ({STAGED_EVENTS_SQL}) e
WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
GROUP BY campaign_id ORDER BY orphan_event_count DESC, campaign_id LIMIT 500
"""

AUDIT_EVENT_ID_DUPLICATES_SQL = f"""
SELECT event_id, count(*) AS n FROM ({EVENT_FACT_SQL}) GROUP BY event_id HAVING count(*) > 1
"""

AUDIT_DAILY_GRAIN_VIOLATIONS_SQL = f"""
SELECT event_date, campaign_id, division, count(*) AS n FROM ({EMAIL_EVENTS_DAILY_SQL})
GROUP BY ALL HAVING count(*) > 1
"""

AUDIT_ORPHAN_CAMPAIGNS_14D_SQL = f"""
SELECT event_date, count(*) AS row_ct, count(*) FILTER (WHERE is_orphan_campaign_id) AS orphan_row_ct,
  {_rate_sql('count(*) FILTER (WHERE is_orphan_campaign_id)', 'count(*)')} AS orphan_pct
FROM ({EMAIL_EVENTS_DAILY_SQL}) WHERE event_date >= DATE '2024-12-17' GROUP BY event_date
"""

CHECK_NOT_NULL_SQL = f"""
SELECT campaign_member_id, member_type FROM ({STAGED_MEMBERS_SQL}) WHERE campaign_id IS NULL
"""

CHECK_UNIQUE_SQL = """
SELECT event_id, count(*) AS n FROM email_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT upper(event_type) AS event_type, count(*) AS n FROM email_events
WHERE event_type IS NOT NULL
  AND upper(event_type) NOT IN ('SEND', 'DELIVERED', 'OPEN', 'CLICK', 'BOUNCE', 'UNSUBSCRIBE')
GROUP BY 1
"""

CHECK_RELATIONSHIP_SQL = """
SELECT m.campaign_member_id, m.campaign_id FROM campaign_members m
WHERE m.campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = m.campaign_id)
"""

def _quality_report_sql() -> str:
    models = {
        "stage_email_events": STAGED_EVENTS_SQL,
        "stage_campaigns": STAGED_CAMPAIGNS_SQL,
        "stage_campaign_members": STAGED_MEMBERS_SQL,
        "stage_contacts": STAGED_CONTACTS_SQL,
        "stage_leads": STAGED_LEADS_SQL,
        "dim_campaign": DIM_CAMPAIGN_SQL,
        "dim_person": DIM_PERSON_SQL,
        "email_events_merge": EVENT_FACT_SQL,
        "email_events_daily": EMAIL_EVENTS_DAILY_SQL,
        "campaign_membership_metrics": CAMPAIGN_MEMBERSHIP_METRICS_SQL,
    }
    parts = []
    for ch in MART_CHECKS:
        m, c = f"({models[ch.model]})", ch.column
        if ch.test == "not_null":
            failures = f"(SELECT count(*) FROM {m} WHERE {c} IS NULL)"
        elif ch.test == "unique":
            failures = f"(SELECT count(*) FROM (SELECT {c} FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
        elif ch.test == "accepted":
            values = ", ".join(f"'{v}'" for v in ch.values)
            failures = f"(SELECT count(DISTINCT {c}) FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN ({values}))"
        else:
            parent = f"({models[ch.parent]})"
            failures = (
                f"(SELECT count(*) FROM {m} ch WHERE ch.{c} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {parent} pa WHERE pa.{ch.parent_column} = ch.{c}))"
            )
        parts.append(
            f"SELECT '{ch.model}' AS model, '{c}' AS column_name, '{ch.test}' AS test, CAST({failures} AS BIGINT) AS failures"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n{body}\n)"


MART_QUALITY_REPORT_SQL = _quality_report_sql()


def _daily_build_sql() -> str:
    models = {
        "stage_email_events": STAGED_EVENTS_SQL,
        "stage_campaigns": STAGED_CAMPAIGNS_SQL,
        "stage_campaign_members": STAGED_MEMBERS_SQL,
        "stage_contacts": STAGED_CONTACTS_SQL,
        "stage_leads": STAGED_LEADS_SQL,
        "dim_campaign": DIM_CAMPAIGN_SQL,
        "dim_person": DIM_PERSON_SQL,
        "email_events_merge": EVENT_FACT_SQL,
        "email_events_daily": EMAIL_EVENTS_DAILY_SQL,
        "campaign_membership_metrics": CAMPAIGN_MEMBERSHIP_METRICS_SQL,
        "campaign_id_coverage": CAMPAIGN_ID_COVERAGE_SQL,
        "orphan_campaign_ids": ORPHAN_CAMPAIGN_IDS_SQL,
        "audit_event_id_duplicates": AUDIT_EVENT_ID_DUPLICATES_SQL,
        "audit_daily_grain_violations": AUDIT_DAILY_GRAIN_VIOLATIONS_SQL,
        "audit_orphan_campaigns_14d": AUDIT_ORPHAN_CAMPAIGNS_14D_SQL,
        "mart_quality_report": MART_QUALITY_REPORT_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS model, CAST((SELECT count(*) FROM ({sql})) AS BIGINT) AS rows" for name, sql in models.items()
    )


DAILY_MART_BUILD_SQL = _daily_build_sql()

MART_SQL = {
    "daily_mart_build": DAILY_MART_BUILD_SQL,
    "mart_quality_report": MART_QUALITY_REPORT_SQL,
    "stage_email_events": STAGED_EVENTS_SQL,
    "stage_campaigns": STAGED_CAMPAIGNS_SQL,
    "stage_campaign_members": STAGED_MEMBERS_SQL,
    "stage_contacts": STAGED_CONTACTS_SQL,
    "stage_leads": STAGED_LEADS_SQL,
    "dim_campaign": DIM_CAMPAIGN_SQL,
    "dim_person": DIM_PERSON_SQL,
    "email_events_merge": EVENT_FACT_SQL,
    "email_events_daily": EMAIL_EVENTS_DAILY_SQL,
    "campaign_membership_metrics": CAMPAIGN_MEMBERSHIP_METRICS_SQL,
    "campaign_id_coverage": CAMPAIGN_ID_COVERAGE_SQL,
    "orphan_campaign_ids": ORPHAN_CAMPAIGN_IDS_SQL,
    "audit_event_id_duplicates": AUDIT_EVENT_ID_DUPLICATES_SQL,
    "audit_daily_grain_violations": AUDIT_DAILY_GRAIN_VIOLATIONS_SQL,
    "audit_orphan_campaigns_14d": AUDIT_ORPHAN_CAMPAIGNS_14D_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "check_relationship": CHECK_RELATIONSHIP_SQL,
}
