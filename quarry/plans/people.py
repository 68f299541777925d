"""One person behind several CRM records: contacts and leads joined by address and conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.tables import read_table


def unified_people(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Every contact and lead with the master record of the person it belongs to.

    Records belong together if they share an address, ignoring case, or if a lead was converted
    into a contact, also over any chain of such links. The master is the person's smallest
    contact id, or its smallest lead id where there is no contact.
    """
    # C sorts before L, so the smallest record of a person is its master
    records = contacts.select(F.concat(F.lit("C"), "contact_id").alias("record"), "email", F.lit(None).cast("string").alias("converted")).unionByName(
        leads.select(F.concat(F.lit("L"), "lead_id").alias("record"), "email", F.concat(F.lit("C"), F.nullif("converted_contact_id", F.lit(""))).alias("converted"))
    )
    address = records.select("record", F.lower("email").alias("email")).where("email <> ''")
    # one link from each record to the first one with its address, however many share it
    by_address = address.join(address.groupBy("email").agg(F.min("record").alias("other")), "email").select("record", "other")
    conversions = records.where("converted is not null").select("record", F.col("converted").alias("other"))
    conversions = conversions.join(records.select(F.col("record").alias("other")), "other", "left_semi").select("record", "other")
    groups = connected_components(by_address.unionByName(conversions), "record", "other")
    master = F.coalesce("component", "record")
    people = records.select("record").join(groups.withColumnRenamed("node", "record"), "record", "left").select("record", master.alias("master"))
    sizes = people.groupBy("master").agg(F.count(F.lit(1)).alias("records"))

    def kind(c: str):
        return F.when(F.col(c).startswith("C"), "CONTACT").otherwise("LEAD")

    return people.join(sizes, "master").select(
        kind("record").alias("person_type"), F.expr("substring(record, 2)").alias("person_id"), kind("master").alias("master_type"), F.expr("substring(master, 2)").alias("master_id"), "records"
    )


def unified_people_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unified_people(read_table(spark, data_dir, "contacts"), read_table(spark, data_dir, "leads"))
