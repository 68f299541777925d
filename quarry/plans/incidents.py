"""Incident counts from tables extracted out of web pages: per year, keeping years
without incidents, and per country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import first_year
from quarry.operators.aggregates import dense_period_counts


def incident_frequency(rows: DataFrame, date_cell: int = 0, country_cell: int = 2) -> DataFrame:
    """``(kind, key, incidents)`` rows: kind ``year`` (first to last year, zeros kept) and ``country``."""
    # An empty cell means the value is unknown.
    data = rows.filter(~F.col("is_header")).select(
        first_year(F.get("cells", date_cell)).alias("year"), F.nullif(F.get("cells", country_cell), F.lit("")).alias("country")
    )
    years = dense_period_counts(data, F.col("year"), "year", "incidents").select(
        F.lit("year").alias("kind"), F.col("year").cast("string").alias("key"), "incidents"
    )
    countries = data.groupBy("country").agg(F.count(F.lit(1)).alias("incidents")).select(
        F.lit("country").alias("kind"), F.col("country").alias("key"), "incidents"
    )
    return years.unionByName(countries)
