"""One typed row per school from the seven tables that a school authority publishes.

The tables come as text, with marks such as ``s`` for values that are held back. Each is brought
to one row per school before any join, so repeated rows of a school never multiply.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from quarry.functions import compose_key, extract_coordinates, slice_field
from quarry.operators.aggregates import group_mean
from quarry.operators.cleaning import coerce_types, impute_mean, rejected_values
from quarry.operators.windows import keep_best_per_key

SCHOOL_KEY = "dbn"
# The measures of each table. All are averages, shares or counts, and are read as numbers.
MEASURES = {
    "class_size": ["average_class_size", "students_per_program"],
    "sat_results": ["sat_math", "sat_reading", "sat_writing"],
    "ap_results": ["ap_takers", "ap_exams", "ap_passed"],
    "graduation": ["cohort_size", "graduated_share"],
    "demographics": ["enrollment", "ell_share", "lunch_share"],
    "survey": ["safety_score", "academic_score", "response_rate"],
}
# Without results in these tables a school stays; without a row in another one it is left out.
OPTIONAL = ("ap_results", "graduation")


def measure_types(table: str) -> dict[str, DataType]:
    return {name: DoubleType() for name in MEASURES[table]}


def school_master_table(tables: dict[str, DataFrame], school_year: str, cohort: str) -> DataFrame:
    """Merge ``directory`` and the tables of ``MEASURES`` to one row per school with SAT results.

    All tables name their school in ``dbn``, except ``class_size``, which has the district ``csd``
    and the ``school_code`` that make it up. Used are the general classes of grades 9 to 12, the
    demographics of ``school_year`` and the graduation of the whole ``cohort``. Several rows of one
    school count with their mean; of several directory entries, the first by name and location stays.
    Rows without a key are left out.

    Text that is no number counts as missing (``school_rejected_values`` lists it). Missing measures
    and coordinates become the mean over all schools, or 0 where no school has a value. ``sat_score``
    is the sum of the three parts, and missing if one is. ``school_dist`` is the district.
    """
    wanted = {
        "class_size": (F.col("grade") == "09-12") & (F.col("program_type") == "GEN ED"),
        "demographics": F.col("schoolyear") == school_year,
        "graduation": (F.col("cohort") == cohort) & (F.col("demographic") == "Total Cohort"),
    }
    condensed = {}
    for name, measures in MEASURES.items():
        table = tables[name].where(wanted[name]) if name in wanted else tables[name]
        if name == "class_size":
            table = table.withColumn(SCHOOL_KEY, compose_key([("csd", 2), ("school_code", 1)]))
        table = coerce_types(table.select(SCHOOL_KEY, *measures), measure_types(name))
        if name == "sat_results":
            measures = [*measures, "sat_score"]
            table = table.withColumn("sat_score", F.col("sat_math") + F.col("sat_reading") + F.col("sat_writing"))
        condensed[name] = group_mean(table, SCHOOL_KEY, measures)

    lat, lon = extract_coordinates("location")
    listed = tables["directory"].where(F.col(SCHOOL_KEY).isNotNull()).select(SCHOOL_KEY, "school_name", "location")
    directory = keep_best_per_key(listed, [SCHOOL_KEY], [("school_name", True), ("location", True)]).select(SCHOOL_KEY, "school_name", lat.alias("lat"), lon.alias("lon"))

    # every side is already grouped by the school, so the joins need no further shuffle
    merged = condensed.pop("sat_results").join(directory, SCHOOL_KEY)
    merged = reduce(lambda left, name: left.join(condensed[name], SCHOOL_KEY, "left" if name in OPTIONAL else "inner"), condensed, merged)
    numbers = [c for c in merged.columns if c not in (SCHOOL_KEY, "school_name")]
    return impute_mean(merged, numbers).select(SCHOOL_KEY, "school_name", slice_field(SCHOOL_KEY, 0, 2).alias("school_dist"), *numbers)


def school_rejected_values(tables: dict[str, DataFrame]) -> DataFrame:
    """The text in measure columns that is no number: ``table_name``, ``column_name``, ``value`` and ``n_rows``."""
    parts = [rejected_values(tables[name], measure_types(name)).select(F.lit(name).alias("table_name"), "*") for name in MEASURES]
    return reduce(DataFrame.unionByName, parts)
