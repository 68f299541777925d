"""The school master table on a few made-up schools."""

from __future__ import annotations

import pytest

from quarry.plans.schools import MEASURES, school_master_table, school_rejected_values

# Made up for the test: "s" marks a value that is held back.
ROWS = {
    "directory": ("dbn, school_name, location", [
        ("01M10", "North", "1 Main St\n(40.5, -73.5)"), ("01M10", "North", "1 Main St\n(40.5, -73.5)"), ("12K7", "South", "2 Main St"), ("03M1", "No results", None), (None, "No key", None),
    ]),
    "class_size": ("csd, school_code, grade, program_type, average_class_size, students_per_program", [
        ("1", "M10", "09-12", "GEN ED", "20", "100"), ("1", "M10", "09-12", "GEN ED", "30", "s"), ("1", "M10", "0K-09", "GEN ED", "99", "999"),
        ("1", "M10", "09-12", "SPEC ED", "5", "5"), ("12", "K7", "09-12", "GEN ED", "NaN", "50"),
    ]),
    "sat_results": ("dbn, sat_math, sat_reading, sat_writing", [("01M10", "400", "410", "420"), ("12K7", "500", "s", "520"), ("99X9", "1", "1", "1")]),
    "ap_results": ("dbn, ap_takers, ap_exams, ap_passed", [("01M10", "10", "20", "s"), ("01M10", "30", "20", "s")]),
    "graduation": ("dbn, cohort, demographic, cohort_size, graduated_share", [("12K7", "2006", "Total Cohort", "80", "70.5"), ("12K7", "2006", "Male", "40", "1"), ("12K7", "2005", "Total Cohort", "1", "1")]),
    "demographics": ("dbn, schoolyear, enrollment, ell_share, lunch_share", [("01M10", "20112012", "500", "1.5", "2"), ("12K7", "20112012", "700", "2.5", "4"), ("12K7", "20102011", "1", "1", "1")]),
    "survey": ("dbn, safety_score, academic_score, response_rate", [("01M10", "7", "8", "90"), ("12K7", "9", None, "70")]),
}


@pytest.fixture
def tables(spark):
    return {name: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split(", "))) for name, (columns, rows) in ROWS.items()}


def test_one_typed_row_per_school(tables):
    north, south = (r.asDict() for r in school_master_table(tables, "20112012", "2006").orderBy("dbn").collect())
    assert north == {
        "dbn": "01M10", "school_name": "North", "school_dist": "01", "lat": 40.5, "lon": -73.5, "average_class_size": 25.0, "students_per_program": 100.0,
        "sat_math": 400.0, "sat_reading": 410.0, "sat_writing": 420.0, "sat_score": 1230.0, "ap_takers": 20.0, "ap_exams": 20.0, "ap_passed": 0.0,
        "cohort_size": 80.0, "graduated_share": 70.5, "enrollment": 500.0, "ell_share": 1.5, "lunch_share": 2.0, "safety_score": 7.0, "academic_score": 8.0, "response_rate": 90.0,
    }
    assert (south["school_dist"], south["average_class_size"], south["sat_reading"], south["sat_score"]) == ("12", 25.0, 410.0, 1230.0)
    assert (south["lat"], south["ap_takers"], south["academic_score"], south["enrollment"]) == (40.5, 20.0, 8.0, 700.0)


def test_rejected_values_are_counted(tables):
    assert sorted(tuple(r) for r in school_rejected_values(tables).collect()) == [
        ("ap_results", "ap_passed", "s", 2), ("class_size", "average_class_size", "NaN", 1), ("class_size", "students_per_program", "s", 1), ("sat_results", "sat_reading", "s", 1),
    ]


def test_empty_tables_give_no_schools(tables):
    empty = {name: table.limit(0) for name, table in tables.items()}
    assert set(empty) == {"directory", *MEASURES}
    assert school_master_table(empty, "20112012", "2006").collect() == []
    assert school_rejected_values(empty).collect() == []
