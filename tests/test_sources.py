"""Readers and writers on small files written here: delimited text, quoted CSV, ragged
rows, HTML tables (flat and nested), appends and insert-ignore loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from quarry.sources.files import append_rows, insert_ignore_into, read_csv, read_delimited, split_ragged_rows
from quarry.sources.html import extract_html_table, extract_nested_tables, extract_tables


def test_tab_separated_keeps_quotes_and_empty_text(spark, tmp_path):
    path = tmp_path / "msgs.txt"
    # Made-up messages for the test.
    path.write_text('ham\tsee you "soon\nspam\t\nham\tcol\twith tab\n', encoding="utf-8")
    rows = [tuple(r) for r in read_delimited(spark, str(path), ["label", "text"]).collect()]
    assert rows == [("ham", 'see you "soon'), ("spam", ""), ("ham", "col\twith tab")]


def test_quoted_csv_with_null_token(spark, tmp_path):
    path = tmp_path / "c.csv"
    # Made-up contact rows for the test.
    path.write_text('id,name,ts\n"1","O""Brien, Jr",NA\n"2","",2024-01-02 03:04:05.000001\n', encoding="utf-8")
    schema = StructType([StructField("id", StringType()), StructField("name", StringType()), StructField("ts", TimestampNTZType())])
    rows = [tuple(r) for r in read_csv(spark, str(path), schema, null_value="NA", timestamp_format="yyyy-MM-dd HH:mm:ss.SSSSSS").collect()]
    assert rows == [("1", 'O"Brien, Jr', None), ("2", "", dt.datetime(2024, 1, 2, 3, 4, 5, 1))]


def test_ragged_rows_flagged_by_field_count(spark, tmp_path):
    path = tmp_path / "apps.csv"
    # Made-up app listings for the test.
    path.write_text('name,price,rating\n"Maps, Pro",0,4.5\nBroken,1\nToo,many,fields,here\nname,price,rating\nOk,2,3\n', encoding="utf-8")
    rows = {r.line: (r.n_fields, r.is_ragged, r.fields[0]) for r in split_ragged_rows(spark, str(path), ["name", "price", "rating"]).collect()}
    assert rows['"Maps, Pro",0,4.5'] == (3, False, "Maps, Pro")
    assert rows["Broken,1"] == (2, True, "Broken")
    assert rows["Too,many,fields,here"][1]
    assert len(rows) == 4


PAGE = (
    "<html><table><tr><td>menu</td></tr></table>"
    "<table class='data'><tr><th>Date</th><th>Name</th></tr>"
    "<tr><td>May 1, 2001</td><td><a href='x'>Tom &amp; Jerry</a></td></tr>"
    "<tr><td>June 2, 2003</td><td>Ann</td></tr></table></html>"
)


def test_flat_html_table_rows_and_cells(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>no tables</p>")], "page_id long, html string")
    rows = sorted((r.page_id, r.row_number, r.is_header, r.cells) for r in extract_html_table(pages, "page_id", "html", 1).collect())
    assert rows == [(1, 0, True, ["Date", "Name"]), (1, 1, False, ["May 1, 2001", "Tom & Jerry"]), (1, 2, False, ["June 2, 2003", "Ann"])]


def test_nested_html_tables_are_parsed_per_page(spark):
    nested = "<table><tr><td>outer<table><tr><td>inner</td></tr></table></td><td>b</td></tr></table>"
    pages = spark.createDataFrame([(1, nested)], "page_id long, html string")
    outer = extract_nested_tables(pages, "page_id", "html", 0).collect()
    inner = extract_nested_tables(pages, "page_id", "html", 1).collect()
    assert [r.cells for r in inner] == [["inner"]]
    assert outer[0].cells[1] == "b"


def test_append_aligns_columns_and_insert_ignore_keeps_first(spark, tmp_path):
    schema = StructType([StructField("k", StringType()), StructField("v", StringType()), StructField("extra", StringType())])
    store = str(tmp_path / "store")
    append_rows(spark.createDataFrame([("a", "1")], "k string, v string"), store, schema)
    append_rows(spark.createDataFrame([("b", "2")], "k string, v string"), store, schema)
    assert sorted(tuple(r) for r in spark.read.parquet(store).collect()) == [("a", "1", None), ("b", "2", None)]

    prices = str(tmp_path / "prices")
    rows = spark.createDataFrame([("x", 1, 10.0), ("x", 2, 11.0), ("y", 1, 5.0)], "sym string, fetched int, close double")
    insert_ignore_into(spark, prices, rows, ["sym"], [("fetched", True)])
    later = spark.createDataFrame([("x", 0, 99.0), ("z", 3, 1.0)], "sym string, fetched int, close double")
    insert_ignore_into(spark, prices, later, ["sym"], [("fetched", True)])
    insert_ignore_into(spark, prices, later, ["sym"], [("fetched", True)])
    got = sorted(tuple(r) for r in spark.read.parquet(prices).select("sym", "close").collect())
    assert got == [("x", 10.0), ("y", 5.0), ("z", 1.0)]
    assert spark.read.parquet(prices).filter(F.col("sym") == "z").count() == 1


def test_mixed_pages_route_nested_ones_to_the_parser(spark):
    nested = "<table><tr><th>A</th><th>B</th></tr><tr><td>x<table><tr><td>in</td></tr></table></td><td>y</td></tr></table>"
    pages = spark.createDataFrame([(1, PAGE), (2, nested)], "page_id long, html string")
    first = sorted((r.page_id, r.row_number, r.is_header, r.cells) for r in extract_tables(pages, "page_id", "html", 0).collect())
    assert first == [(1, 0, False, ["menu"]), (2, 0, True, ["A", "B"]), (2, 1, False, ["x", "y"])]
