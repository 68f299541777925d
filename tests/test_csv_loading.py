"""CSV files read block by block, and folders of them loaded as tables."""

from __future__ import annotations

import csv
import random

import pytest

from quarry.session import scratch_path
from quarry.sources.files import load_tables, read_csv
from quarry.sources.schemas import _schema

SCHEMA = _schema("id bigint, note string, size double, at timestamp_ntz")
STAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TEXTS = ["", "NA", "null", "a,b", 'say "x"', '"', '""', "two\nlines", "\n", "\r\n", " padded ", "é漢😀", "NA,NA", '",NA,"', "long\n" * 400, "x" * 3000]


def _field(value, null: str) -> str:
    return null if value is None else '"' + str(value).replace('"', '""') + '"' if isinstance(value, str) else str(value)


def _write(path, rows, null: str = "", end: str = "\n") -> None:
    lines = ["id,note,size,at", *(",".join(_field(v, null) for v in row) for row in rows)]
    path.write_bytes((end.join(lines) + end).encode())


def _made_up_rows(n: int) -> list[tuple]:
    pick = random.Random(5)
    return [(i, pick.choice([None, *TEXTS]), pick.choice([None, 0.5, -3.0]), None) for i in range(n)]


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize(("null", "end"), [("", "\n"), ("NA", "\n"), ("", "\r\n")])
def test_rows_survive_block_borders_inside_fields(spark, tmp_path, small_blocks, null, end):
    rows = _made_up_rows(120)
    _write(tmp_path / "a.csv", rows[:100], null, end)
    _write(tmp_path / "b.csv", rows[100:], null, end)
    read = read_csv(spark, str(tmp_path), SCHEMA, null_value=null, timestamp_format=STAMP)
    assert read.schema == SCHEMA
    assert sorted(tuple(r) for r in read.collect()) == rows


def test_csv_written_by_another_program(spark, tmp_path, small_blocks):
    rows = [(i, text, 1.5) for i, text in enumerate(t for t in TEXTS * 3 if t)]
    with open(tmp_path / "a.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("id", "note", "size"), *rows])
    read = read_csv(spark, str(tmp_path / "a.csv"), _schema("id bigint, note string, size double"))
    assert sorted(tuple(r) for r in read.collect()) == rows


def test_bad_values_and_short_rows_fail(spark, tmp_path):
    for name, line in (("value", 'x,"a",1.0,'), ("short", '1,"a"')):
        (tmp_path / f"{name}.csv").write_text(f"id,note,size,at\n{line}\n")
        with pytest.raises(Exception, match="MALFORMED|malformed"):
            read_csv(spark, str(tmp_path / f"{name}.csv"), SCHEMA).collect()


def test_a_file_with_only_a_header_is_an_empty_table(spark, tmp_path):
    _write(tmp_path / "a.csv", [])
    assert read_csv(spark, str(tmp_path / "a.csv"), SCHEMA).collect() == []


def test_loading_a_folder_again_replaces_the_tables(spark, tmp_path):
    rows = [(1, "", None, None), (1, "", None, None), (2, None, 2.0, None)]
    _write(tmp_path / "notes.csv", rows)
    _write(tmp_path / "empty.csv", [])
    warehouse = scratch_path(spark, "csv_loading_test")
    for _ in range(2):
        listed = load_tables(spark, str(tmp_path), {"notes": SCHEMA, "empty": SCHEMA}, "csv_loading_test", warehouse)
        assert sorted(tuple(r) for r in listed.collect()) == [("empty", 0, 4, 0), ("notes", 3, 4, 6)]
        assert sorted(map(str, spark.table("csv_loading_test.notes").collect())) == sorted(map(str, spark.createDataFrame(rows, SCHEMA).collect()))
    with pytest.raises(ValueError, match="empty"):
        load_tables(spark, str(tmp_path), {"notes": SCHEMA}, "csv_loading_test", warehouse)
