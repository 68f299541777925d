"""File sources and sinks: CSV and delimited text, ragged rows, table sets, appends and
keyed insert-ignore loads into Parquet stores.

Readers always take a declared schema; nothing is inferred by sampling the data.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.operators.windows import keep_best_per_key
from quarry.session import list_dir, path_exists, share_package


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_value: str = "",
    sep: str = ",",
    timestamp_format: str | None = None,
) -> DataFrame:
    """A typed table from UTF-8 CSV; quoted fields may hold separators, doubled quotes and line breaks.

    ``path`` is a file or a folder of files, each with a header. Columns are taken by position. An
    unquoted ``null_value`` (default: nothing) or an unquoted empty field is NULL; quoted text is
    always text, so ``""`` is the empty string and ``"NA"`` stays NA. Blank lines between rows are
    skipped. A value of another type, or a row with too few or too many fields, fails the job.

    One large file is read by many tasks. Whether a block of the file starts inside a quoted field
    follows from the number of quotes before it, so a first pass counts the quotes of each block.
    Rows that cross a border between blocks are put together from their pieces.
    """
    share_package(spark)
    lines = _file_lines(spark, path)
    n_quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    so_far = F.sum("quotes").over(Window.partitionBy("file").orderBy("block"))
    blocks = lines.groupBy("file", "block").agg(F.sum(n_quotes).alias("quotes")).select(
        "file", "block", ((so_far - F.col("quotes")) % 2 == 1).alias("starts_inside"), (so_far % 2 == 1).alias("ends_inside")
    )
    cut_blocks = blocks.where("starts_inside or ends_inside")
    pieces = "file string, block long, begins boolean, is_header boolean, row string"
    # one row per block of a file (128 MB by default), so the broadcast sides stay small
    whole = lines.join(F.broadcast(blocks), ["file", "block"]).select("file", "block", "starts_inside", "line").mapInArrow(_rows_of_lines(cut=False), pieces)
    cut = lines.join(F.broadcast(cut_blocks), ["file", "block"]).select("file", "block", "starts_inside", "line").mapInArrow(_rows_of_lines(cut=True), pieces)
    in_order = Window.partitionBy("file").orderBy("block", "begins")
    mended = (
        cut.withColumn("n", F.sum(F.col("begins").cast("int")).over(in_order))
        .groupBy("file", "n")
        .agg(F.array_sort(F.collect_list(F.struct("block", "begins", "row"))).getField("row").alias("parts"), F.max("is_header").alias("is_header"))
        .select("is_header", F.array_join("parts", "\n").alias("row"))
    )
    row = F.col("row")
    if null_value:
        # every second piece between quotes lies outside of them
        token = f"(?<=^|{re.escape(sep)}){re.escape(null_value)}(?=$|{re.escape(sep)})"
        outside = F.transform(F.split("row", '"'), lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, token, "")).otherwise(part))
        row = F.array_join(outside, '"')
    options = {
        "sep": sep, "quote": '"', "escape": '"', "mode": "FAILFAST", "multiLine": "true", "lineSep": "\n", "emptyValue": "",
        "nullValue": uuid.uuid4().hex,  # stands for an unquoted empty field, and equals no text of the files
    }
    if timestamp_format:
        options |= {"timestampNTZFormat": timestamp_format, "timestampFormat": timestamp_format}
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    rows = whole.select("is_header", "row").unionByName(mended).where("not is_header")
    typed = rows.select(F.from_csv(row, columns, options).alias("r")).select("r.*")
    view = f"csv_{uuid.uuid4().hex}"
    typed.createGlobalTempView(view)
    return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")


def _file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files with their ``file`` and the offset of their ``block``.

    The block size depends on the number of cores, which may change while a job runs. A session of
    its own fixes that number, so every pass over the lines sees the same blocks.
    """
    reader = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            reader.conf.set(key, value)
    if reader.conf.get("spark.sql.files.minPartitionNum", None) is None:
        reader.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    text = reader.read.option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def _rows_of_lines(cut: bool):
    """Join the lines of each block to rows: the whole rows, or only the pieces of rows that a border cuts."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, inside, begins, is_first = None, [], False, True, False
        for batch in batches:
            out = []
            for file, block, starts_inside, line in zip(*(column.to_pylist() for column in batch.columns)):
                if (file, block) != place:
                    if held and cut:
                        out.append((*place, begins, is_first, "\n".join(held)))
                    place, held, inside, begins, is_first = (file, block), [], starts_inside, not starts_inside, block == 0
                if line.count('"') % 2:
                    inside = not inside
                held.append(line if inside else line.removesuffix("\r"))
                if not inside:
                    if cut != begins and held != [""]:
                        out.append((file, block, begins, is_first, "\n".join(held)))
                    held, begins, is_first = [], True, False
            yield _piece_batch(out)
        if held and cut:
            yield _piece_batch([(*place, begins, is_first, "\n".join(held))])

    return join


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"file": pa.string(), "block": pa.int64(), "begins": pa.bool_(), "is_header": pa.bool_(), "row": pa.string()}
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types.values())], list(types))


def read_delimited(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    sep: str = "\t",
    encoding: str = "UTF-8",
    header: bool = False,
) -> DataFrame:
    """Headerless (or headed) delimited text as string columns, with quotes as ordinary characters.

    Each line is split on the first ``len(names) - 1`` separators, so the last field keeps
    any further separators; an empty field is the empty string and a missing one NULL.
    UTF-8 lines are split directly; other encodings go through the CSV reader.
    """
    if encoding.upper().replace("-", "") not in ("UTF8",):
        schema = StructType([StructField(n, StringType(), True) for n in names])
        return (
            spark.read.schema(schema).option("sep", sep).option("header", header).option("quote", "\u0000")
            .option("escape", "\u0000").option("encoding", encoding).option("nullValue", "\u0000").csv(path)
        )
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), re.escape(sep), len(names))
    out = lines.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])
    if header:
        out = out.filter(~F.col(names[0]).eqNullSafe(F.lit(names[0])))
    return out


def split_ragged_rows(spark: SparkSession, path: str, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """Read a delimited file's lines as text fields and flag rows whose field count is not the header's.

    Fields are split on separators outside double quotes and unquoted. Header lines (equal
    to the joined column names) are dropped wherever they occur, so a folder of files,
    each with its own header, reads the same way. Returns ``line``, ``fields``,
    ``n_fields`` and ``is_ragged``.
    """
    # A separator followed by an even number of quotes up to the end of the line.
    pattern = re.escape(sep) + '(?=(?:[^"]*"[^"]*")*[^"]*$)'
    header = sep.join(columns)
    lines = spark.read.text(path).filter(F.col("value") != F.lit(header))
    unquote = F.transform(F.split("value", pattern), lambda f: F.regexp_replace(F.regexp_replace(f, '^"|"$', ""), '""', '"'))
    out = lines.select(F.col("value").alias("line"), unquote.alias("fields"))
    out = out.withColumn("n_fields", F.size("fields"))
    return out.withColumn("is_ragged", F.col("n_fields") != len(columns))


def load_tables(
    spark: SparkSession, folder: str, schemas: dict[str, StructType], database: str, warehouse: str, timestamp_format: str | None = None
) -> DataFrame:
    """Save every CSV file of ``folder`` as a table of ``database``, and list what was loaded.

    ``<name>.csv``, a file or a folder of files, becomes the table ``name`` with the types of
    ``schemas[name]``; a file without a schema fails before anything is loaded. Returns
    ``table_name``, ``row_count``, ``column_count`` and ``null_values``, the NULLs in all its columns.

    Each load writes new files under ``warehouse`` and then points the table to them, so loading
    again replaces the rows and a failed load leaves the earlier table as it was. The files of
    earlier loads stay until their owner deletes them.
    """
    names = [entry.removesuffix(".csv") for entry in list_dir(spark, folder) if entry.endswith(".csv")]
    unknown = sorted(set(names) - set(schemas))
    if unknown:
        raise ValueError(f"no schema for the files {', '.join(unknown)}")
    load = uuid.uuid4().hex
    listed = []
    for name in names:
        rows = read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", schemas[name], timestamp_format=timestamp_format)
        table = materialize(rows, name, "table", f"{warehouse.rstrip('/')}/{name}/{load}", database=database, database_location=warehouse)
        width = len(table.columns)
        present = sum((F.count(F.col(f"`{c}`")) for c in table.columns), F.lit(0))
        listed.append(table.agg(F.count(F.lit(1)).alias("row_count"), (F.count(F.lit(1)) * width - present).alias("null_values")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(width).cast("long").alias("column_count"), "null_values"
        ))
    if not listed:
        return spark.createDataFrame([], "table_name string, row_count long, column_count long, null_values long")
    return reduce(DataFrame.unionByName, listed)


def align_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Project rows onto a target schema; columns the rows lack become typed NULLs."""
    have = set(df.columns)
    return df.select(
        *[(F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    )


def append_rows(df: DataFrame, path: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet store, aligned to the store's schema; earlier files are untouched.

    With ``partition_by`` (for example the landing day) every batch lands in its own folder,
    so appending many batches in one job still leaves earlier batches as they were.
    """
    writer = align_to(df, schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def insert_ignore(existing: DataFrame | None, rows: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Rows to insert under ``ON CONFLICT DO NOTHING``: first row per key, stored keys skipped."""
    first = keep_best_per_key(rows, keys, order).select(*rows.columns)
    if existing is None:
        return first
    return first.join(existing.select(*keys), list(keys), "left_anti")


def insert_ignore_into(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]]) -> None:
    """Insert-ignore ``rows`` into the Parquet store at ``path``; reloading the same rows adds nothing."""
    existing = spark.read.parquet(path) if path_exists(spark, path) else None
    insert_ignore(existing, rows, keys, order).write.mode("append").parquet(path)


def materialize(
    df: DataFrame,
    name: str,
    kind: str = "view",
    path: str | None = None,
    comments: dict[str, str] | None = None,
    database: str | None = None,
    database_location: str | None = None,
) -> DataFrame:
    """Publish a model as a temporary view, or as a Parquet table registered in a database.

    A table is written to ``path`` and registered as an external table ``database.name``
    (the database is created if missing and its name is used as given), so dropping the
    registration never touches the data. Column descriptions become column comments.
    """
    if comments:
        df = df.select(*[F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c) for c in df.columns])
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if path is None:
        raise ValueError("a table needs a path")
    df.write.mode("overwrite").parquet(path)
    if database is None:
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        return stored
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    qualified = f"`{database}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    # The schema is known, so registering reads no files.
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", schema=df.schema)
    return spark.table(qualified)
