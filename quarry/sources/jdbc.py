"""Relational databases as sources and sinks over JDBC.

Reads are split into parallel range queries on a numeric, date or timestamp partition
column, so a large table is pulled by many tasks at once instead of one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A table or query result as a DataFrame.

    Give ``table`` (or a parenthesised subquery) to read in parallel on ``partition_column``
    between the bounds; a plain ``query`` is read by a single connection.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs bounds and a partition count")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def append_to_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append rows to a database table in batched inserts, one connection per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()
