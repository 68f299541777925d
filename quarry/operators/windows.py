"""Per-key ordering operators: best row per key, daily resampling, trailing means,
rebasing and consecutive surrogate numbering.

Every window is partitioned by a series key. Operators that would otherwise need one
global ordering (``keep_best_per_key``, ``assign_surrogate_keys``) are written as
partial aggregates or range partitions so that no single task sees all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from quarry.session import scratch_path


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _descending(df: DataFrame, col: str) -> Column:
    """An expression that sorts ascending exactly as ``col`` sorts descending."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, NumericType):
        return -c
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", c, _epoch_ntz())
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, DateType):
        return F.datediff(F.lit("1970-01-01").cast("date"), c)
    raise TypeError(f"descending order on {dtype.simpleString()} needs an explicit sort key")


def keep_best_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[tuple[str, bool]]) -> DataFrame:
    """The first row per key under ``order`` (pairs of column and ascending flag).

    Written as ``min_by`` over a sort struct, a partial aggregate: a key holding a large
    share of rows is reduced map-side instead of being sorted in one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    # in descending order a missing value comes last, as a struct would put it first
    sort_parts = [part for c, asc in order for part in ([F.col(c)] if asc else [F.col(c).isNull(), _descending(df, c)])]
    cols = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*sort_parts)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.`{c}`").alias(c) for c in cols])


def resample_ffill(df: DataFrame, keys: str | Sequence[str], date: str, cols: Sequence[str]) -> DataFrame:
    """One row per calendar day from each key's first to last date.

    A missing day copies the previous stored row, so a stored NULL carries forward as NULL;
    ``is_filled`` marks the copied days. Dates must be unique per key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(date)
    nxt = F.lead(date).over(w)
    spread = df.select(*keys, date, *cols, nxt.alias("_next"))
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col(date))
    days = F.sequence(F.col(date), F.greatest(last_day, F.col(date)))
    out = spread.select(*keys, F.col(date).alias("_stored"), *cols, F.explode(days).alias(date))
    return out.select(*keys, date, *cols, (F.col(date) != F.col("_stored")).alias("is_filled"))


def rolling_mean(df: DataFrame, keys: str | Sequence[str], order: str, col: str, sizes: Sequence[int]) -> DataFrame:
    """Trailing means over ``n`` rows; NULL unless all ``n`` rows exist and are non-NULL."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    out = df
    for n in sizes:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, 0)
        out = out.withColumn(f"mean_{n}", F.when(F.count(col).over(w) == n, F.avg(col).over(w)))
    return out


def rebase_to_100(df: DataFrame, keys: str | Sequence[str], order: str, col: str, out: str) -> DataFrame:
    """``value / value on the earliest date * 100`` per series; NULL if either is NULL."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys)
    base = F.min_by(F.col(col), F.col(order)).over(w)
    return df.withColumn(out, F.try_divide(F.col(col), base) * 100)


def assign_surrogate_keys(
    df: DataFrame,
    order: Sequence[str],
    out: str = "seq",
    start: int = 1,
    rows_per_partition: int = 2_000_000,
    defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """Consecutive numbers in ``order`` (which must end in a unique column), like a serial key.

    Rows are range-partitioned on the order into partitions of about ``rows_per_partition``
    rows and sorted within each; a row's number is its position inside its partition plus
    the row counts of the partitions before it. The partition count grows with the data, so
    no task sorts more than one range, and only one count per partition reaches the driver.
    Spark samples the limits of the ranges anew on each run, so the placed rows are written
    to the scratch folder once, and both counts and numbers come from that copy.
    ``defaults`` fills missing or NULL columns, as column defaults do on insert.
    """
    for name, value in (defaults or {}).items():
        df = df.withColumn(name, F.coalesce(F.col(name), value) if name in df.columns else value)
    total = df.count()
    parts = max(1, -(-total // rows_per_partition))
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    # The id is the partition index in the upper bits and the row's position below them.
    tagged = tagged.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33))
    path = scratch_path(df.sparkSession, "surrogate_keys")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.parquet(path)
    counts = sorted((r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, run = [], start
    for pid, n in counts:
        offsets.append((pid, run))
        run += n
    offs = df.sparkSession.createDataFrame(offsets, "_pid int, _offset long")
    # One row per partition: bounded by the partition count.
    numbered = tagged.join(F.broadcast(offs), "_pid").withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
    return numbered.drop("_pid", "_mono", "_local", "_offset")
