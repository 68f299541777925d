"""Incremental loads with a late-data lookback, schema following, and a fact table kept by date.

The merge rule (one row per key; later batches replace earlier rows whole; a batch keeps
only rows whose time is at or after the target's maximum time minus a lookback; a target
without any time keeps everything) is applied batch by batch in batch order.

Applying many pending batches one job at a time rewrites the whole fact once per batch.
``merge_batches`` instead folds any number of ordered batches in one plan: the only
sequential quantity is the target's maximum time before each batch. It follows from one
summary row per batch and from the few keys that change their time between versions after
one of these was later than everything that is sure to stay. Everything else is one shuffle
by key.
"""

from __future__ import annotations

import datetime as _dt
import heapq
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.window import Window

from quarry.session import list_dir, scratch_path

_NULL_TS = "<null>"


@dataclass(frozen=True)
class MergeSpec:
    """Key, time and ordering columns of an incremental merge."""

    key: str
    ts: str
    order: str
    batch: str
    lookback: _dt.timedelta = _dt.timedelta(days=3)


def _max_ignore_none(*values):
    return max((v for v in values if v is not None), default=None)


def _sure_to_stay(all_batches, batch_max: dict, any_max: dict, stored_max, stored_any, lookback) -> dict:
    """Per batch, a time that the target's maximum cannot be below once the batch is merged.

    ``batch_max`` has the latest time among keys that never change theirs, ``any_max`` among all.
    """
    low, high, out = stored_max, stored_any, {None: stored_max}
    for batch in all_batches:
        latest = batch_max.get(batch)
        if latest is not None and (high is None or latest >= high - lookback):
            low = _max_ignore_none(low, latest)
        high = _max_ignore_none(high, any_max.get(batch))
        out[batch] = low
    return out


def few_rows(spark: SparkSession, rows: list, schema: StructType) -> DataFrame:
    """A table of a few rows, in one partition: one for each core would take longer than the rows do."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)


def batch_cutoffs(spark: SparkSession, target: DataFrame | None, batches: DataFrame, spec: MergeSpec) -> list[tuple]:
    """Per batch in order, the target's maximum time just before it is merged, None for "keep all"."""
    k, ts, order, b = spec.key, spec.ts, spec.order, spec.batch
    rows = batches.select(k, ts, order, b).withColumn("_stored", F.lit(False))
    if target is not None:
        stored = target.select(k, ts).withColumn(order, F.lit(None).cast(batches.schema[order].dataType))
        stored = stored.withColumn(b, F.lit(None).cast(batches.schema[b].dataType)).withColumn("_stored", F.lit(True))
        rows = rows.unionByName(stored)
    ts_text = F.coalesce(F.col(ts).cast("string"), F.lit(_NULL_TS))
    per_key = rows.groupBy(k).agg((F.min(ts_text) != F.max(ts_text)).alias("_drifts"))
    flagged = rows.join(per_key, k)
    summary = flagged.groupBy(b, "_stored", "_drifts").agg(F.max(ts).alias("_max_ts")).collect()

    all_batches = sorted({r[b] for r in summary if not r["_stored"]})
    batch_max = {r[b]: r["_max_ts"] for r in summary if not r["_stored"] and not r["_drifts"]}
    any_max: dict = {}
    for r in summary:
        at = None if r["_stored"] else r[b]
        any_max[at] = _max_ignore_none(any_max.get(at), r["_max_ts"])
    nc_max = _max_ignore_none(*[r["_max_ts"] for r in summary if r["_stored"] and not r["_drifts"]])

    current: dict = {}
    by_batch: dict = {}
    if any(r["_drifts"] for r in summary):
        # A key can only ever hold the maximum if one of its times is above what is sure to stay.
        floors = _sure_to_stay(all_batches, batch_max, any_max, nc_max, any_max.get(None), spec.lookback)
        schema = StructType([StructField("_batch", batches.schema[b].dataType), StructField("_floor", batches.schema[ts].dataType)])
        drifting = flagged.where("_drifts")
        above = drifting.join(F.broadcast(few_rows(spark, list(floors.items()), schema)), F.col(b).eqNullSafe(F.col("_batch")))
        above = above.where(F.col("_floor").isNull() | (F.col(ts) > F.col("_floor"))).select(k).distinct()
        for r in drifting.join(above, k, "left_semi").select(k, ts, order, b, "_stored").collect():
            if r["_stored"]:
                current[r[k]] = r[ts]
            else:
                by_batch.setdefault(r[b], []).append((r[k], r[ts], r[order]))

    heap = [(-_micros(v), key, v) for key, v in current.items() if v is not None]
    heapq.heapify(heap)
    out = []
    for batch in all_batches:
        while heap and current.get(heap[0][1]) != heap[0][2]:
            heapq.heappop(heap)
        drift_max = heap[0][2] if heap else None
        m = _max_ignore_none(nc_max, drift_max)
        cutoff = None if m is None else m - spec.lookback
        out.append((batch, m))
        bm = batch_max.get(batch)
        if bm is not None and (cutoff is None or bm >= cutoff):
            nc_max = _max_ignore_none(nc_max, bm)
        latest: dict = {}
        for key, t, o in by_batch.get(batch, []):
            if cutoff is None or (t is not None and t >= cutoff):
                if key not in latest or o > latest[key][1]:
                    latest[key] = (t, o)
        for key, (t, _) in latest.items():
            current[key] = t
            if t is not None:
                heapq.heappush(heap, (-_micros(t), key, t))
    return out


def _micros(ts: _dt.datetime) -> int:
    return (ts - _dt.datetime(1, 1, 1)) // _dt.timedelta(microseconds=1)


def _apply_cutoffs(spark: SparkSession, batches: DataFrame, cutoffs, spec: MergeSpec) -> DataFrame:
    """Rows each batch keeps under its cutoff; the cutoff table has one row per batch."""
    cut_schema = StructType(
        [
            StructField(spec.batch, batches.schema[spec.batch].dataType, True),
            StructField("_max_before", batches.schema[spec.ts].dataType, True),
        ]
    )
    cut = few_rows(spark, [(bb, m) for bb, m in cutoffs], cut_schema)
    lookback = F.make_dt_interval(F.lit(spec.lookback.days), F.lit(0), F.lit(0), F.lit(spec.lookback.seconds))
    joined = batches.join(F.broadcast(cut), spec.batch, "inner")
    keep = F.col("_max_before").isNull() | (F.col(spec.ts) >= F.col("_max_before") - lookback)
    return joined.filter(keep).drop("_max_before")


def latest_per_key(df: DataFrame, key: str, *order: str) -> DataFrame:
    """The row latest in ``order`` per key (rows equal in key and order are copies).

    One partial aggregation per key, so a key repeated many times is combined map-side.
    """
    cols = [c for c in df.columns if c != key]
    packed = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return packed.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def upsert(target: DataFrame | None, winners: DataFrame, key: str) -> DataFrame:
    """Insert new keys and replace stored rows whole; nothing is deleted."""
    if target is None:
        return winners
    kept = target.join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners, allowMissingColumns=True).select(*winners.columns)


def merge_batches(spark: SparkSession, target: DataFrame | None, batches: DataFrame, spec: MergeSpec, columns: list[str] | None = None) -> DataFrame:
    """The target after merging every batch of ``batches`` in batch order.

    ``batches`` holds staged rows with the batch column; ``columns`` are the fact's columns
    (default: all are kept as they come).
    """
    kept = _apply_cutoffs(spark, batches, batch_cutoffs(spark, target, batches, spec), spec)
    if columns is not None:
        # Only the fact's columns travel through the shuffle by key.
        kept = kept.select(*dict.fromkeys([*columns, spec.batch, spec.order]))
    winners = latest_per_key(kept, spec.key, spec.batch, spec.order)
    if columns is not None:
        winners = winners.select(*columns)
    return upsert(target, winners, spec.key)


def sync_columns(target: DataFrame, source_schema: StructType) -> DataFrame:
    """Project a stored table onto a new source schema.

    Columns new in the source are added as NULL, columns the source dropped are removed,
    and columns whose type changed are cast to the new type.
    """
    have = {f.name: f for f in target.schema.fields}
    exprs = []
    for f in source_schema.fields:
        if f.name in have:
            col = F.col(f.name)
            if have[f.name].dataType != f.dataType:
                col = col.cast(f.dataType)
            exprs.append(col.alias(f.name))
        else:
            exprs.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*exprs)


TOUCHED = "touched_on"
# So many keys are sent to every task that looks for them in a stored fact; more are shuffled with it.
SENT_KEYS = 100_000
# Up to so many folders are listed without a Spark job.
LISTED_FOLDERS = 32


def replace_dates(rows: DataFrame, touched: DataFrame, path: str, date: str = "event_date") -> None:
    """Write the rows of the touched dates in place of what a table has for them; other dates stay.

    ``touched`` has one row per date with the batch that touched it last. It is written beside the
    date's rows, so a date that has lost all its rows is replaced too.
    """
    marked = rows.withColumn(TOUCHED, F.lit(None).cast(touched.schema[TOUCHED].dataType)).unionByName(touched, allowMissingColumns=True)
    # few files for a date, and several only where it is large
    marked.hint("rebalance", F.col(date)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date).parquet(path)


class DatedFact:
    """A fact table as ordinary Parquet files, in one folder per date of the event time.

    A merge rewrites only the dates whose rows it changes. Beside them, ``loads`` has a row for
    each batch with the fact's latest time before it, written before the batch itself. Further
    files of a batch, and repeats after a failure, are therefore judged by the same cutoff, and a
    file that comes after those of later days is merged like any other. A row never gives way to
    one that was loaded earlier, so repeated batches change nothing. One merge runs at a time.
    """

    def __init__(self, spark: SparkSession, root: str, spec: MergeSpec, date: str = "event_date"):
        self.spark, self.spec, self.date = spark, spec, date
        self.root = root.rstrip("/")
        self.path = f"{self.root}/rows"
        self._known_loads: tuple[list[str], list] = ([], [])
        self._batch_type = None

    def loads(self) -> DataFrame | None:
        """One row per merged batch: ``batch``, ``max_before``, the fact's ``columns`` and the load's number."""
        path = f"{self.root}/loads"
        return self.spark.read.parquet(path) if list_dir(self.spark, path) else None

    def _loaded(self) -> list:
        """The rows of ``loads``, read again only when its files have changed."""
        names = list_dir(self.spark, f"{self.root}/loads")
        if names != self._known_loads[0]:
            self._known_loads = (names, self.loads().collect())
        return self._known_loads[1]

    def _columns(self) -> StructType | None:
        """The fact's columns as the last load left them, or None before the first one."""
        loads = self._loaded()
        if not loads or not list_dir(self.spark, self.path):
            return None
        return StructType.fromJson(json.loads(max(loads, key=lambda r: r["number"])["columns"]))

    def files(self, columns: StructType | None = None, dates: list | None = None) -> DataFrame:
        """Everything in the table's files: rows with their date, and a row with ``touched_on`` for each date.

        That row names the last batch that inserted, changed or removed a row of the date. With
        ``dates``, which the table must have, only their files are looked at.
        """
        columns = columns or self._columns()
        if self._batch_type is None:
            self._batch_type = self.loads().schema["batch"].dataType
        reader = self.spark.read.schema(StructType([*columns.fields, StructField(TOUCHED, self._batch_type), StructField(self.date, DateType())]))
        if dates is None:
            return reader.parquet(self.path)
        if len(dates) > LISTED_FOLDERS:
            return reader.parquet(self.path).where(is_one_of(F.col(self.date), dates))
        folders = [f"{self.path}/{self.date}={'__HIVE_DEFAULT_PARTITION__' if day is None else day.isoformat()}" for day in dates]
        return reader.option("basePath", self.path).parquet(*folders)

    def read(self) -> DataFrame | None:
        """All rows of the fact, or None before the first merge."""
        columns = self._columns()
        return None if columns is None else self.files(columns).where(F.col(TOUCHED).isNull()).drop(TOUCHED, self.date, self.spec.order)

    def _latest_time(self, rows: DataFrame):
        """The latest time in the fact, from the newest folder that has one."""
        for name in reversed(list_dir(self.spark, self.path)):
            day = name.partition("=")[2]
            if day[:1].isdigit():
                found = rows.where(F.col(self.date) == F.lit(day).cast("date")).agg(F.max(self.spec.ts)).first()[0]
                if found is not None:
                    return found
        return None

    def _cutoffs(self, stored: DataFrame, batches: DataFrame, keys: DataFrame) -> dict:
        """The fact's latest time before each of several batches.

        Of the stored rows whose keys are not in the batches, only the latest can matter.
        """
        key, ts = self.spec.key, self.spec.ts
        target = stored.join(keys, key, "left_semi").select(key, ts)
        others = stored.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
        for name in reversed(list_dir(self.spark, self.path)):
            day = name.partition("=")[2]
            if day[:1].isdigit():
                latest = others.where(F.col(self.date) == F.lit(day).cast("date")).agg(F.max_by(key, ts), F.max(ts)).first()
                if latest[1] is not None:
                    target = target.unionByName(few_rows(self.spark, [latest], target.schema))
                    break
        return dict(batch_cutoffs(self.spark, target, batches, self.spec))

    def merge(self, batches: DataFrame, columns: list[str]) -> list:
        """Merge batches of staged rows in batch order; the fact takes over ``columns``.

        Returns the dates whose rows have changed.
        """
        spark, spec = self.spark, self.spec
        key, batch, order = spec.key, spec.batch, spec.order
        sizes = batches.groupBy(batch).agg(F.count(F.lit(1))).collect()
        ids = [r[0] for r in sizes]
        if not ids:
            return []
        keys = batches.select(key).distinct()
        if sum(r[1] for r in sizes) <= SENT_KEYS:
            keys = F.broadcast(keys)
        schema = batches.select(*columns, *([] if order in columns else [order])).schema
        before, loads = self._columns(), self._loaded()
        batch_type = batches.schema[batch].dataType
        done = {r["batch"]: r["max_before"] for r in sorted(loads, key=lambda r: -r["number"])}
        stored = None
        if before is not None:
            # the listing of all folders is made once; columns that are gone are only read while they are needed
            types = {f.name: f.dataType for f in before.fields}
            retyped = any(types.get(f.name, f.dataType) != f.dataType for f in schema.fields)
            files = self.files(before if retyped else StructType([*schema.fields, *(f for f in before.fields if f.name not in schema.names)]))
            stored = files.where(F.col(TOUCHED).isNull())
        fresh = [x for x in ids if x not in done]
        if len(fresh) == 1:
            done[fresh[0]] = self._latest_time(stored) if stored is not None else None
        elif fresh:
            new = batches.where(is_one_of(F.col(batch), fresh))
            done |= self._cutoffs(stored, new, keys) if stored is not None else dict(batch_cutoffs(spark, None, new, spec))
        if fresh or before != schema:
            number = 1 + max((r["number"] for r in loads), default=0)
            log = StructType([StructField("batch", batch_type), StructField("max_before", batches.schema[spec.ts].dataType), *StructType.fromDDL("columns string, number long").fields])
            written = [Row(*log.fieldNames())(x, done[x], schema.json(), number) for x in fresh or ids]
            few_rows(spark, written, log).write.mode("append").parquet(f"{self.root}/loads")
            self._known_loads = (list_dir(spark, f"{self.root}/loads"), [*loads, *written])

        kept = _apply_cutoffs(spark, batches, [(x, done[x]) for x in ids], spec)
        date = F.to_date(spec.ts).alias(self.date)
        row = F.struct(*schema.fieldNames())
        versions = kept.groupBy(key, batch).agg(F.max_by(row, order).alias("row")).withColumn("old", F.lit(False))
        if stored is not None:
            if retyped:
                # a column has changed its type: all dates are written anew
                old = sync_columns(stored.drop(TOUCHED), StructType([*schema.fields, StructField(self.date, DateType())]))
                old.write.parquet(path := scratch_path(spark, "retyped_fact"))
                replace_dates(spark.read.parquet(path), files.where(F.col(TOUCHED).isNotNull()).select(self.date, TOUCHED), self.path, self.date)
                files = self.files(schema)
            stored = files.where(F.col(TOUCHED).isNull()).select(*schema.names, self.date)
            known = stored.join(keys, key, "left_semi")
            versions = versions.unionByName(known.select(key, F.lit(None).cast(batch_type).alias(batch), row.alias("row"), F.lit(True).alias("old")))
        # each version beside the one that it replaces; those loaded before the stored one are void
        of_key = Window.partitionBy(key)
        in_turn = of_key.orderBy(F.col(f"row.{order}"), F.desc("old"))
        versions = versions.withColumn("from", F.max(F.when(F.col("old"), F.col(f"row.{order}"))).over(of_key))
        versions = versions.where(F.col("from").isNull() | (F.col(f"row.{order}") >= F.col("from")))
        versions = versions.withColumn("previous", F.lag("row").over(in_turn))

        def values(name: str):
            return F.struct(*[F.col(f"{name}.{c}") for c in columns])

        changed = versions.where(~F.col("old") & (F.col("previous").isNull() | ~values("row").eqNullSafe(values("previous"))))
        path = scratch_path(spark, "merged_versions")
        changed.select(key, batch, "row", "previous").write.parquet(path)
        changed = spark.read.parquet(path)
        dates = F.array(F.to_date(f"row.{spec.ts}"), F.when(F.col("previous").isNotNull(), F.to_date(f"previous.{spec.ts}")).otherwise(F.to_date(f"row.{spec.ts}")))
        touched = changed.select(F.explode(dates).alias(self.date), batch).groupBy(self.date).agg(F.max(batch).alias(TOUCHED))
        days = touched.collect()  # one row per date
        if not days:
            return []
        # the last change of a key may be followed by repeats of it, so its latest change is taken
        winners = changed.groupBy(key).agg(F.max_by("row", F.struct(f"row.{order}")).alias("row")).select("row.*").withColumn(self.date, date)
        touched = few_rows(spark, days, touched.schema)
        if stored is not None:
            at = is_one_of(F.col(self.date), [r[0] for r in days])
            staying = stored.where(at).join(winners.select(key), key, "left_anti")
            winners = staying.unionByName(winners)
            seen = files.where(at & F.col(TOUCHED).isNotNull()).select(self.date, TOUCHED)
            touched = touched.unionByName(seen).groupBy(self.date).agg(F.max(TOUCHED).alias(TOUCHED))
        replace_dates(winners, touched, self.path, self.date)
        return [r[0] for r in days]

    def repair(self, batches: DataFrame, columns: list[str]) -> DataFrame:
        """Bring every row of ``batches`` into a merged fact, whatever its time, and report the changes.

        Merging leaves out rows that are older than its cutoff, such as those of very late files. Here
        each key gets its version that was loaded last. Only dates with a change are rewritten, so
        a second repair changes nothing.

        Returns one row per date: the rows ``before`` and ``after``, those ``inserted``, those that
        ``moved_in`` from or ``moved_out`` to another date, and those ``corrected`` within it.
        """
        spark, key, batch, order, ts = self.spark, self.spec.key, self.spec.batch, self.spec.order, self.spec.ts
        files = self.files()
        stored = files.where(F.col(TOUCHED).isNull()).drop(TOUCHED)
        rows_before = stored.groupBy(self.date).agg(F.count(F.lit(1)).alias("before"))
        rows_before = spark.createDataFrame(rows_before.collect(), rows_before.schema)  # one row per date

        row = F.struct(*[c for c in stored.columns if c != self.date])
        latest = batches.groupBy(key).agg(F.max_by(F.struct(batch, row.alias("row")), order).alias("new")).select(key, f"new.{batch}", "new.row")
        both = latest.join(stored.select(key, row.alias("previous")), key, "left")
        newer = F.col("previous").isNull() | (F.col(f"row.{order}") > F.col(f"previous.{order}"))
        differs = ~F.struct(*[f"row.{c}" for c in columns]).eqNullSafe(F.struct(*[f"previous.{c}" for c in columns]))
        path = scratch_path(spark, "repaired_versions")
        both.where(newer & differs).write.parquet(path)
        changed = spark.read.schema(both.schema).parquet(path)

        to, since, is_new = F.to_date(f"row.{ts}"), F.to_date(f"previous.{ts}"), F.col("previous").isNull()
        stays = ~is_new & to.eqNullSafe(since)
        arrived = changed.select(to.alias(self.date), batch, is_new.alias("inserted"), (~is_new & ~stays).alias("moved_in"), stays.alias("corrected"), F.lit(False).alias("moved_out"))
        gone = changed.where(~is_new & ~stays).select(since.alias(self.date), batch, F.lit(True).alias("moved_out"))
        kinds = ["inserted", "moved_in", "moved_out", "corrected"]
        per_date = arrived.unionByName(gone, allowMissingColumns=True).groupBy(self.date).agg(F.max(batch).alias(TOUCHED), *[F.count_if(k).alias(k) for k in kinds])
        per_date = spark.createDataFrame(per_date.collect(), per_date.schema)  # one row per date
        days = [r[0] for r in per_date.select(self.date).collect()]
        if days:
            at = is_one_of(F.col(self.date), days)
            staying = stored.where(at).join(changed.select(key), key, "left_anti")
            marks = files.where(at & F.col(TOUCHED).isNotNull()).select(self.date, TOUCHED).unionByName(per_date.select(self.date, TOUCHED))
            replace_dates(staying.unionByName(changed.select("row.*", to.alias(self.date))), marks.groupBy(self.date).agg(F.max(TOUCHED).alias(TOUCHED)), self.path, self.date)
        report = rows_before.unionByName(per_date.drop(TOUCHED), allowMissingColumns=True).groupBy(self.date).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["before", *kinds]])
        return report.select(self.date, "before", (F.col("before") + F.col("inserted") + F.col("moved_in") - F.col("moved_out")).alias("after"), *kinds)


def is_one_of(column, values: list):
    """Whether a column has one of the values, null included if it is among them."""
    known = [v for v in values if v is not None]
    found = F.coalesce(column.isin(known), F.lit(False)) if known else F.lit(False)
    return found | column.isNull() if None in values else found


def merge_with_schema_changes(spark: SparkSession, epochs: list[DataFrame], spec: MergeSpec, root: str | None = None) -> DataFrame:
    """Merge consecutive runs of batches whose columns differ from run to run into a stored fact.

    With each run the fact takes that run's columns: new ones are NULL in stored rows, dropped
    ones go. The fact lies in ``root``, by default a new folder.
    """
    fact = DatedFact(spark, root or scratch_path(spark, "synced_fact"), spec)
    for batches in epochs:
        fact.merge(batches, [c for c in batches.columns if c not in (spec.batch, spec.order)])
    return fact.read()
