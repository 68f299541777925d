"""Profiles, descriptive statistics and grouped summaries.

All statistics are grouped aggregations that Spark computes partially per partition and
merges after one shuffle by group key; a hot group is combined map-side like any other.
Exact quantiles bracket each wanted rank with an approximate sketch and resolve it inside
the bracket, so no task holds a whole group's values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import pearson, safe_ratio


def _as_list(x) -> list:
    if x is None:
        return []
    return [x] if isinstance(x, str) else list(x)


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on group keys where NULL matches NULL, as grouping treats NULL as a value."""
    keys = list(keys)
    if not keys:
        raise ValueError("a join on group keys needs at least one key")
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def _grouped(df: DataFrame, by) -> tuple[DataFrame, list[str], list[str]]:
    """Group keys, with a constant key standing in for "no grouping"; returns the keys to drop."""
    by = _as_list(by)
    if by:
        return df, by, []
    return df.withColumn("_all", F.lit(0)), ["_all"], ["_all"]


def exact_quantiles(values: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], accuracy: int | None = None) -> DataFrame:
    """Exact interpolated quantiles (position ``p * (n - 1)``) per group with bounded memory.

    An approximate quantile sketch per group brackets each wanted rank; one pass counts the
    values below each bracket and a window over the values inside it finds the exact order
    statistics. No task holds more than one bracket of values, whose size is about
    ``4 n / accuracy``; the accuracy grows with the largest group so brackets stay small.
    Returns ``(by..., _q, quantile)`` with ``_q`` the index into ``probs``.
    """
    vals = values.filter(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    counted = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_w"))
    sizes = counted.groupBy(*by).agg(F.sum("_w").alias("_n"))
    if accuracy is None:
        largest = sizes.agg(F.max("_n")).first()[0] or 0
        accuracy = int(min(10_000_000, max(10_000, largest // 100_000)))
    delta = 2.0 / accuracy
    edges = []
    for p in probs:
        edges += [max(0.0, p - delta), min(1.0, p + delta)]
    sketch = vals.groupBy(*by).agg(F.percentile_approx("_v", edges, accuracy).alias("_e"))
    wanted = _join_on(sketch, sizes, by).select(
        *by,
        "_n",
        F.explode(F.array(*[F.struct(F.lit(i).alias("_q"), F.lit(float(p)).alias("_p"), F.col("_e")[2 * i].alias("_a"), F.col("_e")[2 * i + 1].alias("_b")) for i, p in enumerate(probs)])).alias("_t"),
    ).select(*by, "_n", "_t.*")
    wanted = wanted.withColumn("_pos", F.col("_p") * (F.col("_n") - 1)).withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    joined = _join_on(counted, wanted, by)
    below = joined.groupBy(*by, "_q").agg(F.coalesce(F.sum(F.when(F.col("_v") < F.col("_a"), F.col("_w"))), F.lit(0)).alias("_below"))
    inside = joined.filter((F.col("_v") >= F.col("_a")) & (F.col("_v") <= F.col("_b")))
    w = Window.partitionBy(*by, "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = _join_on(inside, below, [*by, "_q"]).withColumn("_cum", F.col("_below") + F.sum("_w").over(w))
    picked = ranked.groupBy(*by, "_q", "_p", "_pos", "_lo", "_hi", "_below").agg(
        F.min(F.when(F.col("_cum") > F.col("_lo"), F.col("_v"))).alias("_vlo"),
        F.min(F.when(F.col("_cum") > F.col("_hi"), F.col("_v"))).alias("_vhi"),
    )
    ok = (F.col("_below") <= F.col("_lo")) & F.col("_vhi").isNotNull()
    result = picked.withColumn("quantile", F.when(ok, F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))))
    good = result.filter(F.col("quantile").isNotNull()).select(*by, "_q", "quantile")
    # A bracket the sketch missed (not expected within its error bound) is answered exactly
    # from that group's counted values.
    missed = result.filter(F.col("quantile").isNull()).select(*by, "_q")
    missed = _join_on(missed, counted, by)
    out = good
    for i, p in enumerate(probs):
        redo = missed.filter(F.col("_q") == i).groupBy(*by, "_q").agg(F.percentile(F.col("_v"), float(p), F.col("_w")).alias("quantile"))
        out = out.unionByName(redo)
    return out


def _pivot_quantiles(q: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One column per quantile from the long ``(keys..., _q, quantile)`` form."""
    return q.groupBy(*keys).agg(*[F.max(F.when(F.col("_q") == i, F.col("quantile"))).alias(n) for i, n in enumerate(names)])


def profile_table(df: DataFrame) -> DataFrame:
    """Per column in table order: name, 0-based position, type name, NULL count, row count."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").cast("long").alias("null_count"),
                F.col("_rows").cast("long").alias("row_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.inline(rows))


def _long_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot columns to (group..., column_name, value) keeping each column's values."""
    return df.select(
        *[F.col(b) for b in by],
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])).alias("_kv"),
    ).select(*by, "_kv.column_name", "_kv.value")


def describe_numeric(df: DataFrame, cols: Sequence[str], by: str | Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per group and column.

    NULLs are skipped; ``std`` is NULL for fewer than two values. Quartiles interpolate
    linearly between order statistics at position ``p * (count - 1)``.
    """
    by = _as_list(by)
    longv = _long_values(df, cols, by).filter(F.col("value").isNotNull())
    keys = [*by, "column_name"]
    counted = longv.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_w"))
    w = F.col("_w")
    v = F.col("value")
    stats = counted.groupBy(*keys).agg(
        F.sum(w).cast("long").alias("count"),
        (F.sum(v * w) / F.sum(w)).alias("mean"),
        F.sum(w).alias("_n"),
        F.sum(v * w).alias("_s1"),
        F.sum(v * v * w).alias("_s2"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    # Deviation from the centred second moment, computed in a second pass for accuracy.
    centred = _join_on(counted, stats.select(*keys, "mean"), keys).groupBy(*keys).agg(
        F.sum(F.pow(v - F.col("mean"), 2) * w).alias("_m2")
    )
    quartiles = _pivot_quantiles(exact_quantiles(longv, keys, "value", [0.25, 0.5, 0.75]), keys, ["q25", "q50", "q75"])
    out = _join_on(_join_on(stats, centred, keys), quartiles, keys)
    return out.select(
        *keys,
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.sqrt(F.col("_m2") / (F.col("count") - 1))).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-NULL count, distinct count, most frequent value (smallest on a tie), its count."""
    longv = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
    ).select("col.column_name", "col.value")
    counted = longv.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = counted.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("unique"),
        F.min_by(F.struct(F.col("value"), F.col("n")), F.struct(-F.col("n"), F.col("value"))).alias("_top"),
    )
    return stats.select("column_name", "count", "unique", F.col("_top.value").alias("top"), F.col("_top.n").alias("freq"))


def value_counts(df: DataFrame, col: str, by: str | Sequence[str] | None = None) -> DataFrame:
    """Counts per value including NULL; share over non-NULL rows and share over all rows.

    With ``by`` the shares are within each group (NULL group keys form a group).
    """
    keys = _as_list(by)
    counts = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("n"))
    if not keys:
        # Both totals come from one scalar subquery over the (small) grouped counts.
        totals = counts.select(F.struct(F.sum("n").alias("all"), F.sum(F.when(F.col(col).isNotNull(), F.col("n"))).alias("present"))).scalar()
        present = totals.getField("present")
        everything = totals.getField("all")
        return counts.select(
            col,
            "n",
            F.when(F.col(col).isNotNull(), safe_ratio(F.col("n"), present)).alias("share"),
            safe_ratio(F.col("n"), everything).alias("share_with_null"),
        )
    group_totals_ = counts.groupBy(*keys).agg(
        F.sum("n").alias("_all"), F.sum(F.when(F.col(col).isNotNull(), F.col("n"))).alias("_present")
    )
    joined = _join_on(counts, group_totals_, keys)
    return joined.select(
        *keys,
        col,
        "n",
        F.when(F.col(col).isNotNull(), safe_ratio(F.col("n"), F.col("_present"))).alias("share"),
        safe_ratio(F.col("n"), F.col("_all")).alias("share_with_null"),
    )


def top_n_share(df: DataFrame, col: str, n: int) -> DataFrame:
    """The ``n`` most frequent non-NULL values with shares over those ``n`` values only."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(col)).limit(n)
    total = top.select(F.sum("n")).scalar()
    return top.withColumn("share", safe_ratio(F.col("n"), total))


def global_summary(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One ungrouped row of named aggregate expressions."""
    return df.agg(*[expr.alias(name) for name, expr in measures.items()])


def group_mean(df: DataFrame, keys: str | Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Mean of the given (default: every numeric) column per group; NULL keys are dropped."""
    keys = _as_list(keys)
    if cols is None:
        numeric = ("int", "bigint", "double", "float", "smallint", "tinyint")
        cols = [f.name for f in df.schema.fields if f.name not in keys and (f.dataType.simpleString() in numeric or f.dataType.simpleString().startswith("decimal"))]
    kept = df
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in cols])


def group_totals(df: DataFrame, keys: str | Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Named aggregates per group; NULL keys form a group."""
    return df.groupBy(*_as_list(keys)).agg(*[expr.alias(name) for name, expr in measures.items()])


def conditional_counts(df: DataFrame, keys: str | Sequence[str], conditions: dict[str, Column]) -> DataFrame:
    """One count column per predicate; 0 when nothing matches."""
    return df.groupBy(*_as_list(keys)).agg(*[F.count_if(cond).alias(name) for name, cond in conditions.items()])


def rate_by_group(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Mean of a boolean per group, NULL flags ignored."""
    return df.groupBy(key).agg(F.avg(F.col(flag).cast("int")).alias(flag))


def summarize_items(df: DataFrame, mean_cols: Sequence[str], sum_cols: Sequence[str], segment: str | None = None) -> DataFrame:
    """Per item (and segment): mean of its rank column and sum of its tick column."""
    items = F.explode(
        F.array(*[F.struct(F.lit(i).alias("item"), F.col(m).cast("double").alias("_m"), F.col(s).cast("int").alias("_s")) for i, (m, s) in enumerate(zip(mean_cols, sum_cols), start=1)])
    )
    keys = [segment] if segment else []
    longv = df.select(*keys, items.alias("_it")).select(*keys, "_it.item", "_it._m", "_it._s")
    return longv.groupBy(*keys, "item").agg(F.avg("_m").alias("mean_rank"), F.sum("_s").cast("long").alias("viewers"))


def central_tendency(df: DataFrame, col: str, by: str | Sequence[str] | None = None) -> DataFrame:
    """Mean, median (mean of the two middle values on an even count) and mode (smallest on a tie)."""
    df, by, extra = _grouped(df, by)
    counted = df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_w"))
    v, w = F.col(col), F.col("_w")
    stats = counted.groupBy(*by).agg(
        (F.sum(v * w) / F.sum(w)).alias("mean"),
        F.min_by(v, F.struct(-w, v)).alias("mode"),
    )
    median = _pivot_quantiles(exact_quantiles(df, by, col, [0.5]), by, ["median"])
    return _join_on(stats, median, by).select(*by, "mean", "median", "mode").drop(*extra)


def correlations(df: DataFrame, cols: Sequence[str], target: str | None = None) -> DataFrame:
    """Pearson correlation per ordered pair (or against one target) on pairwise complete rows."""
    pairs = [(x, target) for x in cols] if target else [(x, y) for x in cols for y in cols]
    agg = df.agg(*[pearson(F.col(x).cast("double"), F.col(y).cast("double")).alias(f"_r{i}") for i, (x, y) in enumerate(pairs)])
    rows = F.array(
        *[F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), F.col(f"_r{i}").alias("r")) for i, (x, y) in enumerate(pairs)]
    )
    return agg.select(F.inline(rows))


def histogram(df: DataFrame, col: str, bins: int = 10, by: str | Sequence[str] | None = None) -> DataFrame:
    """Equal-width bins over each group's own range, empty bins included.

    Bin b holds values in ``[m + (b-1)w, m + bw)``, the last one also the maximum; a
    constant group puts every value in bin 1 with bounds ``m``.
    """
    df, by, extra = _grouped(df, by)
    vals = df.filter(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("_x"))
    counted = vals.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_w"))
    ranges = counted.groupBy(*by).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    edges = [F.when(F.col("_x") >= F.col("_lo") + b * width, 1).otherwise(0) for b in range(1, bins)]
    bin_expr = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.lit(1) + sum(edges[1:], edges[0]))
    binned = _join_on(counted, ranges, by)
    per_bin = binned.groupBy(*by, bin_expr.alias("bin")).agg(F.sum("_w").cast("long").alias("n"))
    spine = ranges.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = _join_on(spine, per_bin, [*by, "bin"], "left")
    const = F.col("_hi") == F.col("_lo")
    lower = F.when(const, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * width)
    upper = F.when(const, F.col("_lo")).otherwise(F.col("_lo") + F.col("bin") * width)
    return out.select(
        *by, F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"), F.coalesce("n", F.lit(0).cast("long")).alias("n")
    ).drop(*extra)


def box_stats(df: DataFrame, col: str, by: str | Sequence[str] | None = None) -> DataFrame:
    """Quartiles, IQR, whiskers at the last values within 1.5 IQR and the outlier count."""
    df, by, extra = _grouped(df, by)
    counted = df.filter(F.col(col).isNotNull()).groupBy(*by, F.col(col).cast("double").alias("_x")).agg(
        F.count(F.lit(1)).alias("_w")
    )
    sizes = counted.groupBy(*by).agg(F.sum("_w").cast("long").alias("n"))
    quartiles = _pivot_quantiles(exact_quantiles(df, by, col, [0.25, 0.5, 0.75]), by, ["q1", "median", "q3"])
    q = _join_on(sizes, quartiles, by)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    joined = _join_on(counted, q, by)
    inside = (F.col("_x") >= lo_fence) & (F.col("_x") <= hi_fence)
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(F.col("_x") >= lo_fence, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= hi_fence, F.col("_x"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("_w"))), F.lit(0)).cast("long").alias("outliers"),
    )
    out = _join_on(q, whiskers, by)
    return out.select(*by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers").drop(*extra)


def kernel_density(df: DataFrame, col: str, by: str | Sequence[str] | None = None, points: int = 1000) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth ``s * n^(-1/5)`` on an even grid.

    The grid runs from half the range below the minimum to half the range above the
    maximum. Each distinct value contributes only to grid points within 39 bandwidths:
    beyond that a Gaussian term is below the smallest double and adds exactly 0, so the
    sum equals the full one while the work stays bounded per value.
    """
    df, by, extra = _grouped(df, by)
    vals = df.filter(F.col(col).isNotNull()).select(*by, F.col(col).cast("double").alias("_x"))
    counted = vals.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_w"))
    w, x = F.col("_w"), F.col("_x")
    stats = counted.groupBy(*by).agg(
        F.sum(w).alias("_n"),
        F.min(x).alias("_lo"),
        F.max(x).alias("_hi"),
        (F.sum(x * w) / F.sum(w)).alias("_mean"),
    )
    dev = _join_on(counted, stats, by)
    sd = dev.groupBy(*by).agg(F.sum(F.pow(x - F.col("_mean"), 2) * w).alias("_m2"))
    stats = _join_on(stats, sd, by).withColumn("_s", F.sqrt(F.col("_m2") / (F.col("_n") - 1)))
    stats = stats.filter((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = (
        stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2)))
        .withColumn("_start", F.col("_lo") - (F.col("_hi") - F.col("_lo")) / 2)
        .withColumn("_step", 2 * (F.col("_hi") - F.col("_lo")) / (points - 1))
    )
    reach = 39.0
    joined = _join_on(counted, stats.select(*by, "_h", "_start", "_step", "_n"), by)
    first = F.greatest(F.lit(0), F.ceil((x - reach * F.col("_h") - F.col("_start")) / F.col("_step")).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((x + reach * F.col("_h") - F.col("_start")) / F.col("_step")).cast("int"))
    near = joined.filter(first <= last).select(*by, "_x", "_w", "_h", "_start", "_step", "_n", F.explode(F.sequence(first, last)).alias("point"))
    g = F.col("_start") + F.col("point") * F.col("_step")
    contrib = F.col("_w") * F.exp(-F.pow((g - F.col("_x")) / F.col("_h"), 2) / 2)
    dens = near.groupBy(*by, "point").agg(F.sum(contrib).alias("_sum"))
    spine = stats.select(*by, "_h", "_start", "_step", "_n", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = _join_on(spine, dens, [*by, "point"], "left")
    norm = F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi)
    return out.select(
        *by,
        F.col("point").cast("int").alias("point"),
        (F.col("_start") + F.col("point") * F.col("_step")).alias("x"),
        (F.coalesce(F.col("_sum"), F.lit(0.0)) / norm).alias("density"),
    ).drop(*extra)


def duplicate_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their count and surplus rows (NULL is a value)."""
    keys = _as_list(keys)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .withColumn("surplus", F.col("n") - 1)
    )


def dense_period_counts(df: DataFrame, period: Column, name: str = "year", count_name: str = "n") -> DataFrame:
    """Row count per integer period from the first to the last present, zeros included."""
    counts = df.select(period.alias(name)).filter(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias(count_name))
    bounds = counts.agg(F.min(name).alias("_a"), F.max(name).alias("_b"))
    spine = bounds.filter(F.col("_a").isNotNull()).select(F.explode(F.sequence(F.col("_a"), F.col("_b"))).alias(name))
    out = spine.join(counts, name, "left")
    return out.select(F.col(name).cast("int").alias(name), F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))


def major_group_means(df: DataFrame, key: str, cols: Sequence[str], min_share: float) -> DataFrame:
    """Groups holding more than ``min_share`` of rows, with means truncated toward zero."""
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(c).alias(f"_mean_{c}") for c in cols],
    )
    total = grouped.select(F.sum("rows")).scalar()
    shared = grouped.withColumn("share", safe_ratio(F.col("rows"), total)).filter(F.col("share") > min_share)
    return shared.select(key, "rows", "share", *[F.col(f"_mean_{c}").cast("long").alias(f"mean_{c}") for c in cols])
