"""Projections, filters and cleaning steps for messy tables.

Every step is a native column expression, so filters reach the Parquet scan and whole
chains stay inside one generated code stage.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, StringType, TimestampNTZType

from quarry.functions.booleans import lenient_bool
from quarry.functions.dates import lenient_date, lenient_timestamp
from quarry.functions.text import count_non_ascii


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None, drop_range: tuple[int, int] | None = None) -> DataFrame:
    """Keep or drop columns by name, or drop a half-open position range."""
    out = df
    if keep is not None:
        out = out.select(*[F.col(f"`{c}`") for c in keep])
    if drop:
        out = out.drop(*drop)
    if drop_range:
        a, b = drop_range
        out = out.drop(*out.columns[a:b])
    return out


def snake_case(name: str) -> str:
    """``Seller Type`` / ``offerType`` / ``nrOfPictures`` to ``seller_type`` / ``offer_type`` / ``nr_of_pictures``."""
    name = name.strip()
    name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    name = re.sub(r"[^0-9A-Za-z]+", "_", name)
    return name.strip("_").lower()


def standardize_names(df: DataFrame, mapping: dict[str, str] | None = None, style: str | None = "snake") -> DataFrame:
    """Rename by map, then by style (``snake``, ``lower_strip``, ``no_space``); fails on collisions."""
    mapping = mapping or {}
    names = []
    for c in df.columns:
        n = mapping.get(c, c)
        if c not in mapping:
            if style == "snake":
                n = snake_case(n)
            elif style == "lower_strip":
                n = n.strip().lower().replace(" ", "_")
            elif style == "no_space":
                n = n.replace(" ", "")
        names.append(n)
    if len(set(names)) != len(names):
        raise ValueError(f"renaming makes duplicate columns: {names}")
    return df.toDF(*names)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is true (unknown drops the row, as in SQL)."""
    return df.filter(predicate)


def trim_outliers(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]], inclusive: bool = True) -> DataFrame:
    """Rows with every bounded column non-NULL and inside its bounds."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        col = F.col(c)
        part = col.isNotNull()
        if lo is not None:
            part = part & ((col >= lo) if inclusive else (col > lo))
        if hi is not None:
            part = part & ((col <= hi) if inclusive else (col < hi))
        cond = cond & part
    return df.filter(cond)


def drop_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; a row whose predicate is unknown stays."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def non_null_counts(df: DataFrame) -> DataFrame:
    """Per column in table order: name and number of non-NULL values (one pass)."""
    agg = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(f"_c{i}").cast("long").alias("non_null")) for i, c in enumerate(df.columns)])
    return agg.select(F.inline(rows))


def drop_sparse_columns(df: DataFrame, min_non_null: int) -> DataFrame:
    """Keep the columns with at least ``min_non_null`` non-NULL values (one value per column reaches the driver)."""
    counts = non_null_counts(df).collect()
    keep = [r["column_name"] for r in sorted(counts, key=lambda r: r["position"]) if r["non_null"] >= min_non_null]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def top_value_shares(df: DataFrame) -> DataFrame:
    """Per column: share of rows holding its most frequent value (NULL counts as a value)."""
    cols = df.columns
    longv = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"), F.col(f"`{c}`").isNull().alias("is_null")) for c in cols]))
    ).select("col.*")
    counts = longv.groupBy("column_name", "value", "is_null").agg(F.count(F.lit(1)).alias("n"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.groupBy("column_name").agg((F.max("n") / total).alias("top_share"))


def drop_constant_columns(df: DataFrame, max_share: float = 0.95) -> DataFrame:
    """Drop columns whose most frequent value holds at least ``max_share`` of rows."""
    shares = {r["column_name"]: r["top_share"] for r in top_value_shares(df).collect()}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if not (shares.get(c) is not None and shares[c] >= max_share)])


def fill_constant(df: DataFrame, values: dict[str, object], casts: dict[str, str] | None = None) -> DataFrame:
    """Replace NULL by constants, then cast."""
    out = df
    for c, v in values.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    for c, t in (casts or {}).items():
        out = out.withColumn(c, F.col(c).cast(t))
    return out


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL becomes the column mean (a scalar subquery), and whatever stays NULL becomes 0."""
    # One scan computes every mean; the struct is a single scalar subquery.
    means = df.select(F.struct(*[F.avg(c).alias(c) for c in cols])).scalar()
    out = df
    for c in cols:
        m = means.getField(c)
        dtype = df.schema[c].dataType
        zero = F.lit(0).cast(dtype) if isinstance(dtype, NumericType) else F.lit("0")
        out = out.withColumn(c, F.coalesce(F.col(c), m.cast(dtype) if not isinstance(dtype, NumericType) else m, zero))
    return out


def recode(c, mapping: dict, unmatched: str = "null") -> Column:
    """Dictionary recode; unmatched values become NULL (``null``) or pass through (``keep``)."""
    c = _col(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(lookup, c)
    return hit if unmatched == "null" else F.coalesce(hit, c)


def checkbox_to_bool(c, labels: Sequence[str]) -> Column:
    """A known label is true, NULL is false, other text is NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(False)).when(c.isin(*labels), F.lit(True))


def any_flag(cols: Sequence, false_token: str = "-", skip_nulls: bool = True) -> Column:
    """``false_token`` is false, NULL unknown, other text true; then OR across columns.

    ``skip_nulls`` ignores unknown answers (NULL only when all are unknown); otherwise the
    OR is three-valued.
    """
    flags = [F.when(_col(c).isNull(), F.lit(None).cast("boolean")).otherwise(_col(c) != F.lit(false_token)) for c in cols]
    if skip_nulls:
        arr = F.array_compact(F.array(*flags))
        return F.when(F.size(arr) > 0, F.exists(arr, lambda x: x))
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def bucketize(c, ranges: Sequence[tuple[float | None, float | None, str]]) -> Column:
    """First matching ``(low, high, label)`` (inclusive bounds, None open); no match or NULL gives NULL."""
    c = _col(c)
    out = None
    for lo, hi, label in ranges:
        cond = c.isNotNull()
        if lo is not None:
            cond = cond & (c >= lo)
        if hi is not None:
            cond = cond & (c <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def classify_prefix(c, prefixes: Sequence[tuple[str, str]], default: str) -> Column:
    """The label of the first case-insensitive prefix that matches, else ``default``."""
    low = F.lower(_col(c))
    out = None
    for prefix, label in prefixes:
        cond = low.startswith(prefix.lower())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def filter_mostly_ascii(df: DataFrame, col: str, max_other: int = 3, count_col: str | None = None) -> DataFrame:
    """Rows whose text has at most ``max_other`` code points above 127."""
    n = count_non_ascii(col)
    out = df.withColumn(count_col, n) if count_col else df
    return out.filter((F.col(count_col) if count_col else n) <= max_other)


def filter_by_average(df: DataFrame, above: str, below: str, baseline: DataFrame | None = None) -> DataFrame:
    """Rows above the mean of one column and below the mean of another (means from ``baseline``)."""
    base = baseline if baseline is not None else df
    means = base.select(F.struct(F.avg(above).alias("a"), F.avg(below).alias("b"))).scalar()
    m_above, m_below = means.getField("a"), means.getField("b")
    return df.filter((F.col(above) > m_above) & (F.col(below) < m_below))


def coerce_types(df: DataFrame, types: dict[str, DataType], strict: bool = False) -> DataFrame:
    """Cast columns; bad text becomes NULL (or fails the job when ``strict``)."""
    out = df
    for c, t in types.items():
        col = F.col(c)
        if strict:
            expr = col.cast(t)
        elif isinstance(t, BooleanType):
            expr = lenient_bool(col)
        elif isinstance(t, DateType) and isinstance(df.schema[c].dataType, StringType):
            expr = lenient_date(col)
        elif isinstance(t, TimestampNTZType) and isinstance(df.schema[c].dataType, StringType):
            expr = lenient_timestamp(col)
        elif isinstance(t, NumericType):
            as_double = col.try_cast("double")
            expr = F.when(~F.isnan(as_double), as_double).cast(t) if t.simpleString() not in ("double", "float") else F.when(~F.isnan(as_double), as_double)
        else:
            expr = col.try_cast(t)
        out = out.withColumn(c, expr)
    return out


def rejected_values(df: DataFrame, types: dict[str, DataType]) -> DataFrame:
    """What ``coerce_types`` turns into NULL: ``column_name``, the ``value`` as text and its ``n_rows``."""
    typed = coerce_types(df.select(*[F.col(c).alias(c) for c in types], F.struct(*types).alias("_given")), types)
    tried = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_given")[c].cast("string").alias("value"), F.col(c).isNull().alias("lost")) for c in types])
    rows = typed.select(F.explode(F.filter(tried, lambda t: t["lost"] & t["value"].isNotNull())).alias("t"))
    return rows.groupBy("t.column_name", "t.value").agg(F.count(F.lit(1)).alias("n_rows"))
