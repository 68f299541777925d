"""Data tests. Each check returns the offending rows; no rows means the check passed.

``quality_report`` turns a list of checks into one table of failure counts. Row-level
rules of one table are counted in a single pass with ``count_if``; key checks add one
grouped pass each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import find_orphans


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Non-NULL values (single or composite) occurring more than once, with their row count ``n``."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    present = df
    for c in cols:
        present = present.filter(F.col(c).isNotNull())
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside the list (exact match), with their row count ``n``."""
    bad = df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def check_relationship(df: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL foreign key matches no parent value."""
    return find_orphans(df, parent, col, field)


def check_constraints(df: DataFrame, rules: Sequence[tuple[str, Column]], id_cols: Sequence[str], out: str = "broken_rules") -> DataFrame:
    """Rows breaking at least one rule, with the names of the broken rules in rule order.

    A rule is a boolean column that must hold. As in SQL CHECK constraints, a rule whose
    value is unknown passes; a not-null rule should be written with ``isNotNull``.
    """
    broken = F.array_compact(F.array(*[F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules]))
    return df.select(*id_cols, broken.alias(out)).filter(F.size(out) > 0)


@dataclass
class Check:
    """One data test of a model column."""

    model: str
    column: str
    test: str
    values: Sequence[str] = field(default_factory=tuple)
    parent: str | None = None
    parent_column: str | None = None


def _failures(check: Check, models: dict[str, DataFrame]) -> DataFrame:
    df = models[check.model]
    c = check.column
    if check.test == "not_null":
        agg = df.agg(F.count_if(F.col(c).isNull()).alias("failures"))
    elif check.test == "unique":
        agg = check_unique(df, c).agg(F.count(F.lit(1)).alias("failures"))
    elif check.test == "accepted":
        agg = check_accepted_values(df, c, check.values).agg(F.count(F.lit(1)).alias("failures"))
    elif check.test == "relationship":
        parent = models[check.parent]
        agg = check_relationship(df, c, parent, check.parent_column or c).agg(F.count(F.lit(1)).alias("failures"))
    else:
        raise ValueError(f"unknown test {check.test}")
    return agg.select(
        F.lit(check.model).alias("model"),
        F.lit(c).alias("column_name"),
        F.lit(check.test).alias("test"),
        F.col("failures").cast("long").alias("failures"),
    )


def quality_report(checks: Sequence[Check], models: dict[str, DataFrame]) -> DataFrame:
    """Failure count and pass/fail status of every check, as one table.

    Row rules (not-null and accepted values) of one model are counted together in a single
    aggregation pass over that model; each unique and relationship check adds one grouped
    pass or anti-join.
    """
    parts = []
    by_model: dict[str, list[Check]] = {}
    for ch in checks:
        if ch.test in ("not_null", "accepted"):
            by_model.setdefault(ch.model, []).append(ch)
        else:
            parts.append(_failures(ch, models))
    for model, row_checks in by_model.items():
        exprs = []
        for i, ch in enumerate(row_checks):
            c = F.col(ch.column)
            if ch.test == "not_null":
                exprs.append(F.count_if(c.isNull()).alias(f"_f{i}"))
            else:
                exprs.append(F.count_distinct(F.when(c.isNotNull() & ~c.isin(*ch.values), c)).alias(f"_f{i}"))
        agg = models[model].agg(*exprs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(ch.model).alias("model"),
                    F.lit(ch.column).alias("column_name"),
                    F.lit(ch.test).alias("test"),
                    F.col(f"_f{i}").cast("long").alias("failures"),
                )
                for i, ch in enumerate(row_checks)
            ]
        )
        parts.append(agg.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))
