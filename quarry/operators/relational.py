"""Joins and set operations between tables.

Join algorithms are left to Spark: adaptive execution turns a sort-merge join into a
broadcast join at run time when one side proves small. Explicit broadcasts are used only
for sides whose size is bounded by construction (a top-k list, a per-batch summary).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_hash


def join_dimensions(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | list[str]]]) -> DataFrame:
    """Multi-way inner equi-join of a fact to its dimensions, in the given order."""
    out = fact
    for dim, on in dims:
        out = out.join(dim, on, "inner")
    return out


def enrich_left(df: DataFrame, dim: DataFrame, key: str, cols: Sequence[str], flag: str | None = None) -> DataFrame:
    """Left join of dimension columns; ``flag`` marks a non-NULL key without a match.

    A key repeated in the dimension repeats the row, as a plain left join does.
    """
    marker = "_dim_match"
    right = dim.select(key, *cols).withColumn(marker, F.lit(True))
    out = df.join(right, key, "left")
    if flag:
        out = out.withColumn(flag, F.col(key).isNotNull() & F.col(marker).isNull())
    return out.drop(marker)


def merge_on_key(left: DataFrame, right: DataFrame, key: str, how: str = "left", suffixes=("_x", "_y")) -> DataFrame:
    """pandas-style merge: NULL keys match each other, clashing names get suffixes."""
    clash = (set(left.columns) & set(right.columns)) - {key}
    lren = left.select(*[F.col(c).alias(c + suffixes[0] if c in clash else c) for c in left.columns])
    rren = right.select(
        *[F.col(c).alias("_rkey" if c == key else (c + suffixes[1] if c in clash else c)) for c in right.columns]
    )
    out = lren.join(rren, lren[key].eqNullSafe(rren["_rkey"]), how)
    if how in ("right",):
        out = out.withColumn(key, F.coalesce(F.col(key), F.col("_rkey")))
    return out.drop("_rkey")


def find_orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key has no parent (exact comparison)."""
    parent_key = parent_key or key
    parents = parent.select(F.col(parent_key).alias(key)).distinct()
    return child.filter(F.col(key).isNotNull()).join(parents, key, "left_anti")


def rows_of_top_groups(df: DataFrame, key: str, metric: Column, k: int) -> DataFrame:
    """All rows of the ``k`` groups with the largest metric (ties at the k-th place: any of them)."""
    top = df.groupBy(key).agg(metric.alias("_metric")).orderBy(F.desc("_metric"), F.asc(key)).limit(k)
    # At most k rows: safe to broadcast.
    return df.join(F.broadcast(top.select(key)), key, "left_semi")


def align_on_key(left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Put two results side by side on an explicit key."""
    return left.join(right, key, how)


def number_set(cols: Sequence[Column]) -> Column:
    """The sorted, distinct set of a row's numbers."""
    return F.array_sort(F.array_distinct(F.array(*cols)))


def match_sets(items: DataFrame, history: DataFrame, set_col: str, out_count: str = "times_matched") -> DataFrame:
    """Per item, how many history rows hold the same unordered set, and whether any does.

    History sets are counted once per set before the join, so a popular set cannot fan out.
    """
    counts = history.groupBy(set_col).agg(F.count(F.lit(1)).alias(out_count))
    out = items.join(counts, set_col, "left").withColumn(out_count, F.coalesce(F.col(out_count), F.lit(0).cast("long")))
    return out


def collapse_rare(df: DataFrame, col: str, max_count: int, label: str = "Other", count_in: DataFrame | None = None) -> DataFrame:
    """Replace values held by at most ``max_count`` rows of ``count_in`` (default ``df``) by a label."""
    source = count_in if count_in is not None else df
    counts = source.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    out = df.join(counts, col, "left")
    return out.withColumn(col, F.when(F.coalesce(F.col("_n"), F.lit(0)) <= max_count, F.lit(label)).otherwise(F.col(col))).drop("_n")


def cascade_delete(
    parents: DataFrame,
    children: Sequence[tuple[DataFrame, str, str]],
    predicate: Column,
) -> tuple[DataFrame, list[DataFrame], list[DataFrame]]:
    """Delete parents matching ``predicate`` and, level by level, all their descendants.

    ``children`` lists ``(table, foreign_key, parent_key)`` from the top level down; each
    level's parent is the previous table. Rows already without a parent stay. Returns the
    deleted parent rows, the deleted rows per level and the remaining rows per level
    (remaining parents first).
    """
    hit = F.coalesce(predicate, F.lit(False))
    gone = parents.filter(hit)
    remaining = [parents.filter(~hit)]
    deleted = [gone]
    level_gone = gone
    for table, fk, pk in children:
        keys = level_gone.select(F.col(pk).alias(fk)).distinct()
        dead = table.join(keys, fk, "left_semi")
        alive = table.join(keys, fk, "left_anti")
        deleted.append(dead)
        remaining.append(alive)
        level_gone = dead
    return gone, deleted, remaining


def assign_random_member(df: DataFrame, id_col: str, members: DataFrame, member_order: str, seed: int, out: str) -> DataFrame:
    """Give each row one uniformly chosen member via an equi-join on ``hash(id, seed) mod n``."""
    from pyspark.sql import Window

    # The member list is a dimension, numbered once in one ordered pass.
    numbered = members.select(member_order).distinct().withColumn("_slot", F.row_number().over(Window.orderBy(member_order)) - 1)
    n = numbered.select(F.count(F.lit(1))).scalar()
    picked = df.withColumn("_slot", F.pmod(seeded_hash(seed, F.col(id_col)), n))
    return picked.join(numbered.select("_slot", F.col(member_order).alias(out)), "_slot", "left").drop("_slot")


def union_sources(tables: Sequence[tuple[DataFrame, str]], tag: str = "source") -> DataFrame:
    """UNION ALL by column name, NULL for missing columns, plus a source tag."""
    out = None
    for df, name in tables:
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def except_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Set difference: distinct rows of ``df`` absent from ``other``."""
    return df.subtract(other)
