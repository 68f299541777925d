"""Sorting, positional slices, top-k, seeded splits and samples.

Top-k and slices ask Spark for ``orderBy().limit()``, which it plans as a per-partition
top-k followed by a merge of k rows per partition, never a full global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_hash


def sort_rows(df: DataFrame, keys: Sequence[Column], pin_last: tuple[str, str] | None = None) -> DataFrame:
    """Multi-key sort with explicit NULL placement; ``pin_last=(col, label)`` sorts a label last."""
    order = []
    if pin_last:
        col, label = pin_last
        order.append((F.col(col) == F.lit(label)).cast("int").asc_nulls_first())
    return df.orderBy(*order, *keys)


def slice_rows(df: DataFrame, order: Sequence[Column], start: int, stop: int, position: str | None = None) -> DataFrame:
    """Rows ``start`` to ``stop - 1`` (0-based) in ``order``; ``position`` adds 1-based positions."""
    sliced = df.orderBy(*order).offset(start).limit(stop - start)
    if position:
        # At most stop - start rows remain: a global window over them is cheap.
        w = Window.orderBy(*order)
        sliced = sliced.withColumn(position, (F.row_number().over(w) + start).cast("int"))
    return sliced


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``."""
    return df.orderBy(*order).limit(k)


def train_test_split(df: DataFrame, id_col: str, test_percent: int = 20, seed: int = 1, side: str = "side") -> DataFrame:
    """Tag each row ``test`` or ``train`` by a seeded hash of its id (sizes are approximate)."""
    h = seeded_hash(seed, F.col(id_col))
    return df.withColumn(side, F.when(F.pmod(h, F.lit(100)) < test_percent, F.lit("test")).otherwise(F.lit("train")))


def sample_n(df: DataFrame, id_col: str, n: int, seed: int = 1) -> DataFrame:
    """``n`` distinct items without replacement, ordered by a seeded hash of the item, then the item."""
    items = df.select(id_col).distinct()
    return items.orderBy(seeded_hash(seed, F.col(id_col)), F.col(id_col)).limit(n)
