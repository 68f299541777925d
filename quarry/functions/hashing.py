"""Seeded, engine-independent hashing for splits and samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed, key) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` as an unsigned integer.

    The same value is easy to compute in any SQL engine or in Python, so a split or sample
    is reproducible and independent of partitioning.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
