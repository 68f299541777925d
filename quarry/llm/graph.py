"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node with an edge, the smallest node id it can reach.

    ``edges`` has integer columns ``a`` and ``b``; self-loops, repeats and nulls are ignored.
    Returns ``node`` and ``component``. Alternates the large-star and small-star steps, each
    a grouped minimum and a join, so no neighbourhood is ever gathered in one place; the
    number of rounds grows with the logarithm of the longest path. Every round is cut from
    its lineage by a checkpoint.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        large = large.distinct().checkpoint()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
