"""Groups of rows that hang together by any chain of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def _state(links: DataFrame) -> tuple:
    return links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()[:]


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Per linked node (``node``) the smallest node that any chain of links reaches (``component``).

    Each round hangs the larger neighbours of every node, then the smaller ones, onto the smallest
    node nearby, until every component is a star around its smallest member. The number of rounds
    grows with the logarithm of the longest chain. Only a minimum per node is ever computed, so no
    task holds all neighbours of one node. Links that are NULL on either side link nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    # from here on, a link leads from the larger node to the smaller one
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, _state(pairs)
    while now != before:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(nearest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = smaller.unionByName(nearest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        before, now = now, _state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
