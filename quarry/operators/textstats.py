"""Text and tag statistics over long tables: term counts per document, tag usage and
co-occurrence among the most used tags, and topic shares per quarter.

Documents and tag lists stay in long form; pairs are formed only among a bounded top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import quarter_label


def term_counts(df: DataFrame, id_col: str, tokens_col: str) -> DataFrame:
    """``(id, term, n)``: how often each term occurs in each document's token array."""
    return df.select(id_col, F.explode(tokens_col).alias("term")).groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("n"))


def tag_totals(df: DataFrame, tags_col: str, weight_col: str) -> DataFrame:
    """Per tag: rows listing it (a tag listed twice counts twice) and their summed weight."""
    exploded = df.select(F.explode(tags_col).alias("tag"), weight_col)
    return exploded.groupBy("tag").agg(F.count(F.lit(1)).alias("uses"), F.sum(weight_col).cast("long").alias("views"))


def _ranked_top(totals: DataFrame, by: str, k: int, rank: str) -> DataFrame:
    top = totals.orderBy(F.desc(by), F.asc("tag")).limit(k)
    # At most k rows remain.
    return top.select("tag", F.row_number().over(Window.orderBy(F.desc(by), F.asc("tag"))).cast("int").alias(rank))


def tag_usage(df: DataFrame, tags_col: str, weight_col: str, k: int = 20) -> DataFrame:
    """Tags in the top ``k`` by uses or by summed weight, with both ranks (NULL outside the top)."""
    totals = tag_totals(df, tags_col, weight_col)
    ranks = _ranked_top(totals, "uses", k, "use_rank").join(_ranked_top(totals, "views", k, "view_rank"), "tag", "full")
    return ranks.join(totals, "tag").select("tag", "uses", "views", "use_rank", "view_rank")


def tag_cooccurrence(df: DataFrame, tags_col: str, k: int = 20) -> DataFrame:
    """Rows holding both tags, for every ordered pair of the ``k`` most used tags.

    Each row's tags are first cut down to the top tags, so a row contributes at most
    ``k * (k - 1)`` pairs. Absent pairs are 0; the diagonal is NULL.
    """
    counts_by_tag = df.select(F.explode(tags_col).alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("uses"))
    # At most k tags reach the driver.
    top_list = [r["tag"] for r in counts_by_tag.orderBy(F.desc("uses"), F.asc("tag")).limit(k).collect()]
    wanted = F.array(*[F.lit(t) for t in top_list]) if top_list else F.array().cast("array<string>")
    kept = df.select(F.array_distinct(F.array_intersect(tags_col, wanted)).alias("_t")).filter(F.size("_t") >= 2)
    pairs = kept.select(F.explode("_t").alias("tag_a"), "_t").select("tag_a", F.explode("_t").alias("tag_b"))
    counts = pairs.filter(F.col("tag_a") != F.col("tag_b")).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("_n"))
    spine = df.sparkSession.range(1).select(F.explode(wanted).alias("tag_a")).select("tag_a", F.explode(wanted).alias("tag_b"))
    out = spine.join(counts, ["tag_a", "tag_b"], "left")
    n = F.when(F.col("tag_a") == F.col("tag_b"), F.lit(None).cast("long")).otherwise(F.coalesce("_n", F.lit(0)).cast("long"))
    return out.select("tag_a", "tag_b", n.alias("n"))


def topic_trend(df: DataFrame, ts_col: str, tags_col: str, wanted: Sequence[str], before: str | Column) -> DataFrame:
    """Per quarter before a cutoff: rows with any wanted tag, all rows and their ratio."""
    cutoff = F.lit(before).cast("timestamp_ntz") if isinstance(before, str) else before
    rows = df.filter(F.col(ts_col) < cutoff)
    hit = F.coalesce(F.arrays_overlap(tags_col, F.array(*[F.lit(t) for t in wanted])), F.lit(False))
    grouped = rows.groupBy(quarter_label(ts_col).alias("quarter")).agg(
        F.count_if(hit).alias("dl_posts"), F.count(F.lit(1)).alias("total_posts")
    )
    return grouped.withColumn("dl_ratio", F.col("dl_posts") / F.col("total_posts"))
