"""Jobs over the tagged forum posts: post classes, posting times, tag statistics and
comment distributions. Each ``*_job(spark, data_dir)`` returns one result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import quarter_label, split_tag_text, unpadded_us_timestamp, weekday_monday0
from quarry.operators.aggregates import central_tendency, dense_period_counts, kernel_density, top_n_share
from quarry.operators.cleaning import classify_prefix, fill_constant
from quarry.operators.textstats import tag_cooccurrence, tag_usage, topic_trend
from quarry.tables import read_table

# Title prefixes of the post classes, checked in this order, case-insensitive.
POST_PREFIXES = [("ask hn", "ask"), ("show hn", "show")]
# Tags that mark a post as being about deep learning.
DEEP_LEARNING_TAGS = ["lstm", "cnn", "scikit-learn", "tensorflow", "keras", "neural-network", "deep-learning"]


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_posts")


def with_class(df: DataFrame) -> DataFrame:
    return df.withColumn("post_class", classify_prefix("title", POST_PREFIXES, "other"))


def with_times(df: DataFrame) -> DataFrame:
    ts = unpadded_us_timestamp("created_at")
    return df.withColumn("created_ts", ts)


def parse_post_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_times(posts(spark, data_dir))
    ts = F.col("created_ts")
    wd = weekday_monday0(ts)
    hour = F.hour(ts)
    return df.select(
        "post_id",
        "created_ts",
        F.to_date(ts).alias("post_date"),
        hour.alias("hour"),
        wd.alias("weekday"),
        quarter_label(ts).alias("quarter"),
        (wd >= 5).alias("is_weekend"),
        ((hour >= 7) & (hour < 19)).alias("is_daytime"),
    )


def post_class_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_class(posts(spark, data_dir))
    return df.groupBy("post_class").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("num_comments").cast("long").alias("total_comments"),
        (F.sum("num_comments") / F.count(F.lit(1))).alias("mean_comments"),
    )


def best_posting_hours_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Creation hours of ask posts by mean comments, the later hour first on a tie."""
    df = with_times(with_class(posts(spark, data_dir))).filter((F.col("post_class") == "ask") & F.col("created_ts").isNotNull())
    per_hour = df.groupBy(F.hour("created_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), (F.sum("num_comments") / F.count(F.lit(1))).alias("mean_comments")
    )
    top = per_hour.orderBy(F.desc("mean_comments"), F.desc("hour")).limit(k)
    # At most k rows remain.
    w = Window.orderBy(F.desc("mean_comments"), F.desc("hour"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("hour").cast("int").alias("hour"), "posts", "mean_comments")


def with_tags(df: DataFrame) -> DataFrame:
    tags = split_tag_text("tags")
    return df.withColumn("tag_list", tags)


def split_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_tags(posts(spark, data_dir))
    return df.select("post_id", "tag_list", F.size("tag_list").cast("int").alias("n_tags"))


def tag_usage_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return tag_usage(with_tags(posts(spark, data_dir)), "tag_list", "view_count", k)


def tag_cooccurrence_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Posts holding both tags of every ordered pair of the top tags; the diagonal is NULL."""
    return tag_cooccurrence(with_tags(posts(spark, data_dir)), "tag_list", k)


def deep_learning_trend_job(spark: SparkSession, data_dir: str, before: str = "2020-01-01") -> DataFrame:
    df = with_tags(with_times(posts(spark, data_dir)))
    return topic_trend(df, "created_ts", "tag_list", DEEP_LEARNING_TAGS, before)


def comment_central_tendency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_class(posts(spark, data_dir))
    out = central_tendency(df, "num_comments", "post_class")
    return out.select("post_class", "mean", F.col("median").cast("double").alias("median"), F.col("mode").cast("long").alias("mode"))


def comment_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_class(posts(spark, data_dir)).withColumn("_x", F.log(1 + F.col("num_comments").cast("double")))
    return kernel_density(df, "_x", "post_class")


def top_author_share_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    out = top_n_share(posts(spark, data_dir), "author", n)
    return out.select("author", F.col("n").alias("posts"), "share")


def posts_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_times(posts(spark, data_dir))
    return dense_period_counts(df, F.year("created_ts"), "year", "posts")


def fill_missing_favorites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    df = fill_constant(posts(spark, data_dir), {"favorite_count": 0}, {"favorite_count": "int"})
    return df.select("post_id", "favorite_count")


# ---------------------------------------------------------------- DuckDB statements of the results, for tests

_POSTS_SQL = r"""
SELECT *,
  CASE WHEN starts_with(lower(title), 'ask hn') THEN 'ask' WHEN starts_with(lower(title), 'show hn') THEN 'show' ELSE 'other' END AS post_class,
  CASE WHEN regexp_full_match(created_at, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(created_at, '%m/%d/%Y %H:%M') END AS created_ts,
  coalesce(regexp_extract_all(tags, '<([^>]*)>', 1), []::VARCHAR[]) AS tag_list
FROM forum_posts
"""

PARSE_POST_TIMES_SQL = f"""
SELECT post_id, created_ts, CAST(created_ts AS DATE) AS post_date, CAST(hour(created_ts) AS INTEGER) AS hour,
  CAST(isodow(created_ts) - 1 AS INTEGER) AS weekday, year(created_ts) || 'Q' || quarter(created_ts) AS quarter,
  isodow(created_ts) >= 6 AS is_weekend, hour(created_ts) >= 7 AND hour(created_ts) < 19 AS is_daytime
FROM ({_POSTS_SQL})
"""

POST_CLASS_COMMENTS_SQL = f"""
SELECT post_class, count(*) AS posts, sum(num_comments) AS total_comments, sum(num_comments) / count(*) AS mean_comments
FROM ({_POSTS_SQL}) GROUP BY 1
"""

BEST_POSTING_HOURS_SQL = f"""
WITH h AS (SELECT CAST(hour(created_ts) AS INTEGER) AS hour, count(*) AS posts, sum(num_comments) / count(*) AS mean_comments
           FROM ({_POSTS_SQL}) WHERE post_class = 'ask' AND created_ts IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mean_comments DESC, hour DESC) AS INTEGER) AS rank, hour, posts, mean_comments
FROM h ORDER BY rank LIMIT 5
"""

SPLIT_TAGS_SQL = f"SELECT post_id, tag_list, CAST(len(tag_list) AS INTEGER) AS n_tags FROM ({_POSTS_SQL})"

_TAG_TOTALS_SQL = f"""
SELECT tag, count(*) AS uses, sum(view_count) AS views FROM (SELECT unnest(tag_list) AS tag, view_count FROM ({_POSTS_SQL})) GROUP BY tag
"""

TAG_USAGE_SQL = f"""
WITH t AS ({_TAG_TOTALS_SQL}),
u AS (SELECT tag, CAST(row_number() OVER (ORDER BY uses DESC, tag) AS INTEGER) AS use_rank FROM t QUALIFY use_rank <= 20),
v AS (SELECT tag, CAST(row_number() OVER (ORDER BY views DESC, tag) AS INTEGER) AS view_rank FROM t QUALIFY view_rank <= 20)
SELECT t.tag, uses, views, use_rank, view_rank FROM t LEFT JOIN u USING (tag) LEFT JOIN v USING (tag)
WHERE use_rank IS NOT NULL OR view_rank IS NOT NULL
"""

TAG_COOCCURRENCE_SQL = f"""
WITH top AS (SELECT tag FROM ({_TAG_TOTALS_SQL}) ORDER BY uses DESC, tag LIMIT 20),
p AS (SELECT post_id, tag_list FROM ({_POSTS_SQL}))
SELECT a.tag AS tag_a, b.tag AS tag_b,
  CASE WHEN a.tag = b.tag THEN NULL
       ELSE (SELECT count(*) FROM p WHERE list_contains(tag_list, a.tag) AND list_contains(tag_list, b.tag)) END AS n
FROM top a, top b
"""

DEEP_LEARNING_TREND_SQL = f"""
SELECT year(created_ts) || 'Q' || quarter(created_ts) AS quarter,
  count(*) FILTER (WHERE list_has_any(tag_list, {DEEP_LEARNING_TAGS!r})) AS dl_posts, count(*) AS total_posts,
  count(*) FILTER (WHERE list_has_any(tag_list, {DEEP_LEARNING_TAGS!r})) / count(*) AS dl_ratio
FROM ({_POSTS_SQL}) WHERE created_ts < TIMESTAMP '2020-01-01' GROUP BY 1
"""

COMMENT_CENTRAL_TENDENCY_SQL = f"""
WITH p AS ({_POSTS_SQL}),
m AS (SELECT post_class, num_comments AS mode FROM p GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY post_class ORDER BY count(*) DESC, num_comments) = 1)
SELECT post_class, avg(num_comments) AS mean, quantile_cont(num_comments, 0.5) AS median, any_value(m.mode) AS mode
FROM p JOIN m USING (post_class) GROUP BY post_class
"""

COMMENT_DENSITY_SQL = f"""
WITH x AS (SELECT post_class, ln(1 + num_comments) AS x FROM ({_POSTS_SQL})),
s AS (SELECT post_class, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM x GROUP BY 1
      HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT post_class, n, sd * pow(n, -0.2) AS h, CAST(i.generate_series AS INTEGER) AS point,
        lo - (hi - lo) / 2 + i.generate_series * (2 * (hi - lo) / 999) AS gx
      FROM s, generate_series(0, 999) i)
SELECT g.post_class, point, gx AS x, sum(exp(-pow((gx - x.x) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN x USING (post_class) GROUP BY g.post_class, point, gx, n, h
"""

TOP_AUTHOR_SHARE_SQL = f"""
WITH a AS (SELECT author, count(*) AS posts FROM forum_posts WHERE author IS NOT NULL GROUP BY 1 ORDER BY posts DESC, author LIMIT 10)
SELECT author, posts, posts / sum(posts) OVER () AS share FROM a
"""

POSTS_PER_YEAR_SQL = f"""
WITH c AS (SELECT year(created_ts) AS year, count(*) AS posts FROM ({_POSTS_SQL}) WHERE created_ts IS NOT NULL GROUP BY 1)
SELECT CAST(y.generate_series AS INTEGER) AS year, coalesce(c.posts, 0) AS posts
FROM generate_series((SELECT min(year) FROM c), (SELECT max(year) FROM c)) y LEFT JOIN c ON c.year = y.generate_series
"""

FILL_MISSING_FAVORITES_SQL = "SELECT post_id, CAST(coalesce(favorite_count, 0) AS INTEGER) AS favorite_count FROM forum_posts"

FORUM_SQL = {
    "parse_post_times": PARSE_POST_TIMES_SQL,
    "post_class_comments": POST_CLASS_COMMENTS_SQL,
    "best_posting_hours": BEST_POSTING_HOURS_SQL,
    "split_tags": SPLIT_TAGS_SQL,
    "tag_usage": TAG_USAGE_SQL,
    "tag_cooccurrence": TAG_COOCCURRENCE_SQL,
    "deep_learning_trend": DEEP_LEARNING_TREND_SQL,
    "comment_central_tendency": COMMENT_CENTRAL_TENDENCY_SQL,
    "comment_density": COMMENT_DENSITY_SQL,
    "top_author_share": TOP_AUTHOR_SHARE_SQL,
    "posts_per_year": POSTS_PER_YEAR_SQL,
    "fill_missing_favorites": FILL_MISSING_FAVORITES_SQL,
}
