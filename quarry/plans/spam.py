"""The SMS spam filter: tokenizing, sparse term counts, a seeded split, a multinomial naive
Bayes model with Laplace-smoothed likelihoods, scoring and accuracy.

Documents never become dense vectors: every step works on the long table
``(message_id, term, n)``, so the cost grows with tokens, not with documents x vocabulary.
Scores are sums of log-likelihoods, which cannot underflow on long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import count_non_ascii, normalize_text, tokenize
from quarry.operators.ordering import sample_n, train_test_split
from quarry.operators.textstats import term_counts
from quarry.session import scratch_path
from quarry.tables import read_table

TIE_TOLERANCE = 1e-9
NEEDS_HUMAN = "needs human classification"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_messages")


def tokenize_messages(df: DataFrame) -> DataFrame:
    return df.select("message_id", tokenize("text").alias("tokens"))


def message_term_counts(df: DataFrame) -> DataFrame:
    """``(message_id, term, n)`` for every term present in a message."""
    return term_counts(tokenize_messages(df), "message_id", "tokens")


def split_messages(df: DataFrame, seed: int = 1, test_percent: int = 20) -> DataFrame:
    return train_test_split(df, "message_id", test_percent, seed)


def class_balance(split: DataFrame) -> DataFrame:
    """Messages per side and label, with the share of the side."""
    counts = split.groupBy("side", "label").agg(F.count(F.lit(1)).alias("n"))
    # One row per side and label: a handful of rows.
    w = Window.partitionBy("side")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def naive_bayes_train(train: DataFrame, alpha: float = 1.0) -> DataFrame:
    """``(label, term, likelihood, prior)`` over the whole training vocabulary and every class.

    prior = class messages / messages; likelihood = (n_wc + alpha) / (N_c + alpha * V).
    """
    priors = train.groupBy("label").agg(F.count(F.lit(1)).alias("_docs"))
    priors = priors.withColumn("prior", F.col("_docs") / train.select(F.count(F.lit(1))).scalar())
    counts = message_term_counts(train).join(train.select("message_id", "label"), "message_id")
    per_class_term = counts.groupBy("label", "term").agg(F.sum("n").alias("n_wc"))
    vocab = per_class_term.select("term").distinct()
    v = vocab.select(F.count(F.lit(1))).scalar()
    totals = per_class_term.groupBy("label").agg(F.sum("n_wc").alias("_n_c"))
    # Classes are few (two here): their labels reach the driver.
    labels = [r["label"] for r in priors.select("label").collect()]
    spine = vocab.select("term", F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    model = spine.join(per_class_term, ["label", "term"], "left").join(totals, "label").join(priors.select("label", "prior"), "label")
    likelihood = (F.coalesce(F.col("n_wc"), F.lit(0)) + alpha) / (F.coalesce(F.col("_n_c"), F.lit(0)) + alpha * v)
    return model.select("label", "term", likelihood.alias("likelihood"), "prior")


def naive_bayes_predict(model: DataFrame, test: DataFrame) -> DataFrame:
    """Per test message: log-scores of both classes and the prediction (ties need a human)."""
    counts = message_term_counts(test)
    scored = counts.join(model.select("label", "term", "likelihood"), "term").groupBy("message_id", "label").agg(
        F.sum(F.col("n") * F.log(F.col("likelihood"))).alias("_sum")
    )
    priors = model.select("label", "prior").distinct()
    labels = [r["label"] for r in priors.collect()]
    base = test.select("message_id", F.col("label").alias("true_label"), F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    full = base.join(F.broadcast(priors), "label").join(scored, ["message_id", "label"], "left")
    full = full.withColumn("_score", F.log("prior") + F.coalesce("_sum", F.lit(0.0)))
    wide = full.groupBy("message_id", "true_label").agg(
        F.max(F.when(F.col("label") == "ham", F.col("_score"))).alias("score_ham"),
        F.max(F.when(F.col("label") == "spam", F.col("_score"))).alias("score_spam"),
    )
    predicted = (
        F.when(F.col("score_spam") > F.col("score_ham") + TIE_TOLERANCE, F.lit("spam"))
        .when(F.col("score_ham") > F.col("score_spam") + TIE_TOLERANCE, F.lit("ham"))
        .otherwise(F.lit(NEEDS_HUMAN))
    )
    return wide.select("message_id", F.col("true_label").alias("label"), "score_ham", "score_spam", predicted.alias("predicted"))


def classification_accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.agg(
        F.count_if(F.col("predicted") == F.col("label")).alias("correct"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total").cast("double")))


def train_and_store(spark: SparkSession, df: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Split, train on the training side and write the model; returns (model, test side)."""
    split = split_messages(df)
    model = naive_bayes_train(split.filter(F.col("side") == "train"))
    model.write.mode("overwrite").parquet(f"{root}/model")
    return spark.read.parquet(f"{root}/model"), split.filter(F.col("side") == "test")


def tokenize_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_messages(messages(spark, data_dir))


def message_term_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_term_counts(messages(spark, data_dir))


def split_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_balance(split_messages(messages(spark, data_dir))).select("side", "label", "n", "share")


def naive_bayes_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = train_and_store(spark, messages(spark, data_dir), scratch_path(spark, "spam_model"))
    return model


def naive_bayes_predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model, test = train_and_store(spark, messages(spark, data_dir), scratch_path(spark, "spam_model"))
    return naive_bayes_predict(model, test)


def spam_filter_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, train, write the model, classify and write the test predictions, report accuracy."""
    root = scratch_path(spark, "spam_filter")
    model, test = train_and_store(spark, messages(spark, data_dir), root)
    naive_bayes_predict(model, test).write.mode("overwrite").parquet(f"{root}/predictions")
    return classification_accuracy(spark.read.parquet(f"{root}/predictions"))


def filter_mostly_ascii_job(spark: SparkSession, data_dir: str, max_other: int = 3) -> DataFrame:
    df = messages(spark, data_dir).select("message_id", count_non_ascii("text").cast("int").alias("non_ascii"))
    return df.filter(F.col("non_ascii") <= max_other)


def normalize_message_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages(spark, data_dir).select("message_id", normalize_text("text").alias("clean"))


def sample_terms_job(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 1) -> DataFrame:
    vocab = tokenize_messages(messages(spark, data_dir)).select(F.explode("tokens").alias("term"))
    return sample_n(vocab, "term", n, seed)


# ---------------------------------------------------------------- DuckDB statements of the results, for tests

_TOKENS_SQL = r"SELECT message_id, label, list_transform(regexp_extract_all(text, '[\p{L}\p{N}_]+'), lambda t: lower(t)) AS tokens FROM sms_messages"
_SPLIT_SQL = f"""
SELECT *, CASE WHEN ('0x' || substr(md5('1:' || message_id), 1, 8))::BIGINT % 100 < 20 THEN 'test' ELSE 'train' END AS side
FROM ({_TOKENS_SQL})
"""

TOKENIZE_MESSAGES_SQL = f"SELECT message_id, tokens FROM ({_TOKENS_SQL})"

MESSAGE_TERM_COUNTS_SQL = f"""
SELECT message_id, term, count(*) AS n FROM (SELECT message_id, unnest(tokens) AS term FROM ({_TOKENS_SQL})) GROUP BY 1, 2
"""

SPLIT_MESSAGES_SQL = f"""
SELECT side, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY side) AS share FROM ({_SPLIT_SQL}) GROUP BY 1, 2
"""

NAIVE_BAYES_TRAIN_SQL = f"""
WITH tr AS (SELECT * FROM ({_SPLIT_SQL}) WHERE side = 'train'),
pri AS (SELECT label, count(*) / (SELECT count(*) FROM tr) AS prior FROM tr GROUP BY 1),
occ AS (SELECT label, unnest(tokens) AS term FROM tr),
nwc AS (SELECT label, term, count(*) AS n FROM occ GROUP BY 1, 2),
vocab AS (SELECT DISTINCT term FROM occ),
nc AS (SELECT label, count(*) AS n_c FROM occ GROUP BY 1)
SELECT p.label, v.term, (coalesce(nwc.n, 0) + 1) / (coalesce(nc.n_c, 0) + (SELECT count(*) FROM vocab)) AS likelihood, p.prior
FROM pri p CROSS JOIN vocab v LEFT JOIN nwc ON nwc.label = p.label AND nwc.term = v.term LEFT JOIN nc ON nc.label = p.label
"""

NAIVE_BAYES_PREDICT_SQL = f"""
WITH model AS ({NAIVE_BAYES_TRAIN_SQL}),
te AS (SELECT * FROM ({_SPLIT_SQL}) WHERE side = 'test'),
occ AS (SELECT message_id, unnest(tokens) AS term FROM te),
s AS (SELECT o.message_id, m.label, sum(ln(m.likelihood)) AS ls FROM occ o JOIN model m USING (term) GROUP BY 1, 2),
pri AS (SELECT DISTINCT label, prior FROM model),
sc AS (SELECT te.message_id, te.label AS true_label, p.label, ln(p.prior) + coalesce(s.ls, 0) AS score
       FROM te CROSS JOIN pri p LEFT JOIN s ON s.message_id = te.message_id AND s.label = p.label),
w AS (SELECT message_id, true_label, max(score) FILTER (WHERE label = 'ham') AS score_ham,
        max(score) FILTER (WHERE label = 'spam') AS score_spam FROM sc GROUP BY 1, 2)
SELECT message_id, true_label AS label, score_ham, score_spam,
  CASE WHEN score_spam > score_ham + 1e-9 THEN 'spam' WHEN score_ham > score_spam + 1e-9 THEN 'ham'
       ELSE 'needs human classification' END AS predicted
FROM w
"""

SPAM_FILTER_ACCURACY_SQL = f"""
SELECT count(*) FILTER (WHERE predicted = label) AS correct, count(*) AS total,
  CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE predicted = label) / count(*) END AS accuracy
FROM ({NAIVE_BAYES_PREDICT_SQL})
"""

FILTER_MOSTLY_ASCII_SQL = r"""
SELECT message_id, CAST(length(regexp_replace(text, '[\x00-\x7F]', '', 'g')) AS INTEGER) AS non_ascii FROM sms_messages
WHERE length(regexp_replace(text, '[\x00-\x7F]', '', 'g')) <= 3
"""

NORMALIZE_MESSAGE_TEXT_SQL = r"""
SELECT message_id, regexp_replace(regexp_replace(lower(text), '[^a-z0-9\s]', '', 'g'), '\s+', ' ', 'g') AS clean FROM sms_messages
"""

SAMPLE_TERMS_SQL = f"""
SELECT term FROM (SELECT DISTINCT unnest(tokens) AS term FROM ({_TOKENS_SQL}))
ORDER BY ('0x' || substr(md5('1:' || term), 1, 8))::BIGINT, term LIMIT 10
"""

SPAM_SQL = {
    "tokenize_messages": TOKENIZE_MESSAGES_SQL,
    "message_term_counts": MESSAGE_TERM_COUNTS_SQL,
    "split_messages": SPLIT_MESSAGES_SQL,
    "naive_bayes_train": NAIVE_BAYES_TRAIN_SQL,
    "naive_bayes_predict": NAIVE_BAYES_PREDICT_SQL,
    "spam_filter_accuracy": SPAM_FILTER_ACCURACY_SQL,
    "filter_mostly_ascii": FILTER_MOSTLY_ASCII_SQL,
    "normalize_message_text": NORMALIZE_MESSAGE_TEXT_SQL,
    "sample_terms": SAMPLE_TERMS_SQL,
}
