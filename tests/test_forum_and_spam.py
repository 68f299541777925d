"""Forum and spam-filter jobs against DuckDB statements of the same results, on regular and odd rows."""

from __future__ import annotations

import pytest
from table_results import compare_with_sql, data_dir

from quarry.plans import forum, spam


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(forum.FORUM_SQL))
def test_forum_job_matches_sql(spark, name, folder):
    d = data_dir(folder)
    compare_with_sql(getattr(forum, f"{name}_job")(spark, d), d, forum.FORUM_SQL[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(spam.SPAM_SQL))
def test_spam_job_matches_sql(spark, name, folder):
    d = data_dir(folder)
    compare_with_sql(getattr(spam, f"{name}_job")(spark, d), d, spam.SPAM_SQL[name])


def test_likelihoods_sum_to_one_per_class(spark):
    from pyspark.sql import functions as F

    sums = spam.naive_bayes_train_job(spark, data_dir("sf0.01")).groupBy("label").agg(F.sum("likelihood").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
