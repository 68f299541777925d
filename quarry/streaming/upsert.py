"""The daily email-mart refresh as a restartable Structured Streaming query.

Raw event files arrive in a landing folder, one or more files per landing day. Each
micro-batch is staged and merged into the stored event fact (three-day lookback, latest load
wins, whole-row replacement), and the daily metrics of the dates that it changed are computed
anew. Progress lies in the stream checkpoint. A micro-batch that is repeated after a failure
finds its rows in the fact and changes nothing, and dates whose metrics are still missing are
caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.operators.incremental import DatedFact
from quarry.plans.mart import EVENT_SPEC, FACT_COLUMNS, event_batches, rebuild_daily_dates, refresh_email_events_daily, stage_email_events

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def stream_upsert(
    spark: SparkSession,
    source_dir: str,
    source_schema: StructType,
    fact_root: str,
    daily_path: str,
    checkpoint_dir: str,
    dim_campaign: DataFrame,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the refresh over the landing folder; returns the finished streaming query.

    With ``available_now`` the query processes every file present and stops, like a
    scheduled daily job; rerunning it later picks up only files that arrived since.
    """
    fact = DatedFact(spark, fact_root, EVENT_SPEC)
    # The campaign dimension is small and fixed for the run: keep it resident.
    dim = dim_campaign.cache()

    caught_up = False

    def apply(batch: DataFrame, batch_id: int) -> None:
        nonlocal caught_up
        # a merge reads its rows several times: they are staged once
        staged = event_batches(stage_email_events(batch)).select(*FACT_COLUMNS, EVENT_SPEC.order, EVENT_SPEC.batch).persist()
        changed = fact.merge(staged, FACT_COLUMNS)
        staged.unpersist()
        if caught_up:
            rebuild_daily_dates(fact, dim, daily_path, changed)
        else:  # an earlier run may have stopped between the fact and its metrics
            refresh_email_events_daily(fact, dim, daily_path)
            caught_up = True

    stream = spark.readStream.schema(source_schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if not available_now:
        return writer.start()
    # each trigger lists the fact's folders, by default with a task for each of them
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        query = writer.start()
        query.awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, before)
    return query
