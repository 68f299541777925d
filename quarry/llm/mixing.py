"""Mixing the sources of a corpus to target weights, in words.

Everything here is DataFrame functions: hash-random order within each source, running sums
over ranges of that order, and a cut at the word where a source's budget ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import scratch_path
from quarry.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2


def source_targets(sizes: DataFrame) -> DataFrame:
    """Each source's budget of words, one row per source, from ``source`` and ``size``.

    Sources take the weights 3, 1, 2 in turn, by code point with null last, and share 150% of
    all words. No budget passes twice the source's own words: the excess goes to the others by
    weight. That is the level at which the capped shares add up to the total, found by taking
    sources in the order in which they reach their caps.
    """
    everything = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn % len(WEIGHTS) + 1).cast("int")))
        .withColumn("most", F.lit(float(MAX_REPEATS)) * F.col("source_size"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("total", F.lit(TOTAL_SHARE) * F.sum("source_size").over(everything))
    )
    in_order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("most").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(in_order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (F.col("total") - full_before) / weight_left)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", "documents", F.least("most", level * F.col("weight")).alias("target"))


def mix_sources(documents: DataFrame, keep: bool = False) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``doc_id``, ``source``, ``size`` (words of the text), ``source_size``, ``target`` and
    ``taken``; with ``keep`` also the whole row as ``document``. A source whose target passes its size is
    repeated whole first. The rest of the target is taken in hash-random order up to the exact
    word, so at most one document of a source is taken in part, and the words taken of a source
    equal its target, rounded.

    Null and empty texts have size 0 and are never taken. A null source is a source. The order
    depends on ``doc_id`` and ``size`` alone, so reruns agree; equal rows are interchangeable.
    A source is cut into about as many ranges as a range has documents, so a source that holds
    most of the corpus is summed by many tasks.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "mixing")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    document = [F.struct(*(documents[c] for c in documents.columns)).alias("document")] if keep else []
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", words.alias("size"), F.xxhash64(F.lit("mix"), "doc_id").alias("key"), *document).write.parquet(path)
    sized = spark.read.parquet(path)

    targets = source_targets(sized).withColumn("bits", F.ceil(F.log2(F.col("documents").cast("double")) / 2).cast("int"))
    placed = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop(targets.source)
    # the highest bits of the key, as an unsigned number, name its range
    placed = placed.withColumn("range", F.expr("case when bits = 0 then 0 else shiftrightunsigned(key, 64 - bits) end"))
    sums = placed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "range").orderBy(F.expr("key"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = placed.withColumn("upto", F.sum("size").over(within))
    joined = running.join(starts, running.source.eqNullSafe(starts.of) & (running.range == starts.at))
    before = F.col("start") + F.col("upto") - F.col("size")
    repeats = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - repeats * F.col("source_size")
    taken = repeats * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), *["document"] * keep)


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself, with the columns of ``documents``: a row for each time a document is taken.

    The document at which a source's budget ends comes with its first words only.
    """
    mixed = mix_sources(documents, keep=True)
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = mixed.where("taken > 0").withColumn("time", F.explode(F.sequence(F.lit(1), times)))
    words = F.col("taken") - (F.col("time") - 1) * F.col("size")
    # cut after each word, so that the white space between words stays
    pieces = F.split("document.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = words < F.col("size")
    text = F.when(cut, F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")).otherwise(F.col("document.text"))
    changed = {"text": text, "n_chars": F.when(cut, F.length(text).cast("long")).otherwise(F.col("document.n_chars"))} if "n_chars" in documents.columns else {"text": text}
    return rows.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in documents.columns))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the whole documents table by source."""
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")
