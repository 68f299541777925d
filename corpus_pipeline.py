"""From raw documents to packed training sequences, in five stages.

Each stage is a function of a session, the documents that the stage before kept, and the data
folder. ``run`` applies them in order and writes each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language import held_out
from quarry.llm.line_dedup import remove_repeated_lines
from quarry.llm.mixing import mixed_documents
from quarry.llm.near_duplicates import near_duplicate_components
from quarry.llm.packing import pack_documents
from quarry.llm.tokenization import tokenizer_path
from quarry.llm.toxicity import score_toxicity, train_toxicity_model
from quarry.session import scratch_path
from quarry.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half; the model learns from the labelled ones."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model, keep=True).where("score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go."""
    cleaned = remove_repeated_lines(docs)
    left = cleaned.where(r"removed_lines = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    return left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Different texts that share an id are documents of their own; of rows with the same id and
    text one stays. Rows with a null id all stay.
    """
    row_key = F.xxhash64("doc_id", "text")
    known = docs.where("doc_id is not null").withColumn("row_key", row_key)
    groups = near_duplicate_components(known.select(F.col("row_key").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(known.select("row_key", "doc_id").distinct(), "row_key")
    kept = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key")
    chosen = known.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"])
    return chosen.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the sources' target weights ask for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path(None, "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    path = scratch_path(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
