"""Token ids of a corpus as ORC files, written and read in parallel.

ORC keeps the ids as run-length encoded integers in stripes that are read independently. Row
indexes and Bloom filters on ``doc_id`` let a reader skip whole stripes when it wants few
documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.tokenization import text_encoder, tokenizer_path
from quarry.llm.words import text_slices
from quarry.session import scratch_path, share_package
from quarry.tables import read_table

ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending doc_id order.

    Each file holds a range of ids, and the files follow one another by part number. A row has
    ``doc_id``, ``ids`` (with ``end_id`` last), ``n_tokens`` and ``start_in_file``. Null texts
    count as empty and hold the end id alone; null ids come first; repeated rows stay. Other
    columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, words_only=False)
        written = 0
        for whole in batches:
            for batch in text_slices(whole):
                ids, lengths = encoder.encode(batch.column("text").to_pylist(), end_id)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), ids.astype(np.int32)),
                        pa.array(lengths),
                        pa.array(written + ends - lengths),
                    ],
                    ["doc_id", "ids", "n_tokens", "start_in_file"],
                )
                written += int(ends[-1])

    share_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, "doc_id long, ids array<int>, n_tokens long, start_in_file long").write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_token_files``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    Only the small ``n_tokens`` column is read to place the files; the table of their totals has one row per file.
    """
    rows = spark.read.orc(path).withColumn("file", F.col("_metadata.file_name"))
    part = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total")).withColumn("part", part)
    starts = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    return rows.join(F.broadcast(starts), "file").select("doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids, offsets = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, type=pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole documents table as token files and describe what they hold.

    Per document: its place in the stream of ids, its length and the checksum of its ids.
    """
    path = scratch_path(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
