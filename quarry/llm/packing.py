"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Where a document goes depends on its length alone, and there are only as many lengths as a
sequence has tokens. So the plan is made from a count per length, whatever the size of the
corpus, and every piece then looks up its own place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.tokenization import text_encoder, tokenizer_path
from quarry.llm.words import text_slices
from quarry.session import scratch_path, share_package
from quarry.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, as few sequences as it can.

    Pieces above a third of the capacity fit at most twice in a sequence: from the longest
    down, each takes the longest partner that still fits. Shorter pieces then go, longest
    first, into the smallest gap that holds them, and open a sequence where none does.

    Returns rows ``length, first, n, sequence, offset, per_sequence``: the pieces numbered
    ``first`` to ``first + n - 1`` of that length fill the sequences from ``sequence`` on, so
    many in each, from ``offset`` on. Equal cases are planned together, so the number of rows
    depends on the capacity and not on the number of pieces.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    taken = np.zeros(capacity + 1, dtype=np.int64)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    is_open = np.zeros(capacity + 1, dtype=bool)
    rows, sequences = [], 0

    def place(length: int, n: int, sequence: int, gap: int, each: int) -> None:
        rows.append((length, int(taken[length]), n, sequence, capacity - gap, each))
        taken[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            gaps[gap].append((sequence, n))
            is_open[gap] = True

    large = capacity // 3
    for length in range(capacity, large, -1):
        while left[length]:
            fitting = np.flatnonzero(left[large + 1 : min(length, capacity - length) + 1])
            partner = large + 1 + int(fitting[-1]) if len(fitting) else 0
            if partner == length and left[length] == 1:
                partner = large + 1 + int(fitting[-2]) if len(fitting) > 1 else 0
            n = int(left[length] // 2 if partner == length else min(left[length], left[partner]) if partner else left[length])
            place(length, n, sequences, capacity, 1)
            if partner:
                place(partner, n, sequences, capacity - length, 1)
            leave(capacity - length - partner, sequences, n)
            sequences += n
    for length in range(large, 0, -1):
        while left[length]:
            n = int(left[length])
            fitting = int(is_open[length:].argmax()) + length
            if is_open[fitting]:
                sequence, bins = gaps[fitting].pop()
                is_open[fitting] = bool(gaps[fitting])
            else:
                fitting, sequence = capacity, sequences
                bins = -(-n // (capacity // length))
                sequences += bins
            each = fitting // length
            full = min(bins, n // each)
            if full:
                place(length, full * each, sequence, fitting, each)
                leave(fitting - each * length, sequence, full)
            if full < bins and 0 < n - full * each:
                rest = n - full * each
                place(length, rest, sequence + full, fitting, rest)
                leave(fitting - rest * length, sequence + full, 1)
                full += 1
            leave(fitting, sequence + full, bins - full)
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 6)


def stored_ids(column: pa.BinaryArray, lengths: np.ndarray) -> pa.ListArray:
    """Lists of ``lengths`` ids from their bytes; all ids take equally many."""
    begins = np.concatenate(([0], np.cumsum(lengths)))
    if not len(column):
        return pa.array([], type=pa.list_(pa.int32()))
    column = column.cast(pa.binary())
    _, ends, raw = column.buffers()
    first, last = np.frombuffer(ends, dtype=np.int32)[[column.offset, column.offset + len(column)]].tolist()
    ids = np.frombuffer(raw, dtype=f"<u{(last - first) // int(begins[-1])}", count=int(begins[-1]), offset=first)
    return pa.ListArray.from_arrays(begins.astype(np.int32), ids.astype(np.int32))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and pack the documents into sequences.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of its document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there), and
    with ``keep_ids`` also its ``ids``. Only documents longer than ``capacity`` are cut, into
    full pieces and a rest. Null and empty texts consist of the end id. Rows with equal or null
    ids are packed like any other; an empty table gives no rows; other columns are ignored.
    """
    spark = documents.sparkSession
    share_package(spark)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, words_only=True)
        stored_id = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4")
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for whole in batches:
            for batch in text_slices(whole):
                ids, sizes = encoder.encode(batch.column("text").to_pylist(), end_id)
                pieces = -(-sizes // capacity)
                rows = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                lengths = np.minimum(capacity, sizes[rows] - piece * capacity)
                begins = np.cumsum(lengths) - lengths
                order = np.argsort(lengths, kind="stable")
                ordered = lengths[order]
                number = np.empty(len(rows), dtype=np.int64)
                number[order] = np.arange(len(rows)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(lengths, minlength=capacity + 1)
                raw = ids.astype("<u4")
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(rows)),
                    "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(piece * capacity),
                    "length": pa.array(lengths),
                    "ids_crc32": pa.array([zlib.crc32(raw[a : a + n]) for a, n in zip(begins.tolist(), lengths.tolist())], type=pa.int64()),
                    "part": pa.array(np.full(len(rows), part, dtype=np.int32)),
                    "number": pa.array(number),
                }
                if keep_ids:
                    ends = np.concatenate((begins, [len(ids)])) * stored_id.itemsize
                    columns["ids"] = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids.astype(stored_id))])
                yield pa.RecordBatch.from_pydict(columns)

    # ids wait for their places as bytes, two for each id of a small vocabulary: they fill the disk otherwise
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long" + ", ids binary" * keep_ids
    path = scratch_path(spark, "packing")
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, schema).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)

    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    plan = plan_packing({r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            row = plan[np.searchsorted(keys, (length << 48) + number, side="right") - 1]
            index = number - row[:, 1]
            found = {"sequence_id": pa.array(row[:, 3] + index // row[:, 5]), "offset": pa.array(row[:, 4] + index % row[:, 5] * length)}
            if keep_ids:
                found["ids"] = stored_ids(batch.column("ids"), length)
            yield pa.RecordBatch.from_pydict({c: found[c] if c in found else batch.column(c) for c in names})

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids, "sequence_id", "offset"]
    numbered = pieces.join(offsets, ["length", "part"]).withColumn("number", F.col("number") + F.col("before")).drop("part", "before")
    out = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids + ", sequence_id long, offset long"
    return numbered.mapInArrow(look_up, out)


def packing_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole documents table into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(tokenizer_dir, "word_bpe_49k.json"))
