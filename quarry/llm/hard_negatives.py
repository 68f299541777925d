"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are exact inner products, found by table lookups. Candidates are stored as bit planes:
bit ``b`` of eight neighbouring components is one byte. For an anchor, a table per group of
eight components holds the sum of every subset of them, so the bytes of a candidate's planes
look up partial sums, and these add up to the whole product when shifted by their plane.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import scratch_path, share_package

GROUP = 8
CANDIDATES_PER_BLOCK = 4096
ANCHORS_PER_BLOCK = 128
BLOCKS_PER_KEY = 16
_LONG = np.iinfo(np.int64)


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """``floor(256 * x)`` of finite numbers, as Python integers where 64 bits might not hold them."""
    if not values.size or np.abs(values).max() < 2.0**53:
        return np.floor(values * 256).astype(np.int64)
    return np.array([[int(x) * 256 if abs(x) >= 2.0**53 else math.floor(x * 256) for x in row] for row in values.tolist()], dtype=object)


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Bytes of shape (planes, rows, groups); the last plane is the sign of a two's complement."""
    planes = max(int(numbers.max(initial=0)).bit_length(), int(~numbers.min(initial=0)).bit_length()) + 1
    bits = [((numbers >> b) & 1).astype(np.uint8) for b in range(planes)]
    return np.packbits(np.stack(bits), axis=2, bitorder="little")


def subset_sums(numbers: np.ndarray) -> np.ndarray:
    """For every group of eight components the sums of all 256 subsets: (groups, 256, rows)."""
    rows, width = numbers.shape
    groups = -(-width // GROUP)
    padded = np.zeros((rows, groups * GROUP), dtype=numbers.dtype)
    padded[:, :width] = numbers
    parts = padded.reshape(rows, groups, GROUP).transpose(1, 2, 0)
    sums = np.zeros((groups, 1, rows), dtype=numbers.dtype)
    for i in range(GROUP):
        sums = np.concatenate((sums, sums + parts[:, i : i + 1]), axis=1)
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all candidates; what passes 64 bits stays at their limit."""
    bound = int(np.abs(anchors).sum(axis=1).max(initial=0)) << len(planes)
    kind = np.int32 if bound < 2**31 else np.int64 if bound < 2**63 else object
    tables = subset_sums(anchors.astype(kind))
    total = np.zeros((planes.shape[1], len(anchors)), dtype=kind)
    for b, plane in enumerate(planes):
        part = sum((tables[g][plane[:, g]] for g in range(plane.shape[1])), np.zeros_like(total))
        total += part * (kind(1 << b) if kind is not object else 1 << b) * (-1 if b == len(planes) - 1 else 1)
    return np.clip(total, _LONG.min + 1, _LONG.max).astype(np.int64).T


def _first(values: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``k`` highest allowed values of each row; ties go to the columns in front."""
    values = np.where(allowed, values, _LONG.min)
    if values.shape[1] > k:
        kth = np.partition(values, -k, axis=1)[:, -k][:, None]
        above, ties = values > kth, values == kth
        allowed = allowed & (above | (ties & (np.cumsum(ties, axis=1) <= k - above.sum(axis=1, keepdims=True))))
    return np.nonzero(allowed)


def _blocks(rows_per_block: int, packed: bool, positives: int = 0):
    """Rows as blocks of equally long vectors in the order of their ids, as bit planes or as they are."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, lists = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), batch.column("values")
            flat, starts = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            widths = np.diff(starts)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                for part in np.array_split(rows[np.argsort(ids[rows], kind="stable")], -(-len(rows) // rows_per_block)):
                    values = flat[starts[part][:, None] + np.arange(width)]
                    content = bit_planes(whole_numbers(values)) if packed else values
                    block = {"width": pa.array([width], type=pa.int32()), "ids": [ids[part].tobytes()], "labels": [labels[part].tobytes()], "vectors": [content.tobytes()]}
                    if positives:
                        found = np.full((len(part), positives), _LONG.min)  # the lowest number stands for none
                        for row, known in enumerate(batch.column("positive_scores").take(pa.array(part)).to_pylist()):
                            found[row, : len(known)] = known
                        block["positive_scores"] = [found.tobytes()]
                    yield pa.RecordBatch.from_pydict(block)

    return build


def _scan(k: int, positives: int, lowest_percent: int):
    """The best ``k`` candidates of a block for each anchor of a block.

    Without ``positives`` these have the anchor's label. With them they have another one and a
    score from ``lowest_percent`` of that of a positive up to it, ``k`` for each positive.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                ids, anchor_ids = np.frombuffer(row["ids"], dtype=np.int64), np.frombuffer(row["anchor_ids"], dtype=np.int64)
                same = np.frombuffer(row["anchor_labels"], dtype=np.int64)[:, None] == np.frombuffer(row["labels"], dtype=np.int64)
                anchors = whole_numbers(np.frombuffer(row["anchors"], dtype=np.float64).reshape(len(anchor_ids), width))
                planes = np.frombuffer(row["vectors"], dtype=np.uint8)
                groups = -(-width // GROUP)
                found = scores(anchors, planes.reshape(-1, len(ids), groups)) if groups else np.zeros((len(anchor_ids), len(ids)), dtype=np.int64)
                if not positives:
                    at, candidate = _first(found, same & (anchor_ids[:, None] != ids), k)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor_ids[at]), pa.array(np.zeros(len(at), dtype=np.int32)), pa.array(ids[candidate]), pa.array(found[at, candidate])], ["anchor_id", "positive", "vec_id", "score"])
                    continue
                highest = np.frombuffer(row["positive_scores"], dtype=np.int64).reshape(len(anchor_ids), positives)
                lowest = np.array([[min(-(-lowest_percent * p // 100), _LONG.max) for p in some] for some in highest.tolist()], dtype=object)
                lowest = np.where(highest >= 0, lowest, 0).astype(np.int64)  # no number is below a negative one and above its share
                for i in range(positives):
                    near = ~same & (found <= highest[:, i : i + 1]) & (found >= lowest[:, i : i + 1])
                    at, candidate = _first(found, near, k)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor_ids[at]), pa.array(np.full(len(at), i, dtype=np.int32)), pa.array(ids[candidate]), pa.array(found[at, candidate])], ["anchor_id", "positive", "vec_id", "score"])

    return scan


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, lowest_percent: int = 80) -> DataFrame:
    """The best rows of another label that score just below each positive of each anchor.

    Both tables have ``vec_id``, ``embedding`` and a whole-number ``label``; components count as
    ``floor(256 * x)``. An anchor's positives are the ``positives`` other rows of its label with the
    highest inner products, ties to the smaller id. For each of them come up to ``negatives`` rows
    of other labels whose score is at most the positive's and at least ``lowest_percent`` of it.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``; anchors or positives without such rows are left out.

    Null ids, labels and vectors and vectors with null, NaN or infinite components take no part;
    neither do vectors of another length than the anchor. Of rows that share an id, the one with
    the smallest label and vector counts. Other columns are ignored. Scores beyond 64 bits count as
    the largest or smallest number that fits. Positives with negative scores have no hard negatives.
    """
    if not 0 <= lowest_percent <= 100:
        raise ValueError("lowest_percent must lie between 0 and 100")
    spark = vectors.sparkSession
    share_package(spark)
    path = scratch_path(spark, "hard_negatives")

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        rows = df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("values")).alias("row"))
        return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    block = "width int, ids binary, labels binary, vectors binary"
    candidates = stored(usable(vectors).mapInArrow(_blocks(CANDIDATES_PER_BLOCK, packed=True), block), "candidates")
    asked = stored(usable(anchors), "anchors")
    # each key joins a bounded number of candidate blocks with all anchor blocks
    keys = max(1, -(-candidates.count() // BLOCKS_PER_KEY))
    candidates = candidates.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(keys)))

    def best(anchors: DataFrame, k: int, positives: int) -> DataFrame:
        kind = block + (", positive_scores binary" if positives else "")
        blocks = anchors.mapInArrow(_blocks(ANCHORS_PER_BLOCK, packed=False, positives=positives), kind)
        blocks = blocks.withColumnsRenamed({"ids": "anchor_ids", "labels": "anchor_labels", "vectors": "anchors"})
        blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(keys - 1))))
        found = candidates.join(blocks, ["width", "part"]).mapInArrow(_scan(k, positives, lowest_percent), "anchor_id long, positive int, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    nearest = stored(best(asked, positives, 0).select("anchor_id", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    by_anchor = nearest.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "positive_score"))).alias("found"))
    known = by_anchor.select(F.col("anchor_id").alias("vec_id"), F.col("found.positive_score").alias("positive_scores"))
    found = best(asked.join(known, "vec_id"), negatives, positives)
    paired = found.select("anchor_id", F.col("positive") + 1, "rank", "vec_id", "score").toDF("anchor_id", "place", "rank", "negative_id", "negative_score")
    return paired.join(nearest.withColumnRenamed("rank", "place"), ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
