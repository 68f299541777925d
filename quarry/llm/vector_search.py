"""Exact nearest vectors by inner product, from a vector-approximation file.

Every vector has a compact approximation: the cell of a grid that each component falls into.
A scan of the cells alone bounds every inner product from below and above. Exact vectors are
then read only for the candidates with the best bounds, and after that for those whose upper
bound still reaches the k-th exact score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import scratch_path, share_package
from quarry.tables import read_table

CELL = 4
MAX_CELL = 2**15 - 1
QUERIES_PER_BLOCK = 1000
VECTORS_PER_BLOCK = 4096
COPIES = 8

_BLOCK = "width int, ids binary, vectors binary"


def _blocks(rows_per_block: int, cells: bool):
    """Rows of ``vec_id`` and ``values`` as blocks of equal width; values or their cells as a matrix."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column("vec_id").to_numpy(), batch.column("values")
            flat, starts = lists.values.to_numpy(), lists.offsets.to_numpy()
            widths = np.diff(starts)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                for part in np.array_split(rows, -(-len(rows) // rows_per_block)):
                    matrix = flat[starts[part][:, None] + np.arange(width)]
                    if cells:
                        grid = matrix // CELL
                        far = (np.abs(grid) > MAX_CELL).any(axis=1)
                        grid[far] = 0
                        grid = np.concatenate((grid, far[:, None]), axis=1).astype(np.int16)
                    else:
                        grid = matrix
                    yield pa.RecordBatch.from_pydict({"width": pa.array([width], type=pa.int32()), "ids": [ids[part].tobytes()], "vectors": [np.ascontiguousarray(grid).tobytes()]})

    return build


def _scan(k: int | None):
    """Bounds of every query of a block against every cell row of a block.

    With ``k``, the k candidates of the highest upper bounds per query; without, all whose upper
    bound reaches the query's ``floor``, which lies behind its vector in the block.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                ids, query_ids = np.frombuffer(row["ids"], dtype=np.int64), np.frombuffer(row["query_ids"], dtype=np.int64)
                cells = np.frombuffer(row["vectors"], dtype=np.int16).reshape(-1, width + 1)
                queries = np.frombuffer(row["queries"], dtype=np.int64).reshape(len(query_ids), -1)
                query = queries[:, :width].astype(float)
                # a component lies between its cell's lowest value and CELL - 1 above it
                upper = CELL * (query @ cells[:, :width].T.astype(float)) + (CELL - 1) * np.maximum(query, 0).sum(axis=1)[:, None]
                upper[:, cells[:, width] > 0] = np.inf
                upper[query_ids[:, None] == ids[None, :]] = -np.inf
                if k is None:
                    found, at = np.nonzero(upper * (1 + 1e-9 * np.sign(upper)) >= queries[:, width:])
                else:
                    best = np.argpartition(-upper, min(k, len(ids)) - 1, axis=1)[:, :k]
                    found, at = np.repeat(np.arange(len(query_ids)), best.shape[1]), best.ravel()
                    real = upper[found, at] > -np.inf
                    found, at = found[real], at[real]
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[found]), pa.array(ids[at]), pa.array(upper[found, at])], ["query_id", "vec_id", "upper"])

    return scan


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; components count as ``floor(256 * x)``. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, fewer than ``k`` rows where there are
    fewer candidates. A query is never its own candidate.

    Null ids, null vectors and vectors with null, NaN or infinite components take no part. Vectors
    of another length than the query are no candidates. Equal vectors are told apart by id only:
    no more than the ``k + 1`` smallest ids of one vector can be in a result, so a vector that a
    third of all rows repeat costs no more than a few. Scores are exact while they fit 64 bits.
    """
    spark = vectors.sparkSession
    share_package(spark)
    path = scratch_path(spark, "vector_search")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def whole_numbers(df: DataFrame) -> DataFrame:
        usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return df.where(F.col("vec_id").isNotNull() & usable).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("values")
        )

    copies = Window.partitionBy("values").orderBy("vec_id")
    candidates = stored(whole_numbers(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "candidates")
    asked = stored(whole_numbers(queries), "queries")
    cells = stored(candidates.mapInArrow(_blocks(VECTORS_PER_BLOCK, cells=True), _BLOCK), "cells").withColumn("copy", F.pmod(F.xxhash64("ids"), F.lit(COPIES)))

    def scan(queries: DataFrame, k: int | None) -> DataFrame:
        blocks = queries.mapInArrow(_blocks(QUERIES_PER_BLOCK, cells=False), _BLOCK)
        width = F.col("width") if k else F.col("width") - 1
        blocks = blocks.select(width.alias("width"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"))
        return cells.join(blocks, ["width", "copy"]).select("width", "ids", "vectors", "query_ids", "queries").mapInArrow(_scan(k), "query_id long, vec_id long, upper double")

    def scored(pairs: DataFrame) -> DataFrame:
        exact = pairs.join(candidates, "vec_id").join(asked.select(F.col("vec_id").alias("query_id"), F.col("values").alias("query")), "query_id")
        products = F.zip_with("values", "query", lambda a, b: a * b)
        return exact.select("query_id", "vec_id", F.aggregate(products, F.lit(0).cast("long"), lambda a, b: a + b).alias("score"))

    best_bounds = Window.partitionBy("query_id").orderBy(F.desc("upper"), "vec_id")
    first = scan(asked, k).withColumn("rank", F.row_number().over(best_bounds)).where(F.col("rank") <= k)
    # the k-th exact score so far; with fewer candidates than k, all of them are wanted
    floors = scored(first).groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(-(2**62))).alias("floor"))
    with_floor = asked.join(floors, asked.vec_id == floors.query_id).select("vec_id", F.concat("values", F.array("floor")).alias("values"))
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = scored(scan(with_floor, None)).withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def vector_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among the whole embeddings table."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)
