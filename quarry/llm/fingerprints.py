"""I-Match fingerprints of documents, from terms that are neither common nor rare.

A term counts if its inverse document frequency lies in a band. The sorted distinct terms that
a text shares with a randomised subset of that lexicon are hashed together, once per subset, so
a small edit changes only the hashes of the subsets that hold an edited term.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix, text_slices, word_hashes
from quarry.session import share_package
from quarry.tables import read_table

SUBSETS = 64
MIN_SHARE, MAX_SHARE = 0.001, 0.05
MAX_COUNTED_TERMS = 2_000_000
_SEEDS = np.random.default_rng(41).integers(1, 2**63, SUBSETS, dtype=np.uint64)


def _term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct term hashes of each text in one array, and how many each has."""
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    sets = [np.unique(hashes[end - n : end]) for n, end in zip(counts.tolist(), ends.tolist())]
    return np.concatenate([*sets, hashes[:0]]), np.array([len(s) for s in sets], dtype=np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per term, summed within a task before anything is shuffled."""
    terms, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def batch_of(terms: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])

    for whole in batches:
        for batch in text_slices(whole):
            new, n = np.unique(_term_sets(batch.column("text"))[0], return_counts=True)
            both, at = np.unique(np.concatenate((terms, new)), return_inverse=True)
            counts = np.bincount(at, np.concatenate((counts, n)), len(both)).astype(np.int64)
            terms = both
            if len(terms) > MAX_COUNTED_TERMS:
                yield batch_of(terms, counts)
                terms, counts = terms[:0], counts[:0]
    yield batch_of(terms, counts)


def idf_band(documents: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> np.ndarray:
    """Sorted hashes of the terms that between ``min_share`` and ``max_share`` of all documents hold.

    No more than the mean number of distinct terms of a document over ``min_share`` can qualify,
    so the lexicon does not grow with the corpus.
    """
    share_package(documents.sparkSession)
    total = documents.count()
    counts = documents.select("text").mapInArrow(_count_terms, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n").between(min_share * total, max_share * total)).select("term").toPandas()
    return np.sort(rows["term"].to_numpy(dtype=np.int64).view(np.uint64))


def fingerprint_codes(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """Per text a level and, for it and the next one, a byte per lexicon subset (0: no term in it).

    At level n a subset holds one in 2**n terms. A text's level is the one at which it has one or
    two terms per subset, so long and short texts have fingerprints of the same precision. A text
    without a term in the band is described by all of its terms.
    """
    terms, sizes = _term_sets(texts)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    at = np.searchsorted(lexicon, terms)
    banded = lexicon[np.minimum(at, len(lexicon) - 1)] == terms if len(lexicon) else np.zeros(len(terms), dtype=bool)
    kept = banded | (np.bincount(rows, banded, len(sizes)) == 0)[rows]
    terms, rows = terms[kept], rows[kept]
    sizes = np.bincount(rows, minlength=len(sizes))
    codes = np.zeros((len(sizes), 1 + 2 * SUBSETS), dtype=np.uint8)
    codes[:, 0] = np.log2(np.maximum(sizes, 1)).astype(np.uint8)
    full = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[full]
    for k, seed in enumerate(_SEEDS if len(full) else ()):
        hashed = mix(terms ^ seed)
        for step in (0, 1):
            chosen = hashed <= np.uint64(2**64 - 1) >> (codes[:, 0][rows] + step).astype(np.uint64)
            sums = np.add.reduceat(np.where(chosen, mix(hashed), np.uint64(0)), starts)
            codes[full, 1 + step * SUBSETS + k] = np.where(sums == 0, 0, 1 + mix(sums) % np.uint64(255))
    return codes


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike the texts behind two rows of codes are, from 0 to 1.

    Estimates the share of terms in common from how many subset hashes agree, given how many
    subsets are empty. Texts whose levels are more than one apart have likeness 0.
    """
    gap = b[:, 0].astype(int) - a[:, 0]
    low = slice(1, 1 + SUBSETS)
    high = slice(1 + SUBSETS, 1 + 2 * SUBSETS)
    x = np.where((gap == 1)[:, None], a[:, high], a[:, low])
    y = np.where((gap == -1)[:, None], b[:, high], b[:, low])
    same = (x == y).mean(axis=1)
    empty = np.clip(((x == 0) & (y == 0)).mean(axis=1), 0.5 / SUBSETS, 1 - 0.5 / SUBSETS)
    estimate = 1 - np.log(np.maximum(same, 0.5 / SUBSETS)) / np.log(empty)
    return np.where((a == b).all(axis=1), 1.0, np.where(np.abs(gap) > 1, 0.0, np.clip(estimate, 0.0, 1.0)))


def _as_text(codes: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in codes]


def fingerprint_documents(documents: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every whole text; equal texts have equal fingerprints.

    Null and empty texts share one fingerprint. Repeated rows stay; other columns are ignored.
    """
    share_package(documents.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_as_text(fingerprint_codes(batch.column("text"), lexicon)))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(describe, "doc_id long, fingerprint string")


def _range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at or below ``key``, found in two short steps."""
    if not bounds:
        return F.lit(0)
    size = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i : i + size] for i in range(0, len(bounds), size)]
    group = F.size(F.filter(F.lit([g[0] for g in groups]), lambda b: b <= key))
    inside = F.element_at(F.array(*(F.lit(g) for g in groups)), F.greatest(group, F.lit(1)))
    return F.when(group == 0, 0).otherwise((group - 1) * size + F.size(F.filter(inside, lambda b: b <= key)))


def compare_with_edits(documents: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """How fingerprints react when the last third of each text is replaced.

    In descending order of ``doc_id`` (null last), the last third of a text gives way to as many
    first characters of the next document's text; the first document follows the last. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, the fingerprints of both texts, and the likeness of
    the first to the edited text's (``near_edited``) and to the next document's (``near_next``).

    Null texts count as empty. Rows with equal ids follow one another by text. The only document
    of a table is its own next one. Ranges of ids are worked on side by side: each also gets the
    first document of the range after it.
    """
    spark = documents.sparkSession
    share_package(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("key", F.coalesce("doc_id", F.lit(-(2**63))))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = rows.select("doc_id").approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    placed = rows.withColumn("range", _range_of(F.col("key"), sorted({int(q) for q in quantiles})).cast("int"))
    firsts = sorted(placed.groupBy("range").agg(F.max("key").alias("key")).collect())
    follows = [(firsts[i - 1].key, firsts[i].range) for i in range(len(firsts))]
    guests = placed.drop("range").join(F.broadcast(spark.createDataFrame(follows, "key long, range int")), "key")
    everyone = placed.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    ordered = everyone.repartition(ranges, "range").sortWithinPartitions("range", "guest", F.desc("key"), "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for whole in batches:
            for batch in text_slices(whole):
                waiting += zip(batch.column("doc_id").to_pylist(), (t or "" for t in batch.column("text").to_pylist()), batch.column("guest").to_pylist())
                codes = fingerprint_codes(pa.array([text for _, text, _ in waiting], type=pa.large_string()), lexicon)
                own = [i for i, row in enumerate(waiting[:-1]) if not row[2]]
                texts = [waiting[i][1] for i in own]
                edited = [t[: len(t) - len(t) // 3] + waiting[i + 1][1][: len(t) // 3] for t, i in zip(texts, own)]
                edited_codes = fingerprint_codes(pa.array(edited, type=pa.large_string()), lexicon)
                after = [i + 1 for i in own]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([waiting[i][0] for i in own], type=pa.int64()),
                        pa.array([len(t) for t in texts], type=pa.int64()),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], type=pa.string()),
                        pa.array(_as_text(codes[own]), type=pa.string()),
                        pa.array(_as_text(edited_codes), type=pa.string()),
                        pa.array(likeness(codes[own], edited_codes)),
                        pa.array(likeness(codes[own], codes[after])),
                    ],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )
                waiting = waiting[-1:]

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.select("doc_id", "text", "guest").mapInArrow(compare, schema)


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint the whole documents table, each text beside an edited copy."""
    documents = read_table(spark, data_dir, "documents")
    return compare_with_edits(documents, idf_band(documents))
