"""Removing passages that repeat across documents, word by word.

A passage is any run of 35 words, wherever it starts. Comparing all of them would take a row per
word, so the runs are sorted by anchor first: the run of 12 words with the lowest hash among
those inside (winnowing). Neighbouring passages mostly have the same anchor and form a stretch,
about one per 13 words. Equal passages have equal anchors, so only stretches with an anchor that
comes twice can hold a repeat. Equal stretches are settled as a whole, and the passages inside
are compared one by one only where stretches with the same anchor differ.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix, power_tables, text_slices, word_hashes, word_places
from quarry.session import scratch_path, share_package
from quarry.tables import read_table

PASSAGE_WORDS = 35
ANCHOR_WORDS = 12
_LINE_END = re.compile(rb"\n|[.!?] ")


def _sums(words: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(words * power_tables(len(words) + 1)[0][: len(words)])))


def _run_hashes(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the words from each ``first`` up to ``last``, wherever they stand."""
    return mix((sums[last] - sums[first]) * power_tables(len(sums))[1][first])


def _lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes


def _drawn_out(texts: pa.Array, passages: np.ndarray) -> np.ndarray:
    """Whether each passage only goes on with the one word of the passage before, in the same line."""
    same = np.concatenate(([False], passages[1:] == passages[:-1]))
    at = np.flatnonzero(same)
    if len(at):
        raw, starts, ends, _ = word_places(texts)
        feeds = np.cumsum(raw == ord("\n"))
        same[at] = (feeds[starts[at + PASSAGE_WORDS - 1]] == feeds[starts[at - 1]]) & ~np.isin(raw[ends[at] - 1], list(b".!?"))
    return same


def _stretches(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The text, anchor, hash, first word and end word of each stretch."""
    words, counts = word_hashes(texts)
    text_ends = np.cumsum(counts)
    text_of = np.repeat(np.arange(len(counts)), counts)
    if len(words) < PASSAGE_WORDS:
        return tuple(np.zeros(0, dtype=kind) for kind in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    sums, at = _sums(words), np.arange(len(words) + 1)
    grams = _run_hashes(sums, at[:-ANCHOR_WORDS], at[ANCHOR_WORDS:])
    passages = _run_hashes(sums, at[:-PASSAGE_WORDS], at[PASSAGE_WORDS:])
    anchors = _lowest(grams, PASSAGE_WORDS - ANCHOR_WORDS + 1)
    n = len(passages)
    whole = at[:n] + PASSAGE_WORDS <= text_ends[text_of[:n]]
    opens = np.ones(n, dtype=bool)
    opens[1:] = (anchors[1:] != anchors[:-1]) | (grams[: n - 1] == anchors[:-1]) | (text_of[1:n] != text_of[: n - 1])
    more = _drawn_out(texts, passages) & whole
    more[1:] &= whole[:-1]
    opens[:-1] |= more[1:]
    opens &= ~more
    first = np.flatnonzero(opens & whole)
    closes = whole.copy()
    closes[:-1] &= opens[1:] | ~whole[1:]
    last = np.flatnonzero(closes) + PASSAGE_WORDS
    content = last.copy()
    drawn = np.append(more, False)[first + 1]
    content[drawn] = first[drawn] + PASSAGE_WORDS
    rows = text_of[first]
    start = (text_ends - counts)[rows]
    return rows, anchors[first], _run_hashes(sums, first, content), first - start, last - start


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole):
            rows, anchors, hashes, first, last = _stretches(batch.column("text"))
            keys = batch.select(["doc_id", "row_key"]).take(pa.array(rows))
            columns = [anchors.view(np.int64), hashes.view(np.int64), first.astype(np.int32), last.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*keys.columns, *map(pa.array, columns)], ["doc_id", "row_key", "anchor", "hash", "first", "last"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each passage of the listed stretches."""
    for whole in batches:
        for batch in text_slices(whole):
            words, counts = word_hashes(batch.column("text"))
            sums = _sums(words)
            listed = batch.column("stretches")
            rows = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy(zero_copy_only=False))
            start = (np.cumsum(counts) - counts)[rows]
            first, last = (listed.flatten().field(name).to_numpy().astype(np.int64) + start for name in ("first", "last"))
            sizes = last - first - PASSAGE_WORDS + 1
            after = np.minimum(first + 1, last - PASSAGE_WORDS)
            drawn = (sizes > 1) & (_run_hashes(sums, first, first + PASSAGE_WORDS) == _run_hashes(sums, after, after + PASSAGE_WORDS))
            sizes[drawn] = 1
            stretch = np.repeat(np.arange(len(first)), sizes)
            at = first[stretch] + np.arange(len(stretch)) - (np.cumsum(sizes) - sizes)[stretch]
            end = np.where(drawn[stretch], last[stretch], at + PASSAGE_WORDS)
            keys = batch.select(["row_id", "row_key"]).take(pa.array(rows[stretch]))
            columns = [_run_hashes(sums, at, at + PASSAGE_WORDS).view(np.int64), *((x - start[stretch]).astype(np.int32) for x in (at, end))]
            yield pa.RecordBatch.from_arrays([*keys.columns, *map(pa.array, columns)], ["doc_id", "row_key", "hash", "first", "last"])


def _without(text: bytes, starts: np.ndarray, runs: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the runs of words, and how many lines lost words."""
    line_ends = [match.end() for match in _LINE_END.finditer(text)]
    kept, done, lines, counted = bytearray(), 0, 0, -1
    for first, last in runs:
        begin = int(starts[first]) if first else 0
        end = int(starts[last]) if last < len(starts) else len(text)
        kept += text[done:begin]
        if kept and not kept.endswith(b"\n") and b"\n" in text[begin:end]:
            kept += b"\n"
        low, high = bisect_right(line_ends, begin), bisect_left(line_ends, end)
        lines += high - max(low, counted + 1) + 1
        done, counted = end, high
    return bytes(kept + text[done:]), lines


def _merged(runs: pa.Scalar) -> list[tuple[int, int]]:
    """The runs in order, those that touch or overlap as one."""
    first, last = (runs.values.field(name).to_numpy() for name in ("first", "last"))
    order = np.argsort(first)
    first, last = first[order], np.maximum.accumulate(last[order])
    opens = np.flatnonzero(np.concatenate(([True], first[1:] > last[:-1])))
    return list(zip(first[opens].tolist(), last[np.append(opens[1:], len(first)) - 1].tolist()))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_slices(whole):
            runs = batch.column("runs")
            texts, removed = batch.column("text").cast(pa.binary()).to_pylist(), np.zeros(batch.num_rows, dtype=np.int32)
            for i in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)):
                starts = word_places(batch.column("text").slice(i, 1))[1]
                texts[i], removed[i] = _without(texts[i], starts, _merged(runs[i]))
            out = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, type=pa.binary()).cast(pa.string()))
            yield out.set_column(batch.schema.get_field_index("runs"), "removed_lines", pa.array(removed))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the passages that an earlier document or place has already.

    Every run of at least 35 words that came before, by doc_id and then by place in the text, is
    deleted from its first to its last word; the first copy stays. Words are equal in either case
    of A-Z, whatever blanks stand between them. One word repeated over and over in a line is no
    repeat of itself, only of such a run elsewhere. All columns stay as they are but ``text``,
    and ``removed_lines`` counts the lines or sentences that lost words (a column of that name is
    replaced).

    Null and empty texts and rows with a null id are returned unchanged. Different texts that
    share an id are compared like others; rows with the same id and text are treated as one, and
    all of them are returned.
    """
    spark = documents.sparkSession
    share_package(spark)
    documents = documents.drop("removed_lines")
    path = scratch_path(spark, "line_dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    row_id = F.col("doc_id").cast("long")
    texts = documents.select(row_id.alias("row_id"), F.xxhash64(row_id, "text").alias("row_key"), "text")
    known = texts.where("row_id is not null").select(F.col("row_id").alias("doc_id"), "row_key", "text")
    stretches = stored(known.mapInArrow(_describe, "doc_id long, row_key long, anchor long, hash long, first int, last int"), "stretches")
    # stored, so that adaptive execution can split the join on an anchor that very many texts share
    anchors = stored(stretches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    shared = stored(stretches.join(anchors, "anchor", "left_semi"), "shared")

    place = F.struct("doc_id", "row_key", "first")
    firsts = stored(shared.groupBy("anchor", "hash").agg(F.min(F.struct("doc_id", "row_key", "first", "last")).alias("kept")), "firsts")
    same_stretch = shared.join(firsts, ["anchor", "hash"]).where(place != F.struct("kept.doc_id", "kept.row_key", "kept.first"))

    differing = stored(firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "differing")
    open_stretches = firsts.join(differing, "anchor", "left_semi").groupBy(F.col("kept.row_key").alias("open_key")).agg(F.collect_list(F.struct("kept.first", "kept.last")).alias("stretches"))
    inside = texts.join(open_stretches, F.col("row_key") == F.col("open_key")).select("row_id", "row_key", "text", "stretches")
    passages = stored(inside.mapInArrow(_passages, "doc_id long, row_key long, hash long, first int, last int"), "passages")
    first_passages = stored(passages.groupBy("hash").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1").select("hash", "kept"), "first_passages")
    same_passage = passages.join(first_passages, "hash").where(place != F.col("kept"))

    repeats = same_stretch.select("row_key", "first", "last").unionByName(same_passage.select("row_key", "first", "last"))
    runs = repeats.groupBy(F.col("row_key").alias("run_key")).agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    joined = documents.join(runs, F.xxhash64(documents.doc_id.cast("long"), documents.text) == runs.run_key, "left").select(*(documents[c] for c in documents.columns), "runs")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema) + ", removed_lines int"
    return joined.mapInArrow(_cut, schema)


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table without repeated passages."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))
