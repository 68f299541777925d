"""Collocations: phrases that occur more often than the words in them suggest, per language.

Frequent phrases are mined as Toivonen proposed. A sample says which phrases are likely to be
frequent. One pass over all texts then counts these and their negative border: every phrase that
isn't likely itself, but all of whose parts are. Where a phrase of the border turns out to be
frequent, longer ones around it may have been missed, so another pass counts every phrase that
holds one. Nothing can be left after that, because the shortest unlikely part of any frequent
phrase is itself frequent and on the border.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.words import mix, text_slices, word_hashes
from quarry.session import scratch_path, share_package
from quarry.tables import read_table

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
BYTES_PER_STEP = 1 << 20
SAMPLE_SHARE = 8
# In the sample, phrases count as likely from this share of the count expected at the threshold.
SAMPLE_MARGIN = 0.7
# Phrases are looked up in this many bits, whatever their number; one that is taken for another is only counted in vain.
FILTER_BITS = 1 << 27
_BUCKET_BITS = 1 << 15
_ODD = np.uint64(0x9E3779B97F4A7C15)

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_COUNTED = "lang string, phrase string, hash long, n long"
_COUNTED_COLUMNS = ["lang", "phrase", "hash", "n"]


def _language_hash(language: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little"))


def _extend(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of their beginnings and of the words that follow."""
    return mix(hashes * _ODD + words)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _is_in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = _bits(hashes)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


class _Words:
    """The words of a batch of texts: where each lies, who they are, and where phrases may not run on."""

    def __init__(self, batch: pa.RecordBatch):
        texts = pa.concat_arrays([batch.column("text").cast(pa.large_string()).fill_null("")])
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = _LOWER[np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]] if offsets[-1] > offsets[0] else np.zeros(0, dtype=np.uint8)
        offsets = offsets - offsets[0]
        inside = ~_BETWEEN[raw]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        for mark, places in ((opens, offsets[:-1][offsets[:-1] < len(raw)]), (closes, offsets[1:][offsets[1:] > 0] - 1)):
            mark[places] = inside[places]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.text = np.searchsorted(offsets[1:], starts, side="right")
        piece = np.cumsum(_BREAKS[raw])[starts] if len(starts) else starts
        self.runs_on = (self.text[1:] == self.text[:-1]) & (piece[1:] == piece[:-1])
        # all words again, each with one blank behind it
        self.ends = np.cumsum(ends - starts + 1)
        self.starts = self.ends - (ends - starts + 1)
        at = np.repeat(starts - self.starts, ends - starts + 1) + np.arange(int(self.ends[-1]) if len(starts) else 0)
        self.bytes = raw[np.minimum(at, len(raw) - 1)] if len(starts) else raw[:0]
        self.bytes[self.ends - 1] = 0x20
        bounds = np.concatenate(([0], self.ends))
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(self.bytes)]).dictionary_encode()
        self.word = words.indices.to_numpy().astype(np.int64)
        self.hashes = word_hashes(words.dictionary)[0]

    def phrases(self, first: np.ndarray, words: int) -> pa.Array:
        """The phrases of so many words that start at the given ones."""
        starts, sizes = self.starts[first], self.ends[first + words - 1] - 1 - self.starts[first]
        ends = np.cumsum(sizes)
        at = np.repeat(starts - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)
        bounds = np.concatenate(([0], ends)).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(self.bytes[at])])


def _rows(hashes: np.ndarray, n: np.ndarray, languages: pa.Array | None = None, phrases: pa.Array | None = None) -> pa.RecordBatch:
    """Counts of phrases, by their text or only by their hash."""
    if phrases is None:
        nothing = pa.nulls(len(n), pa.string())
        return pa.RecordBatch.from_arrays([nothing, nothing, pa.array(hashes.view(np.int64)), pa.array(n)], _COUNTED_COLUMNS)
    return pa.RecordBatch.from_arrays([languages, phrases, pa.nulls(len(n), pa.int64()), pa.array(n)], _COUNTED_COLUMNS)


def _count(longest: int, likely: Broadcast | None = None, sampling: bool = False):
    """Count the phrases of each batch all of whose parts are likely.

    Those that are likely themselves are counted by their text, others by their hash. A sample is
    counted by hashes alone, and there only the words of a phrase need be likely.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, max_bytes=BYTES_PER_STEP)):
            words = _Words(batch)
            languages = batch.column("lang").dictionary_encode()
            names, language = languages.dictionary, languages.indices.to_numpy()[words.text].astype(np.int64)
            if not sampling:
                yield _rows(np.zeros(0, dtype=np.uint64), np.bincount(language, minlength=len(names)), names, pa.nulls(len(names), pa.string()))
            starts, before = np.arange(len(words.word)), language
            hashes = np.array([_language_hash(x) for x in names.to_pylist()], dtype=np.uint64)
            for k in range(1, longest + 1):
                last = words.word[starts + k - 1]
                _, one, phrase, n = np.unique(before * len(words.hashes) + last, return_index=True, return_inverse=True, return_counts=True)
                hashes = _extend(hashes[before[one]], words.hashes[last[one]])
                known = _is_in(likely.value, hashes) if likely is not None and (k == 1 or not sampling) else np.full(len(one), likely is not None)
                if sampling:
                    yield _rows(hashes, n)
                else:
                    first = starts[one[known]]
                    yield _rows(hashes[known], n[known], names.take(pa.array(language[first])), words.phrases(first, k))
                    yield _rows(hashes[~known], n[~known])
                # a longer phrase starts where this one and the one at the next word are both likely
                possible = known[phrase]
                follows = np.flatnonzero((starts[1:] == starts[:-1] + 1) & words.runs_on[np.minimum(starts[:-1] + k - 1, len(words.runs_on) - 1)] & possible[1:] & possible[:-1]) if len(starts) > 1 else starts[:0]
                before, starts = phrase[follows], starts[follows]

    return count


def _count_around(longest: int, missed: Broadcast):
    """Count, by their text, the phrases of each batch that hold a missed one or are one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, max_bytes=BYTES_PER_STEP)):
            words = _Words(batch)
            languages = batch.column("lang").dictionary_encode()
            names, language = languages.dictionary, languages.indices.to_numpy()[words.text]
            word_hash = words.hashes[words.word]
            hashes = np.array([_language_hash(x) for x in names.to_pylist()], dtype=np.uint64)[language]
            whole_phrase, holds = np.ones(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=bool)
            for k in range(1, longest + 1):
                n = len(word_hash) - k + 1
                if n <= 0:
                    break
                if k > 1:
                    whole_phrase = whole_phrase[:n] & words.runs_on[k - 2 :]
                    holds = (holds[:n] | holds[1:]) & whole_phrase
                hashes = _extend(hashes[:n], word_hash[k - 1 :])
                holds = holds | (_is_in(missed.value, hashes) & whole_phrase)
                first = np.flatnonzero(holds)
                found = pa.Table.from_arrays([names.take(pa.array(language[first])), words.phrases(first, k)], ["lang", "phrase"])
                found = found.group_by(["lang", "phrase"]).aggregate([([], "count_all")]).combine_chunks()
                for part in found.to_batches():
                    yield _rows(np.zeros(0, dtype=np.uint64), part.column("count_all").to_numpy(), part.column("lang"), part.column("phrase"))

    return count


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, sample_share: int = SAMPLE_SHARE) -> DataFrame:
    """Every phrase of up to ``max_words`` words that occurs ``min_count`` times in its language.

    Returns ``lang``, ``phrase`` (null in one row per language, whose ``n`` counts all its words)
    and ``n``. One in ``sample_share`` documents is in the sample. Counts are exact whatever the
    sample holds; a poor one only means that more phrases are counted.
    """
    spark = documents.sparkSession
    share_package(spark)
    path = scratch_path(spark, "phrases")
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    keys = [c for c in ("doc_id", "text") if c in documents.columns]
    sample = documents.where(F.pmod(F.xxhash64(*keys), F.lit(sample_share)) == 0).select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    def counts(texts: DataFrame, count, least: int) -> DataFrame:
        counted = texts.mapInArrow(count, _COUNTED).groupBy("lang", "phrase", "hash").agg(F.sum("n").alias("n"))
        return counted.where((F.col("n") >= least) | (F.col("phrase").isNull() & F.col("hash").isNull()))

    def lookup(counted: DataFrame) -> Broadcast:
        """The hashes of all phrases as bits, of which there are always as many."""
        bit = F.col("hash").bitwiseAND(FILTER_BITS - 1)
        buckets = counted.groupBy(F.shiftright(bit, 15).alias("bucket")).agg(F.bitmap_construct_agg(bit.bitwiseAND(_BUCKET_BITS - 1)).alias("bits"))
        found = np.zeros((FILTER_BITS // _BUCKET_BITS, _BUCKET_BITS // 8), dtype=np.uint8)
        for row in buckets.collect():  # at most as many rows as there are buckets
            found[row.bucket] = np.frombuffer(row.bits, dtype=np.uint8)
        return spark.sparkContext.broadcast(found.ravel())

    likely_from = max(1, int(min_count * SAMPLE_MARGIN / sample_share))
    words = lookup(counts(sample, _count(1, sampling=True), likely_from))
    likely = lookup(counts(sample, _count(max_words, words, sampling=True), likely_from))
    counts(texts, _count(max_words, likely), min_count).write.parquet(f"{path}/counted")
    counted = spark.read.parquet(f"{path}/counted")
    frequent, missed = counted.where("hash is null").drop("hash"), counted.where("hash is not null")
    if missed.isEmpty():
        return frequent
    counts(texts, _count_around(max_words, lookup(missed)), min_count).where("phrase is not null").write.parquet(f"{path}/around")
    around = spark.read.parquet(f"{path}/around").drop("hash")
    # a phrase that both passes have counted has the same count in both
    return frequent.unionByName(around).distinct()


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, sample_share: int = SAMPLE_SHARE) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A-Z count as a-z. Marks of punctuation and line ends separate pieces of text, blanks and tabs
    the words in them; phrases have 2 to ``max_words`` words of one piece and occur ``min_count``
    times or more. A phrase of ``a`` occurrences, cut into two parts with ``l`` and ``r`` of their
    own, scores ``floor(1000 * a * n / (l * r))`` among the ``n`` words of its language; the cut
    with the lowest score counts, the first of equals. A phrase is left out if a longer one has
    it and occurs as often. Ties in score go to the more frequent phrase, then the smaller one.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Null
    languages are ``und``, null texts empty. Repeated rows count as often as they come; other
    columns are ignored.
    """
    counted = frequent_phrases(documents, min_count, max_words, sample_share)
    sizes = counted.where("phrase is null").select("lang", F.col("n").alias("all"))
    parts = F.split("phrase", " ")
    known = counted.where("phrase is not null").select("lang", "phrase", F.size(parts).alias("words"), F.col("n").alias("a"))
    phrases = known.where("words > 1")
    longer = known.where("words > 2").select("lang", "a", F.explode(F.array(F.slice(parts, F.lit(1), F.col("words") - 1), F.slice(parts, F.lit(2), F.col("words") - 1))).alias("part"))
    covered = longer.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = phrases.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a")
    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice(parts, F.lit(1), F.col("k")), " ").alias("left"), F.array_join(F.slice(parts, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"))
    left = known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    measured = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(sizes, "lang")
    exact = {c: f"cast({c} as decimal(38, 0))" for c in ("a", "`all`", "l", "r")}
    score = F.expr(f"(1000 * {exact['a']} * {exact['`all`']}) div ({exact['l']} * {exact['r']})")
    lowest = measured.groupBy("lang", "phrase", "a", F.col("all").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))


COLLOCATIONS_SQL = """
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
    unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\\x0A-\\x0D]')) AS piece
  FROM documents
),
lists AS (SELECT lang, regexp_extract_all(piece, '[^\\x20\\x09]+') AS w FROM pieces),
phrases AS (
  SELECT lang, array_to_string(w[i : i + k - 1], ' ') AS phrase, k
  FROM (SELECT lang, w, k, unnest(range(1, len(w) - k + 2)) AS i FROM lists, range(1, 6) AS sizes(k) WHERE len(w) >= k)
),
counted AS (SELECT lang, phrase, k, count(*) AS a FROM phrases GROUP BY ALL),
sizes AS (SELECT lang, sum(a) AS n FROM counted WHERE k = 1 GROUP BY lang),
frequent AS (SELECT * FROM counted WHERE a >= 100),
cuts AS (
  SELECT f.lang, f.phrase, f.a, c.cut, l.a AS l, r.a AS r, n,
    (1000::HUGEINT * f.a::HUGEINT * n::HUGEINT) // (l.a::HUGEINT * r.a::HUGEINT) AS score
  FROM frequent f JOIN range(1, 5) AS c(cut) ON c.cut < f.k
  JOIN frequent l ON l.lang = f.lang AND l.phrase = array_to_string(string_split(f.phrase, ' ')[1 : c.cut], ' ')
  JOIN frequent r ON r.lang = f.lang AND r.phrase = array_to_string(string_split(f.phrase, ' ')[c.cut + 1 :], ' ')
  JOIN sizes s ON s.lang = f.lang
),
lowest AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1),
longer AS (
  SELECT lang, unnest([array_to_string(string_split(phrase, ' ')[1 : k - 1], ' '), array_to_string(string_split(phrase, ' ')[2 :], ' ')]) AS phrase, a
  FROM frequent WHERE k > 2
),
kept AS (SELECT * FROM lowest ANTI JOIN (SELECT lang, phrase, max(a) AS a FROM longer GROUP BY ALL) USING (lang, phrase, a))
SELECT lang, row_number() OVER w AS rank, phrase, a, l, r, CAST(n AS BIGINT) AS n, CAST(score AS BIGINT) AS score
FROM kept WINDOW w AS (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)
QUALIFY row_number() OVER w <= 2000
"""
