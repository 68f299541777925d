"""Language identification of whole texts, with spans where the language changes.

The scripts of a word's letters narrow the languages it can belong to. Each word then has a
score per language from its letter n-grams, and a Viterbi pass with a penalty for switching
labels the words of a text.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.sequences import viterbi
from quarry.llm.words import text_slices
from quarry.session import share_package
from quarry.tables import read_table

SAMPLE_PER_LANGUAGE = 500
SWITCH_PENALTY = 8.0
MAX_CACHED_WORDS = 500_000
UNKNOWN = "und"
OUTSIDE_SCRIPT = -50.0
_WORD = re.compile(r"[^\W\d_]+")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth of them, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def script(letter: str) -> str:
    """The script of a letter, as the first word of its Unicode name."""
    return "LATIN" if letter < "ɐ" else unicodedata.name(letter, "OTHER").split(" ")[0]


def _words(text: str | None) -> list[str]:
    """The runs of letters of a text in lower case; signs such as ``½`` and ``²`` are no letters."""
    found = _WORD.findall((text or "").lower())
    if all(map(str.isalpha, found)):
        return found
    return [part for word in found for part in "".join(c if c.isalpha() else " " for c in word).split()]


def _grams(word: str) -> list[str]:
    marked = f"<{word}>"
    return [marked] + [marked[i : i + n] for n in (2, 3) for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Letter n-gram scores per language; ``scores(words)`` has a log-likelihood for each language."""

    def __init__(self, texts: list[str | None], languages: list[str]):
        self.languages = sorted(set(languages))
        place = {language: i for i, language in enumerate(self.languages)}
        words = [Counter() for _ in self.languages]
        for text, language in zip(texts, languages):
            words[place[language]].update(_words(text))
        counts: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for i, counter in enumerate(words):
            for word, n in counter.items():
                scripts.setdefault(script(word[0]), np.zeros(len(words)))[i] += n
                for gram in _grams(word):
                    if gram not in counts:
                        counts[gram] = np.zeros(len(words), dtype=np.float32)
                    counts[gram][i] += n
        table = np.array([*counts.values()], dtype=float).reshape(-1, len(words))
        unseen = -np.log(table.sum(axis=0) + len(counts) + 1)
        often = table.sum(axis=1) > 2
        self.grams = {gram: i for i, gram in enumerate(g for g, kept in zip(counts, often) if kept)}
        # the last row is for all grams that are not listed
        self.table = np.vstack((np.log(table[often] + 0.5) + unseen, np.log(0.5) + unseen)).astype(np.float32)
        # a script is open to the languages that use it in more than a stray word
        self.scripts = {s: np.where(n >= 0.001 * n.sum(), 0.0, OUTSIDE_SCRIPT) for s, n in scripts.items()}

    def scores(self, words: list[str]) -> np.ndarray:
        """A row per word with its score in each language."""
        grams = [_grams(word) for word in words]
        sizes = np.array([len(g) for g in grams], dtype=np.int64)
        rows = np.array([self.grams.get(g, -1) for row in grams for g in row], dtype=np.int64)
        sums = np.add.reduceat(self.table[rows], np.cumsum(sizes) - sizes, axis=0)
        open_to = {letter: self.scripts.get(script(letter), np.zeros(len(self.languages))) for letter in {w[0] for w in words}}
        return (sums - sums.max(axis=1, keepdims=True)) / 2 + np.array([open_to[w[0]] for w in words])


class WordRows(dict):
    """Numbers the words it is asked for, and keeps a row of values for each new one."""

    def __init__(self, row_of):
        super().__init__()
        self.row_of, self.rows = row_of, []

    def __missing__(self, word: str) -> int:
        self.rows.append(self.row_of(word))
        self[word] = len(self.rows) - 1
        return self[word]


def train_language_model(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``per_language`` different texts of each language, chosen by a hash of the text.

    Hashes and ids choose the texts; only the chosen texts are then read and sent to the driver.
    Rows without an id, a text or a language teach nothing.
    """
    known = documents.where("doc_id is not null and lang is not null and text is not null")
    texts = known.select("doc_id", "lang", F.xxhash64("text").alias("hash")).groupBy("lang", "hash").agg(F.min("doc_id").alias("doc_id"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = texts.withColumn("place", place).where(F.col("place") <= per_language).select("doc_id", "lang", "hash")
    same = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).where(F.xxhash64("text") == F.col("hash"))
    rows = same.select("text", "lang").distinct().orderBy("lang", F.xxhash64("text")).collect()
    return LanguageModel([r.text for r in rows], [r.lang for r in rows])


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of each whole text and the spans of every language in it.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the share of the text's letters in that language)
    and ``spans``: ``lang``, ``first_word`` and ``n_words`` of each run. Words are runs of letters.
    Null texts and texts without a letter are ``und`` with score 0 and no spans, as is every text
    when the model has learned no language. Repeated rows stay; other columns are ignored.
    """
    share_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        n = len(model.languages)
        moves = np.full((n, n), -SWITCH_PENALTY)
        np.fill_diagonal(moves, 0.0)
        known, scores = WordRows(lambda word: word), np.zeros((0, n))
        for whole in batches:
            for batch in text_slices(whole):
                words = [_words(text) if n else [] for text in batch.column("text").to_pylist()]
                lengths = np.array([len(w) for w in words], dtype=np.int64)
                flat = [w for row in words for w in row]
                at = np.fromiter(map(known.__getitem__, flat), dtype=np.int64, count=len(flat))
                if len(known) > len(scores):
                    scores = np.vstack((scores, model.scores(known.rows[len(scores) :])))
                states = viterbi(scores[at], lengths, moves, np.zeros(n))
                letters = np.fromiter(map(len, flat), dtype=np.int64, count=len(flat))
                rows = np.repeat(np.arange(len(words)), lengths)
                votes = np.bincount(rows * n + states, weights=letters, minlength=len(words) * n).reshape(len(words), n) if n else np.zeros((len(words), 1))
                main = np.where(lengths > 0, votes.argmax(axis=1), n)
                share = np.where(lengths > 0, votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1), 0.0)
                first = np.flatnonzero(np.concatenate(([True], (states[1:] != states[:-1]) | (rows[1:] != rows[:-1])))) if len(flat) else np.zeros(0, dtype=np.int64)
                starts = np.cumsum(lengths) - lengths
                spans = pa.StructArray.from_arrays(
                    [pa.array(names[states[first]], type=pa.string()), pa.array((first - starts[rows[first]]).astype(np.int32)), pa.array(np.diff(np.append(first, len(flat))).astype(np.int32))],
                    ["lang", "first_word", "n_words"],
                )
                offsets = np.searchsorted(rows[first], np.arange(len(words) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(names[main], type=pa.string()), pa.array(share.astype(float)), pa.ListArray.from_arrays(offsets, spans)],
                    ["doc_id", "lang_pred", "score", "spans"],
                )
                if len(known) > MAX_CACHED_WORDS:
                    known, scores = WordRows(lambda word: word), np.zeros((0, n))

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(label, "doc_id long, lang_pred string, score double, spans array<struct<lang: string, first_word: int, n_words: int>>")


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document; four fifths of the documents may teach the model."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.where(~held_out()))
    return identify_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
