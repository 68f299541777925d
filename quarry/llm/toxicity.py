"""Toxic spans and document scores from a linear-chain conditional random field.

Words carry evidence, the log odds of their spelling (the word or one of its first letters) in
toxic against clean training documents. The field labels each word as toxic or not from the
evidence of the word and the labels beside it; its forward-backward marginals give the
offending spans and, summed over a text, the document's score.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language import held_out
from quarry.llm.sequences import marginals
from quarry.llm.words import text_slices
from quarry.session import share_package
from quarry.tables import read_table

SAMPLE_DOCUMENTS = 6000
MIN_TOXIC_DOCUMENTS = 5
MIN_LOG_ODDS = 1.5
LEVELS = np.array([MIN_LOG_ODDS, 3.0, 4.0, 5.0, 6.0])
SEGMENT_WORDS = 50
MAX_SEGMENTS = 8000
MAX_CACHED_WORDS = 250_000
MAX_TRAINING_WORDS = 50_000
TEXTS_PER_STEP = 200
_BEGINNINGS = range(3, 9)
_WORD = re.compile(r"\w+")


def _spellings(word: str) -> list[str]:
    """The whole word, and its beginnings of three letters and more, each marked as such."""
    word = word.lower()
    return [word, *(word[:n] + "*" for n in _BEGINNINGS if n < len(word))]


class _Levels(dict):
    """The level of every word asked for so far."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> int:
        self[word] = level = self.model.level(word)
        return level


class ToxicityModel:
    """Evidence per spelling, the field's weights, and the weights of the document score."""

    def __init__(self, texts: list[str | None], toxic: list[int]):
        labels = np.array(toxic, dtype=float)
        self.evidence = self._find_evidence(texts, labels > 0)
        known = _Levels(self)
        levels = []
        for text in texts:
            levels.append(np.fromiter(map(known.__getitem__, _WORD.findall(text or "")), dtype=np.int8))
            if len(known) > MAX_TRAINING_WORDS:
                known.clear()
        self.emissions, self.moves, self.initial = np.zeros((len(LEVELS) + 1, 2)), np.zeros((2, 2)), np.zeros(2)
        self._fit_field(levels, toxic)
        inputs = np.zeros((len(texts), 4))
        for start in range(0, len(texts), TEXTS_PER_STEP):
            part = levels[start : start + TEXTS_PER_STEP]
            lengths = np.array([len(x) for x in part], dtype=np.int64)
            inputs[start : start + len(part)] = self.inputs(self.word_probabilities(np.concatenate(part), lengths), lengths)
        self.weights = np.zeros(inputs.shape[1])
        for _ in range(25):  # Newton steps of a ridge-penalized logistic regression
            p = 1 / (1 + np.exp(-inputs @ self.weights))
            slope = inputs.T @ (labels - p) - 0.1 * self.weights
            curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(len(self.weights))
            self.weights = self.weights + np.linalg.solve(curve, slope)

    @staticmethod
    def _find_evidence(texts: list[str | None], toxic: np.ndarray) -> dict[str, float]:
        """Log odds of the spellings in toxic documents.

        Only a spelling of enough toxic documents can be evidence, so the many words of the clean
        ones are looked up among these and never held.
        """
        n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
        often: dict[str, int] = {}
        for letters in (0, *_BEGINNINGS):  # one kind of spelling at a time
            seen: Counter[str] = Counter()
            for text in (text for text, label in zip(texts, toxic) if label):
                words = {word.lower() for word in _WORD.findall(text or "")}
                seen.update({word[:letters] + "*" for word in words if letters < len(word)} if letters else words)
            often.update((spelling, n) for spelling, n in seen.items() if n >= MIN_TOXIC_DOCUMENTS)
        listed = lru_cache(MAX_TRAINING_WORDS)(lambda word: [s for s in _spellings(word) if s in often])
        clean: Counter[str] = Counter()
        for text in (text for text, label in zip(texts, toxic) if not label):
            clean.update({s for word in set(_WORD.findall(text or "")) for s in listed(word)})
        odds = {s: float(np.log((n + 0.5) / (n_toxic + 1)) - np.log((clean[s] + 0.5) / (n_clean + 1))) for s, n in often.items()}
        return {s: odd for s, odd in odds.items() if odd >= MIN_LOG_ODDS}

    def level(self, word: str) -> int:
        """How strong a word's best evidence is, from 0 for none."""
        return int(np.searchsorted(LEVELS, max((self.evidence.get(s, 0.0) for s in _spellings(word)), default=0.0), side="right"))

    def _fit_field(self, levels: list[np.ndarray], toxic: list[int]) -> None:
        """Maximum likelihood on at most ``MAX_SEGMENTS`` segments of labelled words, by gradient ascent.

        A word is labelled toxic if it has strong evidence and stands in a toxic document.
        """
        segments, labels = [], []
        for text, label in zip(levels, toxic):
            for start in range(0, len(text), SEGMENT_WORDS):
                part = text[start : start + SEGMENT_WORDS]
                part = np.pad(part, (0, SEGMENT_WORDS - len(part)))  # as if plain words followed
                if part.any() or start == 0:
                    segments.append(part)
                    labels.append((part >= 3) & bool(label))
        if not segments:
            return
        every = -(-len(segments) // MAX_SEGMENTS)
        x, y = np.array(segments[::every]), np.array(labels[::every]).astype(int)
        n, size = x.shape
        seen = np.zeros_like(self.emissions)
        np.add.at(seen, (x, y), 1)
        seen_moves = np.zeros((2, 2))
        np.add.at(seen_moves, (y[:, :-1], y[:, 1:]), 1)
        steps = [np.zeros_like(self.emissions), np.zeros((2, 2))]
        for _ in range(100):
            weights, move = np.exp(self.emissions)[x], np.exp(self.moves)
            forward, backward = np.empty((n, size, 2)), np.ones((n, size, 2))
            for t in range(size):
                now = weights[:, t] * (forward[:, t - 1] @ move if t else 1.0)
                forward[:, t] = now / now.sum(axis=1, keepdims=True)
            for t in range(size - 2, -1, -1):
                now = (weights[:, t + 1] * backward[:, t + 1]) @ move.T
                backward[:, t] = now / now.sum(axis=1, keepdims=True)
            nodes = forward * backward
            nodes /= nodes.sum(axis=2, keepdims=True)
            edges = forward[:, :-1, :, None] * move * (weights * backward)[:, 1:, None, :]
            edges /= edges.sum(axis=(2, 3), keepdims=True)
            expected = np.stack([np.bincount(x.ravel(), nodes[:, :, s].ravel(), len(self.emissions)) for s in (0, 1)], axis=1)
            for k, (weight, observed, model) in enumerate(((self.emissions, seen, expected), (self.moves, seen_moves, edges.sum(axis=(0, 1))))):
                slope = (observed - model) / (observed.sum(axis=1, keepdims=True) + 10) - 0.001 * weight
                steps[k] = 0.8 * steps[k] + slope
                weight += steps[k]

    def word_probabilities(self, levels: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return marginals(self.emissions[levels], lengths, self.moves, self.initial)[:, 1] if len(levels) else np.zeros(0)

    @staticmethod
    def inputs(probabilities: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a document's score depends on: the expected toxic words, their share, and the surest one."""
        rows = np.repeat(np.arange(len(lengths)), lengths)
        total = np.bincount(rows, probabilities, len(lengths))
        surest = np.zeros(len(lengths))
        np.maximum.at(surest, rows, probabilities)
        return np.stack([np.ones(len(lengths)), np.log1p(total), np.sqrt(total / np.maximum(lengths, 1)), surest], axis=1)


def train_toxicity_model(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from the texts of at most ``sample`` labelled documents, chosen by a hash of their id.

    One task reads the sample and trains; only the finished model comes to the driver.
    """
    share_package(documents.sparkSession)
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(row["text"], row["toxic"]) for batch in batches for row in batch.to_pylist()]
        model = ToxicityModel([text for text, _ in examples], [toxic for _, toxic in examples])
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], type=pa.binary())})

    trained = rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "toxic").mapInArrow(train, "model binary").first()
    return pickle.loads(trained.model) if trained else ToxicityModel([], [])


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: bool = False) -> DataFrame:
    """A toxicity score for each whole text, and the offending spans.

    Returns ``doc_id``, ``score`` (0 to 1, toxic from 0.5) and ``spans``: ``start`` and ``end`` in
    characters of each run of words that are more likely toxic than not. Null and empty texts
    have the score of a text without any evidence and no spans. Repeated rows stay. With ``keep``
    the result has the columns of ``documents`` too, but for any named score or spans.
    """
    share_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("score", "spans") if keep else documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kept = [c for c in rows.columns if keep or c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = _Levels(model)
        for whole in batches:
            for batch in text_slices(whole):
                texts = batch.column("text").to_pylist()
                # one text at a time, so that the words of only one are held
                levels = [np.fromiter(map(known.__getitem__, _WORD.findall(text or "")), dtype=np.int8) for text in texts]
                lengths = np.array([len(x) for x in levels], dtype=np.int64)
                toxic = model.word_probabilities(np.concatenate(levels), lengths)
                scores = 1 / (1 + np.exp(-model.inputs(toxic, lengths) @ model.weights))
                ends = np.cumsum(lengths)
                spans = [_spans(text, toxic[end - n : end]) for text, n, end in zip(texts, lengths, ends)]
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores), pa.array(spans, type=kind)], [*kept, "score", "spans"])
                if len(known) > MAX_CACHED_WORDS:
                    known = _Levels(model)

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(score, f"{schema}, score double, spans array<struct<start: int, end: int>>")


def _spans(text: str | None, toxic: np.ndarray) -> list[dict[str, int]]:
    hits = set(np.flatnonzero(toxic >= 0.5).tolist())
    spans: list[dict[str, int]] = []
    if hits:
        for i, match in enumerate(_WORD.finditer(text)):
            if i in hits and i - 1 in hits:
                spans[-1]["end"] = match.end()
            elif i in hits:
                spans.append({"start": match.start(), "end": match.end()})
    return spans


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; labels of four fifths of the documents may teach the model."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(documents, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
