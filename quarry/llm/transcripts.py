"""Recovering the speakers of plain-text transcripts and rendering them as chat turns.

A hidden Markov model runs over the lines of a transcript. Its states are a role that starts to
speak or goes on; what it sees of a line is the speaker marker in front, if any, and the line's
length and last character. Viterbi finds the likeliest roles of all lines together, so a turn
without a marker is still recognized from its neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.sequences import viterbi
from quarry.llm.words import text_slices
from quarry.session import share_package

SAMPLE_TRANSCRIPTS = 2000
MIN_MARKERS = 3
SMOOTHING = 0.5
_MARKER = re.compile(r"\s*([*#\[<]*[^\W\d_]{1,12}[*\]>]*\s?[:>])\s*")


def _marker(line: str) -> str:
    match = _MARKER.match(line)
    return match.group(1).lower() if match else ""


def _features(line: str) -> tuple[str, int, int]:
    text = line.strip()
    return _marker(line), min(len(text).bit_length(), 10), "?!.:".find(text[-1:]) + 1 if text else 5


class RoleModel:
    """Log probabilities of moves between states and of each line feature in each state."""

    def __init__(self, texts: list[str], line_roles: list[list[str]], line_starts: list[list[bool]]):
        self.roles = sorted({r for roles in line_roles for r in roles})
        n = 2 * len(self.roles)
        seen = [(text.split("\n"), [2 * self.roles.index(r) + (not s) for r, s in zip(roles, starts)]) for text, roles, starts in zip(texts, line_roles, line_starts)]
        markers = Counter(_marker(line) for lines, _ in seen for line in lines)
        self.markers = {m for m, k in markers.items() if k >= MIN_MARKERS and m}
        moves, initial = np.full((n, n), SMOOTHING), np.full(n, SMOOTHING)
        counts: dict[tuple[int, object], np.ndarray] = {}
        for lines, states in seen:
            initial[states[0]] += 1
            for a, b in zip(states, states[1:]):
                moves[a, b] += 1
            for line, state in zip(lines, states):
                for feature in enumerate(self.known(line)):
                    counts.setdefault(feature, np.zeros(n))[state] += 1
        for i in range(0, n, 2):  # a role can only go on after itself
            moves[:, i + 1] = np.where(np.arange(n) // 2 == i // 2, moves[:, i + 1], 0)
            initial[i + 1] = 0
        with np.errstate(divide="ignore"):
            self.moves = np.maximum(np.log(moves / moves.sum(axis=1, keepdims=True)), -1e6)
            self.initial = np.maximum(np.log(initial / initial.sum()), -1e6)
        totals = sum((c for (kind, _), c in counts.items() if kind == 0), np.zeros(n))
        kinds = Counter(kind for kind, _ in counts)
        self.emissions = {f: np.log((c + SMOOTHING) / (totals + SMOOTHING * (kinds[f[0]] + 1))) for f, c in counts.items()}

    def known(self, line: str) -> tuple[str, int, int]:
        marker, length, last = _features(line)
        return marker if marker in self.markers else "", length, last

    def scores(self, line: str) -> np.ndarray:
        zero = np.zeros(2 * len(self.roles))
        return sum((self.emissions.get(feature, zero) for feature in enumerate(self.known(line))), zero)


def train_role_model(labelled: DataFrame, sample: int = SAMPLE_TRANSCRIPTS) -> RoleModel:
    """Learn from at most ``sample`` different transcripts with ``text``, ``line_roles`` and ``line_starts``.

    Both lists have an entry per line of the text: who speaks, and whether a turn starts there.
    Hashes choose the transcripts, so only the chosen texts are sent to the driver.
    """
    usable = labelled.where("text is not null").select(F.xxhash64("text").alias("hash"), "text", "line_roles", "line_starts")
    chosen = usable.select("hash").distinct().orderBy("hash").limit(sample)
    same = usable.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.min(F.struct("text", "line_roles", "line_starts")).alias("t"))
    rows = same.orderBy("hash").select("t.*").collect()
    return RoleModel([r.text for r in rows], [r.line_roles for r in rows], [r.line_starts for r in rows])


def parse_transcripts(transcripts: DataFrame, model: RoleModel, keys: list[str]) -> DataFrame:
    """The chat turns of each transcript's whole ``text``, beside the columns named in ``keys``.

    ``turns`` lists ``role`` and ``text`` without the speaker marker; ``rendered`` writes them in
    one canonical form. Null and blank texts, and a model that knows no role, give no turns and an
    empty rendering. Blank lines at the ends of a turn are dropped. Repeated rows stay.
    """
    share_package(transcripts.sparkSession)
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for batch in text_slices(whole):
                split = [(text or "").split("\n") if text and text.strip() and model.roles else [] for text in batch.column("text").to_pylist()]
                lengths = np.array([len(lines) for lines in split], dtype=np.int64)
                scores = np.array([model.scores(line) for lines in split for line in lines]).reshape(-1, 2 * len(model.roles))
                states = viterbi(scores, lengths, model.moves, model.initial)
                turns, start = [], 0
                for lines in split:
                    turns.append(_turns(lines, states[start : start + len(lines)].tolist(), model))
                    start += len(lines)
                rendered = ["".join(f"<|{t['role']}|>\n{t['text']}\n" for t in row) for row in turns]
                kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), pa.array(turns, type=kind), pa.array(rendered, type=pa.string())], [*keys, "turns", "rendered"])

    rows = transcripts.select(*keys, "text")
    schema = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.mapInArrow(parse, f"{schema}, turns array<struct<role: string, text: string>>, rendered string")


def _turns(lines: list[str], states: list[int], model: RoleModel) -> list[dict[str, str]]:
    turns: list[dict] = []
    for line, state in zip(lines, states):
        if state % 2 == 0 or not turns:
            if _marker(line) in model.markers:
                line = line[_MARKER.match(line).end() :]
            turns.append({"role": model.roles[state // 2], "text": [line]})
        else:
            turns[-1]["text"].append(line)
    return [{"role": t["role"], "text": "\n".join(t["text"]).strip("\n")} for t in turns]
