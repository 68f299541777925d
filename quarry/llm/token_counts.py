"""Token counts of texts and of all their beginnings, so that questions of budget need no second encoding.

A byte-pair tokenizer cuts a text into pieces and merges bytes within each. The last token of a
piece's beginning is the one vocabulary entry that ends there and that the merges leave apart
from the token before it, so one pass over a piece gives the count at each of its bytes:
``count[end] = count[start of the last token] + 1``.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.tokenization import tokenizer_path
from quarry.llm.words import text_slices
from quarry.session import share_package
from quarry.tables import read_table

MAX_CACHED_CHUNKS = 600_000
MAX_CACHED_PAIRS = 400_000
BYTES_PER_STEP = 1 << 20
# A blank between two other characters always starts a new piece.
_SURE_CUT = re.compile(r" (?!\s)(?<!\s )")
_ODD_SPACE = re.compile(r"[^\S \n]")
# White space as tokenizers see it: Python alone counts the four separators \x1c to \x1f.
_SPACES = re.compile(r"[^\S\x1c-\x1f]{2,}")


class _ApartPairs(dict):
    """Whether the merges keep two neighbouring tokens as they are; the first may be empty."""

    def __init__(self, tokenize):
        super().__init__()
        self.tokenize = tokenize

    def __missing__(self, pair: tuple[str, str]) -> bool:
        self[pair] = apart = [t.value for t in self.tokenize("".join(pair))] == [t for t in pair if t]
        return apart


class _Numbers(dict):
    """Numbers chunks of text in the order in which they are first asked for, and tells ``learn`` of each."""

    def __init__(self, learn):
        super().__init__()
        self.learn = learn

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        self.learn(chunk)
        return number


def _chunks(text: str) -> list[str]:
    """The text cut at blanks that are sure to start a new piece; the blanks are left out."""
    if "  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " " or _ODD_SPACE.search(text):
        return _SURE_CUT.split(text)
    return text.split(" ")


class PrefixCounter:
    """Counts the tokens of every beginning of a text, for byte-level BPE tokenizer files."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.split, self.tokenize = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self.endings = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            if token not in special:
                self.endings.add_word(token, (token, len(token)))
        self.endings.make_automaton()
        self._forget()

    def _forget(self) -> None:
        self.apart = _ApartPairs(self.tokenize)
        self.pieces: dict[str, bytes] = {}
        self.known = _Numbers(self._learn)
        self.counts, self.ends = array("i"), array("q", [0])

    def _piece(self, piece: str) -> bytes | list[int]:
        """Tokens of the first 1, 2, ... bytes of one piece, written in the vocabulary's alphabet."""
        if piece in self.pieces:
            return self.pieces[piece]
        last, counts = [""] * len(piece) + [""], [0] * (len(piece) + 1)
        apart = self.apart
        for end, (token, size) in self.endings.iter(piece):
            if not last[end] and apart[last[end - size], token]:
                last[end], counts[end] = token, counts[end - size] + 1
        del counts[-1]
        if len(piece) > 255:
            return counts
        self.pieces[piece] = found = bytes(counts)
        return found

    def _plain(self, text: str) -> list[int]:
        """Tokens of the first 1, 2, ... characters of a text without special tokens."""
        counts: list[int] = []
        for piece, _ in self.split(text):
            if counts:
                before = counts[-1]
                counts += [before + n for n in self._piece(piece)]
            else:
                counts = list(self._piece(piece))
        if not text.isascii():
            counts = [counts[end - 1] for end in accumulate(len(c.encode()) for c in text)]
        # White space at the end of a text is one piece, but gives its last character to a word after it.
        for run in _SPACES.finditer(text):
            before = counts[run.start() - 1] if run.start() else 0
            inside = self._piece(self.split(run.group())[0][0])
            ends = accumulate(len(c.encode()) for c in run.group())
            counts[run.start() : run.end()] = [before + inside[end - 1] for end in ends]
        return counts

    def _chunk(self, text: str) -> list[int]:
        parts = self.special.split(text) if self.special else [text]
        if len(parts) == 1:
            return self._plain(text)
        counts: list[int] = []
        for i in range(0, len(parts), 2):
            before = counts[-1] if counts else 0
            # until its last character, a special token is ordinary text
            token = parts[i + 1] if i + 1 < len(parts) else ""
            inside = self._plain(parts[i] + token)
            if token:
                inside[-1] = (inside[len(parts[i]) - 1] if parts[i] else 0) + 1
            counts += [before + n for n in inside]
        return counts

    def _learn(self, chunk: str) -> None:
        self.counts.extend(self._chunk(chunk[1:] if chunk[:1] == " " else " " + chunk))
        self.ends.append(len(self.counts))

    def prefix_counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the tokens of its first 0, 1, 2, ... characters, and how many entries it has."""
        if len(self.known) > MAX_CACHED_CHUNKS or len(self.apart) > MAX_CACHED_PAIRS:
            self._forget()
        numbers, chunks = array("q"), []
        for text in texts:
            parts = _chunks(text)
            parts[0] = " " + parts[0]  # marks the first one, which has no blank in front; no other starts with one
            numbers.extend(map(self.known.__getitem__, parts))
            chunks.append(len(parts))
        at, ends, known = np.array(numbers), np.array(self.ends), np.array(self.counts, dtype=np.int32)
        sizes = ends[at + 1] - ends[at]
        tokens = np.where(sizes > 0, known[ends[at + 1] - 1] if len(known) else 0, 0)
        first = np.cumsum(chunks) - chunks
        before = np.cumsum(tokens) - tokens
        before -= np.repeat(before[first], chunks)
        starts = np.cumsum(sizes) - sizes
        flat = known[np.repeat(ends[at] - starts, sizes) + np.arange(int(sizes.sum()))] + np.repeat(before, sizes)
        lengths = np.add.reduceat(sizes, first)
        return np.insert(flat, np.cumsum(lengths) - lengths, 0).astype(np.int32), lengths + 1


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Exact token counts of each whole text and of all its beginnings.

    Returns ``doc_id``, ``n_bytes`` of the text in UTF-8, ``n_tokens`` and ``prefix_tokens``, whose
    entry ``i`` (from 0) is the number of tokens of the first ``i`` characters alone. Strings of
    special tokens count as those tokens. Null texts count as empty, with no tokens and the one
    entry 0. Repeated rows and null ids stay; other columns are ignored. ``tokenizer`` is a
    byte-level BPE file, which must lie at the same path on every worker.
    """
    share_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for whole in batches:
            for batch in text_slices(whole, max_bytes=BYTES_PER_STEP):
                texts = batch.column("text").fill_null("")
                counts, lengths = counter.prefix_counts(texts.to_pylist())
                ends = np.cumsum(lengths)
                prefixes = pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), pa.array(counts))
                n_tokens = pa.array(counts[ends - 1].astype(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), n_tokens, prefixes], ["doc_id", "n_bytes", "n_tokens", "prefix_tokens"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, prefix_tokens array<int>")


_counters: dict[str, PrefixCounter] = {}


def _counter(path: str) -> PrefixCounter:
    """The counter of a tokenizer file, kept for the life of the Python process."""
    if path not in _counters:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _counters[path] = PrefixCounter(path)
    return _counters[path]


def characters_within(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """The most characters that a text can keep and have at most ``budget`` tokens, from its prefix counts."""
    prefix_tokens = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    fits = F.reverse(F.transform(prefix_tokens, lambda n: n <= budget))
    return F.size(prefix_tokens) - F.array_position(fits, True)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 1024 tokens."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path(None, "byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), characters_within("prefix_tokens", 1024).alias("kept_chars"))
