"""Hashing the words of whole texts, a record batch at a time.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z are lower-cased first. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_SHINGLE_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, 8, dtype=np.uint64) | np.uint64(1)
_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))
_powers: list[np.ndarray] = []

MAX_BATCH_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def power_tables(n: int) -> list[np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        n = max(n, MAX_BATCH_BYTES + 1)
        tables = []
        for base in (_ODD, _INVERSE):
            table = np.full(n, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[:] = tables
    return _powers


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = MAX_BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds about ``max_bytes`` of text, or one longer row."""
    if batch.num_rows == 0:
        return
    sizes = np.nan_to_num(np.asarray(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), dtype=float))
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0.0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, the first and the end byte of each word in them, and the words of each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if size == 0:
        nothing = np.zeros(0, dtype=np.int64)
        return np.zeros(0, dtype=np.uint8), nothing, nothing, np.zeros(len(texts), dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SPACES[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < size]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    last[edges] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return raw, starts, ends, np.diff(np.searchsorted(starts, offsets))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and how many words each text has."""
    raw, starts, ends, counts = word_places(texts)
    size = len(raw)
    power, inverse = power_tables(size + 1)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * power[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)), counts


def shingle_hashes(texts: pa.Array, words_per_shingle: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text (repeats included), and how many each text has.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    k = words_per_shingle
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    starts = ends - counts
    kept = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    n = len(words)
    rolled = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        rolled[: n - j] += words[j:] * _SHINGLE_MULTIPLIERS[j]
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        short = words[starts[i] : ends[i]]
        rolled[starts[i]] = np.sum(short * _SHINGLE_MULTIPLIERS[: len(short)]) + np.uint64(len(short))
    out_ends = np.cumsum(kept)
    where = np.arange(int(out_ends[-1]) if len(kept) else 0) + np.repeat(starts - (out_ends - kept), kept)
    return mix(rolled[where]), kept


def shingle_sets(texts: pa.Array, words_per_shingle: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, counts = shingle_hashes(texts, words_per_shingle)
    out, start = [], 0
    for n in counts.tolist():
        part = np.sort(hashes[start : start + n])
        start += n
        out.append(part[np.concatenate(([True], part[1:] != part[:-1]))] if n else part)
    return out
