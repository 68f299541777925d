"""Token ids of whole texts through the tokenizers library, with each distinct word encoded once.

Byte-pair tokenizers split a text into words first and never merge across them. Texts are
therefore cut where the tokenizer's own pattern is sure to cut, each new piece is encoded by
the library, and its ids are kept for the next time. Texts for which the cuts are not sure
(long runs of white space, special tokens, control characters) are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Encoding, Tokenizer

MAX_CACHED_PIECES = 700_000
PIECES_PER_TEXT = 50
_BREAK = "<|endoftext|>"
_NO_SPACE = "\x01"
# white space other than single blanks and line feeds, and the characters that Python alone counts as such
_OTHER_SPACE = re.compile("[\\x00-\\x09\\x0b-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")
_SEPARATORS = re.compile("[\\x1c-\\x1f]")
_RUNS = ("  ", " \n", "\n ", "\n\n")
_MARKS = ",.;:!?"


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class TextEncoder:
    """Encodes texts with one tokenizer file; ``words_only`` is for those that drop white space."""

    def __init__(self, path: str, words_only: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.break_id = self.tokenizer.token_to_id(_BREAK)
        self.words_only = words_only
        # in a byte-level vocabulary, Ġ stands for the blank in front of a word
        self.opens_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if not words_only:
            self.opens_word[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        # some vocabularies mark the last token of a word
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.is_mark = self.ends_word.copy()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if words_only and suffix:
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self.is_mark[[vocabulary[m + suffix] for m in _MARKS if m + suffix in vocabulary]] = True
        self.marks_ends = bool(self.ends_word.any())
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbers()
        self.ids = array("I")
        self.ends = array("q", [0])

    def _pieces(self, text: str) -> list[str] | None:
        if self.words_only:
            return None if "<|" in text or _SEPARATORS.search(text) else text.split()
        if "<|" in text or text[:1].isspace() or text[-1:].isspace() or any(run in text for run in _RUNS) or _OTHER_SPACE.search(text):
            return None
        return (_NO_SPACE + text).replace("\n", " \n " + _NO_SPACE).split(" ") if text else []

    def _is_plain(self, piece: str) -> bool:
        return self.marks_ends and (piece.isalpha() or (piece[-1] in _MARKS and piece[:-1].isalpha()))

    def _taken_apart(self, encoding: Encoding) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces encoded together, without the special tokens between them, and where each piece starts."""
        ids = np.array(encoding.ids, dtype=np.uint32)
        breaks = ids == self.break_id
        if self.words_only:
            enclosed = np.cumsum(breaks) % 2 == 1
            after_word = np.append(True, (breaks | self.ends_word[ids])[:-1])
            begins = np.where(breaks, enclosed, after_word & ~enclosed & ~self.is_mark[ids])
        else:
            begins = breaks | self.opens_word[ids]
        return ids[~breaks], (np.cumsum(~breaks) - ~breaks)[begins]

    def _learn(self, pieces: list[str]) -> None:
        # A call for each piece would cost most of the time. Many go together: a blank in front keeps
        # a piece apart from the one before it, and a special token does where there is none. Without
        # blanks in the vocabulary, a word and its punctuation mark end where the ids say so, and any
        # other piece stands between two special tokens.
        if self.words_only:
            texts = [" " + p if self._is_plain(p) else _BREAK + p + _BREAK for p in pieces]
        else:
            texts = [_BREAK + p[1:] if p[:1] == _NO_SPACE else _BREAK + p if p == "\n" else " " + p for p in pieces]
        firsts = range(0, len(texts), PIECES_PER_TEXT)
        joined = ["".join(texts[i : i + PIECES_PER_TEXT]) for i in firsts]
        for i, encoding in zip(firsts, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids, starts = self._taken_apart(encoding)
            some = pieces[i : i + PIECES_PER_TEXT]
            if self.words_only and len(starts) != len(some):
                # some letters become more than one word, such as the Turkish capital I with a dot
                enclosed = "".join(_BREAK + p + _BREAK for p in some)
                ids, starts = self._taken_apart(self.tokenizer.encode(enclosed, add_special_tokens=False))
            before = len(self.ids)
            self.ids.frombytes(ids.tobytes())
            self.ends.frombytes((before + np.append(starts[1:], len(ids))).tobytes())

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each followed by ``end_id``, and how many ids each text has."""
        if len(self.known) > MAX_CACHED_PIECES:
            self._forget()
        numbers, whole = [], {}
        for i, text in enumerate(texts):
            found = self._pieces(text or "")
            if found is None:
                whole[i] = self.tokenizer.encode(text, add_special_tokens=False).ids
                found = []
            numbers.append(np.fromiter(map(self.known.__getitem__, found), dtype=np.int64, count=len(found)))
        counts = [len(n) for n in numbers]
        at = np.concatenate([*numbers, np.zeros(0, dtype=np.int64)])
        self._learn(self.known.new)
        self.known.new.clear()
        ends = np.array(self.ends, dtype=np.int64)
        sizes = ends[at + 1] - ends[at]
        before = np.cumsum(sizes) - sizes
        flat = np.array(self.ids, dtype=np.uint32)[np.repeat(ends[at] - before, sizes) + np.arange(int(sizes.sum()))]
        bounds = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(counts)))]
        parts, lengths = [], []
        end = np.array([end_id], dtype=np.uint32)
        for i in range(len(texts)):
            ids = np.array(whole[i], dtype=np.uint32) if i in whole else flat[bounds[i] : bounds[i + 1]]
            parts += [ids, end]
            lengths.append(len(ids) + 1)
        return np.concatenate(parts) if parts else end[:0], np.array(lengths, dtype=np.int64)


_encoders: dict[tuple[str, bool], TextEncoder] = {}


def text_encoder(path: str, words_only: bool) -> TextEncoder:
    """The encoder of a tokenizer file, kept for the life of the Python process."""
    key = (path, words_only)
    if key not in _encoders:
        _encoders[key] = TextEncoder(path, words_only)
    return _encoders[key]


def tokenizer_path(folder: str | None, name: str) -> str:
    """A file of the folder of public tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
