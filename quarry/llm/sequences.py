"""Dynamic programs over many sequences at once: each step handles one position of them all.

Sequences lie one after another in flat arrays; ``lengths`` says how long each is. A step
touches only the sequences that are long enough, so long and short ones mix cheaply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For each position, where it lies in the flat arrays for every sequence that has it."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = starts[order], lengths[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    for t in range(longest):
        yield starts[: active[t]] + t


def viterbi(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray, initial: np.ndarray) -> np.ndarray:
    """The best state of every position: log scores per state, log moves[from, to]; ties go to the lower state."""
    back = np.zeros(scores.shape, dtype=np.int8)
    best = np.zeros(scores.shape)
    steps = list(_steps(lengths))
    for t, here in enumerate(steps):
        if t == 0:
            best[here] = scores[here] + initial
            continue
        options = best[here - 1][:, :, None] + moves
        back[here] = options.argmax(axis=1)
        best[here] = scores[here] + options.max(axis=1)
    states = np.zeros(len(scores), dtype=np.int8)
    ends = np.zeros(len(scores), dtype=bool)
    ends[(np.cumsum(lengths) - 1)[lengths > 0]] = True
    for here in reversed(steps):
        last = ends[here]
        states[here[last]] = best[here[last]].argmax(axis=1)
        inner = here[~last]
        states[inner] = back[inner + 1, states[inner + 1]]
    return states


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray, initial: np.ndarray) -> np.ndarray:
    """The probability of each state at every position (forward-backward, scaled per step)."""
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    move, start = np.exp(moves), np.exp(initial)
    forward = np.empty_like(weights)
    backward = np.ones_like(weights)
    steps = list(_steps(lengths))
    for t, here in enumerate(steps):
        now = weights[here] * (start if t == 0 else forward[here - 1] @ move)
        forward[here] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(steps) - 2, -1, -1):
        nxt = steps[t + 1]
        now = (weights[nxt] * backward[nxt]) @ move.T
        backward[nxt - 1] = now / now.sum(axis=1, keepdims=True)
    forward *= backward
    forward /= forward.sum(axis=1, keepdims=True)
    return forward
