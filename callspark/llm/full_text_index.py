"""A compressed full-text index (FM-index) over a sequence of words, searched backwards.

It holds the word before each suffix, in suffix order, as a wavelet matrix: one bit
sequence for each binary digit of a word's number. Many searches run in step.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes in the order of their first `depth` symbols or more, ties by position."""
    n, step = len(symbols), 1
    rank = symbols.astype(np.int64)
    while step < depth:
        following = np.zeros(n, np.int64)
        following[: max(n - step, 0)] = rank[step:] + 1
        key = rank * (following.max(initial=0) + 1) + following
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0)
        step *= 2
    return np.argsort(rank * n + np.arange(n))


class WaveletMatrix:
    """A sequence of numbers that counts how often each occurs before any position."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        self.levels = []
        for digit in reversed(range(max(1, int(largest).bit_length()))):
            bits = (symbols >> digit & 1).astype(bool)
            packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((digit, packed, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where positions lead for a symbol: further by its occurrences before them."""
        for digit, packed, before, zeros in self.levels:
            word, low = at >> 6, (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & low)
            at = np.where(symbols >> digit & 1, zeros + ones, at - ones)
        return at


class FullTextIndex:
    """Finds how often a run of up to `depth` symbols (1 to `largest`) occurs in a text that ends in 0."""

    def __init__(self, text: np.ndarray, largest: int, depth: int) -> None:
        self.size = len(text)
        self.wavelets = WaveletMatrix(text[suffix_order(text, depth) - 1], largest)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 1))[:-1]])
        every = np.arange(largest + 1)
        self.base = smaller - self.wavelets.follow(every, np.zeros(largest + 1, np.int64))

    def leftmost(self, text: np.ndarray, ends: np.ndarray, floors: np.ndarray, own: np.ndarray) -> np.ndarray:
        """How far each run that ends before `ends` can start to the left, down to `floors`,
        and still occur more than `own` times."""
        reached = ends.copy()
        active = np.flatnonzero(ends > floors)
        low, high = np.zeros(len(active), np.int64), np.full(len(active), self.size)
        while len(active):
            symbols = text[reached[active] - 1]
            both = self.wavelets.follow(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
            low, high = both.reshape(2, -1) + self.base[symbols]
            found = high - low > own[active]
            active, low, high = active[found], low[found], high[found]
            reached[active] -= 1
            more = reached[active] > floors[active]
            active, low, high = active[more], low[more], high[more]
        return reached
