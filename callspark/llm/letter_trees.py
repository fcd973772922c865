"""K-d trees over words' letter counts, for finding words that are one edit apart.

One inserted or deleted letter changes a single count by one; one replaced letter changes
two, one up and one down. So a search only has to enter boxes of the tree that a word's
counts reach by such a change, and only words found there are compared letter by letter.
All words of a tree have the same length.

Words are rows of Latin-1 bytes: a to z and everything from À on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

N_LETTERS = 26 + 64
_COLUMN = np.zeros(256, np.int64)
_COLUMN[ord("a") : ord("z") + 1] = np.arange(26)
_COLUMN[0xC0:] = np.arange(26, N_LETTERS)
_NONE, _SPENT = -1, -2
#: Words in a leaf, whose pairs are compared at once, and bytes compared in one step.
LEAF_WORDS = 256
STEP_BYTES = 1 << 24


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each row has each letter."""
    counts = np.zeros((len(words), N_LETTERS), np.min_scalar_type(words.shape[1] + 1))
    step = max(1, STEP_BYTES // (8 * max(words.shape[1], N_LETTERS)))
    for s in range(0, len(words), step):
        part = _COLUMN[words[s : s + step]] + np.arange(len(words[s : s + step]))[:, None] * N_LETTERS
        counts[s : s + step] = np.bincount(part.ravel(), minlength=len(part) * N_LETTERS).reshape(-1, N_LETTERS)
    return counts


class LetterTree:
    """Splits words by one letter's count at a time, as evenly as possible."""

    def __init__(self, counts: np.ndarray, leaf_words: float) -> None:
        self.nodes: list[tuple[int, int, int, int]] = []  # letter, highest count on the low side, low and high node
        self.leaves: list[np.ndarray] = []
        waiting = [(np.arange(len(counts)), -1, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            number = len(self.nodes)
            if parent >= 0:
                node = list(self.nodes[parent])
                node[2 + side] = number
                self.nodes[parent] = tuple(node)
            split = _even_split(counts[rows]) if len(rows) > leaf_words else None
            if split is None:
                self.nodes.append((_NONE, len(self.leaves), 0, 0))
                self.leaves.append(rows)
                continue
            self.nodes.append((*split, 0, 0))
            high = counts[rows, split[0]] > split[1]
            waiting += [(rows[high], number, 1), (rows[~high], number, 0)]

    def reached(self, counts: np.ndarray, more: bool = False, less: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """For each leaf the rows that lie in its box, or would with one letter more and/or one less."""
        start = [np.full(len(counts), _NONE if free else _SPENT) for free in (more, less)]
        waiting = [(0, np.arange(len(counts)), *start)]
        while waiting:
            at, rows, added, taken = waiting.pop()
            letter, limit, low, high = self.nodes[at]
            if not len(rows):
                continue
            if letter == _NONE:
                yield limit, rows
                continue
            value = counts[rows, letter].astype(np.int64) + (added == letter) - (taken == letter)
            above = value > limit
            up = np.flatnonzero((value == limit) & (added == _NONE))
            down = np.flatnonzero((value == limit + 1) & (taken == _NONE))
            for node, inside, new, one, other in ((high, above, up, added, taken), (low, ~above, down, taken, added)):
                spent = np.append(one[inside], np.full(len(new), letter))
                same = np.append(other[inside], other[new])
                pair = (spent, same) if node == high else (same, spent)
                waiting.append((node, np.append(rows[inside], rows[new]), *pair))


def _even_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and count that part the rows most evenly; none if all rows are alike."""
    best, limit = (0.5, 0, 0), 0
    while True:
        share = (counts > limit).mean(0)
        uneven = np.abs(share - 0.5)
        letter = int(uneven.argmin())
        best = min(best, (float(uneven[letter]), letter, limit))
        limit += 1
        if share.max() <= 0.5:  # higher limits only part off fewer
            return best[1:] if best[0] < 0.5 else None


def _parities(counts: np.ndarray) -> np.ndarray:
    """One bit for each letter with an odd count; one edit flips two bits at most."""
    bits = np.zeros(len(counts), np.uint64)
    for letter in range(N_LETTERS):
        bits ^= (counts[:, letter] & 1).astype(np.uint64) << np.uint64(letter % 64)
    return bits


def one_edit_apart(words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows with one letter replaced, or with one letter more in `words`.

    The others are as long as the words, or one letter shorter.
    """
    longer = words.shape[1] > others.shape[1]
    own, asked = letter_counts(words), letter_counts(others)
    own_bits, asked_bits = _parities(own), _parities(asked)
    tree = LetterTree(own, LEAF_WORDS)
    pairs = [(np.empty(0, int), np.empty(0, int))]
    for leaf, rows in tree.reached(asked, more=True, less=not longer):
        members = tree.leaves[leaf]
        step = STEP_BYTES // (8 * LEAF_WORDS)
        for s in range(0, len(rows), step):
            part = rows[s : s + step]
            flipped = np.bitwise_count(asked_bits[part][:, None] ^ own_bits[members])
            asking, held = np.nonzero(flipped <= (1 if longer else 2))
            pairs.append(_in_order(words, others, members[held], part[asking]))
    left, right = (np.concatenate(x) for x in zip(*pairs))
    return left, right


def _in_order(words: np.ndarray, others: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs whose letters agree in order too, but for the one edit."""
    length = others.shape[1]
    step = max(1, STEP_BYTES // length)
    near = np.empty(len(left), bool)
    for s in range(0, len(left), step):
        a, b = words[left[s : s + step]], others[right[s : s + step]]
        if words.shape[1] == length:
            near[s : s + step] = np.count_nonzero(a != b, axis=1) == 1
        else:
            ahead = np.logical_and.accumulate(a[:, :-1] == b, axis=1).sum(1)
            behind = np.logical_and.accumulate((a[:, 1:] == b)[:, ::-1], axis=1).sum(1)
            near[s : s + step] = ahead + behind >= length
    return left[near], right[near]
