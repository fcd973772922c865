"""Brown-style word classes: exchange clustering of frequent words, and votes for all others."""

from __future__ import annotations

import numpy as np

#: Words whose neighbours are counted at once.
BLOCK_WORDS = 1 << 16


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchanged(pairs: np.ndarray, n_classes: int, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Classes of words that make the class before and after a word tell most about each other.

    `pairs[a, b]` counts how often word b follows word a, the most frequent words first. The
    last row and column stand for all other words; these keep a class of their own. Each
    word in turn is moved to the class where the class pairs' likelihood is highest, until
    a round moves none. Returns the classes and the counts of class pairs.
    """
    pairs = pairs.astype(float)
    n = len(pairs) - 1
    classes = np.append(np.arange(n) % n_classes, n_classes)
    member = np.eye(n_classes + 1)[classes]
    after, before = pairs @ member, pairs.T @ member  # classes that follow and precede each word
    joint = member.T @ after
    inner = np.arange(n_classes)
    for _ in range(rounds):
        moved = 0
        for word in range(n):
            old, itself = classes[word], pairs[word, word]
            right, left = after[word].copy(), before[word].copy()
            right[old] -= itself
            left[old] -= itself
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= itself
            gain = (_f(joint + right) - _f(joint)).sum(1) + (_f(joint + left[:, None]) - _f(joint)).sum(0)
            own = joint.diagonal()
            gain += _f(own + right + left + itself) + _f(own) - _f(own + right) - _f(own + left)
            for totals, new in ((joint.sum(1), right.sum() + itself), (joint.sum(0), left.sum() + itself)):
                gain -= _f(totals + new) - _f(totals)
            new = int(gain[inner].argmax())
            if gain[new] <= gain[old] + 1e-9 * abs(gain[old]):
                new = old
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += itself
            if new != old:
                moved += 1
                classes[word] = new
                for table, column in ((after, pairs[:, word]), (before, pairs[word])):
                    table[:, old] -= column
                    table[:, new] += column
        if not moved:
            break
    return classes[:n], joint


def attraction(joint: np.ndarray) -> np.ndarray:
    """How much likelier each pair of classes is than by chance, as a logarithm."""
    joint = joint + 0.5
    return np.log(joint * joint.sum() / (joint.sum(1, keepdims=True) * joint.sum(0)))


def votes(words: np.ndarray, previous: np.ndarray, following: np.ndarray, n_words: int, pull: np.ndarray) -> np.ndarray:
    """For each word and class, how well the class fits the classes around the word's occurrences."""
    n = len(pull)
    fit = np.zeros((n_words, n - 1), np.float32)
    for first in range(0, n_words, BLOCK_WORDS):
        size = min(BLOCK_WORDS, n_words - first)
        held = np.flatnonzero((words >= first) & (words < first + size))
        for sides, weights in ((previous, pull), (following, pull.T)):
            around = np.bincount((words[held] - first) * n + sides[held], minlength=size * n).reshape(size, n)
            fit[first : first + size] += (around @ weights)[:, : n - 1]
    return fit
