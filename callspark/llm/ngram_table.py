"""Interning the n-grams of Arrow text columns in an open-addressed NumPy table.

Texts are read as UTF-8 bytes in pieces of a few megabytes, so a text of any length takes
bounded memory. Each piece's n-grams are hashed with xxhash64 and placed in a table of
slots; an n-gram that meets an equal hash is also compared byte by byte. Every occurrence
then knows its slot, and whatever is worked out per distinct n-gram is gathered by slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from callspark.llm.words import text_bytes

#: Bytes of text whose n-grams share a table.
PIECE_BYTES = 1 << 22
_WINDOW = 1 << 12

# The five primes of xxHash's 64-bit variant.
PRIMES = (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in PRIMES)


class Occurrences(NamedTuple):
    """The n-grams of one piece: each one's row and slot, and the slots' buckets and counts."""

    rows: np.ndarray
    slots: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    word_rows: np.ndarray  # the row of each word that begins in the piece


def xxhash64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The xxhash64 (seed 0) of many short stretches of `data`, which must end in 8 spare bytes."""
    h = _P5 + lengths.astype(np.uint64)
    short = lengths < 32
    at = starts.copy()
    for lane in range(3):
        some = np.flatnonzero(short & (lengths >= 8 * (lane + 1)))
        if len(some):
            value = _rotated(_read(data, at[some], 8) * _P2, 31) * _P1
            h[some] = _rotated(h[some] ^ value, 27) * _P1 + _P4
            at[some] += 8
    some = np.flatnonzero(short & (lengths & 4 > 0))
    h[some] = _rotated(h[some] ^ (_read(data, at[some], 4) * _P1), 23) * _P2 + _P3
    at[some] += 4
    for byte in range(3):
        some = np.flatnonzero(short & (lengths & 3 > byte))
        h[some] = _rotated(h[some] ^ (data[at[some] + byte].astype(np.uint64) * _P5), 11) * _P1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    h ^= h >> np.uint64(32)
    for i in np.flatnonzero(~short):
        h[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + lengths[i]].tobytes())
    return h


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _read(data: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    return data[at[:, None] + np.arange(width)].view(f"<u{width}").ravel().astype(np.uint64)


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the stretches that begin at `a` and `b` hold the same bytes."""
    same = np.ones(len(a), bool)
    rest = np.arange(len(a))
    done = 0
    while len(rest):
        differ = _read(data, a[rest] + done, 8) ^ _read(data, b[rest] + done, 8)
        spare = 8 * np.clip(8 - (lengths[rest] - done), 0, 7).astype(np.uint64)  # bits past the end
        same[rest] = (differ << spare) == 0
        done += 8
        rest = rest[same[rest] & (lengths[rest] > done)]
    return same


def interned(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each stretch's slot, and for each slot the stretch that it stands for (-1: free)."""
    keys = xxhash64(data, starts, lengths)
    size = 1 << max(1, 2 * len(keys) - 1).bit_length()
    owners = np.full(size, -1)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    pending = np.arange(len(keys))
    while len(pending):
        at = slots[pending]
        free = owners[at] < 0
        owners[at[free]] = pending[free]  # of several that claim a slot one stays; the others meet it below
        held = owners[at]
        found = (keys[held] == keys[pending]) & (lengths[held] == lengths[pending])
        some = np.flatnonzero(found)
        found[some] = _same_bytes(data, starts[held[some]], starts[pending[some]], lengths[pending[some]])
        pending = pending[~found]
        slots[pending] = (slots[pending] + 1) & (size - 1)
    return slots, owners


def occurrences(texts: pa.Array, apart: np.ndarray, longest: int, n_buckets: int) -> Iterator[Occurrences]:
    """All runs of 1 to `longest` words of the texts, with A to Z lower-cased, piece by piece.

    `apart` says which bytes separate words. The words of an n-gram are joined by one
    space, and its bucket is the CRC-32 of its bytes modulo `n_buckets`. Null is empty.
    """
    data, offsets = text_bytes(texts)
    for start, end, reach in _pieces(data, offsets, apart, longest):
        piece = data[start:reach]
        upper = (piece >= ord("A")) & (piece <= ord("Z"))
        piece = piece + upper.astype(np.uint8) * np.uint8(32)
        letters = ~apart[piece]
        inner = offsets[(offsets > start) & (offsets < reach)] - start
        first = letters.copy()
        first[1:] &= ~letters[:-1]
        first[inner] = letters[inner]
        starts = np.flatnonzero(first)
        if not len(starts):
            continue
        ends = np.flatnonzero(letters & np.append(~letters[1:] | first[1:], True)) + 1
        rows = np.searchsorted(offsets, starts + start, "right") - 1
        # Words again, each followed by one space, so that n-grams are stretches of bytes.
        lengths = ends - starts
        packed = np.cumsum(lengths + 1) - lengths - 1
        joined = np.full(int(packed[-1] + lengths[-1] + 1 + 8), ord(" "), np.uint8)
        held = np.flatnonzero(letters)
        joined[held + np.repeat(packed - starts, lengths)] = piece[held]
        own = int(np.searchsorted(starts, end - start))
        grams = []
        for n in range(1, longest + 1):
            last = np.arange(min(own, len(starts) - n + 1)) + n - 1
            last = last[rows[last] == rows[last - n + 1]]
            begin = packed[last - n + 1]
            grams.append((rows[last], begin, packed[last] + lengths[last] - begin))
        gram_rows, begins, sizes = (np.concatenate(x) for x in zip(*grams))
        slots, owners = interned(joined, begins, sizes)
        buckets = np.zeros(len(owners), np.int64)
        used = np.flatnonzero(owners >= 0)
        whole, shown = joined.tobytes(), owners[used]
        spans = zip(begins[shown].tolist(), (begins[shown] + sizes[shown]).tolist())
        buckets[used] = [zlib.crc32(whole[a:b]) % n_buckets for a, b in spans]
        yield Occurrences(gram_rows, slots, buckets, np.bincount(slots, minlength=len(owners)), rows[:own])


def _pieces(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """Where pieces start and end, and how far the n-grams that begin in them reach.

    A piece ends between words or texts.
    """
    start, size = int(offsets[0]), int(offsets[-1])
    while start < size:
        end = min(start + PIECE_BYTES, size)
        text_end = int(offsets[np.searchsorted(offsets, end)])
        end = _after_words(data, end, text_end, apart, 1)
        reach = _after_words(data, end, text_end, apart, longest - 1, begun=False) if longest > 1 else end
        yield start, end, reach
        start = end


def _after_words(data: np.ndarray, at: int, stop: int, apart: np.ndarray, n: int, begun: bool = True) -> int:
    """Where the n-th word from a position ends, at `stop` at the latest.

    With `begun` the position may lie inside a word, which then counts; where it lies
    between words, nothing has to be passed.
    """
    inside = begun
    while at < stop:
        letters = ~apart[data[at : min(at + _WINDOW, stop)]]
        before = np.concatenate([[inside], letters[:-1]])
        ends = np.flatnonzero(before & ~letters)
        if len(ends) >= n:
            return at + int(ends[n - 1])
        n -= len(ends)
        inside = bool(letters[-1])
        at += len(letters)
    return stop
