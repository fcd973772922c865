"""Splitting Arrow text columns into hashed words, many texts at a time.

A word is a run of bytes other than the space and the control characters 9 to 13, or of
letters only (every character beyond ASCII counts as one).
Words are hashed straight from the column's UTF-8 buffer, so no Python string is made
for them. The hash is a polynomial in the bytes' random values modulo 2**64, mixed at
the end; it is the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together. A longer text is taken by itself, in pieces of this size.
CHUNK_BYTES = 1 << 20

_BASE = 0x5DEECE66D2B4A3C3
_VALUES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES_LOWER = _VALUES.copy()
_VALUES_LOWER[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
#: Bytes that separate words: white space, or everything but letters.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


class Words(NamedTuple):
    """The words of some consecutive rows.

    Row `first + i` has the words `bounds[i]` to `bounds[i + 1]`; word `w` is
    `data[starts[w]:ends[w]]`.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of unsigned 64-bit values over all output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@cache
def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse, modulo 2**64, for the places of one piece."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(CHUNK_BYTES + 1, base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


def _polynomials(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """For each span of symbols, the sum of their values times rising powers of the base.

    Spans come in order, with rising starts and ends. `values` has each symbol's value;
    without it, a symbol is its own.
    """
    power, inverse = _power_tables()
    out = np.empty(len(starts), np.uint64)
    size = len(power) - 1

    def weighed(start: int, end: int) -> np.ndarray:
        piece = symbols[start:end]
        return (piece if values is None else values[piece]) * power[: end - start]

    a = 0
    while a < len(starts):
        start = int(starts[a])
        b = int(np.searchsorted(ends, start + size, "right"))
        if b > a:
            sums = np.zeros(int(ends[b - 1]) - start + 1, np.uint64)
            np.cumsum(weighed(start, int(ends[b - 1])), out=sums[1:])
            out[a:b] = (sums[ends[a:b] - start] - sums[starts[a:b] - start]) * inverse[starts[a:b] - start]
        else:  # a span longer than a piece
            b, total = a + 1, 0
            for at in range(start, int(ends[a]), size):
                part = weighed(at, min(at + size, int(ends[a])))
                total += int(part.sum(dtype=np.uint64)) * pow(_BASE, at - start, 2**64)
            out[a] = total % 2**64
        a = b
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's UTF-8 bytes and its rows' offsets in them; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), at


def hashed_words(column: pa.Array, lower: bool = False, apart: np.ndarray = WHITE_SPACE) -> Iterator[Words]:
    """The column's words in chunks of whole rows, with A to Z lower-cased if asked."""
    if not len(column):
        return
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(column))
        part = data[offsets[row] : offsets[last]]
        yield _hash(part, offsets[row : last + 1] - offsets[row], row, lower, apart)
        row = last


def _hash(data: np.ndarray, offsets: np.ndarray, first: int, lower: bool, apart: np.ndarray) -> Words:
    n = len(data)
    space = apart[data]
    edge = np.ones(n + 1, bool)  # a word may start at i and end before i
    edge[1:n] = space[:-1] | space[1:]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~space)
    ends = np.flatnonzero(edge[1:] & ~space) + 1
    hashes = mix(_polynomials(data, starts, ends, _VALUES_LOWER if lower else _VALUES))
    return Words(first, np.searchsorted(starts, offsets), hashes, starts, ends, data, offsets)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of so many consecutive words, by the run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, step, done = hashes, 1, None  # hashes of runs of 1, 2, 4 ... words, joined by binary digits
    at = 0
    while True:
        if length & step:
            done = out[at : at + n] if done is None else mix(done * np.uint64(3) + out[at : at + n])
            at += step
        step *= 2
        if step > length:
            return done if length > 1 else hashes
        out = mix(out[: len(out) - step // 2] * np.uint64(3) + out[step // 2 :])


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of consecutive words, for spans of any length in order."""
    return mix(_polynomials(hashes, starts, ends) + (ends - starts).astype(np.uint64))
