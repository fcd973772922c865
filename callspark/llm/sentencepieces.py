"""SentencePiece encoding and decoding as Arrow column functions.

A merge-type (BPE) SentencePiece model merges neighbouring symbols by score. The same
result is found here from left to right, by backtracking. An Aho-Corasick automaton
gives every vocabulary piece that starts at a position; the longest one is taken that
merging would also leave beside the piece before it, which is settled by merging the two
anew. If none fits, the position is marked in a bitfield, so that no later attempt comes
back to it, and the piece before it is shortened. Characters without a piece of their
own become their UTF-8 bytes.

Null is encoded and decoded as the empty text. Texts of any length are encoded whole.
The vocabulary is sent to the executors; it does not grow with the data.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "  # in the model's pieces it is written ▁
NEVER = float("-inf")

#: Words and pairs of pieces remembered by a Python worker before it starts afresh. Words are
#: kept for up to twice as many.
CACHE_ENTRIES = 250_000
CACHED_LENGTH = 48


class Vocabulary(NamedTuple):
    """What encoding and decoding need of a model file."""

    pieces: dict[str, tuple[int, float]]  # text: id, score
    first_byte: int
    end_id: int
    surfaces: list[bytes]  # by id
    digest: str  # of the model, to tell it from others


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a merge-type model with byte fallback that leaves texts as they are."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    pieces = {model.id_to_piece(i).replace("▁", SPACE): (i, model.get_score(i)) for i in ids if i not in special}
    if model.encode("A  Ａ ", out_type=str)[-1:] != ["▁"] or not any(map(model.is_byte, ids)):
        raise ValueError("the model must keep white space and characters, and fall back to bytes")
    byte_ids = [i for i in ids if model.is_byte(i)]
    surfaces = [b"" if i in special else model.id_to_piece(i).replace("▁", SPACE).encode() for i in ids]
    for value, i in enumerate(byte_ids):
        surfaces[i] = bytes([value])
    digest = hashlib.sha256(model.serialized_model_proto()).hexdigest()
    return Vocabulary(pieces, byte_ids[0], model.eos_id(), surfaces, digest)


class KnownWords(dict):
    """The ids of words; those not in it are encoded when they are looked up."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        return self.encode(word)


class Encoder:
    """Encodes texts with one vocabulary, remembering common words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.pieces, self.first_byte = vocabulary.pieces, vocabulary.first_byte
        self.automaton = ahocorasick.Automaton()
        # How a piece's last and first symbol grow while it is merged: the symbol, and
        # the score of the merge that takes it up.
        self.last_symbols: dict[str, list[tuple[str, float]]] = {}
        self.first_symbols: dict[str, list[tuple[str, float]]] = {}
        for piece in sorted(self.pieces, key=len):
            halves = self.halves(piece)
            if halves:  # else it is one character, or merging never makes it
                self.automaton.add_word(piece, piece)
                score = self.pieces[piece][1]
                for symbols, half in ((self.last_symbols, halves[1]), (self.first_symbols, halves[0])):
                    grown = symbols.get(half, [(half, NEVER)])
                    symbols[piece] = [*grown[:-1], (half, score), (piece, NEVER)]
        self.automaton.make_automaton()
        # The longest piece in whatever the automaton can match at a position, and the next
        # shorter piece that begins like a piece.
        whole = set(self.automaton.keys())
        self.longest: dict[str, str] = {}
        for start in sorted({piece[:end] for piece in whole for end in range(1, len(piece) + 1)}, key=len):
            self.longest[start] = start if start in whole else self.longest.get(start[:-1], start)
        self.shorter = {piece: self.longest[piece[:-1]] for piece in whole}
        self.reach = max(map(len, self.longest), default=1)
        self.words = re.compile(self.word_pattern())
        self.ids = {piece: np.int32(i).tobytes() for piece, (i, _) in self.pieces.items()}
        self.known = KnownWords(self.word)
        self.older: dict[str, bytes] = {}  # of these, words still in use are taken over
        self.fits: dict[str, dict[str, bool]] = {}  # by the left and the right piece
        self.n_fits = 0

    def word_pattern(self) -> str:
        """What cuts texts where no piece of this vocabulary reaches across.

        Mostly that is before spaces, and between letters and other characters.
        """
        marks = re.escape("".join({c for p in self.pieces for c in p if re.match(r"\w", c) and not c.isalpha()}))
        letter, other = f"[^\\W{marks}]", f"(?:[^\\w{SPACE}]|[0-9_{marks}])"
        bare = [piece.lstrip(SPACE) for piece in self.pieces]
        if any(SPACE in piece for piece in bare):
            return "(?s).+"
        if any(re.search(f"{letter}{other}|{other}{letter}", piece) for piece in bare):
            return f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        return f"{SPACE}*{letter}+|{SPACE}*[^{SPACE}](?:(?!{letter})[^{SPACE}])*|{SPACE}+"

    def halves(self, piece: str) -> list[str]:
        """The two symbols that merging joins last to make a piece; none if it can't."""
        parts = list(piece)
        while len(parts) > 2:
            scores = [self.pieces.get(a + b, (0, NEVER))[1] for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                return []
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts if len(parts) == 2 else []

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the two texts anew leaves these two pieces side by side."""
        if self.n_fits >= CACHE_ENTRIES:
            self.fits.clear()
            self.n_fits = 0
        self.n_fits += 1
        apart = self.fits.setdefault(left, {})[right] = self._stay_apart(left, right)
        return apart

    def _stay_apart(self, left: str, right: str) -> bool:
        lefts = self.last_symbols.get(left, [(left, NEVER)])
        rights = self.first_symbols.get(right, [(right, NEVER)])
        i = j = 0
        while True:
            (a, until_a), (b, until_b) = lefts[i], rights[j]
            across = self.pieces.get(a + b, (0, NEVER))[1]
            if across > until_a and across >= until_b:  # of equal scores the leftmost merges
                return False
            if until_a == until_b == NEVER:
                return True
            if until_a >= until_b:
                i += 1
            else:
                j += 1

    def split(self, text: str) -> list[str]:
        """The pieces of a text, by backtracking from the longest match at each position."""
        failed = None  # most words need no backtracking, and no bitfield
        fits, shorter, longest, reach = self.fits, self.shorter, self.longest, self.reach
        matched, size = self.automaton.longest_prefix, len(text)
        taken, before, at = [], "", 0
        while at < size:
            ahead = text[at : at + reach]
            piece = longest.get(ahead[: matched(ahead)]) or text[at]
            beside = fits.get(before, {})
            while True:
                while piece:
                    end = at + len(piece)
                    if failed is None or not failed[end >> 3] >> (end & 7) & 1:
                        fit = beside.get(piece) if before else True
                        if fit or (fit is None and self.compatible(before, piece)):
                            break
                    piece = shorter.get(piece, "")
                else:
                    if failed is None:
                        failed = bytearray(size // 8 + 1)
                    failed[at >> 3] |= 1 << (at & 7)
                    last = taken.pop()
                    at -= len(last)
                    before = taken[-1] if taken else ""
                    beside = fits.get(before, {})
                    piece = shorter.get(last, "")
                    continue
                break
            taken.append(piece)
            before, at = piece, end
        return taken

    def bytes_of(self, character: str) -> bytes:
        """The ids of a character without a piece of its own."""
        return np.array([self.first_byte + b for b in character.encode()], np.int32).tobytes()

    def word(self, text: str) -> bytes:
        """The ids of a word as 32-bit integers."""
        ids = self.ids
        packed = self.known.get(text) or self.older.get(text)
        if not packed:
            packed = b"".join([ids[piece] if piece in ids else self.bytes_of(piece) for piece in self.split(text)])
        if len(text) <= CACHED_LENGTH:
            if len(self.known) >= CACHE_ENTRIES:
                self.older, self.known = self.known, KnownWords(self.word)
            self.known[text] = packed
        return packed

    def text(self, text: str) -> bytes:
        """The ids of a whole text, without an end id."""
        if not text:
            return b""
        return b"".join(map(self.known.__getitem__, self.words.findall(SPACE + text.replace("▁", SPACE))))


_encoders: dict[str, Encoder] = {}


def encoder(spark, model_file: str) -> Callable[[Column], Column]:
    """A column function from texts to arrays of ids, each closed by the end id."""
    shared = spark.sparkContext.broadcast(read_vocabulary(model_file))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        key = shared.value.digest
        if key not in _encoders:
            _encoders[key] = Encoder(shared.value)
        one = _encoders[key]
        end = np.array([shared.value.end_id], np.int32).tobytes()
        rows = [one.text(t.as_py() or "") + end for t in texts]
        offsets = np.zeros(len(rows) + 1, np.int32)
        np.cumsum([len(r) // 4 for r in rows], out=offsets[1:])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return encode


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace_each_byte", _each_byte)


def decoded(rows: pa.ListArray, surfaces: pa.LargeBinaryArray) -> list[str]:
    """The texts of lists of ids; bytes that form no character become U+FFFD each."""
    first, last = rows.offsets[0].as_py(), rows.offsets[-1].as_py()
    pieces = surfaces.take(rows.values[first:last])
    _, ends, data = pieces.buffers()
    ends = np.frombuffer(ends, np.int64)[pieces.offset :]
    cuts = ends[rows.offsets.to_numpy() - first].tolist()
    data = memoryview(data or b"")
    texts = [bytes(data[start:end]) for start, end in zip(cuts, cuts[1:])]
    return [t[t.startswith(b" ") :].decode("utf-8", "replace_each_byte") for t in texts]


def decoder(spark, model_file: str) -> Callable[[Column], Column]:
    """A column function from arrays of ids to texts; control ids add nothing."""
    shared = spark.sparkContext.broadcast(read_vocabulary(model_file).surfaces)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codecs.register_error("replace_each_byte", _each_byte)
        return pa.array(decoded(rows, pa.array(shared.value, pa.large_binary())), pa.string())

    return decode
