"""Importance resampling against a plain Python version."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from callspark.llm import ngram_table
from callspark.llm.resampling import NOT_WORDS, resample

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, rank string"


def grams(text, longest):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lowered)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def drawn(docs, target, longest, n_buckets, percent, seed, min_words):
    def bucket(gram):
        return zlib.crc32(gram.encode()) % n_buckets

    found = [(doc_id, *grams(text, longest)) for doc_id, text in docs]
    s = Counter(bucket(g) for _, _, held in found for g in held)
    t = Counter(bucket(g) for text in target for g in grams(text, longest)[1])
    scale = (sum(s.values()) + n_buckets) / (sum(t.values()) + n_buckets)
    rows = []
    for doc_id, n_words, held in found:
        gains = [math.floor(1000 * math.log((t[bucket(g)] + 1) / (s[bucket(g)] + 1) * scale)) for g in held]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, n_words, len(held), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return Counter((r[0], *r[2:], ranks.get(id(r))) for r in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_version(spark, longest, monkeypatch):
    rng = np.random.default_rng(1)
    words = ["Über", "the", "THE", "a1", "x" * 40, "x" * 39 + "y", "naïve", "cat", "dog", "日本"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choice(words, rng.integers(0, 60)))) for i in range(200)]
    docs += [(500, None), (501, ""), (502, "!?"), (None, "the cat " * 30), (7, docs[7][1]), (503, "cat dog " * 5000)]
    target = ["the cat", None, "", "the naïve dog"]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(frame, wanted, percent=25, longest=longest, n_buckets=50, min_words=3, seed=9)
    assert Counter(map(tuple, got.collect())) == drawn(docs, target, longest, 50, 25, 9, 3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", "")], SCHEMA)
    assert resample(docs.limit(0), docs).count() == 0
    assert [tuple(r) for r in resample(docs, docs.limit(0), percent=100, min_words=1).select("doc_id", "rank").collect()] == [(1, 1)]


def test_pieces_cut_no_ngram(monkeypatch):
    texts = pa.array(["one two  three four", None, "", "five", "six seven " * 40])

    def counted():
        total = Counter()
        for found in ngram_table.occurrences(texts, NOT_WORDS, 3, 1 << 30):
            total.update(zip(found.rows.tolist(), found.buckets[found.slots].tolist()))
        return total

    whole = counted()
    for size in (1, 5, 16, 64):
        monkeypatch.setattr(ngram_table, "PIECE_BYTES", size)
        assert counted() == whole


def test_hashes_equal_the_library():
    stretches = [bytes(range(65, 65 + n)) for n in range(1, 50)]
    data = np.frombuffer(b"".join(stretches) + b" " * 8, np.uint8)
    lengths = np.array([len(s) for s in stretches])
    found = ngram_table.xxhash64(data, np.cumsum(lengths) - lengths, lengths)
    assert found.tolist() == [xxhash.xxh64_intdigest(s) for s in stretches]
