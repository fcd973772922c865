"""The class-based language model: exact base scores, a proper distribution, and gains on held-out texts."""

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callspark.llm import class_scores as model
from callspark.llm.components import stored
from callspark.llm.word_classes import exchanged

SCHEMA = "doc_id long, text string, class string, n long"


def scored(spark, texts):
    return model.class_scores(spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], SCHEMA), F.col("doc_id") >= 0).collect()


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lowered), None]


def sentences(n, seed):
    """Made-up sentences in which a word of one kind always follows one of the other kind."""
    rng = np.random.default_rng(seed)
    return [" ".join(f"{'ab'[i % 2]}{rng.integers(0, 30)}" for i in range(rng.integers(4, 30))) for _ in range(n)]


@pytest.mark.parametrize("part_tokens", [3_000_000, 40])
def test_base_scores_equal_plain_counts(spark, part_tokens, monkeypatch):
    monkeypatch.setattr(model, "PART_TOKENS", part_tokens)
    texts = [(i, t) for i, t in enumerate(sentences(40, 1))] + [(3, "A1 É é"), (50, None), (51, ""), (52, "\n\t x"), (50, None)]
    texts += [(-1, "a1 b2 É unseen"), (-2, None), (None, "b1 a1"), (-3, "new " * 20_000)]
    counts = Counter(w for i, t in texts if i is not None and i >= 0 for w in tokens(t))
    total = sum(counts.values())

    def base(t):
        return sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens(t))

    got = sorted((r[0] is None, r[0] or 0, r[1], *r[2:5], round(r[5], 5)) for r in scored(spark, texts))
    assert got == sorted(
        (i is None, i or 0, i is not None and i >= 0, len(tokens(t)), sum(w in counts for w in tokens(t)), total, round(base(t), 5))
        for i, t in texts
    )


def test_gains_on_held_out_texts(spark):
    texts = list(enumerate(sentences(400, 2))) + [(-1 - i, t) for i, t in enumerate(sentences(50, 3))]
    held_out = [r for r in scored(spark, texts) if not r.learned]
    n = sum(r.n_tokens for r in held_out)
    # Knowing the kind halves the choice of words, which is worth log10(2) a token.
    assert sum(r.score - r.base_score for r in held_out) / n > 0.2


def test_probabilities_of_all_texts_stay_below_one(spark):
    learned = ["x y", "x y x", "y", "x", "x y"]
    short = [" ".join(t) for n in range(5) for t in product(["x", "y", "unseen"], repeat=n)]
    found = scored(spark, [*enumerate(learned), *((-1 - i, t) for i, t in enumerate(short))])
    total = sum(10**r.score for r in found if not r.learned)
    assert 0.8 < total < 1


def test_nothing_to_learn_from(spark):
    assert scored(spark, []) == []
    assert [tuple(r) for r in scored(spark, [(-1, "a b")])] == [(-1, False, 3, 0, 0, 0.0, 0.0)]


def test_exchange_finds_the_kinds_of_words():
    rng = np.random.default_rng(5)
    kinds = rng.integers(0, 3, 60)
    pairs = rng.poisson(np.where((kinds[:, None] + 1) % 3 == kinds, 20, 0.2))
    classes, joint = exchanged(np.pad(pairs, (0, 1)), 3)
    assert len(set(zip(kinds, classes))) == 3
    assert joint.sum() == pairs.sum()


def test_large_rows_are_stored_and_read_one_by_one(spark):
    digests = "transform(sequence(1, 60000), x -> sha2(concat(id, ' ', x), 256))"
    rows = spark.range(5, numPartitions=1).selectExpr("id", f"array_join({digests}, '') AS text")
    (file,) = stored(rows, "rows", large_rows=True).inputFiles()
    assert pq.ParquetFile(file.removeprefix("file://")).num_row_groups == 5
