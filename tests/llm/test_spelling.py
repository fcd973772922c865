"""Spelling variants against all pairs of words, compared by hand."""

import re
from collections import Counter

import numpy as np
import pytest

from callspark.llm import letter_trees, spelling

RUNS = re.compile("[A-Za-zÀ-ÿ]+")
SCHEMA = "doc_id long, text string, word string, n long"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts, min_letters, min_count):
    found = Counter(r.encode("latin-1").lower().decode("latin-1") for t in texts for r in RUNS.findall(t or ""))
    n = {w: k for w, k in found.items() if len(w) >= min_letters and k >= min_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("box_words", [20_000, 8])
def test_equals_all_pairs(spark, box_words, monkeypatch):
    monkeypatch.setattr(spelling, "BOX_WORDS", box_words)
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 50)
    monkeypatch.setattr(letter_trees, "LEAF_WORDS", 4)
    rng = np.random.default_rng(3)
    stems = ["".join(rng.choice(list("abcdéÿ"), rng.integers(3, 8))) for _ in range(60)]
    texts = []
    for _ in range(300):
        words = [str(w) for w in rng.choice(stems, 20, p=rng.dirichlet(np.ones(60)))]
        for i in rng.integers(0, 20, 4):
            at = rng.integers(0, len(words[i]))
            words[i] = words[i][:at] + rng.choice(["", "a", "É", "bb"]) + words[i][at + 1 :]
        texts.append(rng.choice([" ", "日", "1", ", "]).join(words))
    texts += [None, "", "12 ... 日本", "ABCDE abcde", texts[0], "a" * 5000, "a" * 5000, "a" * 5001 + " " + "a" * 5001]
    frame = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    got = spelling.spelling_variants(frame, min_letters=4, min_count=2).collect()
    wanted = variants(texts, 4, 2)
    assert len(got) == len(wanted)
    assert set(map(tuple, got)) == wanted


def test_no_words(spark):
    frame = spark.createDataFrame([(1, "a b", "", 1), (2, None, None, None)], SCHEMA)
    assert spelling.spelling_variants(frame).count() == 0
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_forms_are_followed_to_the_last(spark):
    links = [(f"w{i}", f"w{i + 1}") for i in range(21)]
    roots = spelling._roots(spark.createDataFrame(links, "word string, form string")).collect()
    assert {tuple(r) for r in roots} == {(w, "w21") for w, _ in links}
