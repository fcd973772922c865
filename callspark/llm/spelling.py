"""Grouping the spelling variants of words.

Rare spellings are led to the most frequent word that is one edit away, if that word is
clearly more frequent, and on from there.

Words are searched by length: each meets the words of its own length and those one letter
longer. Where a length has many words, a k-d tree over letter counts deals them out in
boxes of bounded size, and a word is sent to each box that one edit can reach. The tree is
grown from a sample of the words, which only decides how evenly they are dealt out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callspark.llm.components import stored
from callspark.llm.letter_trees import LetterTree, letter_counts, one_edit_apart

#: Words counted together before they are passed on.
COUNTED_WORDS = 400_000
#: Words that share a box, about, and words sampled to grow the boxes.
BOX_WORDS = 20_000
SAMPLE_WORDS = 100_000


def word_counts(docs: DataFrame, min_letters: int, column: str = "text") -> DataFrame:
    """How often each run of letters (A to Z, À to ÿ) occurs, with A to Z lower-cased: columns word and n."""
    runs = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % min_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(runs.findall(text.as_py().encode("latin-1", "replace").lower()))
                if len(counts) > COUNTED_WORDS:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    return docs.select(column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter[bytes]) -> pa.RecordBatch:
    words = pa.array([w.decode("latin-1") for w in counts], pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def _matrix(words: list[str]) -> np.ndarray:
    """Words of one length as rows of Latin-1 bytes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _boxes(words: DataFrame) -> dict[int, LetterTree]:
    """A tree for each length that has more words than fit into a box."""
    every = max(1, -(-words.count() // SAMPLE_WORDS))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").limit(2 * SAMPLE_WORDS).toPandas()["word"]
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    return {
        length: LetterTree(letter_counts(_matrix(held)), BOX_WORDS / every)
        for length, held in by_length.items()
        if len(held) * every > BOX_WORDS
    }


def _placed(words: DataFrame, boxes: dict[int, LetterTree]) -> DataFrame:
    """Each word in its own box, and in the others in which it looks for near words."""
    shared = words.sparkSession.sparkContext.broadcast(boxes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(w) for w in batch.column(0).to_pylist()])
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                counts = letter_counts(_matrix(batch.column(0).take(pa.array(rows)).to_pylist()))
                own = np.zeros(len(rows), int)
                same, longer = shared.value.get(length), shared.value.get(length + 1)
                if same:
                    for box, inside in same.reached(counts):
                        own[inside] = box
                places = [(np.arange(len(rows)), own, length)]
                if same:  # two words of one length meet in the higher one's box only
                    for box, near in same.reached(counts, more=True, less=True):
                        near = near[own[near] < box]
                        places.append((near, np.full(len(near), box), length))
                for box, near in longer.reached(counts, more=True) if longer else [(0, np.arange(len(rows)))]:
                    places.append((near, np.full(len(near), box), length + 1))
                for i, (held, box, reach) in enumerate(places):
                    part = batch.take(pa.array(rows[held]))
                    sizes = np.full(len(held), reach)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(sizes), pa.array(box), pa.array(np.full(len(held), i == 0))],
                        ["word", "n", "length", "box", "own"],
                    )

    return words.select("word", "n").mapInArrow(place, "word string, n long, length long, box long, own boolean")


def _near(table: pa.Table) -> pa.Table:
    """The words of one box and their near words: how many there are, and the most frequent one."""
    words, n = np.array(table["word"].to_pylist(), object), table["n"].to_numpy()
    own, lengths = table["own"].to_numpy(), np.array([len(w) for w in words])
    length = int(table["length"][0].as_py())
    held = np.flatnonzero(own)
    ends = [np.empty((2, 0), int)]
    if len(held):
        index = _matrix(words[held].tolist())
        for asking in (np.flatnonzero(lengths == length), np.flatnonzero(lengths < length)):
            if len(asking):
                left, right = one_edit_apart(index, _matrix(words[asking].tolist()))
                pair = np.stack([held[left], asking[right]])
                ends.append(pair[:, ~own[pair[1]] | (pair[0] < pair[1])])
    one, other = np.concatenate(ends, 1)
    one, other = np.append(one, other), np.append(other, one)
    order = np.lexsort((words.astype("U")[other] if len(other) else other, -n[other], one))
    one, other = one[order], other[order]
    first = np.flatnonzero(np.diff(one, prepend=-1))
    return pa.table(
        {
            "word": pa.array(words[one[first]], pa.string()),
            "n_near": pa.array(np.diff(first, append=len(one)), pa.int64()),
            "near": pa.array(words[other[first]], pa.string()),
            "near_n": pa.array(n[other[first]], pa.int64()),
        }
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every step doubles the distance covered."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while roots.where("moved").limit(1).count():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(
            roots.join(onward, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "roots",
        )
    return roots.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2, column: str = "text") -> DataFrame:
    """Every word of the texts with the more frequent spelling that it may stand for.

    Words are the runs of letters with at least `min_letters` letters and `min_count`
    occurrences. Two words are near if they differ by one inserted, deleted or replaced
    letter. A word's form is its most frequent near word (ties: the first in code-point
    order) if that occurs at least `ratio` times as often, else null. Returns word, form,
    root (the last of the forms, or the word itself), n, n_near (its near words) and
    form_n. `ratio` must be above 1, so that forms lead to an end. Null and empty texts
    have no words; repeated rows count each time; without words the result is empty.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    words = stored(word_counts(docs, min_letters, column).where(F.col("n") >= min_count), "words")
    found = _placed(words, _boxes(words)).groupBy("length", "box").applyInArrow(_near, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    clear = -F.col("best.n") >= ratio * F.col("n")
    formed = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(clear, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(clear, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
