"""Scoring texts by a class-based bigram model.

A word's probability is that of its class after the class of the word before, times its
own share of the class. Classes come from exchange clustering (see
:mod:`callspark.llm.word_classes`): words frequent enough that their number is bounded are
clustered on the counts of their pairs; every other word joins the class that fits its
neighbours best, by votes from all parts of the corpus.

Texts are first written as *parts*: a few million tokens each, numbered by the part's own
list of distinct words. Later steps read only these numbers. What they need to know of a
word is joined to the parts' word lists, so neither the vocabulary nor the texts ever have
to fit into one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callspark.llm.components import stored
from callspark.llm.word_classes import attraction, exchanged, votes
from callspark.llm.words import hashed_words

N_CLASSES = 32
#: Words that make up this share of all tokens are clustered; at most 1 / CORE_SHARE words can.
CORE_SHARE = 1 / 2000
PART_TOKENS = 3_000_000
#: Occurrences that every word is given besides those counted.
EXTRA = 0.1
#: Class pairs that follow the classes' overall shares, besides those counted after a class.
PRIOR_PAIRS = 20.0
#: Stands for the end of a text among the words' hashes.
END = np.uint64(0x9E3779B97F4A7C15)
PART = "part long, doc_ids array<long>, learns array<boolean>, ends array<long>, words array<long>, counts array<long>, tokens binary"
TEXT = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, share double, classes binary"


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their bytes sorted by weight, as files compress them better so."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _listed(values) -> pa.Array:
    """One row that holds all values as a list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _parts(docs: DataFrame, learns: Column, column: str) -> DataFrame:
    """The texts as numbered tokens, with each part's words, those most frequent in learning texts first."""

    def part(ids: list[pa.Array], flags: list[np.ndarray], sizes: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
        learning, lengths = np.concatenate(flags), np.concatenate(sizes)
        tokens, words = pd.factorize(np.concatenate(hashes))
        counts = np.bincount(tokens[np.repeat(learning, lengths)], minlength=len(words))
        order = np.argsort(-counts, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        lists = [pa.concat_arrays(ids), learning, np.cumsum(lengths), words[order].view(np.int64), counts[order]]
        columns = [pa.array([uuid.uuid4().int >> 65]), *map(_listed, lists), pa.array([_packed(place[tokens])])]
        return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in PART.split(", ")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, waiting = [], 0
        for batch in batches:
            flags = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for w in hashed_words(batch.column(2), lower=True):
                n = len(w.bounds) - 1
                hashes = np.insert(w.hashes, w.bounds[1:], END)
                rows.append((batch.column(0).slice(w.first, n), flags[w.first : w.first + n], np.diff(w.bounds) + 1, hashes))
                waiting += len(hashes)
                if waiting >= PART_TOKENS:
                    yield part(*zip(*rows))
                    rows, waiting = [], 0
        if rows:
            yield part(*zip(*rows))

    return docs.select(F.col("doc_id").cast("long"), learns.alias("learns"), column).mapInArrow(encode, PART)


def _neighbours(classes: np.ndarray, ends: np.ndarray, end_class: int) -> tuple[np.ndarray, np.ndarray]:
    """The class before and after each token; before and after a text, that of the end."""
    previous, following = np.roll(classes, 1), np.roll(classes, -1)
    previous[np.append(0, ends[:-1])] = end_class
    following[ends - 1] = end_class
    return previous, following


def _core(parts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the frequent words, in order, with their classes and the counts of class pairs."""
    total = parts.agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    most = F.slice(F.arrays_zip("words", "counts"), 1, int(1 / CORE_SHARE))  # no more can have that share of a part
    frequent = (
        parts.select(F.explode(most).alias("w")).groupBy("w.words").agg(F.sum("w.counts").alias("n"))
        .where(F.col("n") >= max(1, total * CORE_SHARE)).orderBy(F.desc("n"), "words").toPandas()
    )
    core = frequent["words"].to_numpy(np.int64)
    size = len(core) + 1
    if size == 1:
        return core, np.empty(0, int), np.zeros((N_CLASSES + 1, N_CLASSES + 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for learned in _learned(batches):
            number = _looked_up(learned.words, core, np.arange(size - 1), size - 1)
            previous, _ = _neighbours(number[learned.tokens], learned.ends, number[learned.end])
            pairs += np.bincount(previous * size + number[learned.tokens], minlength=size * size)
        held = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(pairs[held])], ["pair", "n"])

    found = parts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(size * size)
    pairs[found["pair"].to_numpy(int)] = found["n"]
    return core, *exchanged(pairs.reshape(size, size), N_CLASSES)


class _Learned(NamedTuple):
    """The learning texts of a part."""

    words: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    ends: np.ndarray
    end: int  # the number of the end among the words


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[_Learned]:
    """The parts without their other texts; parts that have only those are left out."""
    for batch in batches:
        for row in range(len(batch)):
            learns, ends, words, counts = (batch.column(i)[row].values.to_numpy(zero_copy_only=False) for i in (2, 3, 4, 5))
            if learns.any():
                sizes = np.diff(ends, prepend=0)
                tokens = _unpacked(batch.column(6)[row].as_py())[np.repeat(learns, sizes)]
                known = np.count_nonzero(counts)
                yield _Learned(words[:known], counts[:known], tokens, np.cumsum(sizes[learns]), int(tokens[-1]))


def _looked_up(words: np.ndarray, known: np.ndarray, values: np.ndarray, other: int) -> np.ndarray:
    """The value of each word among the known ones, and `other` for the rest."""
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known, words, sorter=order), len(known) - 1)]
    return np.where(known[at] == words, values[at], other)


def _vocabulary(parts: DataFrame) -> DataFrame:
    """All words of learning texts with their occurrences and classes: columns word, n and class."""
    core, classes, joint = _core(parts)
    shared = parts.sparkSession.sparkContext.broadcast((core, classes, attraction(joint)))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        core, classes, pull = shared.value
        for learned in _learned(batches):
            own = _looked_up(learned.words, core, classes, N_CLASSES) if len(core) else np.full(len(learned.words), N_CLASSES)
            previous, following = _neighbours(own[learned.tokens], learned.ends, own[learned.end])
            fit = votes(learned.tokens, previous, following, len(own), pull)
            best = np.where(own < N_CLASSES, own, fit.argmax(1))
            weight = (1000 * (fit.max(1) - fit.mean(1))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (learned.words, best, weight, learned.counts)], ["word", "class", "weight", "n"])

    # A word comes from each part once, so there is nothing to add up before it is shuffled.
    voted = parts.mapInArrow(vote, "word long, class long, weight long, n long").repartition("word")
    by_class = voted.groupBy("word", "class").agg(F.sum("weight").alias("weight"), F.sum("n").alias("n"))
    return by_class.groupBy("word").agg(F.sum("n").alias("n"), F.max_by("class", F.struct("weight", "class")).alias("class"))


def class_scores(docs: DataFrame, learns: Column, column: str = "text") -> DataFrame:
    """Score all texts with a class-based bigram model of those where `learns` holds.

    Tokens are the words of a text, with A to Z lower-cased, and its end. Returns for each
    row doc_id (as a long), learned, n_tokens, n_known (tokens that occur in learning texts),
    train_tokens (all tokens of these), base_score and score. Scores are log10
    probabilities of the whole text: base_score by single tokens, score by the class
    model. Both spread their probability over the known words and one unknown word, which
    is equally likely in both. Null and empty texts have only an end. Repeated rows count
    each time. Without learning texts all tokens are unknown, with the score 0. An empty
    table gives an empty result.
    """
    parts = stored(_parts(docs, F.coalesce(learns, F.lit(False)), column), "parts", large_rows=True)
    vocabulary = stored(_vocabulary(parts), "vocabulary")
    classes = vocabulary.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    total, n_words = int(classes["n"].sum()), int(classes["words"].sum())
    end = vocabulary.where(F.col("word") == int(END.view(np.int64))).first()
    end_class = end["class"] if end else N_CLASSES
    everything = total + EXTRA * (n_words + 1)
    sizes = np.ones(N_CLASSES + 1)
    sizes[classes["class"].to_numpy(int)] = classes["n"] + EXTRA * classes["words"]
    unknown = EXTRA / everything

    def look_up(parts: pa.Table, entries: pa.Table) -> pa.Table:
        """The parts' texts by the logarithms of their words' shares, and the words' classes."""
        names, out = [field.split()[0] for field in TEXT.split(", ")], []
        for row in range(len(parts)):
            words = parts["words"][row].values
            n, own = np.zeros(len(words), np.int64), np.full(len(words), N_CLASSES)
            places = entries["place"].to_numpy()
            n[places], own[places] = entries["n"].to_numpy(), entries["class"].to_numpy()
            base = np.log10((n + EXTRA) / everything)
            share = np.where(n > 0, np.log10((n + EXTRA) / sizes[own] * (1 - unknown)), np.log10(unknown))
            tokens, ends = _unpacked(parts["tokens"][row].as_py()), parts["ends"][row].values.to_numpy()
            starts = np.append(0, ends[:-1])
            sums = [np.add.reduceat(values[tokens], starts) for values in (n > 0, base, share)]
            letters = own.astype(np.uint8)[tokens].tobytes()
            texts = pa.array([letters[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
            columns = [parts["doc_ids"][row].values, parts["learns"][row].values, ends - starts, sums[0].astype(np.int64), *sums[1:], texts]
            out.append(pa.table(dict(zip(names, columns))))
        return pa.concat_tables(out)

    entries = parts.select(F.col("part").alias("of"), F.posexplode("words").alias("place", "word")).join(vocabulary, "word")
    texts = stored(
        parts.groupBy("part").cogroup(entries.select("of", "place", "n", "class").groupBy("of")).applyInArrow(look_up, TEXT), "texts"
    )
    follow = parts.sparkSession.sparkContext.broadcast(_follow(texts, end_class))

    @F.arrow_udf("double")
    def followed(rows: pa.Array) -> pa.Array:
        sums = [follow.value[_before(own, end_class), own].sum() for own in (np.frombuffer(r.as_py(), np.uint8) for r in rows)]
        return pa.array(sums, pa.float64())

    return texts.select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score",
        (F.col("share") + followed("classes")).alias("score"),
    )


def _before(classes: np.ndarray, end_class: int) -> np.ndarray:
    return np.append(np.uint8(end_class), classes[:-1])


def _follow(texts: DataFrame, end_class: int) -> np.ndarray:
    """The log10 probability of each class after each other; 0 for the unknown word, which has no class."""
    size = N_CLASSES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for row in batch.column(0):
                own = np.frombuffer(row.as_py(), np.uint8)
                pairs += np.bincount(_before(own, end_class).astype(np.int64) * size + own, minlength=size * size)
        held = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(pairs[held])], ["pair", "n"])

    found = texts.where("learned").select("classes").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).toPandas()
    pairs = np.zeros(size * size)
    pairs[found.iloc[:, 0].to_numpy(int)] = found.iloc[:, 1]
    pairs = pairs.reshape(size, size)[:, :N_CLASSES]
    overall = pairs.sum(0) / max(pairs.sum(), 1)
    share = (pairs + PRIOR_PAIRS * overall) / (pairs.sum(1, keepdims=True) + PRIOR_PAIRS)
    return np.append(np.log10(np.maximum(share, 1e-300)), np.zeros((size, 1)), 1)  # a class without words is never asked for
