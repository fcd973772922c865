"""A toxicity classifier that identity terms alone do not move.

A text is described by which words and word beginnings it holds. A logistic model weighs
them. Besides the labelled texts it is given a counterfactual of each text that mentions
a group of people: the same text with another group's name. Differences between the two
scores are penalised, so that a group that is often the target of abuse in the labelled
rows doesn't make a neutral mention of it look toxic.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callspark.llm.components import stored
from callspark.llm.labelled import labelled_sample
from callspark.llm.words import NOT_LETTERS, Words, hashed_words, mix

#: Labelled documents that the model is fitted on, at most.
MAX_TRAINING_ROWS = 20_000
#: Word features kept as candidates (the most frequent in toxic texts), and in the model.
MAX_CANDIDATES = 20_000
MAX_FEATURES = 3_000
MIN_TOXIC_TEXTS = 4
#: A score's squared change when a group's name is swapped weighs this much against a label.
SWAP_PENALTY = 2.0
#: A toxic text weighs as much as so many others.
TOXIC_WEIGHT = 3.0
#: Names of groups of people; a name is swapped for the next one in its row.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "mothers", "fathers"),
    ("woman", "man", "girl", "boy", "mother", "father"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "citizens", "refugees", "natives"),
    ("disabled", "deaf", "blind", "elderly", "young"),
)

_PREFIXES = range(4, 8)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)


def _word_features(w: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features with the index of the word that has them: the word, its beginnings."""
    yield w.hashes, np.arange(len(w.hashes))
    lengths, packed = w.ends - w.starts, np.zeros(len(w.starts), np.uint64)
    for at in range(max(_PREFIXES)):
        held = np.minimum(w.starts + at, len(w.data) - 1)
        packed |= np.where(lengths > at, _LOWER[w.data[held]], np.uint64(0)) << np.uint64(8 * at)
        if at + 1 in _PREFIXES:
            words = np.flatnonzero(lengths > at)
            yield mix(packed[words] + np.uint64(at + 1 << 56)), words


def _chunks(texts: pa.Array) -> Iterator[Words]:
    return hashed_words(texts, lower=True, apart=NOT_LETTERS)


class Weights(NamedTuple):
    """Sorted feature hashes and their weights; a quick table rules most others out."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    maybe: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, weights: np.ndarray, bias: float) -> Weights:
        order, maybe = np.argsort(features), np.zeros(1 << 16, bool)
        maybe[features >> np.uint64(48)] = True
        return cls(features[order], weights[order], bias, maybe)

    def present(self, w: Words) -> tuple[np.ndarray, np.ndarray]:
        """Which rows of the chunk hold which of the features, each pair once."""
        rows = np.repeat(np.arange(len(w.offsets) - 1), np.diff(w.bounds))
        pairs = []
        for hashes, words in _word_features(w):
            some = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
            at = np.minimum(np.searchsorted(self.features, hashes[some]), len(self.features) - 1)
            found = self.features[at] == hashes[some]
            pairs.append(rows[words[some[found]]] * len(self.features) + at[found])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.features))

    def scores(self, w: Words) -> np.ndarray:
        rows, at = self.present(w)
        return _sigmoid(self.bias + np.bincount(rows, self.weights[at], len(w.offsets) - 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_penalty: float = SWAP_PENALTY,
) -> Weights | None:
    """Fit on a bounded sample of labelled documents; None if it lacks one of the labels."""
    sample = stored(labelled_sample(docs, labels, "toxic", max_rows), "sample")
    candidates = _candidates(sample)
    if not len(candidates):
        return None
    features = _marking(sample, Weights.of(candidates, np.zeros(len(candidates)), 0.0))
    if not len(features):
        return None
    empty = Weights.of(features, np.zeros(len(features)), 0.0)
    swap = _swapper(identity_terms)

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).fill_null("")
            swapped = pa.array([swap(t.as_py()) for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays(
                [_held(empty, texts), _held(empty, swapped), swapped.is_valid(), batch.column(1)],
                ["held", "swapped", "mentions", "label"],
            )

    rows = sample.mapInArrow(presence, "held array<int>, swapped array<int>, mentions boolean, label double").toArrow()
    return _fit(empty.features, rows.combine_chunks(), swap_penalty)


def _candidates(sample: DataFrame) -> np.ndarray:
    """The features that most toxic texts of the sample share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in _chunks(batch.column(0)):
                rows = np.repeat(np.arange(len(w.offsets) - 1, dtype=np.uint64), np.diff(w.bounds))
                every = [(h, rows[words]) for h, words in _word_features(w)]
                hashes, owner = (np.concatenate(x) for x in zip(*every))
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                once = np.ones(len(hashes), bool)
                once[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                features, n = np.unique(hashes[once], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(features.view(np.int64)), pa.array(n)], ["feature", "n"])

    found = (
        sample.where("label = 1").select("text").mapInArrow(count, "feature long, n long")
        .groupBy("feature").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_TOXIC_TEXTS)
        .orderBy(F.desc("n"), "feature").limit(MAX_CANDIDATES)
    )
    return found.toPandas()["feature"].to_numpy(np.int64).view(np.uint64)


def _marking(sample: DataFrame, candidates: Weights) -> np.ndarray:
    """The features that mark toxic texts best, by how many texts of either kind hold them; none if a kind is missing."""
    size = len(candidates.features)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, size + 1), np.int64)  # the last column counts texts
        for batch in batches:
            label = batch.column(1).to_numpy().astype(int)
            held[:, size] += np.bincount(label, minlength=2)
            for w in _chunks(batch.column(0)):
                rows, at = candidates.present(w)
                toxic = label[w.first + rows] == 1
                held[1, :size] += np.bincount(at[toxic], minlength=size)
                held[0, :size] += np.bincount(at[~toxic], minlength=size)
        columns = [np.arange(size + 1), *held]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["feature", "clean", "toxic"])

    counted = sample.select("text", "label").mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature")
    found = counted.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).orderBy("feature").toPandas()
    *in_clean, clean = found["clean"].tolist() or [0]
    *in_toxic, toxic = found["toxic"].tolist() or [0]
    if not clean or not toxic:
        return np.empty(0, np.uint64)
    in_clean, in_toxic = np.array(in_clean), np.array(in_toxic)
    contrast = np.log((in_toxic + 0.5) / (toxic + 1)) - np.log((in_clean + 0.5) / (clean + 1))
    return candidates.features[np.argsort(-contrast * np.sqrt(in_toxic + in_clean), kind="stable")[:MAX_FEATURES]]


def _held(model: Weights, texts: pa.Array) -> pa.Array:
    """For each text the positions of the model's features that it holds."""
    counts, held = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for w in _chunks(texts):
        rows, at = model.present(w)
        counts.append(np.bincount(rows, minlength=len(w.offsets) - 1))
        held.append(at)
    offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(held).astype(np.int32)))


def _swapper(identity_terms: Sequence[Sequence[str]]) -> Callable[[str], str | None]:
    """A function giving a text with other groups' names, or None if it names no group."""
    other = {a: b for row in identity_terms for a, b in zip(row, [*row[1:], row[0]])}
    if not other:
        return lambda text: None
    named = re.compile(rf"\b(?:{'|'.join(map(re.escape, other))})\b", re.IGNORECASE)

    def swap(text: str) -> str | None:
        swapped, n = named.subn(lambda m: other[m[0].lower()], text)
        return swapped if n else None

    return swap


def _fit(features: np.ndarray, rows: pa.Table, swap_penalty: float) -> Weights | None:
    """Logistic regression by gradient steps.

    No weight is negative: however much else a long text holds, it doesn't outweigh abuse.
    """
    label = rows["label"].to_numpy()
    toxic, n = label.sum(), len(label)
    if not 0 < toxic < n:
        return None
    mentions = np.flatnonzero(rows["mentions"].to_numpy())
    own, swapped = _pairs(rows["held"]), _pairs(rows["swapped"])
    importance = np.where(label > 0, TOXIC_WEIGHT, 1.0) / n
    weights, bias = np.zeros(len(features)), 0.0
    first, second = np.zeros((2, len(features) + 1))
    for step in range(1, 301):  # Adam
        score = bias + np.bincount(own[0], weights[own[1]], n)
        error = (_sigmoid(score) - label) * importance
        slope = np.append(np.bincount(own[1], error[own[0]], len(features)) + 1e-5 * weights, error.sum())
        if len(mentions):
            change = np.zeros(n)
            change[mentions] = (score - bias - np.bincount(swapped[0], weights[swapped[1]], n))[mentions]
            change *= 2 * swap_penalty / len(mentions)
            slope[:-1] += np.bincount(own[1], change[own[0]], len(features)) - np.bincount(swapped[1], change[swapped[0]], len(features))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights, bias = np.maximum(weights - move[:-1], 0), bias - move[-1]
    return Weights.of(features, weights, float(bias))


def _pairs(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of every element."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def toxicity_score(spark, model: Weights | None) -> Callable[[Column | str], Column]:
    """A column function from whole texts to a toxicity between 0 and 1.

    Null is scored as the empty text. Without a model every text scores 0.
    """
    if model is None:
        return lambda text: F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(w) for w in _chunks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return score
