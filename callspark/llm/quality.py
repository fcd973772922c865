"""A quality classifier: kernel ridge regression on document statistics, calibrated.

Each text gives a few statistics (lengths, shares of character kinds, repetition). Random
Fourier features of these approximate a Gaussian kernel. Every partition of the labelled
sample sums its part of the normal equations, and their total gives the ridge weights.
Isotonic regression then turns raw scores into the probability of label 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callspark.llm.labelled import labelled_sample
from callspark.llm.words import Words, hashed_words

#: Labelled documents that the model is fitted on, at most.
MAX_TRAINING_ROWS = 40_000
N_FOURIER = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
#: Partitions that the sample is summed in, each of which sends one matrix to the driver.
SUM_PARTITIONS = 12

_KINDS = ("upper", "letter", "digit", "stop", "space", "line", "symbol", "beyond")
_KIND = np.full(256, _KINDS.index("symbol"), np.uint8)
_KIND[128:] = _KINDS.index("beyond")
for _name, _characters in {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "letter": "abcdefghijklmnopqrstuvwxyz",
    "digit": "0123456789",
    "stop": ".,;:?'\"-()",
    "space": " \t\r\x0b\x0c",
    "line": "\n",
}.items():
    _KIND[[ord(c) for c in _characters]] = _KINDS.index(_name)


def _statistics(w: Words) -> np.ndarray:
    """One row of statistics for each text of the chunk; all zero without text."""
    rows, counts = len(w.offsets) - 1, np.diff(w.bounds)
    row_of_byte = np.repeat(np.arange(rows), np.diff(w.offsets))
    kinds = np.bincount(row_of_byte * 8 + _KIND[w.data], minlength=rows * 8).reshape(rows, 8)
    row = np.repeat(np.arange(rows), counts)

    def per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(row, values, rows) / np.maximum(counts, 1)

    again = np.zeros(len(row), bool)
    again[1:] = (w.hashes[1:] == w.hashes[:-1]) & (row[1:] == row[:-1])
    order = np.lexsort((w.hashes, row)) if len(row) else np.empty(0, np.int64)
    new = np.ones(len(row), bool)
    new[1:] = (w.hashes[order][1:] != w.hashes[order][:-1]) | (row[1:] != row[:-1])
    lengths = w.ends - w.starts
    distinct = np.bincount(row, new, rows)
    return np.column_stack([
        np.log1p(counts) / 2,
        np.minimum(per_word(lengths), 30) / 4,
        np.minimum(kinds / np.maximum(kinds.sum(1, keepdims=True), 1) * 8, 4),
        per_word(again) * 4,
        np.log1p(counts) - np.log1p(distinct),
        per_word(lengths == 1) * 4,
    ])


def statistics(texts: pa.Array) -> pa.Array:
    """The statistics of whole texts; null counts as empty."""
    parts = [_statistics(w) for w in hashed_words(texts)]
    values = np.concatenate(parts) if parts else np.empty((0, 1))
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


class QualityModel(NamedTuple):
    """Standardised statistics, Fourier frequencies, ridge weights and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # rising
    share: np.ndarray  # of label 1 at each raw score

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos((x - self.mean) / self.scale @ self.frequencies + self.phases)
        return np.column_stack([waves * np.sqrt(2 / waves.shape[1]), np.ones(len(x))])

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.features(x) @ self.weights, self.raw, self.share)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def isotonic(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising shares of label 1 by raw score: neighbours that fall are pooled."""
    order = np.argsort(raw, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, rows, sum of raw scores
    for score, label in zip(raw[order], labels[order]):
        blocks.append([label, 1, score])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    total = np.array(blocks)
    return total[:, 2] / total[:, 1], total[:, 0] / total[:, 1]


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel | None:
    """Fit on a bounded sample of labelled documents; None if it lacks one of the labels."""
    sample = labelled_sample(docs, labels, "quality", max_rows)
    rows = sample.select(F.arrow_udf(statistics, "array<double>")("text").alias("x"), "label").repartition(SUM_PARTITIONS).persist()
    try:
        return _fit(rows)
    finally:
        rows.unpersist()


def _fit(rows: DataFrame) -> QualityModel | None:
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0))
                y = batch.column(1).to_numpy()
                yield _packed([len(x), y.sum()], x.sum(0), (x * x).sum(0))

    sums = _total(rows, moments)
    if sums is None or not 0 < sums[1] < sums[0]:
        return None
    n, width = sums[0], (len(sums) - 2) // 2
    mean = sums[2 : 2 + width] / n
    scale = np.sqrt(np.maximum(sums[2 + width :] / n - mean**2, 0)) + 1e-3
    random = np.random.default_rng(5)
    model = QualityModel(
        mean, scale, random.normal(size=(width, N_FOURIER)) / KERNEL_WIDTH, random.uniform(0, 2 * np.pi, N_FOURIER),
        np.zeros(N_FOURIER + 1), np.zeros(1), np.zeros(1),
    )

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = right = 0
        for batch in batches:
            z = model.features(_matrix(batch.column(0)))
            left, right = left + z.T @ z, right + z.T @ batch.column(1).to_numpy()
        if np.ndim(left):
            yield _packed(left.ravel(), right)

    sums = _total(rows, equations)
    size = N_FOURIER + 1
    weights = np.linalg.solve(sums[: size * size].reshape(size, size) + RIDGE * n / size * np.eye(size), sums[size * size :])
    model = model._replace(weights=weights)

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.features(_matrix(batch.column(0))) @ weights
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column(1)], ["raw", "label"])

    pairs = rows.mapInArrow(raw_scores, "raw double, label double").toPandas()
    raw, share = isotonic(pairs["raw"].to_numpy(), pairs["label"].to_numpy())
    return model._replace(raw=raw, share=share)


def _packed(*parts: object) -> pa.RecordBatch:
    values = np.concatenate([np.asarray(p, float) for p in parts])
    return pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], ["sums"])


def _total(rows: DataFrame, sums: Callable) -> np.ndarray | None:
    """What the partitions' sums come to; there are few, as the sample is bounded."""
    found = rows.mapInArrow(sums, "sums binary").collect()
    return np.sum([np.frombuffer(r.sums) for r in found], axis=0) if found else None


def quality_score(spark, model: QualityModel | None) -> Callable[[Column | str], Column]:
    """A column function from whole texts to the probability of label 1.

    Null is scored as the empty text. Without a model every text scores 1.
    """
    if model is None:
        return lambda text: F.lit(1.0)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(_statistics(w)) for w in hashed_words(texts)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return score
