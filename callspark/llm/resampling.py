"""Drawing documents that resemble a target text collection (importance resampling).

Documents and target texts are described by how often their n-grams fall into a fixed
number of hashed buckets. A bucket's gain is the log-ratio of its share of the target to
its share of the documents. A document's weight is its mean gain. Adding Gumbel noise to
the weights and taking the highest sums draws documents without replacement, with
probabilities that follow the weights.

The bucket counts are summed in tasks before they are shuffled, and only the gains, one
for each bucket, are sent to the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callspark.llm.components import stored
from callspark.llm.ngram_table import occurrences

#: Bytes between words: everything in ASCII but digits and letters.
NOT_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Gains and scores are whole numbers of so many parts of a natural logarithm's unit.
SCALE = 1000


def bucket_counts(texts: DataFrame, column: str, longest: int, n_buckets: int) -> DataFrame:
    """How many n-grams of all texts fall into each bucket: columns bucket and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for found in occurrences(batch.column(0), NOT_WORDS, longest, n_buckets):
                np.add.at(total, found.buckets, found.counts)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    return texts.select(column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, column: str, longest: int, n_buckets: int) -> np.ndarray:
    """Each bucket's gain, with one count added to every bucket of both sides."""
    counts = np.zeros((2, n_buckets), np.int64)
    for side, texts in enumerate((docs, target)):
        found = bucket_counts(texts, column, longest, n_buckets).toPandas()  # one row for each bucket at most
        counts[side, found["bucket"].to_numpy(int)] = found["n"]
    (all_docs, all_target), pairs = counts.sum(1).tolist(), counts.T.tolist()
    ratios = (float(t + 1) * (all_docs + n_buckets) / (float(s + 1) * (all_target + n_buckets)) for s, t in pairs)
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios])


def noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise that depends on a document's id and the seed only; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-SCALE * F.log(-F.log(share)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    n_buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 0,
    column: str = "text",
) -> DataFrame:
    """Weigh all documents by their likeness to the target and draw `percent` % of them.

    Only documents of at least `min_words` words can be drawn. N-grams are runs of 1 to
    `longest` words (digits, letters and all characters beyond ASCII), with A to Z
    lower-cased. Returns for each row doc_id, n_features (its n-grams), weight, score
    (weight and noise) and rank, from 1 in the order drawn and null if not drawn; ties go
    to the smaller doc_id, and a null doc_id comes last. Null and empty texts have no
    n-grams and the weight 0. Repeated rows are drawn one by one. An empty target makes
    all buckets' gains follow the documents alone; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bucket_gains(docs, target, column, longest, n_buckets))

    @F.arrow_udf("struct<words: long, features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        words, features, total = np.zeros((3, len(texts)), np.int64)
        for found in occurrences(texts, NOT_WORDS, longest, n_buckets):
            gains = shared.value[found.buckets][found.slots]
            edges = np.flatnonzero(np.diff(found.rows, prepend=-1))
            for values, out in ((gains, total), (np.ones(len(gains), np.int64), features)):
                np.add.at(out, found.rows[edges], np.add.reduceat(values, edges))
            words += np.bincount(found.word_rows, minlength=len(texts))
        weights = total // np.maximum(features, 1)
        return pa.StructArray.from_arrays([pa.array(words), pa.array(features), pa.array(weights)], ["words", "features", "weight"])

    found = docs.select("doc_id", weigh(column).alias("found"))
    scored = stored(
        found.select(
            "doc_id",
            F.col("found.features").alias("n_features"),
            "found.weight",
            (F.col("found.weight") + noise("doc_id", seed)).alias("score"),
            (F.col("found.words") >= min_words).alias("drawable"),
        ),
        "weights",
    )
    # Scores are whole numbers within the range of a logarithm, so there are few distinct
    # ones. Their counts give every score its first rank; ties are ranked apart from each other.
    sizes = scored.where("drawable").groupBy("score").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    quota = sizes.agg(F.floor(F.coalesce(F.sum("n"), F.lit(0)) * percent / 100)).scalar()
    firsts = sizes.select(F.lit(True).alias("drawable"), "score", before.alias("before"), quota.alias("quota"))
    place = F.row_number().over(Window.partitionBy("drawable", "score").orderBy(F.col("doc_id").asc_nulls_last()))
    rank = (F.col("before") + place).cast("long")
    return (
        scored.join(firsts, ["drawable", "score"], "left")
        .withColumn("rank", rank)
        .select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= F.col("quota"), F.col("rank")).alias("rank"))
    )
