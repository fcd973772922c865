"""Packing texts of mixed lengths into padded batches with little padding.

A batch pads its sequences to one length. Dynamic programming over the histogram of all
lengths finds the bucket limits with the least padding in total. Inside a bucket, batches
take as many sequences as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lengths are rounded up to a multiple of this, as accelerators prefer.
STEP = 8
#: Sequences that are numbered together; a larger bucket is dealt out to several such groups.
GROUP_ROWS = 100_000


def best_limits(counts: np.ndarray, n_buckets: int) -> list[int]:
    """Rising bucket limits that need the least padding.

    `counts[i]` sequences have length i, each of which goes to the first limit that
    isn't below it. With fewer lengths than buckets every length gets its own.
    """
    lengths = np.flatnonzero(counts)
    n = np.concatenate([[0], np.cumsum(counts[lengths])])
    # best[j]: least padded total of the shortest j lengths, with one more bucket each time
    best, choices = np.where(np.arange(len(n)) == 0, 0.0, np.inf), []
    for _ in range(min(n_buckets, len(lengths))):
        total, choice = np.full(len(n), np.inf), np.zeros(len(n), int)
        total[0] = 0
        for j in range(1, len(n)):
            padded = best[:j] + (n[j] - n[:j]) * float(lengths[j - 1])
            choice[j] = np.argmin(padded)
            total[j] = padded[choice[j]]
        best = total
        choices.append(choice)
    limits, j = [], len(lengths)
    for choice in reversed(choices):
        if j:
            limits.append(int(lengths[j - 1]))
            j = choice[j]
    return limits[::-1]


def pack(
    docs: DataFrame, n_tokens: Column, max_length: int = 8192, n_buckets: int = 16, batch_tokens: int = 131_072
) -> DataFrame:
    """Assign every token of every document to a place in a batch.

    `n_tokens` gives a document's length, with its end token; null and less than 1 count
    as 1. Longer documents than `max_length` become several sequences. Returns a row for
    each sequence: doc_id, start (its first token in the document), n_tokens,
    padded_length, batch_id and position in the batch. Repeated rows are packed as often
    as they occur. An empty table gives an empty result.
    """
    n = F.greatest(n_tokens.cast("long"), F.lit(1))
    sequences = docs.select("doc_id", F.coalesce(n, F.lit(1)).alias("total")).select(
        "doc_id", "total", F.explode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(max_length))).alias("start")
    ).select("doc_id", "start", F.least(F.col("total") - F.col("start"), F.lit(max_length)).alias("n_tokens"))
    rounded = (F.ceil(F.col("n_tokens") / STEP) * STEP).cast("int")
    # At most max_length / STEP rows, however many documents there are.
    found = sequences.groupBy(rounded.alias("length")).count().collect()
    counts = np.zeros(max_length + STEP + 1, int)
    for row in found:
        counts[row["length"]] = row["count"]
    limits = best_limits(counts, n_buckets)
    if not limits:
        limits = [max_length]
    bucket = F.coalesce(*[F.when(rounded <= limit, F.lit(limit)) for limit in limits])
    sizes = np.diff([0, *(counts[: limit + 1].sum() for limit in limits)])
    groups = F.element_at(F.create_map(*[F.lit(int(x)) for limit, size in zip(limits, sizes) for x in (limit, -(-size // GROUP_ROWS) or 1)]), F.col("padded_length"))
    numbered = Window.partitionBy("padded_length", "part").orderBy("doc_id", "start")
    capacity = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_length")), F.lit(1))
    return (
        sequences.withColumn("padded_length", bucket)
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), groups))
        .withColumn("number", F.row_number().over(numbered) - 1)
        .select(
            "doc_id", "start", "n_tokens", "padded_length",
            F.concat_ws("-", "padded_length", "part", F.floor(F.col("number") / capacity)).alias("batch_id"),
            (F.col("number") % capacity).cast("int").alias("position"),
        )
    )
