"""A bounded sample of labelled documents for fitting classifiers, and the fold kept out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the fifth of all ids that no classifier learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id, F.lit(""))) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Texts and labels (0 or 1) of at most `max_rows` labelled ids outside the held-out fifth.

    The ids are those with the smallest hashes, so every run takes the same ones. Null
    ids and labels are left out; an id labelled both ways counts as 1. The sampled ids
    are few enough to be sent to every executor.
    """
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
