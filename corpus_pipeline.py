"""From raw documents to padded training batches, in five stages.

Toxic and poor documents go, then near copies, then passages that many documents share.
What is left is packed into batches. Each stage is written to the shared scratch folder
before the next one starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callspark.llm import packing, quality, toxicity
from callspark.llm.components import stored
from callspark.llm.near_duplicates import near_duplicates
from callspark.llm.repeated_passages import without_repeats


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose toxicity is below 0.5; empty ones stay."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(spark, model)("text") < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are of good quality with a probability of 0.3 or more."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality.quality_score(spark, model)("text") >= 0.3)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word runs.

    Documents are told apart by id and text. So of near copies whose ids are missing or
    the same, one stays too; a missing id comes after all others. Of rows repeated as a
    whole, one stays. Different texts under one id all stay.
    """
    text_key = F.xxhash64("text")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("kept_id"), text_key.alias("kept_text"))
    kept = near_duplicates(docs.select(row.alias("doc_id"), "text")).where("kept").select("doc_id.*")
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (text_key == F.col("kept_text"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the passages of 50 words or more that occur more than once."""
    left = without_repeats(docs).drop("repeats")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's place in padded batches for a byte-level model."""
    return packing.pack(docs, F.octet_length("text") + 1)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("repeated_passages", drop_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed batches."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
