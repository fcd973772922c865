"""The named jobs over the document, page and embedding tables of a folder.

Each takes the session and the folder of Parquet tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callspark.functions.once import computed_once
from callspark.llm import packing, quality, sentencepieces, toxicity
from callspark.llm.class_scores import class_scores
from callspark.llm.example_pages import example_pages
from callspark.llm.labelled import held_out
from callspark.llm.main_text import fit_main_text, main_text
from callspark.llm.near_duplicates import near_duplicates
from callspark.llm.nearest import nearest
from callspark.llm.repeated_passages import without_repeats
from callspark.llm.resampling import resample
from callspark.llm.similar_vectors import similar_vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, and whether it is kept at 0.3."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, _table(spark, tables_dir, "labels"))
    score = quality.quality_score(spark, model)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, and whether it is rejected at 0.5."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels"))
    score = toxicity.toxicity_score(spark, model)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of SentencePiece ids, and digests of the ids and of their decoded text.

    The model file is `piece_bpe_32k.model` in the folder that TOKENIZER_DIR names.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode, decode = sentencepieces.encoder(spark, model_file), sentencepieces.decoder(spark, model_file)
    encoded = computed_once(_table(spark, tables_dir, "documents"), {"ids": encode("text")})
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in padded batches for a byte-level model (a byte is a token)."""
    return packing.pack(_table(spark, tables_dir, "documents"), F.octet_length("text") + 1)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word runs, with one of each kept."""
    return near_duplicates(_table(spark, tables_dir, "documents"), n_words=3, percent=85)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equally labelled embeddings that are linked by a cosine of 0.93 or more."""
    return similar_vectors(_table(spark, tables_dir, "embeddings"))


def passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur twice."""
    left = without_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"), length=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page, without menus, adverts, comments and other side matter."""
    text = main_text(fit_main_text(example_pages()))
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents drawn for their likeness to the benchmark's texts, by single words."""
    return resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), longest=1, seed=2024)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is under a class model learnt from nine tenths of them."""
    docs = _table(spark, tables_dir, "documents")
    learns = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 != 0
    return class_scores(docs, learns).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
