"""The stages from raw documents to batches, each on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [f"word{i}" for i in range(5_000)]


@pytest.fixture(scope="module")
def columns(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet").schema


def _documents(spark, columns, rows):
    made = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text"))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in columns if f.name not in made.columns]
    return made.select("*", *missing).select(*(F.col(f.name).cast(f.dataType) for f in columns))


def _text(r, n):
    return " ".join(r.choice(WORDS) for _ in range(n))


def test_one_of_each_group_of_copies_stays_whatever_its_id(spark, columns, tables):
    r = random.Random(1)
    one, two, three, four = (_text(r, 200) for _ in range(4))
    rows = [(7, one), (3, f"{one} end"), (None, f"{one} other end")]
    rows += [(None, two), (None, f"{two} end"), (None, f"{two} other end")]  # copies without ids
    rows += [(9, three), (9, f"{three} end"), (9, four)]  # one id for two copies and another text
    rows += [(20, None), (21, ""), (22, "short"), (22, "short")]
    docs = _documents(spark, columns, rows)
    left = corpus_pipeline.drop_copies(spark, docs, tables)
    assert left.columns == docs.columns
    kept = [(x.doc_id, x.text) for x in left.collect()]
    assert [k for k in kept if one in (k[1] or "")] == [(3, f"{one} end")]
    assert sum(two in (k[1] or "") for k in kept) == 1
    assert sum(three in (k[1] or "") for k in kept) == 1
    assert {(9, four), (20, None), (21, ""), (22, "short")} <= set(kept) and len(kept) == 7


def test_shared_passages_go_and_documents_stay(spark, columns, tables):
    r = random.Random(2)
    shared = _text(r, 60)
    begins, ends = [_text(r, 40) for _ in range(5)], [_text(r, 40) for _ in range(5)]
    docs = _documents(spark, columns, [*((i, f"{b} {shared} {e}") for i, (b, e) in enumerate(zip(begins, ends))), (9, None)])
    left = corpus_pipeline.drop_passages(spark, docs, tables)
    assert left.columns == docs.columns
    found = {x.doc_id: x for x in left.collect()}
    assert all(found[i].text.split() == f"{b} {e}".split() for i, (b, e) in enumerate(zip(begins, ends)))
    assert all(x.n_chars == (len(x.text) if x.text is not None else None) for x in found.values())


@pytest.mark.parametrize(
    "stage, label, wrong",
    [(corpus_pipeline.drop_toxic, "toxic", 1), (corpus_pipeline.drop_poor, "quality", 0)],
)
def test_rejected_documents_go_and_clean_ones_stay(spark, tables, stage, label, wrong):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", label).where(F.col(label).isNotNull())
    left = stage(spark, docs, tables).select("doc_id", F.lit(1).alias("stays")).distinct()
    seen = labels.join(docs.select("doc_id").distinct(), "doc_id").join(left, "doc_id", "left")
    share = {x[label]: x.share for x in seen.groupBy(label).agg(F.avg(F.coalesce("stays", F.lit(0))).alias("share")).collect()}
    assert share[wrong] <= 0.35 and share[1 - wrong] >= 0.95


def test_all_stages_in_a_row(spark, tables):
    batches = corpus_pipeline.run(spark, tables)
    assert batches.select("batch_id", "position").distinct().count() == batches.count() > 0
    assert batches.where("n_tokens > padded_length").count() == 0
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "quality", "near_duplicates", "repeated_passages", "packing"]
