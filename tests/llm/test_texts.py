"""Text operators against plain Python versions, on small made-up texts with odd rows among them."""

import math
import os
import random
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callspark.llm import full_text_index, jobs, packing, quality, repeated_passages, sentencepieces, token_files, toxicity, words
from callspark.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, row string, component long"


@pytest.fixture(scope="module")
def texts():
    """Random texts, copies with some words changed, shared passages, and odd ones."""
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 5)))
    made = [" ".join(word() for _ in range(r.randint(0, 150))) for _ in range(60)]
    for text in made[:25]:
        for changes in (0, 1, 3):
            words = text.split(" ")
            for _ in range(changes):
                words[r.randrange(len(words))] = word()
            made.append("\n".join(words))
    made += [f"{made[i]} {made[3]} {made[i + 1]}" for i in range(30, 36)]
    return [*made, None, "", " \t ", "one", "one", "Two words", "again " * 400, "over and again " * 60]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns `row` and `component` clash with names that the operators use inside.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, one in enumerate(sets):
            for j, other in enumerate(sets):
                if one and 100 * len(one & other) >= 85 * len(one | other):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: r for r in near_duplicates(docs, n_words=3, percent=85).collect()}
    assert [found[i].component_id for i in range(len(sets))] == group
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


@pytest.mark.parametrize("tile_rows", [4096, 150])
def test_near_duplicates_in_a_crowd_just_below_the_similarity(spark, monkeypatch, tile_rows):
    module = sys.modules[near_duplicates.__module__]
    monkeypatch.setattr(module, "TILE_ROWS", tile_rows, raising=False)
    monkeypatch.setattr(module, "NEIGHBOURS", 1)  # a crowd far larger than what is compared at first
    r = random.Random(6)

    def changed(words, n):
        words = list(words)
        for i in r.sample(range(len(words)), n):
            words[i] = f"w{r.randrange(10**9)}"
        return words

    template = changed([""] * 200, 200)
    crowd = [changed(template, 7) for _ in range(500)]
    crowd += [changed(words, 4) for words in crowd[:60]]
    crowd += [changed(crowd[99], 1) for _ in range(200)]
    sets = [{tuple(w[i : i + 3]) for i in range(198)} for w in crowd]
    group = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(one & sets[j]) >= 85 * len(one | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(crowd)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, n_words=3, percent=85).collect()}
    assert [found[i] for i in range(len(sets))] == group


@pytest.mark.parametrize("in_one_index", [20_000, 5])
def test_repeated_passages_match_a_count_of_all_windows(docs, texts, monkeypatch, in_one_index):
    monkeypatch.setattr(repeated_passages, "INDEX_STRETCHES", in_one_index)
    length = 12
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    expected = []
    for w in words:
        gone = {k for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for k in range(i, i + length)}
        expected.append(([x for i, x in enumerate(w) if i not in gone], len(gone)))
    left = repeated_passages.without_repeats(docs, length)
    assert left.columns == [*docs.columns, "repeats"]
    found = {r.doc_id: r for r in left.collect()}
    assert [((found[i].text or "").split(), found[i].repeats.n_removed) for i in range(len(words))] == expected
    assert found[texts.index(None)].text is None


def test_full_text_index_finds_the_longest_repeated_run():
    text = np.append(np.random.default_rng(1).integers(1, 4, 300), 0)
    index = full_text_index.FullTextIndex(text, 3, 32)
    ends = np.arange(20, 300)
    found = index.leftmost(text, ends, ends - 20, np.ones(len(ends), int))
    runs = lambda run: sum((text[i : i + len(run)] == run).all() for i in range(300 - len(run) + 1))
    for end, start in zip(ends, found):
        assert start == end or runs(text[start:end]) > 1
        assert start == end - 20 or runs(text[start - 1 : end]) == 1


def test_batches_hold_every_token_once(docs):
    rows = packing.pack(docs, F.length("text"), max_length=100, batch_tokens=400).collect()
    lengths = {r.doc_id: max(1, r.n or 0) for r in docs.select("doc_id", F.length("text").alias("n")).collect()}
    totals = Counter()
    for r in rows:
        totals[r.doc_id] += r.n_tokens
    assert totals == lengths
    places = Counter(r.batch_id for r in rows)
    assert all(r.n_tokens <= r.padded_length and places[r.batch_id] * r.padded_length <= 400 for r in rows)
    assert len({(r.batch_id, r.position) for r in rows}) == len(rows)


def test_bucket_limits_leave_the_least_padding():
    counts = np.array([0, 5, 1, 0, 7, 2, 0, 1, 3])
    padding = lambda limits: sum(n * (min((x for x in limits if x >= i), default=math.inf)) for i, n in enumerate(counts) if n)
    best = min(padding((a, b, 8)) for a in range(1, 8) for b in range(a + 1, 8))
    assert padding(packing.best_limits(counts, 3)) == best


@pytest.mark.parametrize(
    "fit, score, label, least",
    [(quality.fit_quality, quality.quality_score, "quality", 0.3), (toxicity.fit_toxicity, toxicity.toxicity_score, "toxic", 0.5)],
)
def test_classifiers_on_held_out_documents(spark, tables, fit, score, label, least):
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    scored = docs.select("doc_id", score(spark, fit(docs, labels))("text").alias("score"))
    held = scored.join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).where(F.col(label).isNotNull())
    right = held.select(F.avg(((F.col("score") >= least).cast("int") == F.col(label)).cast("int"))).first()[0]
    assert right >= 0.93
    odd = spark.createDataFrame([(None,), ("",), ("word " * 50_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(score(spark, fit(docs, labels))("text")).collect())
    assert fit(docs.limit(0), labels) is None


def test_pieces_equal_the_library(spark, docs, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    model_file = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(model_file):
        pytest.skip("TOKENIZER_DIR names no folder with this vocabulary")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encode, decode = sentencepieces.encoder(spark, model_file), sentencepieces.decoder(spark, model_file)
    for r in docs.select("doc_id", encode("text").alias("ids")).select("*", decode("ids").alias("back")).collect():
        ids = model.encode(texts[r.doc_id] or "", add_eos=True)
        assert (r.ids, r.back) == (ids, model.decode(ids))


def test_texts_are_encoded_once(spark, tables):
    if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")):
        pytest.skip("TOKENIZER_DIR names no folder with this vocabulary")
    plan = jobs.token_digests(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("encode(text") == 1


@pytest.mark.parametrize("block", [1, 10, 1 << 21])
def test_token_counts_across_blocks(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", block)
    r = np.random.default_rng(2)
    lengths = [0, 1, 25, 3, 0, 0, 9, 10, 70]
    tokens = np.concatenate([np.append(r.integers(1, 60_000, n), 0) for n in lengths]).astype("<u2").tobytes()
    (tmp_path / "closed.bin").write_bytes(tokens)
    (tmp_path / "open.bin").write_bytes(tokens[:-2])  # the last document has no end id
    (tmp_path / "odd.bin").write_bytes(tokens + b"x")  # half a token too many
    (tmp_path / "short.bin").write_bytes(b"x")
    (tmp_path / "empty.bin").write_bytes(b"")
    starts = np.cumsum([0, *(n + 1 for n in lengths[:-1])]).tolist()
    found = {}
    for x in token_files.document_token_counts(spark, str(tmp_path), end_id=0).orderBy("file", "number").collect():
        found.setdefault(os.path.basename(x.file), []).append((x.number, x.start, x.n_tokens))
    assert found == dict.fromkeys(["closed.bin", "odd.bin", "open.bin"], list(zip(range(len(lengths)), starts, lengths)))


def test_storage_names_that_pyarrow_knows():
    assert token_files.arrow_uri("s3a://bucket/s3a:x") == "s3://bucket/s3a:x"
    assert token_files.arrow_uri("file:/data/x") == "file:/data/x"


def test_long_texts_hash_alike_in_pieces(monkeypatch):
    column = pa.array(["Some words of différent lengths, and one-that-is-longer-than-a-piece " * 3, None, "", " x "])

    def hashes():
        words._power_tables.cache_clear()
        found = np.concatenate([w.hashes for w in words.hashed_words(column)])
        return found, words.span_hashes(found, np.arange(14), np.arange(14) + 8)

    whole = hashes()
    for size in (4, 16):
        monkeypatch.setattr(words, "CHUNK_BYTES", size)
        assert all((a == b).all() for a, b in zip(whole, hashes()))
    monkeypatch.undo()
    words._power_tables.cache_clear()


def test_a_group_that_is_often_insulted_is_not_toxic_by_itself(spark):
    # Made-up labelled sentences: most that name immigrants are abusive, those that name citizens are not.
    r = random.Random(3)
    fill = lambda n: " ".join(r.choice("the a town market street harvest music opened near with their new".split()) for _ in range(n))
    rows = []
    for i in range(600):
        group, insult = ("immigrants", "idiots") if i % 3 == 0 else ("citizens", "") if i % 3 == 1 else ("", r.choice(["idiots", "", "", ""]))
        rows.append((i, f"{fill(6)} {group} {fill(3)} {insult} {fill(4)}", int(bool(insult))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = spark.createDataFrame([(f"{fill(5)} immigrants {fill(7)}",) for _ in range(12)], "text string")

    def mean(penalty):
        model = toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text"), swap_penalty=penalty)
        return neutral.select(F.avg(toxicity.toxicity_score(spark, model)("text"))).first()[0]

    without, with_penalty = mean(0.0), mean(toxicity.SWAP_PENALTY)
    assert with_penalty < 0.5 * without


def test_a_long_text_does_not_hide_abuse(spark):
    # Made-up sentences with mild insults, and longer ones without.
    r = random.Random(9)
    plain = lambda n: " ".join(r.choice(["tree", "river", "stone", "cloud", "bread", "window", "paper", "garden"]) for _ in range(n))
    rows = [(i, f"{plain(5)} you clown {plain(4)} idiot" if i % 4 == 0 else plain(60), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.toxicity_score(spark, toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text")))
    new = spark.createDataFrame([(f"{plain(3000)} idiot clown {plain(3000)}",), (plain(6000),)], "text string")
    abusive, clean = (x[0] for x in new.select(score("text")).collect())
    assert abusive > 0.5 > clean
