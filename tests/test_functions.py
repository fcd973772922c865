"""Unit vectors for the column functions and scorers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from callspark.functions import scoring
from callspark.functions.durations import duration_from_length, duration_from_words, word_count
from callspark.functions.scoring import _alternation, analyze_sentiment, detect_conversion, extract_upsell
from callspark.functions.text import clean_text, even_spacing, normalize_agent_name, strip_whitespace
from callspark.functions.timestamps import format_landing_timestamp, parse_timestamp
from callspark.operators import validate
from callspark.plans import load
from callspark.rules import DEFAULT_RULES, ScoringRules


# Transcript snippets, names and times below are made up for the tests.


def _one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


CLEAN_CASES = [
    ("  a \t\n b  ", "a b"),
    ("a \x00 b", "a  b"),
    ("a\x1cb\xa0c", "a b c"),
    ("I’m in", "I’m in"),
    ("\x00", ""),
    (None, ""),
    ("", ""),
    ("x y\u0085z　", "x y z"),
    ("\t\x07 lead", "lead"),
]


def test_clean_text(spark):
    got = _one_column(spark, [c[0] for c in CLEAN_CASES], clean_text)
    assert got == [c[1] for c in CLEAN_CASES]


NAME_CASES = [
    ("  aNN   lee ", "Ann Lee"),
    ("mary-jane o'BRIEN", "Mary-jane O'brien"),
    ("a \x00 b", "A B"),
    ("", "Unknown Agent"),
    (None, "Unknown Agent"),
    ("   ", ""),
    ("élan\tMARÍA", "Élan María"),
]


def test_normalize_agent_name(spark):
    got = _one_column(spark, [c[0] for c in NAME_CASES], normalize_agent_name)
    assert got == [c[1] for c in NAME_CASES]


def test_strip_whitespace(spark):
    got = _one_column(spark, ["  C1  ", " ", "C 2", None], strip_whitespace)
    assert got == ["C1", "", "C 2", None]


TIMESTAMP_CASES = [
    ("2024-03-05T09:07:01", "2024-03-05 09:07:01"),
    ("2024-03-05 09:07:01.5", "2024-03-05 09:07:01.5"),
    ("2024-3-5 9:7:1", "2024-03-05 09:07:01"),
    ("2024-03-05t09:07:01", "2024-03-05 09:07:01"),
    ("2024-03-05 \t 09:07:01", "2024-03-05 09:07:01"),
    ("2024-03-05T09:07:01.1234567", None),
    ("2024-03-05T09:07:01Z", None),
    ("2024-03-05", None),
    (" 2024-03-05 09:07:01", None),
    ("2024-03-05 09:07:01\n", None),
    ("2024-02-30 00:00:00", None),
    ("2024-06-31 10:15:00", None),
    ("2024-03-05 24:00:00", None),
    ("05-03-2024 09:07:01", None),
    ("0000-01-01 00:00:00", None),
    ("", None),
    (None, None),
]


def test_parse_timestamp(spark):
    got = _one_column(
        spark, [c[0] for c in TIMESTAMP_CASES], lambda c: parse_timestamp(c).cast("string")
    )
    assert got == [c[1] for c in TIMESTAMP_CASES]


def test_format_landing_timestamp(spark):
    df = spark.sql(
        "select * from values (timestamp_ntz'2024-03-05 09:07:01'),"
        " (timestamp_ntz'2024-03-05 09:07:01.25') as t(ts)"
    )
    got = [r[0] for r in df.select(format_landing_timestamp(F.col("ts"))).collect()]
    assert sorted(got) == ["2024-03-05T09:07:01", "2024-03-05T09:07:01.250000"]


def test_durations(spark):
    words = _one_column(spark, [1, 25, 150, 475, 0], duration_from_words, "int")
    assert words == [0, 13, 78, 246, 0]
    chars = _one_column(spark, [12, 100, 750], duration_from_length, "int")
    assert chars == [0, 9, 72]


CONVERSION_CASES = [
    ("Sign me up", (True, "sign me up", 0.7)),
    ("ok. count me in", (True, "count me in", 0.78)),
    ("\U0001F600 go ahead", (True, "go ahead", 0.76)),
    ("Yes, book it. Then schedule more.", (True, "yes, book it. then schedule", 0.7)),
    ("I'm inquiring", (True, "i'm in", 0.7)),
    ("I want to cancel", (True, "i want to", 0.7)),
    ("I'd like to move forward", (False, None, 0.0)),
    ("I’m ready", (False, None, 0.0)),
    ("", (False, None, 0.0)),
    (None, (False, None, 0.0)),
    ("yes\nbook", (False, None, 0.0)),
    ("let's get started", (True, "let's get started", 0.7)),
]


def test_detect_conversion(spark):
    df = spark.createDataFrame(
        [(i, c[0]) for i, c in enumerate(CONVERSION_CASES)], "i int, transcript_text string"
    )
    rows = detect_conversion(df).orderBy("i").collect()
    for row, (_, expected) in zip(rows, CONVERSION_CASES):
        assert (row.is_conversion, row.conversion_phrase) == expected[:2]
        assert row.conversion_confidence == pytest.approx(expected[2], abs=1e-6)


UPSELL_CASES = [
    ("the premium package for $1,250.50", (True, Decimal("1250.50"), "Premium Package")),
    ("Add the extended warranty for $25", (True, Decimal("25.00"), "Add The")),
    ("Order 7: add the plan for $30", (True, Decimal("7.00"), "Add The")),
    ("premium plan at $12.5", (True, Decimal("12.00"), "Premium Plan")),
    ("pro tier for $0", (True, Decimal("0.00"), "Pro Tier")),
    ("pro plan" + " " * 98 + "1234", (True, Decimal("12.00"), "Pro Plan")),
    ("1234" + " " * 98 + "pro plan", (True, Decimal("34.00"), "Pro Plan")),
    ("premium plan, no price", (False, Decimal("0.00"), None)),
    ("I want the premium features for $60", (False, Decimal("0.00"), None)),
    ("PRO\t\tPLAN for 99.99", (True, Decimal("99.99"), "Pro Plan")),
    (None, (False, Decimal("0.00"), None)),
]


def test_extract_upsell(spark):
    df = spark.createDataFrame(
        [(i, c[0]) for i, c in enumerate(UPSELL_CASES)], "i int, transcript_text string"
    )
    rows = extract_upsell(df).orderBy("i").collect()
    got = [(r.has_upsell, r.upsell_amount, r.upsell_product) for r in rows]
    assert got == [c[1] for c in UPSELL_CASES]
    assert not any(r.amount_overflow for r in rows)


def test_upsell_overflow(spark):
    df = spark.createDataFrame(
        [(1, "add the line 5551234567"), (2, "add the line 99999999.99"), (3, "add the line 100000000")],
        "i int, transcript_text string",
    )
    rows = extract_upsell(df).orderBy("i").collect()
    assert [r.amount_overflow for r in rows] == [True, False, True]
    assert rows[0].upsell_amount == Decimal("5551234567.00")


SENTIMENT_CASES = [
    ("hello there", ("neutral", Decimal("0.50"), 0, 0)),
    ("great", ("positive", Decimal("0.05"), 1, 0)),
    ("not very happy", ("negative", Decimal("0.05"), 0, 1)),
    ("not at all happy", ("positive", Decimal("0.05"), 1, 0)),
    ("happy or not", ("positive", Decimal("0.05"), 1, 0)),
    ("never bad", ("positive", Decimal("0.05"), 1, 0)),
    ("not not happy", ("negative", Decimal("0.05"), 0, 1)),
    ("don't love it", ("positive", Decimal("0.05"), 1, 0)),
    ("No. Great", ("negative", Decimal("0.05"), 0, 1)),
    ("great great great bad bad", ("neutral", Decimal("0.25"), 3, 2)),
    ("awful " * 21, ("negative", Decimal("1.00"), 0, 21)),
    ("greatness sehr_happy café happy", ("positive", Decimal("0.05"), 1, 0)),
    (None, ("neutral", Decimal("0.50"), 0, 0)),
    ("", ("neutral", Decimal("0.50"), 0, 0)),
]


def test_analyze_sentiment(spark):
    df = spark.createDataFrame(
        [(i, c[0]) for i, c in enumerate(SENTIMENT_CASES)], "i int, transcript_text string"
    )
    rows = analyze_sentiment(df).orderBy("i").collect()
    got = [
        (r.sentiment_score, r.sentiment_confidence, r.positive_keywords_count, r.negative_keywords_count)
        for r in rows
    ]
    assert got == [c[1] for c in SENTIMENT_CASES]


def test_sentiment_plan_tokenises_once(spark):
    df = spark.createDataFrame([(1, "not happy")], "i int, transcript_text string")
    plan = analyze_sentiment(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_words_are_counted_between_all_white_space(spark):
    characters = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000]
    texts = spark.createDataFrame([(f"a{c}b  c{c}{c} d",) for c in characters], "text string")
    counted = texts.select("text", word_count(F.col("text")).alias("n")).collect()
    assert [row.text for row in counted if row.n != len(row.text.split())] == []


def test_phrase_patterns_look_at_the_next_letter_first():
    assert _alternation((r"(?:big|old)\s+car", r"yes.*(?:now|soon)")).startswith("(?d)(?=[boy])(?:")
    for pattern in (r"x?yes", r"(?:a|b)?c", "a|b", r"\(a|b\)", "(?i)yes", "[ab]c"):  # may begin otherwise
        assert "(?=" not in _alternation((pattern, "ok"))


def test_columns_of_small_loads_are_built_once():
    assert scoring._sentiment_steps(DEFAULT_RULES) is scoring._sentiment_steps(DEFAULT_RULES)
    assert validate._classifying_columns() is validate._classifying_columns()


def test_one_odd_character_is_enough_for_cleaning(spark):
    odd = [chr(c) for c in (*range(32), *range(127, 161), 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
    rows = spark.createDataFrame([(c, f"a{c}b") for c in odd], "c string, t string")
    found = rows.select("c", clean_text(F.col("t")), word_count(F.col("t"))).collect()
    assert [tuple(r) for r in found] == [(c, "a b", 2) if c.isspace() else (c, "ab", 1) for c in odd]


def test_loads_stage_each_transcript_once(spark):
    fields = "source_file string, line_no int, call_id string, agent_name string, timestamp string, transcript_text string, landed_at timestamp_ntz"
    staged = load._classified(validate.landed_from_records(spark.createDataFrame([], fields)))
    assert {"payload", "transcript_text", "raw_call_id"} < set(staged.columns)
    assert "raw_transcript_text" not in staged.columns


def test_negators_count_at_every_distance_of_the_window(spark):
    rules = ScoringRules(negation_window=3)
    df = spark.createDataFrame([("not a b great",), ("not a b c great",), ("",), (None,), ("great",), ("no bad bad",)], "transcript_text string")
    found = analyze_sentiment(df, rules=rules).select("positive_keywords_count", "negative_keywords_count").collect()
    assert [tuple(r) for r in found] == [(0, 1), (1, 0), (0, 0), (0, 0), (1, 0), (2, 0)]


def test_only_lexicon_words_are_folded(spark):
    plan = analyze_sentiment(spark.createDataFrame([("x",)], "transcript_text string"))._jdf.queryExecution().optimizedPlan().toString()
    assert "aggregate(filter(" in plan


def test_patterns_are_only_tried_where_three_letters_fit():
    assert "(?=[boy][eil][dgs])" in _alternation((r"(?:big|old)\s+car", r"yes.*(?:now|soon)"))
    assert "(?=[io])(?:i'm" in _alternation((r"i'm\s+in", r"ok"))


def test_texts_are_searched_for_odd_spacing_once(spark):
    assert str(word_count(F.col("text"))).count("rlike(") == 1


def test_even_spacing_leaves_one_space_for_each_run(spark):
    # Odd spacing made up for this test.
    texts = spark.createDataFrame([("a \t b  c  d\x1c\ne \x00 f",)], "text string")
    assert texts.select(even_spacing(F.col("text"))).first()[0] == "a b c d e \x00 f"
