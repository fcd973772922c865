"""The cleaning and scoring jobs against the same rules written with Python's own
regular expressions (Unicode-aware \\s and \\w) and datetime, row by row."""

import datetime as dt
import math
import re
from decimal import Decimal

import pytest

from callspark.plans import jobs
from callspark.rules import (
    CONVERSION_PATTERNS,
    NEGATION_WORDS,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    UPSELL_PATTERNS,
)

FOLDERS = ["sf0.01", "odd"]
SHAPE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[Tt]|\s+)([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,6}))?")
CONVERSION = re.compile("|".join(CONVERSION_PATTERNS))
UPSELL = re.compile("|".join(UPSELL_PATTERNS))
AMOUNT = re.compile(r"[0-9]+(?:,[0-9]{3})*(?:\.[0-9]{2})?")


def clean(text):
    if not text:
        return ""
    text = re.sub(r"\s+", " ", text)
    text = re.sub(r"[\x00-\x1f\x7f-\x9f]", "", text)
    return text.strip()


def name(raw):
    if not raw:
        return "Unknown Agent"
    return " ".join(w[:1].upper() + w[1:].lower() for w in clean(raw).split())


def parse(raw):
    match = SHAPE.fullmatch(raw or "")
    if not match:
        return None
    y, mo, d, h, mi, s, frac = match.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def clean_record(r):
    call_id = (r.call_id or "").strip()
    ts = parse(r.timestamp)
    text = clean(r.transcript_text)
    if not call_id:
        return "blank_call_id"
    if ts is None:
        return "bad_timestamp"
    if not text:
        return "empty_transcript"
    words = len(text.split())
    return (call_id[:50], name(r.agent_name)[:100], ts, text, len(text), math.floor(words / 150 * 1.3 * 60))


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_records(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    records = spark.read.parquet(f"{tables}/call_records.parquet").collect()
    expected = []
    for r in records:
        if None in (r.call_id, r.agent_name, r.timestamp, r.transcript_text):
            continue
        out = clean_record(r)
        if isinstance(out, str):
            expected.append((r.source_file, r.line_no, None, None, None, None, None, None, out))
        else:
            expected.append((r.source_file, r.line_no, *out, None))
    got = [tuple(r) for r in jobs.clean_records(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def conversion(text):
    match = CONVERSION.search(text.lower()) if text else None
    if not match:
        return (False, None, 0.0)
    return (True, match.group()[:255], min(0.7 + (match.start() / len(text)) * 0.3, 1.0))


def upsell(text):
    cue = UPSELL.search(text.lower()) if text else None
    if not cue:
        return (False, Decimal("0.00"), None)
    window = text[max(0, cue.start() - 100):min(len(text), cue.end() + 100)]
    amount = AMOUNT.search(window)
    if not amount:
        return (False, Decimal("0.00"), None)
    product = " ".join(w.capitalize() for w in cue.group().split())[:255]
    return (True, Decimal(amount.group().replace(",", "")).quantize(Decimal("0.01")), product)


def sentiment(text):
    tokens = re.findall(r"\w+", (text or "").lower())
    p = n = 0
    for i, token in enumerate(tokens):
        negated = any(t in NEGATION_WORDS for t in tokens[max(0, i - 2):i])
        if token in POSITIVE_WORDS:
            p, n = (p, n + 1) if negated else (p + 1, n)
        elif token in NEGATIVE_WORDS:
            p, n = (p + 1, n) if negated else (p, n + 1)
    if p + n == 0:
        return ("neutral", Decimal("0.50"), 0, 0)
    score = (p - n) / (p + n)
    label = "positive" if score > 0.2 else "negative" if score < -0.2 else "neutral"
    return (label, Decimal(min(p + n, 20) * 5) / 100, p, n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scorers(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    texts = {r.call_id: r.transcript_text for r in spark.read.parquet(f"{tables}/stored_calls.parquet").collect()}
    for row in jobs.detect_conversion(spark, tables).collect():
        flag, phrase, confidence = conversion(texts[row.call_id])
        assert (row.is_conversion, row.conversion_phrase) == (flag, phrase), row.call_id
        assert abs(row.conversion_confidence - confidence) < 1e-12, row.call_id
    for row in jobs.extract_upsell(spark, tables).collect():
        assert (row.has_upsell, row.upsell_amount, row.upsell_product) == upsell(texts[row.call_id]), row.call_id
    for row in jobs.analyze_sentiment(spark, tables).collect():
        got = (row.sentiment_score, row.sentiment_confidence, row.positive_keywords_count, row.negative_keywords_count)
        assert got == sentiment(texts[row.call_id]), row.call_id
