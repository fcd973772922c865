"""Stored results compared with fresh ones, and the declared rules of the stored tables."""

import datetime as dt
from decimal import Decimal

from callspark.operators import constraints, differences, summaries
from callspark.operators.lookups import zoneless
from callspark.plans import jobs
from callspark.schemas import AGENT_SUMMARY, CALL_FACTS, DAILY_SUMMARY, STORED_CALLS

NOW = dt.datetime(2025, 6, 4, 12)


def _facts(spark, rows):
    """Fact rows of (call_id, agent, is_conversion, amount, label)."""
    full = [
        (i, agent, NOW, sale, None, None if amount is None else Decimal(amount), None, label, Decimal("0.50"), 0, 0, 1, 1, NOW, NOW)
        for i, agent, sale, amount, label in rows
    ]
    return spark.createDataFrame(full, CALL_FACTS)


def test_rescore_impact(spark):
    old = _facts(spark, [
        ("a", "Ann", True, "5.00", "positive"), ("b", "Ann", None, None, None), ("c", "Ann", False, "1.00", "neutral"),
        ("gone", "Cy", True, "9.00", "neutral"),
    ])
    new = _facts(spark, [
        ("a", "Ann", False, "5.00", "positive"), ("b", "Ann", True, "0.00", None), ("c", "Bo", None, "1.00", "negative"),
        ("new", "Bo", True, "2.50", "positive"),
    ])
    got = {r.agent_name: tuple(r)[1:] for r in differences.rescore_impact(old, new).collect()}
    money = Decimal
    assert got == {
        "Ann": (2, 2, 0, 0, 1, 1, 0, 1, money("5.00"), money("5.00")),
        "Bo": (1, 2, 1, 0, 0, 0, 1, 0, money("1.00"), money("3.50")),
        "Cy": (1, 0, 0, 1, 0, 0, 0, 0, money("9.00"), money("0.00")),
    }


def test_rescore_impact_adds_up(spark, tables):
    for r in jobs.rescore_impact(spark, tables).collect():
        assert r.calls_after == r.calls_before + r.calls_added - r.calls_removed


def test_stale_summaries(spark):
    facts = _facts(spark, [("a", "Ann", True, "5.00", "positive"), ("b", "Bo", False, None, "neutral")])
    right = ("Ann", 1, 1, Decimal("100.00"), Decimal("5.00"), Decimal("5.00"), Decimal("100.00"), Decimal("0.00"), NOW)
    wrong = ("Bo", None, 0, Decimal("0.00"), Decimal("1.00"), None, Decimal("0.00"), Decimal("0.00"), None)
    agents = spark.createDataFrame([right, wrong, ("Old", 3, *[None] * 7)], AGENT_SUMMARY)
    got = sorted(map(tuple, differences.stale_summaries(facts, agents, spark.createDataFrame([], DAILY_SUMMARY)).collect()))
    assert got == [
        ("agent", "Bo", "outdated", ["total_calls", "total_upsell_amount"], 1),
        ("agent", "Old", "no_calls", [], -3),
        ("day", "2025-06-04", "missing", [], 2),
    ]


def test_only_leftovers_are_stale_after_a_refresh(spark, tables):
    facts, agents, days = (jobs.table(spark, tables, name) for name in ("call_facts", "agent_summary", "daily_summary"))
    agents = summaries.refreshed_agent_summary(facts, agents, zoneless(NOW))
    days = summaries.refreshed_daily_summary(facts, days, zoneless(NOW))
    assert {r.status for r in differences.stale_summaries(facts, agents, days).collect()} == {"no_calls"}


def test_agent_trend_skips_weeks_without_calls(spark):
    days = [("a", dt.datetime(2025, 6, 1, 23)), ("b", dt.datetime(2025, 6, 2)), ("c", dt.datetime(2025, 6, 23))]
    rows = [(i, "Ann", day, i != "b", None, Decimal("2.00"), None, "positive", None, 0, 0, 1, 1, NOW, NOW) for i, day in days]
    got = sorted(summaries.agent_trend(spark.createDataFrame(rows, CALL_FACTS)).collect())
    assert [(r.week_start, r.conversion_rate_change, r.upsell_amount_change) for r in got] == [
        (dt.date(2025, 5, 26), None, None), (dt.date(2025, 6, 2), Decimal(-100), Decimal(0)), (dt.date(2025, 6, 23), Decimal(100), Decimal(0)),
    ]


def test_check_tables_finds_planted_violations(spark):
    def stored(call_id, agent="Ann", text="x"):
        return (call_id, agent, NOW, text, 1, 1, NOW, NOW)

    tables = {
        "stored_calls": spark.createDataFrame(
            [stored("a"), stored("a"), stored("b", "n" * 101), stored(None, text=None), stored(None), stored("é" * 50)], STORED_CALLS
        ),
        "call_facts": _facts(spark, [("a", "Ann", True, None, "x" * 21), ("orphan", None, True, None, None), (None, "Ann", True, None, None)]),
        "agent_summary": spark.createDataFrame([], AGENT_SUMMARY),
        "daily_summary": spark.createDataFrame([(dt.date(2025, 6, 1), *[None] * 9)] * 3, DAILY_SUMMARY),
    }
    rows = constraints.check_tables(tables).collect()
    assert len(rows) == len({tuple(r)[:3] for r in rows}) == 22
    assert {tuple(r) for r in rows if r.violations} == {
        ("stored_calls", "call_id", "unique", 2),
        ("stored_calls", "agent_name", "max_length", 1),
        ("stored_calls", "call_id", "not_null", 2),
        ("stored_calls", "transcript_text", "not_null", 1),
        ("call_facts", "call_id", "not_null", 1),
        ("call_facts", "agent_name", "not_null", 1),
        ("call_facts", "sentiment_score", "max_length", 1),
        ("call_facts", "call_id", "foreign_key", 1),
        ("daily_summary", "metric_date", "unique", 3),
    }
