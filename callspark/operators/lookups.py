"""Key lookups between the stored and scored tables: pending calls, orphan facts and
parameterised selections. Each is an equi-join on call_id written as an anti-join, so
Spark plans a hash or sort-merge anti-join and never an outer join plus filter; only the
key column of the probed table is read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_first() -> list[Column]:
    """The order in which pending calls are scored: newest first, ties by call_id."""
    return [F.col("call_timestamp").desc_nulls_last(), F.col("call_id").asc_nulls_last()]


def absent_keys(candidates: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Rows of ``candidates`` whose ``key`` is not in ``table``, of which only the key
    column is read. Spark picks the join from the sizes that it measures."""
    return candidates.join(table.select(key), key, "left_anti")


def pending_calls(stored: DataFrame, facts: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
    """Stored calls without a fact row (and, if given, not among ``excluded`` call ids,
    such as calls quarantined for an unstorable amount)."""
    pending = stored.join(facts.select("call_id"), "call_id", "left_anti")
    if excluded is not None:
        pending = pending.join(excluded.select("call_id"), "call_id", "left_anti")
    return pending


def newest_pending(stored: DataFrame, facts: DataFrame, n: int = 100, excluded: DataFrame | None = None) -> DataFrame:
    """The newest ``n`` pending calls, newest first, ties by call_id. Spark runs the
    ordered limit as a per-partition top-n followed by a merge."""
    return (
        pending_calls(stored, facts, excluded)
        .orderBy(*newest_first())
        .limit(n)
    )


def pending_keys(stored: DataFrame, facts: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
    """Call ids of pending calls, found from key columns only, so no transcript is shuffled."""
    return pending_calls(stored.select("call_id"), facts, excluded)


def rows_of_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` is among ``keys``."""
    return table.join(keys, key, "left_semi")


def orphan_facts(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """Fact rows whose call_id has no stored call."""
    return facts.join(stored.select("call_id"), "call_id", "left_anti").select(
        "call_id", "agent_name", "call_timestamp"
    )


def calls_of_agent(facts: DataFrame, agent: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Fact rows of one agent with start <= call_timestamp < end. The parameters are
    bound as typed literals, never spliced into query text."""
    return facts.filter(
        (F.col("agent_name") == F.lit(agent))
        & (F.col("call_timestamp") >= zoneless(start))
        & (F.col("call_timestamp") < zoneless(end))
    )


def zoneless(value: dt.datetime):
    """A TIMESTAMP_NTZ literal of a naive datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# Reference SQL (DuckDB) over the table views.
PENDING_CALLS_SQL = """
SELECT s.* FROM stored_calls AS s
WHERE NOT EXISTS (SELECT 1 FROM call_facts AS f WHERE f.call_id = s.call_id)
"""

NEWEST_PENDING_SQL = f"""
{PENDING_CALLS_SQL}
ORDER BY s.call_timestamp DESC NULLS LAST, s.call_id
LIMIT 100
"""

ORPHAN_FACTS_SQL = """
SELECT f.call_id, f.agent_name, f.call_timestamp FROM call_facts AS f
WHERE NOT EXISTS (SELECT 1 FROM stored_calls AS s WHERE s.call_id = f.call_id)
"""
