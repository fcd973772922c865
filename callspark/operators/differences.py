"""Differences between stored results and what would be computed now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callspark.functions.rounding import MONEY_TOTAL
from callspark.operators.summaries import agent_performance, daily_metrics
from callspark.schemas import AGENT_SUMMARY, DAILY_SUMMARY, conform

AUDIT_COLUMNS = ("last_updated", "created_at")


def _paired(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of both sides with equal keys as the structs ``old`` and ``new``, null where one is missing."""
    left = old.select(F.col(key).alias("key"), F.struct("*").alias("old"))
    return left.join(new.select(F.col(key).alias("key"), F.struct("*").alias("new")), "key", "full")


def _stale(kind: str, stored: DataFrame, current: DataFrame, schema, key: str) -> DataFrame:
    metrics = [c for c in schema.names if c != key and c not in AUDIT_COLUMNS]
    paired = _paired(conform(stored, schema), conform(current.withColumns({c: F.lit(None) for c in AUDIT_COLUMNS}), schema), key)
    old, new = F.col("old"), F.col("new")
    both = old.isNotNull() & new.isNotNull()
    changed = F.array_compact(F.array(*[F.when(both & ~old[c].eqNullSafe(new[c]), F.lit(c)) for c in metrics]))
    status = F.when(old.isNull(), "missing").when(new.isNull(), "no_calls").when(F.size(changed) > 0, "outdated")
    calls = [F.coalesce(side["total_calls"], F.lit(0)) for side in (new, old)]
    return paired.select(
        F.lit(kind).alias("summary"), F.col("key").cast("string").alias("entry"), status.alias("status"),
        changed.alias("changed_columns"), (calls[0] - calls[1]).cast("bigint").alias("calls_behind"),
    ).where("status is not null")


def stale_summaries(facts: DataFrame, agent_summary: DataFrame, daily_summary: DataFrame) -> DataFrame:
    """Agents and days whose stored summary is not what the scored calls give now: 'missing',
    left over without calls ('no_calls') or 'outdated', with the metrics that differ and the
    number of calls that the summary lacks. Nulls equal only nulls."""
    agents = _stale("agent", agent_summary, agent_performance(facts), AGENT_SUMMARY, "agent_name")
    return agents.unionByName(_stale("day", daily_summary, daily_metrics(facts), DAILY_SUMMARY, "metric_date"))


def rescore_impact(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """What replacing one version of the scored calls by another changes, per agent (the new
    row's, or the old one's without a new row): calls, conversions, sentiment and revenue."""
    columns = ("call_id", "agent_name", "is_conversion", "sentiment_score", "upsell_amount")
    paired = _paired(old_facts.select(*columns), new_facts.select(*columns), "call_id")
    old, new = F.col("old"), F.col("new")
    before, after = old.isNotNull(), new.isNotNull()
    was, is_now = (F.coalesce(side["is_conversion"], F.lit(False)) for side in (old, new))

    def revenue(side: Column) -> Column:
        return F.coalesce(F.sum(side["upsell_amount"]), F.lit(0)).cast(MONEY_TOTAL)

    agent = F.when(after, new["agent_name"]).otherwise(old["agent_name"])
    return paired.groupBy(agent.alias("agent_name")).agg(
        F.count_if(before).alias("calls_before"),
        F.count_if(after).alias("calls_after"),
        F.count_if(~before).alias("calls_added"),
        F.count_if(~after).alias("calls_removed"),
        F.count_if(before & after & ~was & is_now).alias("conversions_gained"),
        F.count_if(before & after & was & ~is_now).alias("conversions_lost"),
        F.count_if(before & after & ~old["sentiment_score"].eqNullSafe(new["sentiment_score"])).alias("sentiment_changed"),
        F.count_if(before & after & ~old["upsell_amount"].eqNullSafe(new["upsell_amount"])).alias("upsell_changed"),
        revenue(old).alias("revenue_before"),
        revenue(new).alias("revenue_after"),
    )
