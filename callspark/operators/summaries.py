"""Summaries of scored and stored calls.

Every aggregate is a plain ``groupBy().agg()``, so Spark runs it as a partial
(map-side) aggregate followed by a final one: a hot agent or day is reduced to one row
per task before the shuffle. Percentages and means are exact (see
:mod:`callspark.functions.rounding`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callspark.functions.once import built_once
from callspark.functions.rounding import (
    CONFIDENCE,
    MONEY,
    MONEY_TOTAL,
    mean_half_even,
    mean_half_up,
    percent_half_up,
)
from callspark.schemas import AGENT_SUMMARY, CALL_COUNTERS, DAILY_SUMMARY, conform


def _is(label: str) -> Column:
    return F.col("sentiment_score") == label


def agent_performance(facts: DataFrame) -> DataFrame:
    """One row per agent_name: calls, conversions, conversion rate, upsell total and
    mean per call, and positive and negative sentiment shares (percent)."""
    return _performance(_counted(facts, F.col("agent_name")), "agent_name")


def _performance(counted: DataFrame, *key: str) -> DataFrame:
    """The agent summary's metrics from counted calls."""
    return counted.select(*key, *_performance_columns())


@built_once
def _performance_columns() -> list[Column]:
    calls = F.col("total_calls")
    return [
        calls,
        F.col("total_conversions"),
        percent_half_up(F.col("total_conversions"), calls).alias("conversion_rate"),
        F.col("total_upsell_amount"),
        mean_half_up(F.col("total_upsell_amount"), calls, MONEY).alias("avg_upsell_per_call"),
        percent_half_up(F.col("positive_calls"), calls).alias("positive_sentiment_pct"),
        percent_half_up(F.col("negative_calls"), calls).alias("negative_sentiment_pct"),
    ]


def agent_trend(facts: DataFrame) -> DataFrame:
    """Each agent's results per week (from Monday on), with the change from the agent's
    latest earlier week that has calls; null in the first one. The window runs over one
    row per agent and week, never over the calls."""
    week = F.date_trunc("week", "call_timestamp").cast("date").alias("week_start")
    weeks = _performance(_counted(facts, F.col("agent_name"), week), "agent_name", "week_start")
    agent = Window.partitionBy("agent_name").orderBy("week_start")

    def change(column: str, dtype: str) -> Column:
        return (F.col(column) - F.lag(column).over(agent)).cast(dtype)

    return weeks.select(
        "agent_name", "week_start", "total_calls", "total_conversions", "conversion_rate", "total_upsell_amount",
        "positive_sentiment_pct",
        change("conversion_rate", "decimal(5,2)").alias("conversion_rate_change"),
        change("total_upsell_amount", MONEY_TOTAL).alias("upsell_amount_change"),
    )


def daily_metrics(facts: DataFrame) -> DataFrame:
    """One row per calendar day of call_timestamp that has calls: calls, conversions,
    conversion rate, upsell total, mean sentiment confidence and label counts."""
    return _day_metrics(_counted(facts, F.to_date("call_timestamp").alias("metric_date")))


def _counted(facts: DataFrame, *key: Column) -> DataFrame:
    """Counts and sums that add up over any division of the calls."""
    return facts.groupBy(*key).agg(*_count_columns())


@built_once
def _count_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(F.col("is_conversion")).alias("total_conversions"),
        F.sum("upsell_amount").cast(MONEY_TOTAL).alias("total_upsell_amount"),
        F.sum("sentiment_confidence").cast(MONEY_TOTAL).alias("confidence_sum"),
        F.count("sentiment_confidence").alias("confidence_count"),
        F.count_if(_is("positive")).alias("positive_calls"),
        F.count_if(_is("negative")).alias("negative_calls"),
        F.count_if(_is("neutral")).alias("neutral_calls"),
    ]


def _day_metrics(counted: DataFrame) -> DataFrame:
    """The daily summary's metrics from counted calls."""
    return counted.select(_day_columns())


@built_once
def _day_columns() -> list[Column]:
    return [
        *map(F.col, ("metric_date", "total_calls", "total_conversions")),
        percent_half_up(F.col("total_conversions"), F.col("total_calls")).alias("conversion_rate"),
        F.col("total_upsell_amount"),
        mean_half_up(F.col("confidence_sum"), F.col("confidence_count"), CONFIDENCE).alias(
            "avg_sentiment_score"
        ),
        *map(F.col, ("positive_calls", "negative_calls", "neutral_calls")),
    ]


def call_counters(facts: DataFrame) -> DataFrame:
    """Counts and sums per agent and day. Those of new calls can be added to those of earlier ones."""
    return _counted(facts, F.col("agent_name"), F.to_date("call_timestamp").alias("metric_date"))


def add_counters(counters: DataFrame, *key: str) -> DataFrame:
    """Counters added up per ``key`` (agent_name, metric_date or both)."""
    return counters.groupBy(*key).agg(*_sum_columns())


@built_once
def _sum_columns() -> list[Column]:
    values = [c for c in CALL_COUNTERS.names if c not in ("agent_name", "metric_date")]
    return [F.sum(c).cast(CALL_COUNTERS[c].dataType).alias(c) for c in values]


def conversion_metrics(facts: DataFrame) -> DataFrame:
    """One row over all scored calls: calls, conversions, rate, calls with an upsell,
    revenue and mean upsell amount. No rows gives 0 calls and nulls elsewhere."""
    totals = facts.agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(F.col("is_conversion")).alias("_conversions"),
        F.count_if(F.col("upsell_amount") > 0).alias("_upsells"),
        F.sum("upsell_amount").cast(MONEY_TOTAL).alias("total_upsell_revenue"),
        F.count("upsell_amount").alias("_amounts"),
    )
    calls = F.col("total_calls")
    return totals.select(
        "total_calls",
        F.when(calls > 0, F.col("_conversions")).alias("conversions"),
        percent_half_up(F.col("_conversions"), calls).alias("conversion_rate"),
        F.when(calls > 0, F.col("_upsells")).alias("upsells"),
        "total_upsell_revenue",
        mean_half_up(F.col("total_upsell_revenue"), F.col("_amounts"), MONEY).alias(
            "avg_upsell_amount"
        ),
    )


def sentiment_distribution(facts: DataFrame) -> DataFrame:
    """Rows per sentiment label (null its own group) with the label's share of all
    calls, largest first. The share's window runs over the grouped labels only, a
    handful of rows, never over the calls."""
    counts = facts.groupBy("sentiment_score").agg(F.count(F.lit(1)).alias("count"))
    everything = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "sentiment_score",
        "count",
        percent_half_up(F.col("count"), everything).alias("percentage"),
    ).orderBy(F.col("count").desc(), F.col("sentiment_score").asc_nulls_last())


def silver_stats(stored: DataFrame) -> DataFrame:
    """One row profiling the stored calls: rows, distinct agents, first and last call,
    and mean transcript length and duration (half-even, 0 without values)."""
    totals = stored.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("agent_name").alias("unique_agents"),
        F.min("call_timestamp").alias("earliest_call"),
        F.max("call_timestamp").alias("latest_call"),
        F.sum("transcript_length").alias("_length_sum"),
        F.count("transcript_length").alias("_length_n"),
        F.sum("call_duration_seconds").alias("_duration_sum"),
        F.count("call_duration_seconds").alias("_duration_n"),
    )
    zero = F.lit(0).cast("decimal(20,2)")
    return totals.select(
        "total_records",
        "unique_agents",
        "earliest_call",
        "latest_call",
        F.coalesce(mean_half_even(F.col("_length_sum"), F.col("_length_n")), zero).alias(
            "avg_transcript_length"
        ),
        F.coalesce(mean_half_even(F.col("_duration_sum"), F.col("_duration_n")), zero).alias(
            "avg_call_duration_seconds"
        ),
    )


def merge_by_key(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Rows of ``new``, plus the rows of ``old`` whose key ``new`` does not have (keys
    unique in each). Both inputs are summaries, one row per key; they are unioned and
    reduced per key, preferring ``new``, so the facts behind ``new`` are read once."""
    columns = new.columns
    tagged = new.withColumn("_newer", F.lit(1)).unionByName(old.select(*columns).withColumn("_newer", F.lit(0)))
    kept = tagged.groupBy(key).agg(F.max_by(F.struct(*columns), F.col("_newer")).alias("_row"))
    return kept.select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def refreshed_agent_summary(facts: DataFrame, old_summary: DataFrame, run_ts: Column) -> DataFrame:
    """The agent summary after a refresh: agents with scored calls recomputed with
    last_updated = run_ts; agents without keep their old row."""
    return _updated_agents(agent_performance(facts), old_summary, run_ts)


def _updated_agents(new: DataFrame, old_summary: DataFrame, run_ts: Column) -> DataFrame:
    new = new.withColumn("last_updated", run_ts)
    return merge_by_key(conform(new, AGENT_SUMMARY), conform(old_summary, AGENT_SUMMARY), "agent_name")


def refreshed_daily_summary(facts: DataFrame, old_summary: DataFrame, run_ts: Column) -> DataFrame:
    """The daily summary after a refresh: days with scored calls recomputed with
    created_at = run_ts; other days keep their old row."""
    return _updated_days(daily_metrics(facts), old_summary, run_ts)


def _updated_days(new: DataFrame, old_summary: DataFrame, run_ts: Column) -> DataFrame:
    new = new.withColumn("created_at", run_ts)
    return merge_by_key(conform(new, DAILY_SUMMARY), conform(old_summary, DAILY_SUMMARY), "metric_date")


def summaries_of_counters(
    counters: DataFrame, old_agents: DataFrame, old_days: DataFrame, run_ts: Column
) -> tuple[DataFrame, DataFrame]:
    """Both refreshed summaries, made from counters instead of the facts behind them."""
    agents = _performance(add_counters(counters, "agent_name"), "agent_name")
    days = _day_metrics(add_counters(counters, "metric_date"))
    return _updated_agents(agents, old_agents, run_ts), _updated_days(days, old_days, run_ts)


def touched_days(facts: DataFrame, since: Column) -> DataFrame:
    """Distinct call dates of the facts created at or after ``since``."""
    return (
        facts.filter(F.col("created_at") >= since)
        .select(F.to_date("call_timestamp").alias("metric_date"))
        .distinct()
    )


def refresh_touched_days(
    facts: DataFrame, old_summary: DataFrame, days: DataFrame, run_ts: Column
) -> DataFrame:
    """Recompute the daily summary for ``days`` only, over all facts of those days,
    keeping every other day's old row. ``days`` is one row per date, so it is at most
    one row per calendar day and is broadcast to filter the facts."""
    of_days = facts.join(
        F.broadcast(days), F.to_date(facts["call_timestamp"]) == days["metric_date"], "left_semi"
    )
    return refreshed_daily_summary(of_days, old_summary, run_ts)


# Reference SQL (DuckDB) over a ``call_facts`` or ``stored_calls`` view. Percentages
# and means use integer arithmetic with half-up rounding: hundredths of k / n are
# (20000 * k + n) // (2 * n).
AGENT_PERFORMANCE_SQL = """
SELECT agent_name,
       count(*)::BIGINT AS total_calls,
       (count(*) FILTER (WHERE is_conversion))::BIGINT AS total_conversions,
       ((20000 * count(*) FILTER (WHERE is_conversion) + count(*)) // (2 * count(*))) / 100.0 AS conversion_rate,
       sum(upsell_amount) AS total_upsell_amount,
       ((2 * CAST(sum(upsell_amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) / 100.0 AS avg_upsell_per_call,
       ((20000 * count(*) FILTER (WHERE sentiment_score = 'positive') + count(*)) // (2 * count(*))) / 100.0
           AS positive_sentiment_pct,
       ((20000 * count(*) FILTER (WHERE sentiment_score = 'negative') + count(*)) // (2 * count(*))) / 100.0
           AS negative_sentiment_pct
FROM call_facts
GROUP BY agent_name
"""

DAILY_METRICS_SQL = """
SELECT CAST(call_timestamp AS DATE) AS metric_date,
       count(*)::BIGINT AS total_calls,
       (count(*) FILTER (WHERE is_conversion))::BIGINT AS total_conversions,
       ((20000 * count(*) FILTER (WHERE is_conversion) + count(*)) // (2 * count(*))) / 100.0 AS conversion_rate,
       sum(upsell_amount) AS total_upsell_amount,
       CASE WHEN count(sentiment_confidence) > 0 THEN
           ((2 * CAST(sum(sentiment_confidence) * 100 AS HUGEINT) + count(sentiment_confidence))
            // (2 * count(sentiment_confidence))) / 100.0 END AS avg_sentiment_score,
       (count(*) FILTER (WHERE sentiment_score = 'positive'))::BIGINT AS positive_calls,
       (count(*) FILTER (WHERE sentiment_score = 'negative'))::BIGINT AS negative_calls,
       (count(*) FILTER (WHERE sentiment_score = 'neutral'))::BIGINT AS neutral_calls
FROM call_facts
GROUP BY 1
"""

CONVERSION_METRICS_SQL = """
SELECT count(*)::BIGINT AS total_calls,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_conversion))::BIGINT END AS conversions,
       CASE WHEN count(*) > 0 THEN
           ((20000 * count(*) FILTER (WHERE is_conversion) + count(*)) // (2 * count(*))) / 100.0 END AS conversion_rate,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE upsell_amount > 0))::BIGINT END AS upsells,
       sum(upsell_amount) AS total_upsell_revenue,
       CASE WHEN count(upsell_amount) > 0 THEN
           ((2 * CAST(sum(upsell_amount) * 100 AS HUGEINT) + count(upsell_amount))
            // (2 * count(upsell_amount))) / 100.0 END AS avg_upsell_amount
FROM call_facts
"""

SENTIMENT_DISTRIBUTION_SQL = """
SELECT sentiment_score,
       count(*)::BIGINT AS count,
       ((20000 * count(*) + any_value(t.total)) // (2 * any_value(t.total))) / 100.0 AS percentage
FROM call_facts, (SELECT count(*) AS total FROM call_facts) AS t
GROUP BY sentiment_score
ORDER BY count DESC, sentiment_score ASC NULLS LAST
"""

# Half-even means in hundredths, from an integer sum s (times 100) and count n.
SILVER_STATS_SQL = """
WITH t AS (
    SELECT count(*) AS n, count(DISTINCT agent_name) AS agents,
           min(call_timestamp) AS first_call, max(call_timestamp) AS last_call,
           CAST(sum(transcript_length) AS HUGEINT) * 100 AS ls, count(transcript_length) AS ln,
           CAST(sum(call_duration_seconds) AS HUGEINT) * 100 AS ds, count(call_duration_seconds) AS dn
    FROM stored_calls
)
SELECT n::BIGINT AS total_records, agents::BIGINT AS unique_agents,
       first_call AS earliest_call, last_call AS latest_call,
       CASE WHEN ln = 0 THEN 0.0 ELSE (ls // ln + CASE WHEN 2 * (ls % ln) > ln THEN 1
            WHEN 2 * (ls % ln) = ln THEN (ls // ln) % 2 ELSE 0 END) / 100.0 END AS avg_transcript_length,
       CASE WHEN dn = 0 THEN 0.0 ELSE (ds // dn + CASE WHEN 2 * (ds % dn) > dn THEN 1
            WHEN 2 * (ds % dn) = dn THEN (ds // dn) % 2 ELSE 0 END) / 100.0 END AS avg_call_duration_seconds
FROM t
"""

# The refreshed agent and daily summaries: fresh rows, plus old rows of keys the fresh
# rows lack. Audit columns are left out.
REFRESHED_AGENT_SUMMARY_SQL = f"""
WITH fresh AS ({AGENT_PERFORMANCE_SQL})
SELECT * FROM fresh
UNION ALL
SELECT agent_name, total_calls::BIGINT, total_conversions::BIGINT, conversion_rate::DOUBLE,
       total_upsell_amount, avg_upsell_per_call::DOUBLE, positive_sentiment_pct::DOUBLE,
       negative_sentiment_pct::DOUBLE
FROM agent_summary WHERE agent_name NOT IN (SELECT agent_name FROM fresh)
"""

REFRESHED_DAILY_SUMMARY_SQL = f"""
WITH fresh AS ({DAILY_METRICS_SQL})
SELECT * FROM fresh
UNION ALL
SELECT metric_date, total_calls::BIGINT, total_conversions::BIGINT, conversion_rate::DOUBLE,
       total_upsell_amount, avg_sentiment_score::DOUBLE, positive_calls::BIGINT,
       negative_calls::BIGINT, neutral_calls::BIGINT
FROM daily_summary WHERE metric_date NOT IN (SELECT metric_date FROM fresh)
"""

# Weekly results per agent, with changes from the week before.
AGENT_TREND_SQL = """
WITH weeks AS (
    SELECT agent_name, CAST(date_trunc('week', call_timestamp) AS DATE) AS week_start,
           count(*)::BIGINT AS total_calls,
           (count(*) FILTER (WHERE is_conversion))::BIGINT AS total_conversions,
           ((20000 * count(*) FILTER (WHERE is_conversion) + count(*)) // (2 * count(*))) AS rate,
           sum(upsell_amount) AS total_upsell_amount,
           ((20000 * count(*) FILTER (WHERE sentiment_score = 'positive') + count(*)) // (2 * count(*))) / 100.0
               AS positive_sentiment_pct
    FROM call_facts GROUP BY ALL
)
SELECT agent_name, week_start, total_calls, total_conversions, rate / 100.0 AS conversion_rate, total_upsell_amount,
       positive_sentiment_pct,
       (rate - lag(rate) OVER w) / 100.0 AS conversion_rate_change,
       total_upsell_amount - lag(total_upsell_amount) OVER w AS upsell_amount_change
FROM weeks WINDOW w AS (PARTITION BY agent_name ORDER BY week_start)
"""
