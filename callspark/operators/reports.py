"""Dashboard and leaderboard datasets.

Inputs are the refreshed summaries (one row per agent or per day) or the scored-call
table. Reports over the scored calls reduce them with aggregates before anything is
ordered; orderings end with the row's key so ties are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callspark.functions.rounding import MONEY_TOTAL
from callspark.operators.summaries import REFRESHED_AGENT_SUMMARY_SQL, REFRESHED_DAILY_SUMMARY_SQL

MIN_CALLS_TO_RANK = 5
COACHING_QUEUE_SIZE = 3
NO_UPSELL = "No Upsell"
WHISKER_SPAN = 1.5


def top_performers(summary: DataFrame, limit: int = 10, min_calls: int = MIN_CALLS_TO_RANK) -> DataFrame:
    """Agents with at least ``min_calls`` calls by conversion rate, then revenue."""
    return (
        summary.filter(F.col("total_calls") >= min_calls)
        .orderBy(
            F.col("conversion_rate").desc_nulls_last(),
            F.col("total_upsell_amount").desc_nulls_last(),
            F.col("agent_name").asc_nulls_last(),
        )
        .limit(limit)
        .select(
            "agent_name",
            "total_calls",
            "total_conversions",
            "conversion_rate",
            "total_upsell_amount",
            "positive_sentiment_pct",
        )
    )


def revenue_leaderboard(summary: DataFrame) -> DataFrame:
    """Every agent by total upsell revenue, highest first."""
    return summary.select("agent_name", "total_upsell_amount").orderBy(
        F.col("total_upsell_amount").desc_nulls_last(), F.col("agent_name").asc_nulls_last()
    )


def agent_sentiment(summary: DataFrame) -> DataFrame:
    """Positive and negative shares per agent, least positive first."""
    return summary.select("agent_name", "positive_sentiment_pct", "negative_sentiment_pct").orderBy(
        F.col("positive_sentiment_pct").asc_nulls_first(), F.col("agent_name").asc_nulls_last()
    )


def agent_matrix(summary: DataFrame) -> DataFrame:
    """Conversion rate, revenue, volume and positive share per agent."""
    return summary.select(
        "agent_name", "conversion_rate", "total_upsell_amount", "total_calls", "positive_sentiment_pct"
    )


def daily_trend(daily: DataFrame) -> DataFrame:
    """Conversion rate and upsell revenue per day as doubles, in date order."""
    return daily.select(
        "metric_date",
        F.col("conversion_rate").cast("double").alias("conversion_rate"),
        F.col("total_upsell_amount").cast("double").alias("total_upsell_amount"),
    ).orderBy("metric_date")


def daily_sentiment(daily: DataFrame) -> DataFrame:
    """Positive, neutral and negative calls per day, in date order."""
    return daily.select("metric_date", "positive_calls", "neutral_calls", "negative_calls").orderBy(
        "metric_date"
    )


def agent_transcripts(stored: DataFrame, agent: str) -> DataFrame:
    """One agent's stored calls, oldest first. The agent is bound as a value."""
    return (
        stored.filter(F.col("agent_name") == F.lit(agent))
        .select("call_id", "call_timestamp", "transcript_text")
        .orderBy("call_timestamp", "call_id")
    )


def coaching_queue(summary: DataFrame, stored: DataFrame, size: int = COACHING_QUEUE_SIZE) -> DataFrame:
    """The ``size`` lowest-revenue agents, ranked, with the rank-1 agent's stored calls.

    Ranks 2 and up get one row with null call fields, as does rank 1 when the agent has
    no stored calls. The queue is at most ``size`` rows, so it is broadcast to pick the
    rank-1 agent's calls from the stored table without shuffling it.
    """
    order = [F.col("total_upsell_amount").asc_nulls_first(), F.col("agent_name").asc_nulls_last()]
    queue = (
        summary.select("agent_name", "total_upsell_amount")
        .orderBy(*order)
        .limit(size)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )
    first = queue.filter(F.col("rank") == 1)
    calls = stored.select("agent_name", "call_timestamp", "transcript_text").join(
        F.broadcast(first), "agent_name"
    )
    no_calls = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("string")
    placeholders = queue.filter((F.col("rank") > 1) | ~calls.exists()).select(
        "rank",
        "agent_name",
        "total_upsell_amount",
        no_calls[0].alias("call_timestamp"),
        no_calls[1].alias("transcript_text"),
    )
    columns = ["rank", "agent_name", "total_upsell_amount", "call_timestamp", "transcript_text"]
    return calls.select(*columns).unionByName(placeholders).select(
        F.col("rank").cast("int"), *columns[1:]
    ).orderBy("rank", "call_timestamp")


def kpi_totals(summary: DataFrame) -> DataFrame:
    """Headline revenue, conversions and calls summed over agents, and the overall
    conversion fraction (null without calls)."""
    totals = summary.agg(
        F.sum("total_upsell_amount").cast(MONEY_TOTAL).alias("total_upsell_revenue"),
        F.sum("total_conversions").cast("bigint").alias("total_conversions"),
        F.sum("total_calls").cast("bigint").alias("total_calls"),
    )
    calls = F.col("total_calls")
    return totals.withColumn(
        "overall_conversion_rate",
        F.when(calls > 0, F.col("total_conversions").cast("double") / calls.cast("double")),
    )


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Display strings for the three headline cards, in card order."""
    revenue = F.concat(F.lit("$"), F.format_number(F.coalesce("total_upsell_revenue", F.lit(0)), 2))
    rate = F.when(
        F.col("total_calls") > 0,
        F.concat(F.format_number(F.col("overall_conversion_rate") * 100, 2), F.lit("%")),
    ).otherwise(F.lit("N/A"))
    calls = F.format_number(F.coalesce("total_calls", F.lit(0)), 0)
    cards = F.array(
        F.struct(F.lit("Total Upsell Revenue").alias("card"), revenue.alias("value")),
        F.struct(F.lit("Overall Conversion Rate").alias("card"), rate.alias("value")),
        F.struct(F.lit("Total Calls").alias("card"), calls.alias("value")),
    )
    return kpis.select(F.inline(cards))


def product_revenue(facts: DataFrame) -> DataFrame:
    """Upsell revenue per product ('No Upsell' for none), smallest first."""
    return (
        facts.groupBy(F.coalesce("upsell_product", F.lit(NO_UPSELL)).alias("upsell_product"))
        .agg(F.coalesce(F.sum("upsell_amount").cast("double"), F.lit(0.0)).alias("revenue"))
        .orderBy("revenue", "upsell_product")
    )


def duration_vs_upsell(facts: DataFrame) -> DataFrame:
    """Duration against upsell amount per call, labelled by outcome."""
    return facts.filter(F.col("call_duration_seconds").isNotNull()).select(
        "call_id",
        F.col("call_duration_seconds").cast("double").alias("call_duration_seconds"),
        F.col("upsell_amount").cast("double").alias("upsell_amount"),
        F.when(F.col("is_conversion"), F.lit("Conversion")).otherwise(F.lit("No Conversion")).alias("outcome"),
    )


def duration_by_outcome(facts: DataFrame) -> DataFrame:
    """Box-plot statistics of duration per outcome: interpolated quartiles, whiskers at
    the furthest durations within 1.5 IQR of the box, and the outlier count.

    The calls are first reduced to a histogram of (outcome, duration, calls); quartiles
    use the histogram's counts as frequencies, and the whiskers are a second aggregate
    over the histogram. Memory is bounded by distinct durations, not by calls.
    """
    histogram = (
        facts.filter(F.col("call_duration_seconds").isNotNull())
        .groupBy("is_conversion", "call_duration_seconds")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    quartiles = histogram.groupBy("is_conversion").agg(
        F.sum("n").alias("calls"),
        F.percentile("call_duration_seconds", [0.25, 0.5, 0.75], F.col("n")).alias("q"),
    )
    box = quartiles.select(
        F.col("is_conversion").alias("outcome"),
        "calls",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    ).withColumn("_iqr", F.col("q3") - F.col("q1"))
    box = box.withColumns(
        {
            "_low": F.col("q1") - WHISKER_SPAN * F.col("_iqr"),
            "_high": F.col("q3") + WHISKER_SPAN * F.col("_iqr"),
        }
    )
    duration = F.col("call_duration_seconds")
    inside_low = duration >= F.col("_low")
    inside_high = duration <= F.col("_high")
    # One row per outcome (true, false, null), so the box is a three-row broadcast.
    joined = histogram.join(F.broadcast(box), histogram["is_conversion"].eqNullSafe(box["outcome"]))
    whiskers = joined.groupBy("outcome", "calls", "q1", "median", "q3").agg(
        F.min(F.when(inside_low, duration)).cast("double").alias("lower_whisker"),
        F.max(F.when(inside_high, duration)).cast("double").alias("upper_whisker"),
        F.sum(F.when(~inside_low | ~inside_high, F.col("n")).otherwise(F.lit(0))).alias("outliers"),
    )
    return whiskers.select(
        F.col("outcome").alias("is_conversion"),
        F.col("calls").cast("bigint"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("bigint"),
    )


def approx_duration_quartiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Duration quartiles per outcome from a quantile sketch: each is a duration in the
    group whose rank is within calls / ``accuracy`` of the exact rank."""
    grouped = facts.filter(F.col("call_duration_seconds").isNotNull()).groupBy("is_conversion").agg(
        F.count(F.lit(1)).alias("calls"),
        F.percentile_approx("call_duration_seconds", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return grouped.select(
        "is_conversion",
        "calls",
        F.col("q")[0].cast("int").alias("q1"),
        F.col("q")[1].cast("int").alias("median"),
        F.col("q")[2].cast("int").alias("q3"),
    )


def approx_distinct_calls(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Clean landed rows and estimated distinct call ids per landing date."""
    return clean.groupBy(F.to_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("call_id", relative_error).cast("double").alias("distinct_calls_estimate"),
    )


# Reference SQL (DuckDB) over the table views.

TOP_PERFORMERS_SQL = f"""
WITH summary AS ({REFRESHED_AGENT_SUMMARY_SQL})
SELECT agent_name, total_calls, total_conversions, conversion_rate, total_upsell_amount,
       positive_sentiment_pct
FROM summary WHERE total_calls >= 5
ORDER BY conversion_rate DESC NULLS LAST, total_upsell_amount DESC NULLS LAST, agent_name
LIMIT 10
"""

REVENUE_LEADERBOARD_SQL = f"""
WITH summary AS ({REFRESHED_AGENT_SUMMARY_SQL})
SELECT agent_name, total_upsell_amount FROM summary
ORDER BY total_upsell_amount DESC NULLS LAST, agent_name
"""

AGENT_SENTIMENT_SQL = f"""
WITH summary AS ({REFRESHED_AGENT_SUMMARY_SQL})
SELECT agent_name, positive_sentiment_pct, negative_sentiment_pct FROM summary
ORDER BY positive_sentiment_pct ASC NULLS FIRST, agent_name
"""

AGENT_MATRIX_SQL = f"""
WITH summary AS ({REFRESHED_AGENT_SUMMARY_SQL})
SELECT agent_name, conversion_rate, total_upsell_amount, total_calls, positive_sentiment_pct FROM summary
"""

KPI_TOTALS_SQL = f"""
WITH summary AS ({REFRESHED_AGENT_SUMMARY_SQL})
SELECT sum(total_upsell_amount) AS total_upsell_revenue,
       sum(total_conversions)::BIGINT AS total_conversions,
       sum(total_calls)::BIGINT AS total_calls,
       CASE WHEN sum(total_calls) > 0 THEN sum(total_conversions)::DOUBLE / sum(total_calls)::DOUBLE END
           AS overall_conversion_rate
FROM summary
"""

COACHING_QUEUE_SQL = f"""
WITH summary AS ({REFRESHED_AGENT_SUMMARY_SQL}),
queue AS (
    SELECT agent_name, total_upsell_amount,
           row_number() OVER (ORDER BY total_upsell_amount ASC NULLS FIRST, agent_name) AS rank
    FROM summary QUALIFY rank <= 3
)
SELECT q.rank::INTEGER AS rank, q.agent_name, q.total_upsell_amount, s.call_timestamp, s.transcript_text
FROM queue AS q LEFT JOIN stored_calls AS s ON q.rank = 1 AND s.agent_name = q.agent_name
"""

DAILY_TREND_SQL = f"""
WITH daily AS ({REFRESHED_DAILY_SUMMARY_SQL})
SELECT metric_date, conversion_rate::DOUBLE AS conversion_rate, total_upsell_amount::DOUBLE AS total_upsell_amount
FROM daily ORDER BY metric_date
"""

DAILY_SENTIMENT_SQL = f"""
WITH daily AS ({REFRESHED_DAILY_SUMMARY_SQL})
SELECT metric_date, positive_calls, neutral_calls, negative_calls FROM daily ORDER BY metric_date
"""

PRODUCT_REVENUE_SQL = """
SELECT coalesce(upsell_product, 'No Upsell') AS upsell_product,
       coalesce(sum(upsell_amount)::DOUBLE, 0.0) AS revenue
FROM call_facts GROUP BY 1 ORDER BY revenue, upsell_product
"""

DURATION_VS_UPSELL_SQL = """
SELECT call_id, call_duration_seconds::DOUBLE AS call_duration_seconds, upsell_amount::DOUBLE AS upsell_amount,
       CASE WHEN is_conversion THEN 'Conversion' ELSE 'No Conversion' END AS outcome
FROM call_facts WHERE call_duration_seconds IS NOT NULL
"""

DURATION_BY_OUTCOME_SQL = """
WITH d AS (
    SELECT is_conversion, call_duration_seconds AS x FROM call_facts WHERE call_duration_seconds IS NOT NULL
),
q AS (
    SELECT is_conversion, count(*) AS calls, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM d GROUP BY is_conversion
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.is_conversion, any_value(f.calls)::BIGINT AS calls, any_value(f.q1) AS q1,
       any_value(f.median) AS median, any_value(f.q3) AS q3,
       (min(d.x) FILTER (WHERE d.x >= f.lo))::DOUBLE AS lower_whisker,
       (max(d.x) FILTER (WHERE d.x <= f.hi))::DOUBLE AS upper_whisker,
       (count(*) FILTER (WHERE d.x < f.lo OR d.x > f.hi))::BIGINT AS outliers
FROM d JOIN f ON d.is_conversion IS NOT DISTINCT FROM f.is_conversion
GROUP BY f.is_conversion
"""
