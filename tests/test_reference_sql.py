"""Each query against its reference SQL, both over the same tables."""

import pytest

from callspark.functions import durations, scoring, text, timestamps
from callspark.operators import lookups, reports, summaries, validate
from callspark.plans import jobs
from callspark.sources import landing
from tests.reference import assert_same_rows, duckdb_rows

CASES = [
    # (job, reference SQL, order is part of the result)
    (jobs.agent_performance, summaries.AGENT_PERFORMANCE_SQL, False),
    (jobs.daily_metrics, summaries.DAILY_METRICS_SQL, False),
    (jobs.agent_trend, summaries.AGENT_TREND_SQL, False),
    (jobs.conversion_metrics, summaries.CONVERSION_METRICS_SQL, False),
    (jobs.sentiment_distribution, summaries.SENTIMENT_DISTRIBUTION_SQL, True),
    (jobs.silver_stats, summaries.SILVER_STATS_SQL, False),
    (jobs.top_performers, reports.TOP_PERFORMERS_SQL, True),
    (jobs.revenue_leaderboard, reports.REVENUE_LEADERBOARD_SQL, True),
    (jobs.agent_sentiment, reports.AGENT_SENTIMENT_SQL, True),
    (jobs.agent_matrix, reports.AGENT_MATRIX_SQL, False),
    (jobs.kpi_totals, reports.KPI_TOTALS_SQL, False),
    (jobs.coaching_queue, reports.COACHING_QUEUE_SQL, False),
    (jobs.daily_trend, reports.DAILY_TREND_SQL, True),
    (jobs.daily_sentiment, reports.DAILY_SENTIMENT_SQL, True),
    (jobs.product_revenue, reports.PRODUCT_REVENUE_SQL, True),
    (jobs.duration_vs_upsell, reports.DURATION_VS_UPSELL_SQL, False),
    (jobs.duration_by_outcome, reports.DURATION_BY_OUTCOME_SQL, False),
    (jobs.pending_calls, lookups.PENDING_CALLS_SQL, False),
    (jobs.newest_pending, lookups.NEWEST_PENDING_SQL, True),
    (jobs.orphan_facts, lookups.ORPHAN_FACTS_SQL, False),
    (jobs.landing_files, landing.LANDING_FILES_SQL, False),
    (jobs.landing_stats, landing.LANDING_STATS_SQL, False),
    (jobs.validate_required, validate.VALIDATE_REQUIRED_SQL, False),
    (jobs.clean_text, text.CLEAN_TEXT_SQL, False),
    (jobs.normalize_agent_name, text.NORMALIZE_AGENT_NAME_SQL, False),
    (jobs.parse_timestamp, timestamps.PARSE_TIMESTAMP_SQL, False),
    (jobs.duration_from_length, durations.DURATION_FROM_LENGTH_SQL, False),
    (jobs.detect_conversion, scoring.DETECT_CONVERSION_SQL, False),
    (jobs.extract_upsell, scoring.EXTRACT_UPSELL_SQL, False),
    (jobs.analyze_sentiment, scoring.ANALYZE_SENTIMENT_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, folder, job, sql, ordered):
    tables = f"{data_dir}/{folder}"
    got = [tuple(r) for r in job(spark, tables).collect()]
    expected = duckdb_rows(tables, sql)
    assert_same_rows(got, expected, ordered=ordered, tol=1e-6 if job is jobs.detect_conversion else 1e-9)
