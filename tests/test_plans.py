"""Physical-plan properties the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F
from callspark.operators.lookups import absent_keys
from callspark.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

REPORTS = [
    jobs.agent_performance, jobs.daily_metrics, jobs.conversion_metrics, jobs.sentiment_distribution,
    jobs.silver_stats, jobs.top_performers, jobs.coaching_queue, jobs.kpi_totals, jobs.product_revenue,
    jobs.duration_by_outcome, jobs.pending_calls, jobs.orphan_facts, jobs.clean_records, jobs.json_scan,
    jobs.reject_report, jobs.duplicate_calls, jobs.enrich_calls, jobs.score_conversations,
    jobs.document_sentiment, jobs.synthesize_calls, jobs.load_status_report, jobs.top_performers_from_landing,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_python_in_plan(spark, small_tables, job):
    plan = _plan(job(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_aggregates_read_only_their_columns_and_combine_map_side(spark, small_tables):
    plan = _plan(jobs.agent_performance(spark, small_tables))
    assert "ReadSchema: struct<agent_name:string,is_conversion:boolean,upsell_amount:decimal(10,2),sentiment_score:string>" in plan
    assert "partial_count" in plan and "partial_sum" in plan


def test_pending_is_an_anti_join_on_the_key_column(spark, small_tables):
    plan = _plan(jobs.pending_calls(spark, small_tables))
    assert "LeftAnti" in plan
    assert "ReadSchema: struct<call_id:string>" in plan


def test_key_lookup_reads_only_the_key_column(spark, small_tables):
    stored = spark.read.parquet(f"{small_tables}/stored_calls.parquet")
    batch = spark.createDataFrame([("CALL_X",), ("CALL_Y",)], "call_id string")
    absent = absent_keys(batch, stored, "call_id")
    plan = _plan(absent)
    assert "LeftAnti" in plan
    assert "ReadSchema: struct<call_id:string>" in plan
    assert absent.count() == 2


def test_summary_merge_reads_the_facts_once(spark, small_tables):
    plan = _plan(jobs.top_performers(spark, small_tables))
    assert plan.count("call_facts.parquet") == 1


def test_summary_merge_keeps_stale_agents(spark, small_tables):
    merged = jobs.upsert_agent_summary(spark, small_tables)
    old = spark.read.parquet(f"{small_tables}/agent_summary.parquet").select("agent_name")
    facts = spark.read.parquet(f"{small_tables}/call_facts.parquet").select("agent_name").distinct()
    names = {r[0] for r in merged.select("agent_name").collect()}
    assert names == {r[0] for r in old.union(facts).collect()}
    assert merged.groupBy("agent_name").count().filter(F.col("count") > 1).count() == 0
