"""Named jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet table per
name (``<tables_dir>/<name>.parquet``) — the landing tables ``call_records`` (JSON
Lines records) and ``call_files`` (listed documents), and the stored tables
``stored_calls``, ``call_facts``, ``agent_summary`` and ``daily_summary``. Jobs that
only report return a lazy DataFrame. Jobs that write work on a new warehouse under the
session's shared scratch folder, seeded in place from ``tables_dir`` (nothing is
copied and ``tables_dir`` is never written), and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callspark.functions import durations
from callspark.functions.text import clean_text as clean_text_column
from callspark.functions.text import normalize_agent_name as normalize_agent_name_column
from callspark.functions.timestamps import parse_timestamp as parse_timestamp_column
from callspark.operators import constraints, dedup, differences, enrich, lookups, reports, summaries, validate
from callspark.operators.conversations import conversation_transcripts, score_transcripts
from callspark.operators.lookups import zoneless
from callspark.plans import load
from callspark.plans.status import load_status, run_counts
from callspark.plans.status import quarantine_report as report_quarantine
from callspark.plans.synth import synthesize_calls as synthesize_from_events
from callspark.rules import DEFAULT_RULES, ScoringRules
from callspark.schemas import AGENT_SUMMARY, CALL_FACTS, DAILY_SUMMARY, STORED_CALLS, conform
from callspark.session import prepare, run_folder
from callspark.sources import landing
from callspark.sources.json_export import export_calls
from callspark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STORED_TABLES = {
    "stored_calls": STORED_CALLS,
    "call_facts": CALL_FACTS,
    "agent_summary": AGENT_SUMMARY,
    "daily_summary": DAILY_SUMMARY,
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table; stored tables are cast to their declared schema."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return conform(df, STORED_TABLES[name]) if name in STORED_TABLES else df


def warehouse(spark: SparkSession, tables_dir: str, job: str) -> Warehouse:
    """A new warehouse for one run of ``job``, seeded in place with the stored tables."""
    prepare(spark)
    seeds = {name: f"{tables_dir.rstrip('/')}/{name}.parquet" for name in STORED_TABLES}
    return Warehouse(spark, run_folder(spark, job), seeds)


def default_run_ts() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _agent_summary(spark, tables_dir, run_ts=None):
    ts = zoneless(run_ts or default_run_ts())
    return summaries.refreshed_agent_summary(
        table(spark, tables_dir, "call_facts"), table(spark, tables_dir, "agent_summary"), ts
    )


def _daily_summary(spark, tables_dir, run_ts=None):
    ts = zoneless(run_ts or default_run_ts())
    return summaries.refreshed_daily_summary(
        table(spark, tables_dir, "call_facts"), table(spark, tables_dir, "daily_summary"), ts
    )


def _busiest_agent(df: DataFrame):
    """The agent with the most rows (ties by name), as a scalar subquery."""
    top = df.groupBy("agent_name").agg(F.count(F.lit(1)).alias("n"))
    return top.orderBy(F.col("n").desc(), F.col("agent_name").asc()).limit(1).select("agent_name").scalar()


# Summaries of the scored calls ------------------------------------------------------
def agent_performance(spark, tables_dir):
    """Per-agent volume, conversions, upsell revenue and sentiment shares."""
    return summaries.agent_performance(table(spark, tables_dir, "call_facts"))


def daily_metrics(spark, tables_dir):
    """Per-day volume, conversions, revenue, mean confidence and label counts."""
    return summaries.daily_metrics(table(spark, tables_dir, "call_facts"))


def agent_trend(spark, tables_dir):
    """Each agent's results week by week, with the change from the week before."""
    return summaries.agent_trend(table(spark, tables_dir, "call_facts"))


def stale_summaries(spark, tables_dir):
    """Agents and days whose stored summary no longer matches the scored calls."""
    names = ("call_facts", "agent_summary", "daily_summary")
    return differences.stale_summaries(*[table(spark, tables_dir, name) for name in names])


def rescore_impact(spark, tables_dir, rules: ScoringRules = DEFAULT_RULES):
    """What rescoring all stored calls by the current rules would change, per agent."""
    scored = enrich.score_stored(table(spark, tables_dir, "stored_calls"), zoneless(default_run_ts()), rules)
    return differences.rescore_impact(table(spark, tables_dir, "call_facts"), enrich.fact_rows(scored))


def check_tables(spark, tables_dir):
    """Rows of the stored tables that break a declared rule, counted per rule."""
    return constraints.check_tables({name: table(spark, tables_dir, name) for name in STORED_TABLES})


def conversion_metrics(spark, tables_dir):
    """Overall conversion and upsell totals."""
    return summaries.conversion_metrics(table(spark, tables_dir, "call_facts"))


def sentiment_distribution(spark, tables_dir):
    """Calls and share per sentiment label."""
    return summaries.sentiment_distribution(table(spark, tables_dir, "call_facts"))


def silver_stats(spark, tables_dir):
    """Profile of the stored calls."""
    return summaries.silver_stats(table(spark, tables_dir, "stored_calls"))


def upsert_agent_summary(spark, tables_dir, run_ts=None):
    """Merge fresh agent metrics into the agent summary and replace it atomically."""
    wh = warehouse(spark, tables_dir, "upsert_agent_summary")
    merged = summaries.refreshed_agent_summary(
        wh.read("call_facts"), wh.read("agent_summary"), zoneless(run_ts or default_run_ts())
    )
    return wh.read_segment("agent_summary", wh.replace("agent_summary", merged))


def upsert_daily_summary(spark, tables_dir, run_ts=None):
    """Merge fresh daily metrics into the daily summary and replace it atomically."""
    wh = warehouse(spark, tables_dir, "upsert_daily_summary")
    merged = summaries.refreshed_daily_summary(
        wh.read("call_facts"), wh.read("daily_summary"), zoneless(run_ts or default_run_ts())
    )
    return wh.read_segment("daily_summary", wh.replace("daily_summary", merged))


def touched_days_refresh(spark, tables_dir, since=None, run_ts=None):
    """Recompute the daily summary for the days touched by facts created at or after
    ``since`` (by default the latest scoring run's time) and replace it atomically."""
    wh = warehouse(spark, tables_dir, "touched_days_refresh")
    facts = wh.read("call_facts")
    start = zoneless(since) if since is not None else facts.agg(F.max("created_at")).scalar()
    return wh.read_segment("daily_summary", load.refresh_recent_days(wh, start, run_ts or default_run_ts()))


# Dashboard datasets ---------------------------------------------------------------
def top_performers(spark, tables_dir, limit: int = 10):
    """Agents with at least five calls, by conversion rate then revenue."""
    return reports.top_performers(_agent_summary(spark, tables_dir), limit)


def revenue_leaderboard(spark, tables_dir):
    """All agents by upsell revenue, highest first."""
    return reports.revenue_leaderboard(_agent_summary(spark, tables_dir))


def coaching_queue(spark, tables_dir):
    """The three lowest-revenue agents and the lowest one's transcripts."""
    return reports.coaching_queue(_agent_summary(spark, tables_dir), table(spark, tables_dir, "stored_calls"))


def agent_sentiment(spark, tables_dir):
    """Positive and negative shares per agent, least positive first."""
    return reports.agent_sentiment(_agent_summary(spark, tables_dir))


def agent_matrix(spark, tables_dir):
    """Rate, revenue, volume and positive share per agent."""
    return reports.agent_matrix(_agent_summary(spark, tables_dir))


def kpi_totals(spark, tables_dir):
    """Headline revenue, conversions, calls and conversion fraction."""
    return reports.kpi_totals(_agent_summary(spark, tables_dir))


def format_kpis(spark, tables_dir):
    """The headline figures as display strings."""
    return reports.format_kpis(reports.kpi_totals(_agent_summary(spark, tables_dir)))


def daily_trend(spark, tables_dir):
    """Conversion rate and revenue per day, in date order."""
    return reports.daily_trend(_daily_summary(spark, tables_dir))


def daily_sentiment(spark, tables_dir):
    """Label counts per day, in date order."""
    return reports.daily_sentiment(_daily_summary(spark, tables_dir))


def product_revenue(spark, tables_dir):
    """Upsell revenue per product."""
    return reports.product_revenue(table(spark, tables_dir, "call_facts"))


def duration_by_outcome(spark, tables_dir):
    """Box-plot statistics of duration for converted and unconverted calls."""
    return reports.duration_by_outcome(table(spark, tables_dir, "call_facts"))


def duration_vs_upsell(spark, tables_dir):
    """Duration against upsell amount per call, labelled by outcome."""
    return reports.duration_vs_upsell(table(spark, tables_dir, "call_facts"))


def approx_duration_quartiles(spark, tables_dir):
    """Sketch-based duration quartiles per outcome (rank error 0.01% of the group)."""
    return reports.approx_duration_quartiles(table(spark, tables_dir, "call_facts"))


def agent_transcripts(spark, tables_dir, agent: str | None = None):
    """One agent's stored calls, oldest first (by default the busiest agent)."""
    stored = table(spark, tables_dir, "stored_calls")
    if agent is not None:
        return reports.agent_transcripts(stored, agent)
    return (
        stored.filter(F.col("agent_name") == _busiest_agent(stored))
        .select("call_id", "call_timestamp", "transcript_text")
        .orderBy("call_timestamp", "call_id")
    )


def table_query(spark, tables_dir, agent: str | None = None, start=None, end=None):
    """One agent's scored calls in [start, end). By default: the agent with the most
    scored calls, over the seven days up to its latest call."""
    facts = table(spark, tables_dir, "call_facts")
    if agent is not None and start is not None and end is not None:
        return lookups.calls_of_agent(facts, agent, start, end)
    who = _busiest_agent(facts)
    last = facts.filter(F.col("agent_name") == who).agg(F.max("call_timestamp")).scalar()
    until = last + F.expr("INTERVAL 1 MICROSECOND")
    return facts.filter(
        (F.col("agent_name") == who)
        & (F.col("call_timestamp") >= until - F.expr("INTERVAL 7 DAYS"))
        & (F.col("call_timestamp") < until)
    )


# Stored and scored calls ------------------------------------------------------------
def pending_calls(spark, tables_dir):
    """Stored calls without a fact row."""
    return lookups.pending_calls(table(spark, tables_dir, "stored_calls"), table(spark, tables_dir, "call_facts"))


def newest_pending(spark, tables_dir, n: int = 100):
    """The newest n pending calls."""
    return lookups.newest_pending(table(spark, tables_dir, "stored_calls"), table(spark, tables_dir, "call_facts"), n)


def orphan_facts(spark, tables_dir):
    """Fact rows without a stored parent call."""
    return lookups.orphan_facts(table(spark, tables_dir, "call_facts"), table(spark, tables_dir, "stored_calls"))


# Per-call functions -----------------------------------------------------------------
def clean_text(spark, tables_dir):
    """Raw and cleaned transcript of every landed record."""
    records = table(spark, tables_dir, "call_records")
    return records.select(
        "source_file", "line_no", F.col("transcript_text").alias("raw"),
        clean_text_column(F.col("transcript_text")).alias("cleaned"),
    )


def normalize_agent_name(spark, tables_dir):
    """Each distinct typed agent name and its display form."""
    names = table(spark, tables_dir, "call_records").select(F.col("agent_name").alias("raw_name")).distinct()
    return names.select("raw_name", normalize_agent_name_column(F.col("raw_name")).alias("agent_name"))


def parse_timestamp(spark, tables_dir):
    """Each distinct raw call time and its parsed value."""
    raw = (
        table(spark, tables_dir, "call_records")
        .select(F.col("timestamp").alias("raw"))
        .filter(F.col("raw").isNotNull())
        .distinct()
    )
    return raw.select("raw", parse_timestamp_column(F.col("raw")).alias("call_timestamp"))


def duration_from_words(spark, tables_dir):
    """Word count of the cleaned transcript and the duration estimated from it."""
    records = table(spark, tables_dir, "call_records").filter(F.col("transcript_text").isNotNull())
    cleaned = clean_text_column(F.col("transcript_text"))
    words = records.select("source_file", "line_no", durations.word_count(cleaned).alias("words"))
    return words.withColumn("call_duration_seconds", durations.duration_from_words(F.col("words")))


def duration_from_length(spark, tables_dir):
    """Duration estimated from each stored transcript's length."""
    stored = table(spark, tables_dir, "stored_calls")
    seconds = durations.duration_from_length(F.length("transcript_text"))
    return stored.select("call_id", seconds.alias("estimated_seconds"))


def detect_conversion(spark, tables_dir, rules: ScoringRules = DEFAULT_RULES):
    """Sale flag, phrase and confidence per stored call."""
    from callspark.functions.scoring import detect_conversion as score

    stored = table(spark, tables_dir, "stored_calls").select("call_id", "transcript_text")
    return score(stored, rules=rules).select("call_id", "is_conversion", "conversion_phrase", "conversion_confidence")


def extract_upsell(spark, tables_dir, rules: ScoringRules = DEFAULT_RULES):
    """Upsell flag, amount and product per stored call."""
    from callspark.functions.scoring import extract_upsell as score

    stored = table(spark, tables_dir, "stored_calls").select("call_id", "transcript_text")
    return score(stored, rules=rules).select("call_id", "has_upsell", "upsell_amount", "upsell_product")


def analyze_sentiment(spark, tables_dir, rules: ScoringRules = DEFAULT_RULES):
    """Sentiment label, confidence and lexicon hits per stored call."""
    from callspark.functions.scoring import SENTIMENT_COLUMNS
    from callspark.functions.scoring import analyze_sentiment as score

    stored = table(spark, tables_dir, "stored_calls").select("call_id", "transcript_text")
    return score(stored, rules=rules).select("call_id", *SENTIMENT_COLUMNS)


def enrich_calls(spark, tables_dir, rules: ScoringRules = DEFAULT_RULES):
    """All scorers per stored call, flattened."""
    return enrich.enrich_calls(table(spark, tables_dir, "stored_calls"), rules)


def amount_overflow_calls(spark, tables_dir, rules: ScoringRules = DEFAULT_RULES):
    """Stored calls whose upsell amount does not fit the fact table."""
    from callspark.functions.scoring import extract_upsell as score

    stored = table(spark, tables_dir, "stored_calls").select("call_id", "transcript_text")
    scored = score(stored, rules=rules)
    return scored.filter(F.col("amount_overflow")).select(
        "call_id", "upsell_amount", "upsell_product", F.lit(validate.AMOUNT_OVERFLOW).alias("reject_reason")
    )


def score_conversations(spark, tables_dir, rules: ScoringRules = DEFAULT_RULES):
    """The call scorers applied to multi-turn conversations."""
    transcripts = conversation_transcripts(table(spark, tables_dir, "conversations"))
    return score_transcripts(transcripts, "conv_id", rules)


def document_sentiment(spark, tables_dir, rules: ScoringRules = DEFAULT_RULES):
    """The sentiment scorer over long documents."""
    from callspark.functions.scoring import SENTIMENT_COLUMNS
    from callspark.functions.scoring import analyze_sentiment as score

    docs = table(spark, tables_dir, "documents").filter(F.col("text").isNotNull())
    cleaned = docs.select("doc_id", clean_text_column(F.col("text")).alias("text"))
    return score(cleaned, "text", rules).select("doc_id", *SENTIMENT_COLUMNS)


# Landing zone -----------------------------------------------------------------------
def landing_files(spark, tables_dir, prefix: str = landing.DEFAULT_PREFIX, n: int | None = None):
    """Call documents waiting under the prefix."""
    return landing.landing_files(table(spark, tables_dir, "call_files"), prefix, n)


def json_scan(spark, tables_dir, prefix: str = landing.DEFAULT_PREFIX):
    """Each listed document decoded as one JSON object."""
    prepare(spark)
    return landing.json_scan(table(spark, tables_dir, "call_files"), prefix)


def tolerant_batch_scan(spark, tables_dir, prefix: str = landing.DEFAULT_PREFIX, n: int | None = None):
    """Readable documents of a batch with their lineage, written out once; the number of
    unreadable ones skipped on the way is logged."""
    prepare(spark)
    scan = landing.tolerant_batch_scan(table(spark, tables_dir, "call_files"), prefix, n)
    folder = run_folder(spark, "tolerant_batch_scan")
    scan.records.write.parquet(folder)
    log.info("unreadable files skipped: %d", scan.skipped.get["skipped_files"])
    return spark.read.schema(scan.records.schema).parquet(folder)


def landing_stats(spark, tables_dir, bucket: str = landing.DEFAULT_BUCKET, prefix: str = landing.DEFAULT_PREFIX):
    """Count and size of every object under the prefix."""
    return landing.landing_stats(table(spark, tables_dir, "call_files"), bucket, prefix)


def validate_required(spark, tables_dir):
    """Landed records with all four call fields present."""
    return validate.validate_required(table(spark, tables_dir, "call_records"))


def clean_records(spark, tables_dir):
    """Validated landed records, cleaned or with their reject reason."""
    return validate.clean_records(table(spark, tables_dir, "call_records"))


def reject_report(spark, tables_dir, prefix: str = landing.DEFAULT_PREFIX):
    """Rejected inputs per landing shape and reason."""
    prepare(spark)
    return validate.reject_report(
        table(spark, tables_dir, "call_records"), table(spark, tables_dir, "call_files"), prefix
    )


def _clean_landed(spark, tables_dir):
    return validate.clean_rows(validate.classify(validate.landed_from_records(table(spark, tables_dir, "call_records"))))


def duplicate_calls(spark, tables_dir):
    """Call ids landed more than once or already stored, with the winning arrival."""
    return dedup.duplicate_calls(_clean_landed(spark, tables_dir), table(spark, tables_dir, "stored_calls"))


def conflicting_calls(spark, tables_dir, prefix: str = landing.DEFAULT_PREFIX):
    """Calls that arrived in differing versions, as records or documents, of which
    loading keeps only the first."""
    prepare(spark)
    landed = validate.landed_records(table(spark, tables_dir, "call_records"), table(spark, tables_dir, "call_files"), prefix)
    return dedup.conflicting_calls(validate.clean_rows(validate.classify(landed)), table(spark, tables_dir, "stored_calls"))


def approx_distinct_calls(spark, tables_dir):
    """Clean landed rows and estimated distinct call ids per landing date."""
    return reports.approx_distinct_calls(_clean_landed(spark, tables_dir))


def top_performers_from_landing(spark, tables_dir, limit: int = 10, rules: ScoringRules = DEFAULT_RULES):
    """Best-converting agents straight from the landed records, without stored state."""
    first = dedup.first_arrivals(_clean_landed(spark, tables_dir))
    scored = enrich.score_stored(first, zoneless(default_run_ts()), rules)
    facts = enrich.fact_rows(scored)
    return reports.top_performers(summaries.agent_performance(facts), limit)


def synthesize_calls(spark, tables_dir):
    """Deterministic raw sample calls, with known dirt, from the events table."""
    return synthesize_from_events(table(spark, tables_dir, "events"))


# Loads ------------------------------------------------------------------------------
def _appended_facts(wh: Warehouse, result: load.RunResult) -> DataFrame:
    out = wh.empty("call_facts")
    for path in result.facts:
        out = out.unionByName(wh.read_segment("call_facts", path))
    return out


def full_load(spark, tables_dir, run_ts=None, rules: ScoringRules = DEFAULT_RULES):
    """Load both landing shapes end to end; returns the fact rows appended."""
    wh = warehouse(spark, tables_dir, "full_load")
    result = load.full_load(
        wh, table(spark, tables_dir, "call_records"), table(spark, tables_dir, "call_files"),
        run_ts or default_run_ts(), rules=rules,
    )
    return _appended_facts(wh, result)


def incremental_update(spark, tables_dir, run_ts=None, n: int | None = None, rules: ScoringRules = DEFAULT_RULES):
    """Score pending stored calls and refresh the summaries; returns the facts appended."""
    wh = warehouse(spark, tables_dir, "incremental_update")
    return _appended_facts(wh, load.incremental_update(wh, run_ts or default_run_ts(), n, rules))


def drain_pending(spark, tables_dir, run_ts=None, batch: int = 50, rules: ScoringRules = DEFAULT_RULES):
    """Scoring rounds of at most 50 calls until none is pending; returns all facts appended."""
    wh = warehouse(spark, tables_dir, "drain_pending")
    return _appended_facts(wh, load.drain_pending(wh, run_ts or default_run_ts(), batch, rules))


def call_analytics(spark, tables_dir, run_ts=None, rules: ScoringRules = DEFAULT_RULES):
    """Rescore every stored call and replace the scored-call table; returns it."""
    wh = warehouse(spark, tables_dir, "call_analytics")
    load.rebuild_facts(wh, run_ts or default_run_ts(), rules)
    return wh.read("call_facts")


def rescore_normalized_quotes(spark, tables_dir, run_ts=None):
    """As call_analytics, with curly quotes read as straight ones."""
    wh = warehouse(spark, tables_dir, "rescore_normalized_quotes")
    load.rebuild_facts(wh, run_ts or default_run_ts(), ScoringRules(normalize_quotes=True))
    return wh.read("call_facts")


def insert_if_absent(spark, tables_dir, run_ts=None):
    """Append first arrivals of clean landed records not stored yet; returns them. The load
    history counts them and the duplicates."""
    wh = warehouse(spark, tables_dir, "insert_if_absent")
    result = load.store_landed(wh, validate.landed_from_records(table(spark, tables_dir, "call_records")), run_ts or default_run_ts())
    return wh.read_segment("stored_calls", result.first("stored"))


def split_rejects(spark, tables_dir, run_ts=None):
    """Store clean landed records and quarantine the rest; returns the quarantined rows. The
    load history counts both, and the duplicates."""
    wh = warehouse(spark, tables_dir, "split_rejects")
    result = load.store_landed(wh, validate.landed_from_records(table(spark, tables_dir, "call_records")), run_ts or default_run_ts())
    return wh.read_segment("quarantine", result.first("quarantine")).drop("quarantined_at")


def run_metrics(spark, tables_dir, run_ts=None):
    """What one full load over the JSON Lines records does, counted."""
    wh = warehouse(spark, tables_dir, "run_metrics")
    load.full_load(wh, table(spark, tables_dir, "call_records"), None, run_ts or default_run_ts())
    return run_counts(wh.read("load_history"))


def _loaded_by_day(spark, tables_dir, job: str) -> Warehouse:
    wh = warehouse(spark, tables_dir, job)
    load.load_days(wh, table(spark, tables_dir, "call_records"), table(spark, tables_dir, "call_files"))
    return wh


def load_history(spark, tables_dir):
    """The counters of each load when the landing is loaded day by day."""
    return _loaded_by_day(spark, tables_dir, "load_history").read("load_history")


def quarantine_report(spark, tables_dir):
    """What daily loads of the landing quarantined, per stage and reason."""
    return report_quarantine(_loaded_by_day(spark, tables_dir, "quarantine_report").read("quarantine"))


def load_status_report(spark, tables_dir):
    """One status row over landing, stored, scored and ranking figures."""
    facts = table(spark, tables_dir, "call_facts")
    return load_status(
        table(spark, tables_dir, "call_files"),
        table(spark, tables_dir, "stored_calls"),
        facts,
        summaries.refreshed_agent_summary(facts, table(spark, tables_dir, "agent_summary"), zoneless(default_run_ts())),
    )


def export_call_json(spark, tables_dir, output: str | None = None):
    """Write each stored call as a landing-shaped JSON document; returns them read back."""
    folder = output or run_folder(spark, "export_call_json")
    return export_calls(table(spark, tables_dir, "stored_calls"), folder)


def restore_from_export(spark, tables_dir, run_ts=None):
    """Export the stored calls as plain JSON Lines and load the files into an empty store;
    returns the restored calls with the file that each came from."""
    prepare(spark)
    folder = run_folder(spark, "restore_from_export")
    export_calls(table(spark, tables_dir, "stored_calls"), f"{folder}/export")
    wh = Warehouse(spark, f"{folder}/store")
    lines = landing.landed_lines(spark, f"{folder}/export")
    load.store_landed(wh, lines, run_ts or default_run_ts())
    # The first arrivals are the rows that the load has stored, here with their lineage.
    restored = dedup.first_arrivals(validate.clean_rows(validate.classify(lines)))
    return restored.select(*validate.CLEAN_COLUMNS, "source_file", "landed_at")
