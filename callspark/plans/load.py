"""Loads and scoring runs over a :class:`~callspark.sources.warehouse.Warehouse`.

Every step is idempotent on its own, so a run that stops between steps is completed
by simply running again:

1. quarantine rejected records, skipping (stage, source_file, line_no) already there;
2. append first arrivals whose call id is not stored yet;
3. score every stored call with neither a fact row nor an overflow quarantine entry,
   append the facts and quarantine the overflows;
4. add the new facts to the counters per agent and day, and make both summaries of these;
5. append what the run did to the load history.

Writes that don't depend on each other run side by side, as small loads spend most of
their time on starting jobs: both parts of a landing, scored calls and those whose amount
doesn't fit, both summaries, and steps 4 and 5.

Steps 3 to 5 cost what was added since the last run, not what is stored. Pending calls,
counters and history each remember up to which appended folder of the other tables they
reach (see :mod:`callspark.sources.warehouse`), and read on from there. What they
remember is committed with their rows, so a stopped run leaves nothing lost or counted
twice.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from callspark.operators.dedup import new_calls
from callspark.operators.enrich import fact_rows, overflow_rows, score_stored
from callspark.operators.lookups import newest_first, pending_calls, pending_keys, rows_of_keys, zoneless
from callspark.operators.summaries import (
    add_counters,
    call_counters,
    refresh_touched_days,
    summaries_of_counters,
    touched_days,
)
from callspark.operators.validate import (
    AMOUNT_OVERFLOW,
    GOLD,
    REJECT_REASONS,
    classify,
    clean_rows,
    landed_records,
    rejected_rows,
)
from callspark.rules import DEFAULT_RULES, ScoringRules
from callspark.sources.landing import DEFAULT_PREFIX
from callspark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The tables whose appended folders tell what a run stored, scored and quarantined.
SOURCES = ("stored_calls", "call_facts", "quarantine")
# Scoring runs after which the kept set of pending calls is written anew.
ROUNDS_KEPT = 16


@dataclass
class RunResult:
    """What one run did: the folders it wrote (None where nothing was written), and the
    counts of the load history (see ``LOAD_HISTORY`` in :mod:`callspark.schemas`)."""

    counts: dict[str, int] = field(default_factory=dict)

    quarantine: list[str] = field(default_factory=list)
    stored: list[str] = field(default_factory=list)
    facts: list[str] = field(default_factory=list)
    agent_summary: str | None = None
    daily_summary: str | None = None
    rounds: int = 0

    def first(self, kind: str) -> str | None:
        """The first folder of ``kind`` written by the run, or None."""
        folders = getattr(self, kind)
        return folders[0] if folders else None

    def last(self, kind: str) -> str | None:
        """The last folder of ``kind`` written by the run, or None."""
        folders = getattr(self, kind)
        return folders[-1] if folders else None


def _together(wh: Warehouse, *steps: Callable[[], object]) -> list:
    """The results of steps that run side by side; all have ended when this returns or fails."""
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inheritable_thread_target(wh.spark)(step)) for step in steps]
    return [step.result() for step in started]


def _quarantine_rows(rows: DataFrame, run_ts: Column) -> DataFrame:
    return rows.select(
        F.col("source_file").cast("string"),
        F.col("line_no").cast("int"),
        F.col("call_id").cast("string"),
        F.col("stage").cast("string"),
        F.col("reject_reason").cast("string"),
        F.col("payload").cast("string"),
        run_ts.alias("quarantined_at"),
    )


def quarantine_records(wh: Warehouse, rows: DataFrame, run_ts: Column) -> str:
    """Append rejected landed records not quarantined before. A record is identified by its
    stage, file and line number, or by its content if lines have no number. So every copy
    of a repeated record is kept the first time and none is added again by a rerun."""
    fresh = rows
    if wh.has_table("quarantine"):
        line = F.coalesce(F.col("line_no").cast("string"), F.sha2("payload", 256)).alias("_line")
        existing = wh.read("quarantine").select("stage", "source_file", line)
        fresh = rows.withColumn("_line", line).join(existing, ["stage", "source_file", "_line"], "left_anti")
    return wh.append("quarantine", _quarantine_rows(fresh, run_ts))


def quarantine_overflows(wh: Warehouse, overflow: DataFrame, run_ts: Column) -> str:
    """Append calls with an unstorable amount, once per call id. ``run_ts`` can refer to the
    calls' columns, such as the time of their scores (``created_at``)."""
    fresh = overflow
    if wh.has_table("quarantine"):
        existing = wh.read("quarantine").filter(F.col("stage") == GOLD).select("call_id")
        fresh = overflow.join(existing, "call_id", "left_anti")
    amount = F.col("upsell_amount").cast("string").alias("upsell_amount")
    rows = fresh.select(
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("int").alias("line_no"),
        "call_id",
        F.lit(GOLD).alias("stage"),
        "reject_reason",
        F.to_json(F.struct("call_id", amount, "upsell_product")).alias("payload"),
        run_ts.alias("scored_at"),
    )
    return wh.append("quarantine", _quarantine_rows(rows, F.col("scored_at")))


def _overflows(quarantine: DataFrame) -> DataFrame:
    """Calls quarantined for an unstorable amount, which are never pending again."""
    return quarantine.filter((F.col("stage") == GOLD) & (F.col("reject_reason") == AMOUNT_OVERFLOW))


def _overflow_ids(quarantine: DataFrame) -> DataFrame:
    return _overflows(quarantine).select("call_id")


def _positions(wh: Warehouse) -> tuple[int, ...]:
    return tuple(wh.position(table) for table in SOURCES)


def _classified(landed: DataFrame) -> DataFrame:
    """Classified records without the raw fields that no later step reads: the transcript is
    staged once, cleaned, or within the payload of a rejected record."""
    return classify(landed).drop("raw_agent_name", "raw_timestamp", "raw_transcript_text")


def ingest(wh: Warehouse, landed: DataFrame, run_ts: Column, result: RunResult) -> None:
    """Steps 1 and 2 for a frame of landed records, which are counted while they are staged."""
    classified, counts = wh.stage_counted(_classified(landed), "classified", clean=F.col("reject_reason").isNull(), **_by_reason())
    ingest_classified(wh, classified, counts, run_ts, result)


def _by_reason() -> dict[str, Column]:
    return {f"rejected_{reason}": F.col("reject_reason") == reason for reason in REJECT_REASONS}


def ingest_classified(wh: Warehouse, classified: DataFrame, counts: dict[str, int], run_ts: Column, result: RunResult) -> None:
    """Steps 1 and 2 for classified records, given how many there are (``rows``), how many
    are ``clean``, and how many were rejected for each reason. ``run_ts`` can depend on when
    a record landed (``landed_at``)."""

    def quarantine() -> None:
        if counts["rows"] > counts["clean"]:
            result.quarantine.append(quarantine_records(wh, rejected_rows(classified, "landed_at"), run_ts))

    def store() -> None:
        if counts["clean"]:
            stored_ids = wh.read("stored_calls").select("call_id")
            appended = new_calls(clean_rows(classified), stored_ids, run_ts)
            result.stored.append(wh.append("stored_calls", appended))

    _together(wh, quarantine, store)
    result.counts |= {"records_read" if name == "rows" else name: n for name, n in counts.items()}


def pending(wh: Warehouse) -> DataFrame | None:
    """Pending calls as kept by the last scoring run, with what was stored since and
    without what was scored since; None if they aren't kept yet, or the facts were replaced."""
    covered = wh.covered("pending_calls")
    if not covered or any(map(wh.replaced_since, SOURCES, covered)):
        return None
    stored, facts, quarantined = map(wh.appended_since, SOURCES, covered)
    done = facts.select("call_id").union(_overflow_ids(quarantined))
    return wh.read("pending_calls").unionByName(stored).join(done, "call_id", "left_anti")


def _all_pending(wh: Warehouse) -> DataFrame:
    """Pending calls found among all stored calls, by their keys; only these are shuffled."""
    stored = wh.read("stored_calls")
    keys = pending_keys(stored, wh.read("call_facts"), _overflow_ids(wh.read("quarantine")))
    return rows_of_keys(stored, wh.stage(keys, "pending"), "call_id")


def score_pending(wh: Warehouse, run_ts: Column, result: RunResult, n: int | None = None,
                  rules: ScoringRules = DEFAULT_RULES) -> int:
    """Step 3: score pending calls (the newest ``n`` with a limit); returns how many
    calls were taken.

    An unbounded backlog is scored once and staged, so the fact append and the
    overflow quarantine read the scores instead of rescoring. A bounded round of at
    most ``n`` calls is scored inside the fact append, which counts the rows and the
    overflows as it writes; the few calls are rescored only when an overflow has to
    be quarantined.
    """
    waiting = pending(wh)
    covered = wh.covered("pending_calls")
    many_since = waiting is None or wh.position("call_facts") - covered[1] > ROUNDS_KEPT
    # The time is only added to the scores, so that Spark can use the scorers' generated code again.
    untimed = F.lit(None).cast("timestamp_ntz")
    if n is None:
        waiting = _all_pending(wh) if waiting is None else waiting
        taken = _store_scores(wh, score_stored(waiting, untimed, rules), run_ts, result)
        if many_since:
            wh.replace("pending_calls", wh.empty("pending_calls"), _positions(wh))
        return taken
    if many_since:
        positions = _positions(wh)
        wh.replace("pending_calls", _all_pending(wh) if waiting is None else waiting, positions)
        waiting = pending(wh)
    scored = score_stored(waiting.orderBy(*newest_first()).limit(n), untimed, rules)
    path, counts = wh.append_counted("call_facts", lambda calls: _timed_facts(calls, run_ts), scored, overflow=F.col("amount_overflow"))
    result.facts.append(path)
    if counts["overflow"]:
        result.quarantine.append(quarantine_overflows(wh, overflow_rows(scored), run_ts))
    return counts["rows"]


def _timed_facts(scored: DataFrame, run_ts: Column) -> DataFrame:
    return fact_rows(scored).withColumns({"created_at": run_ts, "updated_at": run_ts})


def _store_scores(wh: Warehouse, scored: DataFrame, run_ts: Column, result: RunResult) -> int:
    """Append the facts of scored calls and quarantine the overflows; returns how many calls there were."""
    scored, counts = wh.stage_counted(scored, "scored", overflow=F.col("amount_overflow"))

    def quarantine() -> None:
        if counts["overflow"]:
            result.quarantine.append(quarantine_overflows(wh, overflow_rows(scored), run_ts))

    def store() -> None:
        if counts["rows"] > counts["overflow"]:
            result.facts.append(wh.append("call_facts", _timed_facts(scored, run_ts)))

    _together(wh, quarantine, store)
    return counts["rows"]


def refresh_summaries(wh: Warehouse, run_ts: Column, result: RunResult, position: int | None = None) -> None:
    """Step 4: the new facts are added to the counters per agent and day; both summaries
    are made of these, merged with the old rows, and replaced. All facts are read only if
    there are no counters yet or the fact table was replaced. Facts appended after
    ``position``, if given, are left to the next refresh; this needs counters."""
    covered = wh.covered("call_counters")
    position = wh.position("call_facts") if position is None else position
    if not covered or wh.replaced_since("call_facts", covered[0]):
        wh.replace("call_counters", call_counters(wh.read("call_facts")), (position,))
        covered = [position]
    counters = wh.read("call_counters")
    steps = []
    if position > covered[0]:
        # The summaries don't wait for the new counters to be written.
        counters = counters.unionByName(call_counters(wh.appended_since("call_facts", covered[0], position)))
        added = add_counters(counters, "agent_name", "metric_date")
        steps.append(lambda: wh.replace("call_counters", added, (position,)))
    agents, days = summaries_of_counters(counters, wh.read("agent_summary"), wh.read("daily_summary"), run_ts)
    steps += [lambda: wh.replace("agent_summary", agents), lambda: wh.replace("daily_summary", days)]
    result.agent_summary, result.daily_summary = _together(wh, *steps)[-2:]


def open_history(wh: Warehouse) -> None:
    """Start the load history, if there is none, so that it counts what is appended from here on."""
    if wh.covered("load_history") is None:
        wh.append("load_history", wh.empty("load_history"), _positions(wh))


def _written_since_entry(wh: Warehouse) -> DataFrame:
    """How many calls were stored, scored and quarantined for their amount since the last entry
    of the load history, by the time of their load."""
    stored, facts, quarantined = map(wh.appended_since, SOURCES, wh.covered("load_history"))
    kinds = {"stored": (stored, "created_at"), "scored": (facts, "created_at"),
             "quarantined_amount_overflow": (_overflows(quarantined), "quarantined_at")}
    parts = [rows.select(F.lit(kind).alias("kind"), F.col(time).alias("run_ts")) for kind, (rows, time) in kinds.items()]
    return reduce(DataFrame.union, parts).groupBy("kind", "run_ts").count()


def record_run(wh: Warehouse, run_ts: Column, result: RunResult) -> None:
    """Step 5: append the run's counts to the load history.

    What was stored, scored and quarantined is counted from the folders appended since the
    last entry. So a run that completes a stopped one also counts what that one did.
    """
    positions = _positions(wh)
    written: Counter[str] = Counter()
    for row in _written_since_entry(wh).collect():
        written[row["kind"]] += row["count"]
    schema = wh.schema("load_history")
    result.counts = {name: 0 for name in schema.names[1:]} | result.counts | written
    result.counts["duplicates"] = result.counts.pop("clean", result.counts["stored"]) - result.counts["stored"]
    entry = wh.spark.range(1).select(run_ts.alias("run_ts"), *[F.lit(result.counts[c]).alias(c) for c in schema.names[1:]])
    wh.append("load_history", entry, positions)
    wh.drop_staged()
    log.info("run counts: %s", result.counts)


def finish_run(wh: Warehouse, run_ts: Column, result: RunResult) -> None:
    """Steps 4 and 5, which both start from what the run has appended."""
    _together(wh, lambda: refresh_summaries(wh, run_ts, result), lambda: record_run(wh, run_ts, result))


def store_landed(wh: Warehouse, landed: DataFrame, run_ts: dt.datetime) -> RunResult:
    """Only steps 1 and 2 for landed records: quarantine the rejects, store the new calls."""
    ts = zoneless(run_ts)
    result = RunResult(rounds=1)
    open_history(wh)
    ingest(wh, landed, ts, result)
    record_run(wh, ts, result)
    return result


def full_load(wh: Warehouse, records: DataFrame | None, objects: DataFrame | None, run_ts: dt.datetime,
              prefix: str = DEFAULT_PREFIX, rules: ScoringRules = DEFAULT_RULES) -> RunResult:
    """Load landed calls end to end: JSON Lines ``records`` and/or document ``objects``,
    with unreadable documents quarantined too. No batch or row limit."""
    ts = zoneless(run_ts)
    result = RunResult(rounds=1)
    open_history(wh)
    ingest(wh, landed_records(records, objects, prefix), ts, result)
    score_pending(wh, ts, result, rules=rules)
    finish_run(wh, ts, result)
    return result


def load_days(wh: Warehouse, records: DataFrame | None, objects: DataFrame | None, prefix: str = DEFAULT_PREFIX,
              rules: ScoringRules = DEFAULT_RULES) -> RunResult:
    """Catch up with a landing as daily loads would have: one load for each date on which
    records or documents arrived, with the midnight that ends it as its time.

    All dates go through each step together, so the time doesn't grow with their number. A
    call's first arrival is also the one that the first of its daily loads would have stored,
    and every row gets the time of its own date's load. Calls that were pending before belong
    to the first load.
    """
    load_time = F.date_add(F.to_date("landed_at"), 1).cast("timestamp_ntz")
    classified = wh.stage(_classified(landed_records(records, objects, prefix)), "days")
    counts = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col("reject_reason").isNull()).alias("clean")]
    counts += [F.count_if(condition).alias(name) for name, condition in _by_reason().items()]
    # One row for each date.
    days = {row["run_ts"]: row.asDict() for row in classified.groupBy(load_time.alias("run_ts")).agg(*counts).orderBy("run_ts").collect()}
    result = RunResult(rounds=len(days))
    if not days:
        return result
    open_history(wh)
    before = pending(wh)
    before = _all_pending(wh) if before is None else before
    totals = {name: sum(day[name] for day in days.values()) for name in ("rows", "clean", *_by_reason())}
    ingest_classified(wh, classified, totals, load_time, result)
    stored = wh.read_segment("stored_calls", result.last("stored"))
    new = pending_calls(stored, wh.read("call_facts"), _overflow_ids(wh.read("quarantine")))
    waiting = before.withColumn("created_at", zoneless(min(days))).unionByName(new)
    _store_scores(wh, score_stored(waiting, F.col("created_at"), rules), F.col("created_at"), result)
    wh.replace("pending_calls", wh.empty("pending_calls"), _positions(wh))
    refresh_summaries(wh, zoneless(max(days)), result)
    _record_days(wh, days, result)
    return result


def _record_days(wh: Warehouse, days: dict[dt.datetime, dict[str, int]], result: RunResult) -> None:
    """Step 5 for daily loads done together: an entry for each, by the times of the rows appended
    since the last entry. What a stopped run of another time left behind counts for the first."""
    positions = _positions(wh)
    names = wh.schema("load_history").names[1:]
    entries = {ts: dict.fromkeys(names, 0) | {name: day[name] for name in _by_reason()} | {"records_read": day["rows"]} for ts, day in days.items()}
    for row in _written_since_entry(wh).collect():
        entries[row["run_ts"] if row["run_ts"] in days else min(days)][row["kind"]] += row["count"]
    for ts, entry in entries.items():
        entry["duplicates"] = days[ts]["clean"] - entry["stored"]
    rows = [(ts, *[entry[name] for name in names]) for ts, entry in entries.items()]
    wh.append("load_history", wh.spark.createDataFrame(rows, wh.schema("load_history")).coalesce(1), positions)
    result.counts = {name: sum(entry[name] for entry in entries.values()) for name in names}
    wh.drop_staged()
    log.info("run counts: %s", result.counts)


def incremental_update(wh: Warehouse, run_ts: dt.datetime, n: int | None = None,
                       rules: ScoringRules = DEFAULT_RULES) -> RunResult:
    """Score pending stored calls (the newest ``n``, or all) and refresh the
    summaries, without reading the landing zone."""
    ts = zoneless(run_ts)
    result = RunResult(rounds=1)
    open_history(wh)
    score_pending(wh, ts, result, n, rules)
    finish_run(wh, ts, result)
    return result


def drain_pending(wh: Warehouse, run_ts: dt.datetime, batch: int = 50,
                  rules: ScoringRules = DEFAULT_RULES) -> RunResult:
    """Repeat scoring rounds of at most ``batch`` calls, refreshing the summaries after
    each, until a round finds nothing pending. The next round is scored meanwhile."""
    ts = zoneless(run_ts)
    result = RunResult()
    open_history(wh)
    result.rounds, taken = 1, score_pending(wh, ts, result, batch, rules)
    refresh_summaries(wh, ts, result)  # makes the counters to which each later refresh adds its own round
    while taken:
        result.rounds += 1
        position = wh.position("call_facts")
        taken, _ = _together(
            wh,
            lambda: score_pending(wh, ts, result, batch, rules),
            lambda: refresh_summaries(wh, ts, result, position),
        )
    refresh_summaries(wh, ts, result)
    record_run(wh, ts, result)
    return result


def rebuild_facts(wh: Warehouse, run_ts: dt.datetime, rules: ScoringRules = DEFAULT_RULES) -> RunResult:
    """Rescore every stored call with ``rules`` and replace the fact table; overflows
    are quarantined; both summaries are refreshed from the new table."""
    ts = zoneless(run_ts)
    result = RunResult()
    scored = wh.stage(score_stored(wh.read("stored_calls"), ts, rules), "rescored")
    result.facts.append(wh.replace("call_facts", fact_rows(scored)))
    result.quarantine.append(quarantine_overflows(wh, overflow_rows(scored), ts))
    refresh_summaries(wh, ts, result)
    return result


def refresh_recent_days(wh: Warehouse, since: Column, run_ts: dt.datetime) -> str:
    """Recompute the daily summary only for the days of facts created at or after
    ``since`` and replace it; other days keep their rows."""
    facts = wh.read("call_facts")
    days = touched_days(facts, since)
    return wh.replace("daily_summary", refresh_touched_days(facts, wh.read("daily_summary"), days, zoneless(run_ts)))
