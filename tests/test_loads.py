"""End-to-end loads on small, hand-built landings, and the laws of the load."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from callspark.operators import reports, summaries, validate
from callspark.operators.lookups import zoneless
from callspark.plans import load
from callspark.plans.status import quarantine_report
from callspark.schemas import LANDING_OBJECT
from callspark.sources.warehouse import Warehouse

RUN_TS = dt.datetime(2024, 4, 1, 12, 0, 0)

# Made-up call documents for the test, in landing order; 8.json is truncated JSON.
GOLDEN_FILES = [
    ("C1", "ann lee", "2024-03-01T09:00:00", "Great, sign me up. Add the warranty for $25."),
    ("C2", "ANN LEE", "2024-03-01 10:00:00", "Not happy at all."),
    ("C3", "Ann Lee", "2024-03-02T11:00:00.250", "Just a question."),
    ("C4", "bo kim", "2024-03-02T12:00:00", "Go ahead with the pro plan at $1,200.50"),
    ("C1", "bo kim", "2024-03-03T08:00:00", "Terrible."),
    ("C5", "bo kim", "2024-03-03T08:00:00Z", "Hello."),
    ("C6", None, "2024-03-03T08:00:00", "Hello."),
]


def _golden_objects(spark):
    import json

    rows = []
    base = dt.datetime(2024, 3, 4, 0, 0, 0)
    for i, (call_id, agent, ts, text) in enumerate(GOLDEN_FILES, start=1):
        body = json.dumps(
            {"call_id": call_id, "agent_name": agent, "timestamp": ts, "transcript_text": text}, indent=2
        )
        rows.append((f"bronze/{i}.json", base + dt.timedelta(minutes=i), len(body.encode()), body))
    rows.append(("bronze/8.json", base + dt.timedelta(minutes=8), 1, "{"))
    return spark.createDataFrame(rows, LANDING_OBJECT)


def _plain(rows):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in rows]


def test_golden_case(spark, scratch):
    wh = Warehouse(spark, scratch)
    objects = _golden_objects(spark)
    result = load.full_load(wh, None, objects, RUN_TS)

    stored = wh.read("stored_calls").orderBy("call_id").collect()
    assert [(r.call_id, r.agent_name, r.transcript_length, r.call_duration_seconds) for r in stored] == [
        ("C1", "Ann Lee", 44, 4), ("C2", "Ann Lee", 17, 2), ("C3", "Ann Lee", 16, 1), ("C4", "Bo Kim", 39, 4),
    ]
    assert stored[2].call_timestamp == dt.datetime(2024, 3, 2, 11, 0, 0, 250000)

    facts = wh.read("call_facts").orderBy("call_id").collect()
    assert [
        (r.call_id, r.conversion_phrase, r.upsell_amount, r.upsell_product, r.sentiment_score, r.sentiment_confidence)
        for r in facts
    ] == [
        ("C1", "sign me up", Decimal("25.00"), "Add The", "positive", Decimal("0.05")),
        ("C2", None, Decimal("0.00"), None, "negative", Decimal("0.05")),
        ("C3", None, Decimal("0.00"), None, "neutral", Decimal("0.50")),
        ("C4", "go ahead", Decimal("1200.50"), "Pro Plan", "neutral", Decimal("0.50")),
    ]
    assert {r.created_at for r in facts} == {RUN_TS}

    reasons = sorted(
        (r.source_file, r.stage, r.reject_reason) for r in wh.read("quarantine").collect()
    )
    assert reasons == [
        ("bronze/6.json", "silver", "bad_timestamp"),
        ("bronze/7.json", "silver", "missing_field"),
        ("bronze/8.json", "bronze", "unreadable_json"),
    ]

    agents = wh.read("agent_summary").drop("last_updated").orderBy("agent_name").collect()
    assert _plain(agents) == [
        ("Ann Lee", 3, 1, 33.33, 25.00, 8.33, 33.33, 33.33),
        ("Bo Kim", 1, 1, 100.00, 1200.50, 1200.50, 0.00, 0.00),
    ]
    days = wh.read("daily_summary").drop("created_at").orderBy("metric_date").collect()
    assert _plain(days) == [
        (dt.date(2024, 3, 1), 2, 1, 50.00, 25.00, 0.05, 1, 1, 0),
        (dt.date(2024, 3, 2), 2, 1, 50.00, 1200.50, 0.50, 0, 0, 2),
    ]
    all_facts = wh.read("call_facts")
    assert _plain(summaries.conversion_metrics(all_facts).collect()) == [(4, 2, 50.00, 2, 1225.50, 306.38)]
    assert _plain(summaries.sentiment_distribution(all_facts).collect()) == [
        ("neutral", 2, 50.00), ("negative", 1, 25.00), ("positive", 1, 25.00),
    ]
    assert _plain(summaries.silver_stats(wh.read("stored_calls")).collect()) == [
        (4, 2, dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 2, 12), 29.00, 2.75)
    ]
    assert reports.top_performers(wh.read("agent_summary")).count() == 0
    assert result.rounds == 1

    # A second run over the same landing adds nothing anywhere.
    before = {t: wh.read(t).count() for t in ("stored_calls", "call_facts", "quarantine")}
    load.full_load(wh, None, objects, RUN_TS + dt.timedelta(minutes=1))
    assert {t: wh.read(t).count() for t in before} == before


def test_rerun_after_stop_between_steps(spark, scratch, small_tables):
    """A load stopped after storing calls is completed by running it again."""
    records = spark.read.parquet(f"{small_tables}/call_records.parquet")
    wh = Warehouse(spark, scratch)
    partial = load.RunResult()
    load.ingest(wh, validate.landed_from_records(records), zoneless(RUN_TS), partial)
    assert wh.read("call_facts").count() == 0
    load.full_load(wh, records, None, RUN_TS)

    fresh = Warehouse(spark, f"{scratch}/fresh")
    load.full_load(fresh, records, None, RUN_TS)
    for table in ("stored_calls", "call_facts", "quarantine"):
        got = sorted(map(tuple, wh.read(table).drop("quarantined_at").collect()), key=str)
        expected = sorted(map(tuple, fresh.read(table).drop("quarantined_at").collect()), key=str)
        assert got == expected, table


def test_drain_rounds(spark, small_tables, scratch):
    seeds = {n: f"{small_tables}/{n}.parquet" for n in ("stored_calls", "call_facts", "agent_summary", "daily_summary")}
    wh = Warehouse(spark, f"{scratch}/drain", seeds)
    pending = wh.read("stored_calls").join(wh.read("call_facts").select("call_id"), "call_id", "left_anti").count()
    result = load.drain_pending(wh, RUN_TS, batch=5)
    assert result.rounds == -(-pending // 5) + 1
    once = Warehouse(spark, f"{scratch}/once", seeds)
    load.incremental_update(once, RUN_TS)
    assert sorted(map(tuple, wh.read("call_facts").collect()), key=str) == sorted(
        map(tuple, once.read("call_facts").collect()), key=str
    )


def _seeded(spark, tables, root):
    names = ("stored_calls", "call_facts", "agent_summary", "daily_summary")
    return Warehouse(spark, root, {n: f"{tables}/{n}.parquet" for n in names})


def _totals(history):
    columns = [c for c in history.columns if c != "run_ts"]
    return history.agg(*[F.sum(c).alias(c) for c in columns]).first().asDict()


def test_daily_loads_count_what_one_load_counts(spark, scratch, small_tables):
    records = spark.read.parquet(f"{small_tables}/call_records.parquet")
    objects = spark.read.parquet(f"{small_tables}/call_files.parquet")
    days, once = (_seeded(spark, small_tables, f"{scratch}/{name}") for name in ("days", "once"))
    # Three dates are enough to see that later loads go on from earlier ones.
    first = records.agg(F.min(F.to_date("landed_at"))).first()[0]
    kept = [r.day for r in records.select(F.to_date("landed_at").alias("day")).where(F.col("day") > first).distinct().orderBy("day").limit(3).collect()]
    records, objects = records.where(F.to_date("landed_at").isin(kept)), objects.where(F.to_date("modified_at").isin(kept))
    load.load_days(days, records, objects)
    load.full_load(once, records, objects, RUN_TS)

    history = days.read("load_history")
    rows = history.collect()
    assert [r.run_ts for r in sorted(rows)] == [dt.datetime.combine(d, dt.time()) + dt.timedelta(days=1) for d in kept]
    for row in rows:
        counts = row.asDict()
        rejected = sum(n for name, n in counts.items() if name.startswith("rejected_"))
        assert counts["records_read"] == rejected + counts["duplicates"] + counts["stored"]
    assert _totals(history) == _totals(once.read("load_history"))
    assert days.read("stored_calls").count() == once.read("stored_calls").count()
    by_key = {"agent_summary": "last_updated", "daily_summary": "created_at"}
    for table, stamp in by_key.items():
        assert sorted(map(tuple, days.read(table).drop(stamp).collect())) == sorted(map(tuple, once.read(table).drop(stamp).collect()))

    report = {(r.stage, r.reject_reason): r for r in quarantine_report(days.read("quarantine")).collect()}
    totals = _totals(history)
    for reason in validate.REJECT_REASONS:
        found = report.get(("silver", reason))
        assert (found.rows if found else 0) == totals[f"rejected_{reason}"]
    before = sorted(map(tuple, report.values()))
    load.full_load(days, records, objects, RUN_TS)
    assert sorted(map(tuple, quarantine_report(days.read("quarantine")).collect())) == before


def test_daily_loads_go_through_each_step_together(spark, scratch):
    """However many dates a landing has, each table is written once, with each date's own time."""
    # Records made up for this test: c2 arrives on two days, and one line without a name lands twice.
    days = [dt.datetime(2025, 1, day, 9) for day in (1, 2, 5)]
    calls = [("c1", 0), ("c2", 1), ("c2", 2), ("c3", 2)]
    rows = [("a.jsonl", n, call, "Bo Kim", "2025-01-01 08:00:00", "Go ahead", days[day]) for n, (call, day) in enumerate(calls)]
    rows += [("b.jsonl", 1, "c4", None, "2025-01-01 08:00:00", "Hello", days[day]) for day in (0, 2)]
    columns = "source_file string, line_no int, call_id string, agent_name string, timestamp string, transcript_text string, landed_at timestamp_ntz"
    wh = Warehouse(spark, scratch)
    load.load_days(wh, spark.createDataFrame(rows, columns), None)

    assert [len(wh.segments(table)) for table in ("stored_calls", "call_facts", "quarantine")] == [1, 1, 1]
    ends = [dt.datetime(2025, 1, day) for day in (2, 3, 6)]
    for table in ("stored_calls", "call_facts"):
        assert {r.call_id: r.created_at for r in wh.read(table).collect()} == dict(zip(("c1", "c2", "c3"), ends))
    assert sorted(r.quarantined_at for r in wh.read("quarantine").collect()) == [ends[0], ends[2]]
    history = {r.run_ts: (r.records_read, r.rejected_missing_field, r.duplicates, r.stored, r.scored) for r in wh.read("load_history").collect()}
    assert history == dict(zip(ends, [(2, 1, 0, 1, 1), (1, 0, 0, 1, 1), (3, 1, 1, 1, 1)]))


def test_history_counts_what_a_stopped_load_did(spark, scratch, small_tables):
    records = spark.read.parquet(f"{small_tables}/call_records.parquet")
    wh = Warehouse(spark, scratch)
    load.open_history(wh)
    load.ingest(wh, validate.landed_from_records(records), zoneless(RUN_TS), load.RunResult())
    stored = wh.read("stored_calls").count()
    load.full_load(wh, records, None, RUN_TS)
    entry = wh.read("load_history").first()
    assert (entry.records_read, entry.stored) == (records.count(), stored)
    assert entry.scored + entry.quarantined_amount_overflow == stored


def test_small_load_reads_only_what_was_added(spark, scratch, small_tables):
    """After the first run, scoring and summaries read the counters and the new folders."""
    wh = _seeded(spark, small_tables, scratch)
    load.incremental_update(wh, RUN_TS)
    text = "Go ahead with the pro plan at $1,200.50"
    new = [(f"NEW_{i}", "Bo Kim", RUN_TS, text, len(text), 4, RUN_TS, RUN_TS) for i in range(50)]
    wh.append("stored_calls", spark.createDataFrame(new, wh.schema("stored_calls")))

    waiting = load.pending(wh)
    assert waiting.count() == 50
    assert not [f for f in waiting.inputFiles() if small_tables in f]
    facts = wh.position("call_facts")
    result = load.RunResult()
    assert load.score_pending(wh, zoneless(RUN_TS), result) == 50
    added = summaries.call_counters(wh.appended_since("call_facts", facts))
    assert not [f for f in added.inputFiles() if small_tables in f]
    assert load.pending(wh).count() == 0

    load.refresh_summaries(wh, zoneless(RUN_TS), result)
    for table, metrics in (("agent_summary", summaries.agent_performance), ("daily_summary", summaries.daily_metrics)):
        fresh = metrics(wh.read("call_facts"))
        kept = set(map(tuple, wh.read(table).select(fresh.columns).collect()))
        assert set(map(tuple, fresh.collect())) <= kept


def test_stop_between_any_two_steps_loses_no_pending_call(spark, scratch, small_tables, monkeypatch):
    """The run is stopped before each of its writes in turn, then completed."""
    wh = _seeded(spark, small_tables, scratch)
    expected = wh.read("stored_calls").join(wh.read("call_facts"), "call_id", "left_anti").count()
    write, writes = Warehouse._write, []

    def stopping(self, table, df, kind, covers):
        if table not in writes:
            writes.append(table)
            raise InterruptedError(table)
        return write(self, table, df, kind, covers)

    monkeypatch.setattr(Warehouse, "_write", stopping)
    before = wh.read("call_facts").count()
    while True:
        try:
            load.incremental_update(wh, RUN_TS)
            break
        except InterruptedError:
            continue
    assert {"call_facts", "pending_calls", "call_counters", "agent_summary", "load_history"} <= set(writes)
    history = _totals(wh.read("load_history"))
    facts = wh.read("call_facts")
    assert facts.count() == facts.select("call_id").distinct().count() == before + history["scored"]
    assert history["scored"] + history["quarantined_amount_overflow"] == expected


def test_staged_days_lie_in_folders_of_their_own(spark, scratch):
    days = spark.range(6).selectExpr("id", "date_add(DATE'2025-01-01', int(id % 3)) AS day")
    staged = Warehouse(spark, scratch).stage(days, by="day")
    assert {path.split("/")[-2] for path in staged.inputFiles()} == {f"day=2025-01-0{n}" for n in (1, 2, 3)}
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, days.collect()))


def test_appended_rows_are_read_up_to_a_position(spark, scratch):
    wh = Warehouse(spark, scratch, schemas={"numbers": spark.range(1).schema})
    for n in range(3):
        wh.append("numbers", spark.range(n, n + 1))
    assert [row.id for row in wh.appended_since("numbers", 1, 2).collect()] == [1]


def test_listing_a_table_takes_no_more_calls_with_more_folders(spark, scratch, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/listed")
    client = spark.sparkContext._gateway._gateway_client
    sent, send = [], client.send_command

    def counted(command, *args, **kwargs):
        if not command.startswith("m\n"):  # releasing an object, whenever Python collects it
            sent.append(command)
        return send(command, *args, **kwargs)

    calls = []
    for folders in (1, 4):
        while len(wh.segments("quarantine")) < folders:
            wh.append("quarantine", wh.empty("quarantine"))
        with monkeypatch.context() as patched:
            patched.setattr(client, "send_command", counted)
            sent.clear()
            assert [seq for seq, _, _ in wh.segments("quarantine")] == list(range(1, folders + 1))
            calls.append(len(sent))
    assert calls[0] == calls[1] > 0


def test_empty_tables_start_no_tasks(spark, scratch):
    """A load that found nothing in a table doesn't read it with tasks."""
    empty = Warehouse(spark, scratch).empty("call_facts")
    assert empty.schema == Warehouse(spark, scratch).schema("call_facts")
    assert "LocalRelation <empty>" in empty._jdf.queryExecution().optimizedPlan().toString()
