"""Plain JSON Lines files as input: lineage comes from the files, and a second load adds nothing."""

import datetime as dt

import pytest

from callspark.plans import jobs, load
from callspark.sources.landing import landed_lines
from callspark.sources.warehouse import Warehouse

RUN_TS = dt.datetime(2024, 4, 1)
# Made-up lines for the test; the last three are rejected.
LINES = [
    '{"call_id": "A", "agent_name": "ann lee", "timestamp": "2024-03-01T09:00:00", "transcript_text": "Great"}',
    '{"call_id": "B", "agent_name": "ann lee", "timestamp": "2024-03-01T09:00:00", "transcript_text": "Poor"}',
    '{"call_id": "C", "agent_name": "ann lee", "timestamp": "soon", "transcript_text": "Hello"}',
    '{"call_id": "D", "agent_name": "ann lee"}',
    '{"call_id": ',
]


@pytest.fixture()
def folder(tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "calls.jsonl").write_text("\n".join(LINES))
    return str(tmp_path / "lines")


def test_lines_without_lineage(spark, scratch, folder):
    wh = Warehouse(spark, scratch)
    load.store_landed(wh, landed_lines(spark, folder), RUN_TS)
    assert sorted(r.call_id for r in wh.read("stored_calls").collect()) == ["A", "B"]
    rejected = wh.read("quarantine").collect()
    assert sorted(r.reject_reason for r in rejected) == ["bad_timestamp", "missing_field", "unreadable_json"]
    assert all(r.source_file.endswith("/lines/calls.jsonl") and r.payload in LINES for r in rejected)
    load.store_landed(wh, landed_lines(spark, folder), RUN_TS)
    assert wh.read("stored_calls").count() == 2
    assert wh.read("quarantine").count() == 3


def test_restored_calls(spark, tables):
    stored = {r.call_id: r for r in jobs.table(spark, tables, "stored_calls").collect()}
    restored = jobs.restore_from_export(spark, tables).collect()
    assert {r.call_id for r in restored} == set(stored)
    assert len(restored) == len(stored)
    assert all(r.source_file and r.landed_at for r in restored)
    for r in restored:  # names are normalised again
        kept = stored[r.call_id]
        assert (r.agent_name.lower(), *tuple(r)[2:4]) == (kept.agent_name.lower(), *tuple(kept)[2:4])
