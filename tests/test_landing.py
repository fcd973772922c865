"""The landing decode and reject report against a direct Python reading of the same
documents, and the laws of the sample-call generator."""

import json

import pytest
from pyspark.sql import functions as F

from callspark.operators import validate
from callspark.plans import jobs
from callspark.schemas import CALL_FIELDS
from callspark.sources import landing

FOLDERS = ["sf0.01", "odd"]


def _reject_constant(value):
    raise ValueError(value)


def _decode(body):
    """(status, four string fields, bad fields, object) by Python's json module."""
    try:
        doc = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return "unreadable_json", (None,) * 4, None, None
    if not isinstance(doc, dict):
        return "unreadable_json", (None,) * 4, None, None
    fields = tuple(doc.get(k) if isinstance(doc.get(k), str) else None for k in CALL_FIELDS)
    bad = [k for k in CALL_FIELDS if doc.get(k) is not None and not isinstance(doc[k], str)]
    return "ok", fields, bad, doc


def _listed(files):
    return [r for r in files if r.path.startswith("bronze/") and r.path.endswith(".json")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_scan_matches_python_json(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    files = spark.read.parquet(f"{tables}/call_files.parquet").collect()
    expected = {}
    for row in _listed(files):
        status, fields, bad, _ = _decode(row.body)
        expected[row.path] = (status, *fields, bad)
    got = {r.path: (r.status, *[r[k] for k in CALL_FIELDS], r.bad_fields) for r in jobs.json_scan(spark, tables).collect()}
    assert got == expected


def _truthy(value):
    return bool(value)


def _file_reason(body):
    status, fields, _, doc = _decode(body)
    if status != "ok":
        return status
    if any(doc.get(k) is None for k in CALL_FIELDS):
        return "missing_field"
    call_id, agent, ts, text = (doc[k] for k in CALL_FIELDS)
    if not all(isinstance(v, str) for v in (call_id, ts, text)):
        return "wrong_type"
    if not isinstance(agent, str) and _truthy(agent):
        return "wrong_type"
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_report_for_documents(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    files = spark.read.parquet(f"{tables}/call_files.parquet").collect()
    structural = {}
    for row in _listed(files):
        reason = _file_reason(row.body)
        if reason is not None:
            structural[reason] = structural.get(reason, 0) + 1
    got = {
        r.reject_reason: r.rows
        for r in jobs.reject_report(spark, tables).filter(F.col("source") == "files").collect()
    }
    for reason, rows in structural.items():
        assert got.get(reason) == rows, reason
    records = spark.read.parquet(f"{tables}/call_records.parquet")
    total = records.count()
    reasons = {
        r.reject_reason: r.rows
        for r in jobs.reject_report(spark, tables).filter(F.col("source") == "records").collect()
    }
    clean = validate.clean_rows(validate.classify(validate.landed_from_records(records))).count()
    assert sum(reasons.values()) + clean == total
    assert reasons.get("missing_field", 0) == total - records.filter(validate.all_present()).count()


def test_text_after_the_document_makes_it_unreadable(spark):
    # Made-up call documents, most of them damaged on purpose.
    good = '{"call_id":"a","agent_name":"b","timestamp":"c","transcript_text":"d"}'
    bodies = [good, f" {good}\n", f"{good}]", f"{good}] trailing", f"{good}],[1", f'{good}}},{{"a":1', None]
    files = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    status = {r.i: r.status for r in landing.decode_documents(files).collect()}
    assert [status[i] for i in range(len(bodies))] == ["ok", "ok"] + ["unreadable_json"] * 5


def test_a_file_that_is_not_utf8_has_no_body(spark, tmp_path):
    # A made-up file with a broken character beside a sound one.
    (tmp_path / "bad.json").write_bytes(b'{"a": "\xff"}')
    (tmp_path / "good.json").write_text('{"a": "é"}', encoding="utf-8")
    found = {r.path: r.body for r in landing.list_objects(spark, str(tmp_path)).collect()}
    assert found == {"bad.json": None, "good.json": '{"a": "é"}'}
