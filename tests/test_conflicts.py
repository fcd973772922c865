"""Calls that arrive in differing versions."""

import datetime as dt

from callspark.operators import validate
from callspark.plans import jobs

DAY = dt.datetime(2025, 6, 1)
LANDED = "call_id string, agent_name string, call_timestamp timestamp_ntz, transcript_text string, landed_at timestamp_ntz"
STORED = "call_id string, agent_name string, call_timestamp timestamp_ntz, transcript_text string"


def hours(n):
    return DAY + dt.timedelta(hours=n)


def test_equals_a_count_over_whole_rows(spark, small_tables):
    landed = validate.landed_records(*[jobs.table(spark, small_tables, t) for t in ("call_records", "call_files")])
    clean = validate.clean_rows(validate.classify(landed)).toPandas()
    stored = jobs.table(spark, small_tables, "stored_calls").toPandas()
    versions = {}
    for rows in (clean, stored):
        for call, *content in zip(rows.call_id, rows.agent_name, rows.call_timestamp, rows.transcript_text):
            versions.setdefault(call, set()).add(tuple(content))
    wanted = {call: len(v) for call, v in versions.items() if len(v) > 1}
    found = jobs.conflicting_calls(spark, small_tables).collect()
    assert wanted and {r.call_id: r.versions for r in found} == wanted
