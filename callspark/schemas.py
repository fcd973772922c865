"""Declared schemas of the landing shapes and the stored tables. Tables are always read
and written with these types, never with inferred ones; summary counts are BIGINT and
money totals DECIMAL(20,2)."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from callspark.functions.once import built_once

_SIMPLE_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _type(name: str) -> DataType:
    decimal = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    return DecimalType(int(decimal.group(1)), int(decimal.group(2))) if decimal else _SIMPLE_TYPES[name]


def schema_of(columns: str) -> StructType:
    """A schema from 'name type, name type, ...' (no session needed)."""
    fields = []
    for column in re.split(r",\s+(?=[a-z_]+ )", columns.strip()):
        name, dtype = column.split()
        fields.append(StructField(name, _type(dtype), True))
    return StructType(fields)


CALL_FIELDS = ("call_id", "agent_name", "timestamp", "transcript_text")

# One landed JSON Lines record, all strings as it arrives.
RAW_CALL = schema_of(
    "call_id string, agent_name string, timestamp string, transcript_text string"
)

# A landed record with its lineage, as the batch loader and the stream see it.
LANDED_RECORD = schema_of(
    "source_file string, line_no int, call_id string, agent_name string, "
    "timestamp string, transcript_text string, landed_at timestamp_ntz"
)

# The JSON Lines stream input: every field a string, lineage included.
LANDED_RECORD_TEXT = schema_of(
    "source_file string, line_no string, call_id string, agent_name string, "
    "timestamp string, transcript_text string, landed_at string"
)

# A listed landing object.
LANDING_OBJECT = schema_of(
    "path string, modified_at timestamp_ntz, size_bytes bigint, body string"
)

STORED_CALLS = schema_of(
    "call_id string, agent_name string, call_timestamp timestamp_ntz, transcript_text string, "
    "transcript_length int, call_duration_seconds int, created_at timestamp_ntz, "
    "updated_at timestamp_ntz"
)

CALL_FACTS = schema_of(
    "call_id string, agent_name string, call_timestamp timestamp_ntz, is_conversion boolean, "
    "conversion_phrase string, upsell_amount decimal(10,2), upsell_product string, "
    "sentiment_score string, sentiment_confidence decimal(3,2), positive_keywords_count int, "
    "negative_keywords_count int, transcript_length int, call_duration_seconds int, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)

AGENT_SUMMARY = schema_of(
    "agent_name string, total_calls bigint, total_conversions bigint, "
    "conversion_rate decimal(5,2), total_upsell_amount decimal(20,2), "
    "avg_upsell_per_call decimal(10,2), positive_sentiment_pct decimal(5,2), "
    "negative_sentiment_pct decimal(5,2), last_updated timestamp_ntz"
)

DAILY_SUMMARY = schema_of(
    "metric_date date, total_calls bigint, total_conversions bigint, "
    "conversion_rate decimal(5,2), total_upsell_amount decimal(20,2), "
    "avg_sentiment_score decimal(3,2), positive_calls bigint, negative_calls bigint, "
    "neutral_calls bigint, created_at timestamp_ntz"
)

# Rejected input, with the raw record kept as text.
QUARANTINE = schema_of(
    "source_file string, line_no int, call_id string, stage string, reject_reason string, "
    "payload string, quarantined_at timestamp_ntz"
)

# Additive counters of the scored calls, from which both summaries are made.
CALL_COUNTERS = schema_of(
    "agent_name string, metric_date date, total_calls bigint, total_conversions bigint, "
    "total_upsell_amount decimal(20,2), confidence_sum decimal(20,2), confidence_count bigint, "
    "positive_calls bigint, negative_calls bigint, neutral_calls bigint"
)

# What each load or scoring run did.
LOAD_HISTORY = schema_of(
    "run_ts timestamp_ntz, records_read bigint, rejected_unreadable_json bigint, "
    "rejected_missing_field bigint, rejected_wrong_type bigint, rejected_blank_call_id bigint, "
    "rejected_bad_timestamp bigint, rejected_empty_transcript bigint, duplicates bigint, "
    "stored bigint, scored bigint, quarantined_amount_overflow bigint"
)

TABLES = {
    "stored_calls": STORED_CALLS,
    "call_facts": CALL_FACTS,
    "agent_summary": AGENT_SUMMARY,
    "daily_summary": DAILY_SUMMARY,
    "quarantine": QUARANTINE,
    "pending_calls": STORED_CALLS,
    "call_counters": CALL_COUNTERS,
    "load_history": LOAD_HISTORY,
}

# What the stored tables' rows must keep to. Parquet files enforce none of it; see
# callspark.operators.constraints.
KEYS = {
    "stored_calls": "call_id",
    "call_facts": "call_id",
    "agent_summary": "agent_name",
    "daily_summary": "metric_date",
}
REQUIRED = {
    "stored_calls": ("call_id", "agent_name", "call_timestamp", "transcript_text"),
    "call_facts": ("call_id", "agent_name", "call_timestamp"),
    "agent_summary": ("agent_name",),
    "daily_summary": ("metric_date",),
}
# In characters, in every table that has the column.
MAX_LENGTHS = {"call_id": 50, "agent_name": 100, "conversion_phrase": 255, "upsell_product": 255, "sentiment_score": 20}
# Child table, its column, parent table.
REFERENCES = (("call_facts", "call_id", "stored_calls"),)


def conform(df, schema: StructType):
    """Select the schema's columns from ``df`` in order, cast to the declared types."""
    return df.select(_declared_columns(schema))


@built_once
def _declared_columns(schema: StructType) -> list:
    from pyspark.sql import functions as F

    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
