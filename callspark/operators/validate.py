"""Validation and cleaning of landed records.

Both landing shapes become one frame of *landed records*: lineage (``source_file``,
``line_no``, ``landed_at``), the four raw call fields as strings, the ``unreadable``,
``missing`` and ``wrong_type`` flags and a lossless ``payload``. One narrow ``select``
then gives each record its first failing reason, in this order, or cleans it into the
stored-call shape:

    unreadable_json, missing_field, wrong_type, blank_call_id, bad_timestamp, empty_transcript
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callspark.functions.durations import duration_from_words, word_count
from callspark.functions.once import built_once, computed_once
from callspark.functions.text import clean_text, normalize_agent_name, strip_whitespace
from callspark.functions.timestamps import parse_timestamp
from callspark.schemas import CALL_FIELDS
from callspark.sources.landing import DEFAULT_PREFIX, UNREADABLE, decode_documents, listed_documents

MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
BLANK_CALL_ID = "blank_call_id"
BAD_TIMESTAMP = "bad_timestamp"
EMPTY_TRANSCRIPT = "empty_transcript"
AMOUNT_OVERFLOW = "amount_overflow"
REJECT_REASONS = (UNREADABLE, MISSING_FIELD, WRONG_TYPE, BLANK_CALL_ID, BAD_TIMESTAMP, EMPTY_TRANSCRIPT)

# How far a quarantined input came.
BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

CALL_ID_MAX_CHARS = 50
AGENT_NAME_MAX_CHARS = 100

LANDED_COLUMNS = (
    "source_file", "line_no", "landed_at", *CALL_FIELDS, "unreadable", "missing", "wrong_type", "payload",
)
CLEAN_COLUMNS = (
    "call_id", "agent_name", "call_timestamp", "transcript_text",
    "transcript_length", "call_duration_seconds",
)


def all_present():
    return (
        F.col("call_id").isNotNull() & F.col("agent_name").isNotNull()
        & F.col("timestamp").isNotNull() & F.col("transcript_text").isNotNull()
    )


def validate_required(records: DataFrame) -> DataFrame:
    """Records whose four call fields are all non-null; empty strings pass."""
    return records.filter(all_present())


def landed_from_records(records: DataFrame) -> DataFrame:
    """JSON Lines records (``call_records`` shape) as landed records."""
    return records.select(_record_columns())


@built_once
def _record_columns() -> list[Column]:
    payload = F.to_json(
        F.struct("source_file", "line_no", *CALL_FIELDS, F.col("landed_at").cast("string").alias("landed_at"))
    )
    return [
        F.col("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
        *[F.col(c) for c in CALL_FIELDS],
        F.lit(False).alias("unreadable"),
        (~all_present()).alias("missing"),
        F.lit(False).alias("wrong_type"),
        payload.alias("payload"),
    ]


def landed_from_documents(decoded: DataFrame) -> DataFrame:
    """Call documents (see :func:`decode_documents`) as landed records: the key is the
    source file, the document is line 1, and it landed when modified. A false-like
    non-string agent name reads as an empty name."""
    return decoded.select(
        F.col("path").alias("source_file"),
        F.lit(1).alias("line_no"),
        F.col("modified_at").cast("timestamp_ntz").alias("landed_at"),
        "call_id",
        F.when(F.col("agent_falsy"), F.lit("")).otherwise(F.col("agent_name")).alias("agent_name"),
        "timestamp",
        "transcript_text",
        (F.col("status") == UNREADABLE).alias("unreadable"),
        "missing",
        "wrong_type",
        F.col("body").alias("payload"),
    )


def landed_records(records: DataFrame | None, objects: DataFrame | None, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Landed records of both shapes together."""
    parts = []
    if records is not None:
        parts.append(landed_from_records(records))
    if objects is not None:
        parts.append(landed_from_documents(decode_documents(listed_documents(objects, prefix, None))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def classify(landed: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (null for clean rows) and the cleaned stored-call columns
    (null for rejected rows). Raw fields stay as ``raw_call_id`` and friends."""
    raw = landed.select(
        *[c for c in landed.columns if c not in CALL_FIELDS],
        *[F.col(c).alias(f"raw_{c}") for c in CALL_FIELDS],
    )
    parsed, reason, cleaned = _classifying_columns()
    staged = computed_once(computed_once(raw, parsed), reason)
    return staged.withColumns(cleaned).drop("_id", "_ts", "_text")


@built_once
def _classifying_columns() -> tuple[dict[str, Column], dict[str, Column], dict[str, Column]]:
    """The columns that :func:`classify` adds: parsed fields, the reject reason, the cleaned row."""
    parsed = {
        "_id": strip_whitespace(F.col("raw_call_id")),
        "_ts": parse_timestamp(F.col("raw_timestamp")),
        "_text": clean_text(F.col("raw_transcript_text")),
    }
    reason = (
        F.when(F.col("unreadable"), F.lit(UNREADABLE))
        .when(F.col("missing"), F.lit(MISSING_FIELD))
        .when(F.col("wrong_type"), F.lit(WRONG_TYPE))
        .when(F.col("_id") == "", F.lit(BLANK_CALL_ID))
        .when(F.col("_ts").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("_text") == "", F.lit(EMPTY_TRANSCRIPT))
    )
    clean = F.col("reject_reason").isNull()
    text = F.col("_text")
    cleaned = {
        "call_id": F.when(clean, F.substring(F.col("_id"), 1, CALL_ID_MAX_CHARS)),
        "agent_name": F.when(
            clean, F.substring(normalize_agent_name(F.col("raw_agent_name")), 1, AGENT_NAME_MAX_CHARS)
        ),
        "call_timestamp": F.when(clean, F.col("_ts")),
        "transcript_text": F.when(clean, text),
        "transcript_length": F.when(clean, F.length(text)),
        "call_duration_seconds": F.when(clean, duration_from_words(word_count(text))),
        "payload": F.when(~clean, F.col("payload")),
    }
    return parsed, {"reject_reason": reason}, cleaned


def clean_records(records: DataFrame) -> DataFrame:
    """Validated JSON Lines records cleaned into the stored-call shape, or with the
    reason each is rejected."""
    classified = classify(landed_from_records(validate_required(records)))
    return classified.select("source_file", "line_no", *CLEAN_COLUMNS, "reject_reason")


def clean_rows(classified: DataFrame) -> DataFrame:
    """Clean rows of a classified frame, with lineage and cleaned columns."""
    return classified.filter(F.col("reject_reason").isNull()).select(
        "source_file", "line_no", "landed_at", *CLEAN_COLUMNS
    )


def rejected_rows(classified: DataFrame, *more: str) -> DataFrame:
    """Rejected rows of a classified frame as quarantine rows, with ``more`` of its columns.
    Their stage says how far they came: 'bronze' if they could not be read, else 'silver'."""
    stage = F.when(F.col("reject_reason") == UNREADABLE, F.lit(BRONZE)).otherwise(F.lit(SILVER))
    return classified.filter(F.col("reject_reason").isNotNull()).select(
        "source_file",
        "line_no",
        F.col("raw_call_id").alias("call_id"),
        stage.alias("stage"),
        "reject_reason",
        "payload",
        *more,
    )


def reject_report(records: DataFrame | None, objects: DataFrame | None, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Rejected inputs per source ('records' or 'files') and first failing reason."""
    sources = {"records": (records, None), "files": (None, objects)}
    parts = [
        classify(landed_records(*inputs, prefix)).select(F.lit(source).alias("source"), "reject_reason")
        for source, inputs in sources.items()
        if any(df is not None for df in inputs)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return (
        out.filter(F.col("reject_reason").isNotNull())
        .groupBy("source", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Reference SQL (DuckDB) over a ``call_records`` view.
VALIDATE_REQUIRED_SQL = """
SELECT * FROM call_records
WHERE call_id IS NOT NULL AND agent_name IS NOT NULL AND timestamp IS NOT NULL AND transcript_text IS NOT NULL
"""
