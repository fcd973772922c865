"""The landing zone: listing objects, decoding call documents, landing statistics.

A landing object is ``(path, modified_at, size_bytes, body)`` with ``path`` the key
under the landing root. :func:`list_objects` builds that frame from a folder with
Spark's ``binaryFile`` source; the other functions take any frame of that shape, so a
listing exported by an object store works the same way.

Call documents are decoded with Spark's variant type, which keeps JSON types (strings,
numbers, booleans, lists, objects, null) apart where a schema-driven JSON reader would
turn numbers into strings, expand top-level arrays or accept single quotes. The body is
wrapped in ``[ ]`` before parsing, so that two documents, trailing text or a byte-order
mark make the parse fail instead of being silently ignored.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callspark.functions.once import computed_once
from callspark.schemas import CALL_FIELDS, RAW_CALL

DEFAULT_PREFIX = "bronze/"
DEFAULT_BUCKET = "calls"
CALL_DOCUMENT_SUFFIX = ".json"
OK = "ok"
UNREADABLE = "unreadable_json"
BYTES_PER_MB = 1024 * 1024
# URI scheme and authority, such as 'file:' or 's3a://bucket'.
SCHEME_AND_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?"


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (any depth) as a landing object. ``path`` is the key
    relative to ``root``; ``body`` is the content as UTF-8, null if it is not that. Spark's file
    listing skips names starting with '_' or '.'."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    root_path = re.sub(SCHEME_AND_AUTHORITY, "", root).rstrip("/")
    key = F.regexp_replace(F.col("path"), SCHEME_AND_AUTHORITY, "")
    return files.select(
        key.substr(len(root_path) + 2, 1 << 30).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Plain JSON Lines files as landed records. Lines need only hold the four call fields:
    ``source_file`` is the path of a line's file and ``landed_at`` that file's modification
    time. Lines have no number; the line itself tells it from others (``payload``)."""
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("payload"),
    )
    found = computed_once(lines, {"_call": F.from_json("payload", RAW_CALL)})
    fields = [F.col(f"_call.{name}").alias(name) for name in CALL_FIELDS]
    missing = reduce(lambda a, b: a | b, [F.col(f"_call.{name}").isNull() for name in CALL_FIELDS])
    unreadable = F.try_parse_json("payload").isNull()
    return found.select(
        "source_file", "line_no", "landed_at", *fields,
        unreadable.alias("unreadable"), missing.alias("missing"), F.lit(False).alias("wrong_type"), "payload",
    )


def listed_documents(objects: DataFrame, prefix: str = DEFAULT_PREFIX, n: int | None = None) -> DataFrame:
    """Landing objects that are call documents under ``prefix`` (the first ``n`` keys
    in byte order, or all), bodies included."""
    listed = objects.filter(
        F.col("path").startswith(prefix) & F.col("path").endswith(CALL_DOCUMENT_SUFFIX)
    )
    if n is not None:
        listed = listed.orderBy("path").limit(n)
    return listed


def landing_files(objects: DataFrame, prefix: str = DEFAULT_PREFIX, n: int | None = None) -> DataFrame:
    """Call documents waiting under ``prefix``: keys ending in '.json' exactly, at any
    depth, empty ones included. With ``n``, only the first ``n`` keys in byte order."""
    return listed_documents(objects, prefix, n).select("path", "modified_at", "size_bytes")


def landing_stats(objects: DataFrame, bucket: str = DEFAULT_BUCKET, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Count and size (MiB, two places) of every object under ``prefix``."""
    totals = objects.filter(F.col("path").startswith(prefix)).agg(
        F.count(F.lit(1)).alias("total_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("decimal(38,0)").alias("_bytes"),
    )
    return totals.select(
        "total_files",
        F.round(F.col("_bytes") / BYTES_PER_MB, 2).cast("double").alias("total_size_mb"),
        F.lit(bucket).alias("bucket"),
        F.lit(prefix).alias("prefix"),
    )


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_falsy(value: Column) -> Column:
    """Whether a non-string JSON value is false-like: false, zero, [] or {}."""
    kind = _kind(value)
    return (
        F.when(kind == "BOOLEAN", ~F.try_variant_get(value, "$", "boolean"))
        .when(kind.startswith("ARRAY"), F.size(F.try_variant_get(value, "$", "array<variant>")) == 0)
        .when(kind.startswith("OBJECT"), F.size(F.try_variant_get(value, "$", "map<string,variant>")) == 0)
        .otherwise(F.try_variant_get(value, "$", "double") == 0)
    )


def decode_documents(files: DataFrame) -> DataFrame:
    """Decode each body as exactly one JSON object.

    Adds ``status`` ('ok' or 'unreadable_json'); the four call fields as strings (null
    when absent, JSON null or another type); ``bad_fields``, the fields present with a
    non-null non-string value (null for unreadable bodies); and, for the loader,
    ``missing`` (a field absent or null), ``wrong_type`` (call_id, timestamp or
    transcript_text not a string, or agent_name a true-like non-string) and
    ``agent_falsy`` (agent_name a false-like non-string, which reads as empty).
    Repeated keys keep their last value when ``spark.sql.variant.allowDuplicateKeys``
    is on.
    """
    # A body that is one value parses in a list and as a member; text that closes one of
    # them early, or goes on after it, fails in the other.
    member = F.try_parse_json(F.concat(F.lit('{"d":'), F.col("body"), F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    parsed = files.withColumn("_doc", F.when(member.isNotNull(), listed))
    items = F.try_variant_get(F.col("_doc"), "$", "array<variant>")
    fields = F.when(F.size(items) == 1, F.try_variant_get(items[0], "$", "map<string,variant>"))
    parsed = computed_once(parsed, {"_fields": fields})
    status = F.when(F.col("_fields").isNotNull(), F.lit(OK)).otherwise(F.lit(UNREADABLE))
    values = {name: F.col("_fields")[name] for name in CALL_FIELDS}
    parsed = computed_once(parsed, {f"_v_{name}": value for name, value in values.items()})
    columns = {"status": status}
    for name in CALL_FIELDS:
        value = F.col(f"_v_{name}")
        is_string = _kind(value) == "STRING"
        present = value.isNotNull() & ~F.is_variant_null(value)
        columns[name] = F.when(is_string, F.variant_get(value, "$", "string"))
        columns[f"_present_{name}"] = F.coalesce(present, F.lit(False))
        columns[f"_bad_{name}"] = F.coalesce(present & ~is_string, F.lit(False))
    decoded = computed_once(parsed, columns)
    bad = F.array_compact(
        F.array(*[F.when(F.col(f"_bad_{name}"), F.lit(name)) for name in CALL_FIELDS])
    )
    agent_falsy = F.col("_bad_agent_name") & F.coalesce(_is_falsy(F.col("_v_agent_name")), F.lit(False))
    wrong = (
        F.col("_bad_call_id") | F.col("_bad_timestamp") | F.col("_bad_transcript_text")
        | (F.col("_bad_agent_name") & ~agent_falsy)
    )
    missing = ~(
        F.col("_present_call_id") & F.col("_present_agent_name")
        & F.col("_present_timestamp") & F.col("_present_transcript_text")
    )
    ok = F.col("status") == OK
    decoded = decoded.withColumns(
        {
            "bad_fields": F.when(ok, bad),
            "missing": ok & missing,
            "wrong_type": ok & ~missing & wrong,
            "agent_falsy": ok & agent_falsy,
        }
    )
    return decoded.drop(*[c for c in decoded.columns if c.startswith("_")])


def json_scan(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per listed call document: path, status, the four call fields and
    bad_fields."""
    return decode_documents(listed_documents(objects, prefix, None)).select(
        "path", "status", *CALL_FIELDS, "bad_fields"
    )


class BatchScan(NamedTuple):
    """Readable documents of a batch, and the observation that counts the unreadable ones
    (``skipped_files``) while the records are read."""

    records: DataFrame
    skipped: Observation


def tolerant_batch_scan(objects: DataFrame, prefix: str = DEFAULT_PREFIX, n: int | None = None) -> BatchScan:
    """Read a batch of call documents (the first ``n`` keys, or all), skip unreadable
    ones, and tag each record with its lineage: ``source_file`` is the key and
    ``ingestion_timestamp`` copies the record's own raw timestamp string."""
    skipped = Observation("skipped")
    unreadable = F.count_if(F.col("status") == UNREADABLE).alias("skipped_files")
    decoded = decode_documents(listed_documents(objects, prefix, n)).observe(skipped, unreadable)
    records = decoded.filter(F.col("status") == OK).select(
        F.col("path").alias("source_file"),
        *CALL_FIELDS,
        "bad_fields",
        F.col("timestamp").alias("ingestion_timestamp"),
    )
    return BatchScan(records, skipped)


# Reference SQL (DuckDB) over a ``call_files`` view, with the default prefix.
LANDING_FILES_SQL = """
SELECT path, modified_at, size_bytes FROM call_files
WHERE starts_with(path, 'bronze/') AND suffix(path, '.json')
"""

LANDING_STATS_SQL = """
SELECT count(*)::BIGINT AS total_files,
       ((200 * coalesce(sum(size_bytes), 0)::HUGEINT + 1048576) // (2 * 1048576)) / 100.0 AS total_size_mb,
       'calls' AS bucket, 'bronze/' AS prefix
FROM call_files WHERE starts_with(path, 'bronze/')
"""
