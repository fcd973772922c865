"""Call-time parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from callspark.functions.text import WS

# The accepted zoneless shapes: date, 'T'/'t' or white space, time, optional 1-6 digit
# fraction, nothing before or after. Unpadded fields are allowed.
TIMESTAMP_SHAPE = (
    r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[Tt]|" + WS + r"+)"
    r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(?:\.[0-9]{1,6})?\z"
)
DATE_TIME_SEPARATOR = r"[Tt]|" + WS + "+"


def parse_timestamp(raw: Column) -> Column:
    """Parse a call time string to TIMESTAMP_NTZ, or null.

    The shape check rejects zones, bare dates and surrounding white space, which a bare
    cast would accept; the cast then rejects impossible dates and times (31 June, hour
    24). Year 0 does not exist in the accepted calendar.
    """
    shaped = raw.rlike(TIMESTAMP_SHAPE) & ~raw.startswith("0000")
    normalized = F.regexp_replace(raw, DATE_TIME_SEPARATOR, " ")
    return F.when(shaped, normalized.try_cast(TimestampNTZType()))


def format_landing_timestamp(ts: Column) -> Column:
    """Format a call time as 'YYYY-MM-DDTHH:MM:SS', adding '.ffffff' when the
    microseconds are not zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))


# Reference SQL (DuckDB): the same shape check, separator normalised, then a cast.
_SHAPE_RE2 = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[Tt]|"
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)"
    r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(?:\.[0-9]{1,6})?$"
)
_SEPARATOR_RE2 = (
    r"[Tt]|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)
PARSE_TIMESTAMP_SQL = f"""
SELECT DISTINCT timestamp AS raw,
       CASE WHEN regexp_full_match(timestamp, '{_SHAPE_RE2}') AND NOT starts_with(timestamp, '0000')
            THEN try_cast(regexp_replace(timestamp, '{_SEPARATOR_RE2}', ' ') AS TIMESTAMP) END AS call_timestamp
FROM call_records WHERE timestamp IS NOT NULL
"""
