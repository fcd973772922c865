"""Call-duration estimates. Both keep the original double-precision arithmetic and
operation order, so results agree to the second with stored values (475 words gives
246 seconds, not the 247 exact arithmetic would)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callspark.functions.text import even_spacing, has_odd_spacing

WORDS_PER_MINUTE = 150
PAUSE_FACTOR_WORDS = 1.3
CHARS_PER_WORD = 5
PAUSE_FACTOR_CHARS = 1.2


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters.

    Each but the first follows white space, so with even spacing counting spaces is enough.
    """

    def of_even(even: Column) -> Column:
        inner = F.trim(even)
        spaces = F.octet_length(inner) - F.octet_length(F.replace(inner, F.lit(" "), F.lit("")))
        return F.when(inner == "", 0).otherwise(spaces + 1)

    # The choice stands outside, so that the text is looked through for odd spacing only once.
    return F.when(has_odd_spacing(text), of_even(even_spacing(text))).otherwise(of_even(text))


def duration_from_words(words: Column) -> Column:
    """Seconds at 150 words a minute plus 30%: floor(words / 150 * 1.3 * 60)."""
    minutes = words.cast("double") / WORDS_PER_MINUTE * PAUSE_FACTOR_WORDS
    return F.floor(minutes * 60).cast("int")


def duration_from_length(chars: Column) -> Column:
    """Seconds at 5 characters a word, 150 words a minute, plus 20%."""
    seconds = F.floor(chars.cast("double") / CHARS_PER_WORD / WORDS_PER_MINUTE * 60)
    return F.floor(seconds * PAUSE_FACTOR_CHARS).cast("int")


# Reference SQL (DuckDB).
DURATION_FROM_LENGTH_SQL = """
SELECT call_id, floor(floor(length(transcript_text) / 5 / 150 * 60) * 1.2)::INTEGER AS estimated_seconds
FROM stored_calls
"""
