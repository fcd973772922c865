"""Text normalisation as Spark column expressions.

Java's ``\\s`` is ASCII-only and Spark's ``trim`` removes only spaces, while transcripts
arrive with tabs, newlines, non-breaking spaces, line separators and the ASCII
information separators U+001C-U+001F. The classes below spell out the full set of
white-space characters so every rule sees the same white space, whatever the regex
dialect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus U+001C-U+001F (the characters for which Python's
# str.isspace() is true), as the body of a Java regex character class.
WHITESPACE_CHARS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)
# Java tries a class's parts in turn for each character, so the printable ASCII characters,
# which most characters of a text are, come first and settle it.
WS = f"[[^!-~]&&[{WHITESPACE_CHARS}]]"
# White space other than the space.
ODD_WS = f"[[^ -~]&&[{WHITESPACE_CHARS}]]"

# C0 and C1 control characters and DEL.
CONTROL_CHARS = r"[[^ -~]&&[\x00-\x1F\x7F-\x9F]]"

# White space other than the space, and control characters: one plain class, which Java looks
# for several times faster than for runs of white space.
ODD_CHARS = rf"[[^ -~]&&[{WHITESPACE_CHARS}\x00-\x1F\x7F-\x9F]]"

# Curly single and double quotes and their ASCII replacements.
CURLY_QUOTES = {"\u2018": "'", "\u2019": "'", "\u201c": '"', "\u201d": '"'}

UNKNOWN_AGENT = "Unknown Agent"


def spark_pattern(pattern: str) -> str:
    """Compile a rule pattern for Java: Unicode white space for ``\\s``, and ``.``
    stopping only at a newline."""
    return "(?d)" + pattern.replace(r"\s", WS)


def has_odd_spacing(text: Column) -> Column:
    """Whether a text holds two spaces in a row, other white space or control characters.
    Most texts don't, and need no replacing."""
    return text.contains("  ") | text.rlike(ODD_CHARS)


def even_spacing(text: Column) -> Column:
    """Each run of white space as one space. Two plain patterns, for odd characters and for
    several spaces, take Java a fraction of the time of one for such runs."""
    return F.regexp_replace(F.regexp_replace(text, ODD_WS, " "), "  +", " ")


def clean_text(text: Column) -> Column:
    """Collapse white-space runs to one space, then delete control characters, then trim.

    Null or empty input gives ''. Deletion comes after collapsing, so ``'a \\x00 b'``
    keeps two spaces. After the first step the only white space left is U+0020, so
    Spark's space-only ``trim`` removes all leading and trailing white space.
    """
    without_controls = F.regexp_replace(even_spacing(text), CONTROL_CHARS, "")
    return F.coalesce(F.trim(F.when(has_odd_spacing(text), without_controls).otherwise(text)), F.lit(""))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space (the full Unicode set), nothing else."""
    return F.regexp_replace(text, rf"\A{WS}+|{WS}+\z", "")


def normalize_agent_name(name: Column) -> Column:
    """Display form of a typed agent name.

    Null or empty gives 'Unknown Agent'. Otherwise the name is cleaned, runs of spaces
    become one, and each space-separated word gets an upper-case first character and
    lower-case rest. A blank name is not empty before cleaning, so it gives ''.
    """
    words = F.regexp_replace(clean_text(name), " {2,}", " ")
    return F.when(name.isNull() | (name == ""), F.lit(UNKNOWN_AGENT)).otherwise(F.initcap(words))


def normalize_quotes(text: Column) -> Column:
    """Replace curly single and double quotes by ASCII ones, one character for one."""
    return F.translate(text, "".join(CURLY_QUOTES), "".join(CURLY_QUOTES.values()))


# Reference SQL (DuckDB, RE2 regular expressions) -------------------------------------
# The white-space class above in RE2 syntax.
WS_RE2 = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
CONTROL_RE2 = r"[\x00-\x1F\x7F-\x{9F}]"


def clean_text_sql(expr: str) -> str:
    """DuckDB expression cleaning the text expression ``expr`` as :func:`clean_text`."""
    collapsed = f"regexp_replace(coalesce({expr}, ''), '{WS_RE2}+', ' ', 'g')"
    return f"trim(regexp_replace({collapsed}, '{CONTROL_RE2}', '', 'g'), ' ')"


def title_words_sql(expr: str) -> str:
    """DuckDB expression raising the first character of each space-separated word and
    lowering the rest, joining with single spaces."""
    words = f"list_filter(string_split({expr}, ' '), lambda w: w <> '')"
    return f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || lower(w[2:])), ' ')"


CLEAN_TEXT_SQL = f"""
SELECT source_file, line_no, transcript_text AS raw, {clean_text_sql('transcript_text')} AS cleaned
FROM call_records
"""

NORMALIZE_AGENT_NAME_SQL = f"""
SELECT DISTINCT agent_name AS raw_name,
       CASE WHEN agent_name IS NULL OR agent_name = '' THEN 'Unknown Agent'
            ELSE {title_words_sql(clean_text_sql('agent_name'))} END AS agent_name
FROM call_records
"""
