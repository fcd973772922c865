"""Per-call scorers (conversion, upsell, sentiment) as built-in Spark expressions.

All work stays in the JVM: regular expressions for phrases, cues and amounts, and
functions of the token array for sentiment. The scorers are DataFrame transforms that
add their intermediate values as columns in stages (lower-cased text, then matches,
then positions, then results). Catalyst does not inline an expensive expression into
several consumers, so each regex scan and the count of hits run once per row.

Match positions come from ``instr`` on the matched text rather than from a regex
offset. The patterns have no anchors or look-arounds, so the first occurrence of the
leftmost match's text is that match; and ``instr``, ``length`` and ``substr`` count
code points, as the rules do, where regex offsets would count UTF-16 units.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from callspark.functions.once import built_once
from callspark.functions.rounding import CONFIDENCE, MONEY_TOTAL
from callspark.functions.text import WS, WS_RE2, normalize_quotes, spark_pattern
from callspark.rules import AMOUNT_LIMIT, AMOUNT_PATTERN, DEFAULT_RULES, ScoringRules

PRODUCT_MAX_CHARS = 255
PHRASE_MAX_CHARS = 255
BASE_CONFIDENCE = 0.7
POSITION_WEIGHT = 0.3

CONVERSION_COLUMNS = ("is_conversion", "conversion_phrase", "conversion_confidence")
UPSELL_COLUMNS = ("has_upsell", "upsell_amount", "upsell_product", "amount_overflow")
SENTIMENT_COLUMNS = (
    "sentiment_score",
    "sentiment_confidence",
    "positive_keywords_count",
    "negative_keywords_count",
)
SCORE_COLUMNS = CONVERSION_COLUMNS + UPSELL_COLUMNS + SENTIMENT_COLUMNS

_TEXT = "_score_text"
_LOWER = "_score_lower"


def _starts(pattern: str) -> list[str] | None:
    """The letters, up to three, that a match can begin with; None unless they are plain to see."""
    if re.search(r"\\[^s]|\(\?[^:]|\[", pattern):
        return None
    group = re.match(r"\(\?:([^()]*)\)(?![?*{])", pattern)
    rest = pattern[group.end() :] if group else pattern
    if "|" in re.sub(r"\((?:[^()]|\([^()]*\))*\)", "", rest):
        return None
    starts = [re.match(r"(?:[a-z0-9](?![?*{])){1,3}", start) for start in (group[1].split("|") if group else [pattern])]
    return [start[0] for start in starts] if all(starts) else None


def _alternation(patterns: tuple[str, ...]) -> str:
    """One pattern for all. Where it can, it looks at the next letters before it tries each."""
    starts = [_starts(pattern) for pattern in patterns]
    joined = "|".join(patterns)
    if starts and all(starts):
        # Letters beyond the shortest start are left out. The first one alone settles most places.
        letters = [f"[{''.join(sorted(set(place)))}]" for place in zip(*[start for several in starts for start in several])]
        if len(letters) > 1:
            joined = f"(?={''.join(letters)})(?:{joined})"
        joined = f"(?={letters[0]})(?:{joined})"
    return spark_pattern(joined)


#: Columns to add in turn; each step can refer to those before it.
Steps = list[dict[str, Column]]


def _add(df: DataFrame, *stages: Steps) -> DataFrame:
    for columns in [columns for steps in stages for columns in steps]:
        df = df.withColumns(columns)
    return _drop_work(df)


@built_once
def _text_steps(text: str, rules: ScoringRules) -> Steps:
    source = F.col(text)
    if rules.normalize_quotes:
        source = normalize_quotes(source)
    return [{_TEXT: source}, {_LOWER: F.lower(F.col(_TEXT))}]


def _drop_work(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_score_")])


@built_once
def _conversion_steps(rules: ScoringRules) -> Steps:
    phrase = F.regexp_extract(F.col(_LOWER), _alternation(rules.conversion_patterns), 0)
    found = F.coalesce(F.col("_score_phrase") != "", F.lit(False))
    start = (F.instr(F.col(_LOWER), F.col("_score_phrase")) - 1).cast("double")
    confidence = F.least(
        F.lit(BASE_CONFIDENCE) + (start / F.length(F.col(_TEXT))) * POSITION_WEIGHT,
        F.lit(1.0),
    )
    results = {
        "is_conversion": found,
        "conversion_phrase": F.when(found, F.substring(F.col("_score_phrase"), 1, PHRASE_MAX_CHARS)),
        "conversion_confidence": F.when(found, confidence).otherwise(F.lit(0.0)),
    }
    return [{"_score_phrase": phrase}, results]


@built_once
def _upsell_steps(rules: ScoringRules) -> Steps:
    cue = F.regexp_extract(F.col(_LOWER), _alternation(rules.upsell_patterns), 0)
    cue_start = F.instr(F.col(_LOWER), F.col("_score_cue")) - 1
    window_start = F.greatest(cue_start - rules.upsell_context_chars, F.lit(0))
    window_end = F.least(
        cue_start + F.length(F.col("_score_cue")) + rules.upsell_context_chars,
        F.length(F.col(_TEXT)),
    )
    context = F.col(_TEXT).substr(window_start + 1, window_end - window_start)
    amount = F.regexp_extract(context, rules.amount_pattern, 0)
    digits = F.regexp_replace(F.col("_score_amount"), ",", "")
    found = F.coalesce((F.col("_score_cue") != "") & (F.col("_score_amount") != ""), F.lit(False))
    product = F.initcap(F.regexp_replace(F.trim(F.col("_score_cue")), WS + "+", " "))
    wide = digits.try_cast(DecimalType(38, 2))
    results = {
        "has_upsell": found,
        "upsell_amount": F.when(found, digits.try_cast(DecimalType(20, 2))).otherwise(F.lit(0).cast(MONEY_TOTAL)),
        "upsell_product": F.when(found, F.substring(product, 1, PRODUCT_MAX_CHARS)),
        "amount_overflow": found & F.coalesce(wide >= AMOUNT_LIMIT, F.lit(True)),
    }
    return [{"_score_cue": cue}, {"_score_amount": amount}, results]


@built_once
def _sentiment_steps(rules: ScoringRules) -> Steps:
    words = F.col("_score_tokens")
    tokens = {"_score_tokens": F.regexp_extract_all(F.coalesce(F.col(_LOWER), F.lit("")), F.lit(rules.token_pattern), 0)}
    # Most words are in no lexicon, so only the places of the others are looked at closely.
    # Places outside the text have no word, and count for nothing.
    every = F.sequence(F.lit(0), F.size(words) - 1)
    found = F.filter(every, lambda i: F.get(words, i).isin(*rules.positive_words, *rules.negative_words))

    def step(acc: Column, i: Column) -> Column:
        negated = F.lit(False)
        for distance in range(1, rules.negation_window + 1):
            negated |= F.coalesce(F.get(words, i - distance).isin(*rules.negation_words), F.lit(False))
        positive = F.get(words, i).isin(*rules.positive_words)
        negative = F.get(words, i).isin(*rules.negative_words)
        counts_positive = (positive & ~negated) | (negative & negated)
        counts_negative = (negative & ~negated) | (positive & negated)
        return F.struct(
            (acc["pos"] + counts_positive.cast("int")).alias("pos"),
            (acc["neg"] + counts_negative.cast("int")).alias("neg"),
        )

    start = F.struct(F.lit(0).alias("pos"), F.lit(0).alias("neg"))
    hits = {"_score_hits": F.aggregate(found, start, step)}
    counts = {
        "positive_keywords_count": F.col("_score_hits.pos"),
        "negative_keywords_count": F.col("_score_hits.neg"),
    }
    p, n = F.col("positive_keywords_count"), F.col("negative_keywords_count")
    total = p + n
    balance = (p - n).cast("double") / total
    label = (
        F.when(total == 0, F.lit("neutral"))
        .when(balance > rules.positive_threshold, F.lit("positive"))
        .when(balance < rules.negative_threshold, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )
    confidence = F.when(total == 0, F.lit(0.5).cast(CONFIDENCE)).otherwise(
        (
            F.least(total, F.lit(rules.full_confidence_hits)).cast("decimal(10,0)")
            / rules.full_confidence_hits
        ).cast(CONFIDENCE)
    )
    return [tokens, hits, counts, {"sentiment_score": label, "sentiment_confidence": confidence}]


def detect_conversion(df: DataFrame, text: str = "transcript_text", rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add is_conversion, conversion_phrase and conversion_confidence.

    The leftmost sale phrase in the lower-cased text wins (at equal start, the one
    listed first). Confidence grows from 0.7 with the phrase's relative position:
    0.7 + (start / length) * 0.3, at most 1.0. No match, or no text, gives
    (false, null, 0.0).
    """
    return _add(df, _text_steps(text, rules), _conversion_steps(rules))


def extract_upsell(df: DataFrame, text: str = "transcript_text", rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add has_upsell, upsell_amount, upsell_product and amount_overflow.

    The leftmost upsell cue names the product (each word capitalised). The amount is
    the first money amount in the original text from 100 characters before the cue to
    100 after it, commas removed; cents need two digits, so '12.5' reads as 12. Without
    a cue, or without an amount near it, the call has no upsell: (false, 0.00, null).
    ``amount_overflow`` flags amounts of 100,000,000.00 or more, which do not fit the
    stored DECIMAL(10,2) column.
    """
    return _add(df, _text_steps(text, rules), _upsell_steps(rules))


def analyze_sentiment(df: DataFrame, text: str = "transcript_text", rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add sentiment_score, sentiment_confidence and both keyword counts.

    Tokens are the runs of letters, digits and '_' in the lower-cased text. Lexicon
    hits are counted; a hit counts for the opposite side when a negator is among the
    two tokens before it. Label: positive when (p - n) / (p + n) > 0.2, negative when < -0.2, else
    neutral. Confidence: min((p + n) / 20, 1), but 0.50 without hits.
    """
    return _add(df, _text_steps(text, rules), _sentiment_steps(rules))


def score_calls(df: DataFrame, text: str = "transcript_text", rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add every scorer column (``SCORE_COLUMNS``), reading the text once per scorer."""
    return _add(df, _text_steps(text, rules), _conversion_steps(rules), _upsell_steps(rules), _sentiment_steps(rules))


# Reference SQL (DuckDB, RE2) over a ``stored_calls`` view, built from the default rules.
def _re2(patterns: tuple[str, ...]) -> str:
    return "|".join(patterns).replace(r"\s", WS_RE2).replace("'", "''")


DETECT_CONVERSION_SQL = f"""
WITH m AS (
    SELECT call_id, transcript_text AS t, lower(transcript_text) AS l,
           regexp_extract(lower(transcript_text), '{_re2(DEFAULT_RULES.conversion_patterns)}', 0) AS p
    FROM stored_calls
)
SELECT call_id, p <> '' AS is_conversion, CASE WHEN p <> '' THEN left(p, 255) END AS conversion_phrase,
       CASE WHEN p <> '' THEN least(0.7 + ((strpos(l, p) - 1) / length(t)) * 0.3, 1.0) ELSE 0.0 END
           AS conversion_confidence
FROM m
"""

EXTRACT_UPSELL_SQL = f"""
WITH c AS (
    SELECT call_id, transcript_text AS t, lower(transcript_text) AS l,
           regexp_extract(lower(transcript_text), '{_re2(DEFAULT_RULES.upsell_patterns)}', 0) AS cue
    FROM stored_calls
),
w AS (SELECT *, greatest(strpos(l, cue) - 1 - 100, 0) AS s0,
             least(strpos(l, cue) - 1 + length(cue) + 100, length(t)) AS e0 FROM c),
a AS (SELECT *, CASE WHEN cue <> '' THEN regexp_extract(substr(t, s0 + 1, e0 - s0), '{AMOUNT_PATTERN}', 0)
                     ELSE '' END AS amt FROM w)
SELECT call_id, cue <> '' AND amt <> '' AS has_upsell,
       CASE WHEN cue <> '' AND amt <> '' THEN try_cast(replace(amt, ',', '') AS DECIMAL(20, 2))
            ELSE 0.00 END AS upsell_amount,
       CASE WHEN cue <> '' AND amt <> '' THEN
            left(array_to_string(list_transform(list_filter(string_split_regex(cue, '{WS_RE2}+'), lambda x: x <> ''),
                 lambda x: upper(x[1]) || lower(x[2:])), ' '), 255) END AS upsell_product
FROM a
"""


def _word_list(words: tuple[str, ...]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


ANALYZE_SENTIMENT_SQL = f"""
WITH t AS (
    SELECT call_id, regexp_extract_all(lower(coalesce(transcript_text, '')), '{DEFAULT_RULES.token_pattern}') AS tok
    FROM stored_calls
),
s AS (
    SELECT call_id, list_transform(tok, lambda x, i:
        (CASE WHEN list_contains({_word_list(DEFAULT_RULES.positive_words)}, x) THEN 1
              WHEN list_contains({_word_list(DEFAULT_RULES.negative_words)}, x) THEN -1 ELSE 0 END)
        * (CASE WHEN (i > 1 AND list_contains({_word_list(DEFAULT_RULES.negation_words)}, tok[i - 1]))
                  OR (i > 2 AND list_contains({_word_list(DEFAULT_RULES.negation_words)}, tok[i - 2]))
                THEN -1 ELSE 1 END)) AS v
    FROM t
),
c AS (SELECT call_id, len(list_filter(v, lambda x: x = 1)) AS p, len(list_filter(v, lambda x: x = -1)) AS n FROM s)
SELECT call_id,
       CASE WHEN p + n = 0 THEN 'neutral' WHEN (p - n) / (p + n) > 0.2 THEN 'positive'
            WHEN (p - n) / (p + n) < -0.2 THEN 'negative' ELSE 'neutral' END AS sentiment_score,
       CASE WHEN p + n = 0 THEN 0.5 ELSE least(p + n, 20) / 20 END AS sentiment_confidence,
       p::INTEGER AS positive_keywords_count, n::INTEGER AS negative_keywords_count
FROM c
"""
