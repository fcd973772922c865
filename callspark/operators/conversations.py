"""Scoring multi-turn conversations with the call scorers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callspark.functions.scoring import score_calls
from callspark.functions.text import clean_text
from callspark.rules import DEFAULT_RULES, ScoringRules

CONVERSATION_SCORES = (
    "is_conversion", "conversion_phrase", "upsell_amount", "upsell_product",
    "sentiment_score", "sentiment_confidence",
)


def conversation_transcripts(conversations: DataFrame) -> DataFrame:
    """One cleaned transcript per conversation: each turn with text, ordered by turn
    (ties by role, then text, nulls first), as 'role: text', joined by spaces.
    Conversations whose cleaned transcript is empty are dropped.

    A conversation's turns are gathered into one row because every scorer reads the
    whole transcript at once (a sale phrase may span turns); a conversation is one
    transcript, so the row is as large as the transcript it yields.
    """
    turns = conversations.filter(F.col("text").isNotNull()).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    lines = F.transform(
        F.col("turns"), lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit(": "), t["text"])
    )
    joined = turns.select("conv_id", clean_text(F.array_join(lines, " ")).alias("transcript"))
    return joined.filter(F.col("transcript") != "")


def score_transcripts(transcripts: DataFrame, key: str, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Conversion, upsell and sentiment per transcript."""
    return score_calls(transcripts, "transcript", rules).select(key, *CONVERSATION_SCORES)
