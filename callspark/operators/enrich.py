"""Scoring stored calls into fact rows.

Scoring is narrow (no shuffle): every scorer is a column expression over the
transcript. Calls whose upsell amount cannot be stored in DECIMAL(10,2) are split off
for quarantine instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callspark.functions.durations import duration_from_length
from callspark.functions.once import built_once
from callspark.functions.scoring import score_calls
from callspark.operators.validate import AMOUNT_OVERFLOW
from callspark.rules import DEFAULT_RULES, ScoringRules
from callspark.schemas import CALL_FACTS, conform

ENRICHED_COLUMNS = (
    "call_id", "agent_name", "is_conversion", "conversion_phrase", "upsell_amount",
    "upsell_product", "sentiment_score", "sentiment_confidence", "positive_keywords_count",
    "negative_keywords_count", "transcript_length", "call_duration_seconds",
)


def enrich_calls(stored: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Every scorer applied to each stored call, flattened to one row: the length is
    the transcript's characters and the duration the length-based estimate."""
    scored = score_calls(stored.select("call_id", "agent_name", "transcript_text"), rules=rules)
    length = F.length("transcript_text")
    return scored.withColumns(
        {"transcript_length": length, "call_duration_seconds": duration_from_length(length)}
    ).select(*ENRICHED_COLUMNS)


def score_stored(stored: DataFrame, run_ts: Column, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Fact-shaped rows for stored calls, plus ``amount_overflow``. Identity, time,
    length and duration are copied from the stored call; audit times are ``run_ts``, which
    can be one of its columns."""
    scored = score_calls(
        stored.select(
                "call_id", "agent_name", "call_timestamp", "transcript_text",
                "transcript_length", "call_duration_seconds", run_ts.alias("created_at"),
            ),
        rules=rules,
    )
    return scored.withColumn("updated_at", F.col("created_at")).select(_scored_columns())


@built_once
def _scored_columns() -> list[Column]:
    return [
        *[
            F.col(f.name).cast(f.dataType).alias(f.name)
            if f.name != "upsell_amount"
            else F.when(~F.col("amount_overflow"), F.col("upsell_amount")).cast(f.dataType).alias(f.name)
            for f in CALL_FACTS.fields
        ],
        F.col("amount_overflow"),
        F.col("upsell_amount").alias("extracted_amount"),
    ]


def fact_rows(scored: DataFrame) -> DataFrame:
    """Scored calls whose amount fits, in the fact-table shape."""
    return conform(scored.filter(~F.col("amount_overflow")), CALL_FACTS)


def overflow_rows(scored: DataFrame) -> DataFrame:
    """Scored calls whose amount does not fit, for quarantine."""
    return scored.filter(F.col("amount_overflow")).select(
        "call_id",
        F.col("extracted_amount").alias("upsell_amount"),
        "upsell_product",
        F.lit(AMOUNT_OVERFLOW).alias("reject_reason"),
        "created_at",
    )
