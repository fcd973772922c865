"""The combined status report and the counters of a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callspark.operators.reports import top_performers
from callspark.operators.summaries import conversion_metrics, sentiment_distribution, silver_stats
from callspark.operators.validate import BAD_TIMESTAMP, BLANK_CALL_ID, EMPTY_TRANSCRIPT, GOLD, MISSING_FIELD, SILVER
from callspark.sources.landing import landing_stats

STATUS_TOP = 5
# What records can be rejected for; documents can also be unreadable or hold values of wrong types.
RECORD_REASONS = (MISSING_FIELD, BLANK_CALL_ID, BAD_TIMESTAMP, EMPTY_TRANSCRIPT)


def _single_row(parts: dict[str, DataFrame]) -> DataFrame:
    """Put one-row frames side by side as columns of a single row: the parts are
    unioned (one row each, other columns null) and folded by one aggregate."""
    types = {name: df.schema[name].dataType for name, df in parts.items()}
    rows = None
    for name, df in parts.items():
        cols = [
            F.col(other) if other == name else F.lit(None).cast(types[other]).alias(other)
            for other in parts
        ]
        row = df.select(*cols)
        rows = row if rows is None else rows.unionByName(row)
    return rows.agg(*[F.first(name, ignorenulls=True).alias(name) for name in parts])


def load_status(objects: DataFrame, stored: DataFrame, facts: DataFrame, agent_summary: DataFrame) -> DataFrame:
    """One row: landing statistics, stored-call profile, conversion totals, the
    sentiment distribution as a map, and the top five performers in order. All parts
    that need the scored calls take them from ``facts``, so they see the same version."""
    landing = landing_stats(objects).select(F.struct("*").alias("landing"))
    silver = silver_stats(stored).select(F.struct("*").alias("silver"))
    conversion = conversion_metrics(facts).select(F.struct("*").alias("conversion"))
    labels = sentiment_distribution(facts).filter(F.col("sentiment_score").isNotNull())
    sentiment = labels.agg(
        F.map_from_entries(
            F.collect_list(F.struct("sentiment_score", F.struct("count", "percentage")))
        ).alias("sentiment")
    )
    order = [
        F.col("conversion_rate").desc_nulls_last(),
        F.col("total_upsell_amount").desc_nulls_last(),
        F.col("agent_name").asc_nulls_last(),
    ]
    top = top_performers(agent_summary, STATUS_TOP).withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    fields = [c for c in top.columns if c != "_rank"]
    ranked = top.agg(F.sort_array(F.collect_list(F.struct("_rank", *fields))).alias("_ranked"))
    performers = ranked.select(
        F.transform("_ranked", lambda r: F.struct(*[r[c].alias(c) for c in fields])).alias("top_performers")
    )
    return _single_row(
        {"landing": landing, "silver": silver, "conversion": conversion, "sentiment": sentiment,
         "top_performers": performers}
    )


def run_counts(history: DataFrame) -> DataFrame:
    """One row per counter of a load of records, from its entry in the load history: read,
    rejected per reason, duplicates, stored, scored and quarantined for an unstorable amount."""
    metrics = ["records_read", *[f"rejected_{r}" for r in RECORD_REASONS], "duplicates", "stored", "scored",
               "quarantined_amount_overflow"]
    return history.unpivot([], metrics, "metric", "value")


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Quarantined inputs per layer that they failed to enter and reason, with the times of
    the first and last load that quarantined any. Unreadable documents, like all rejected
    records, failed to enter the stored calls."""
    layer = F.when(F.col("stage") == GOLD, F.lit(GOLD)).otherwise(F.lit(SILVER))
    return quarantine.groupBy(layer.alias("stage"), "reject_reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("quarantined_at").alias("first_quarantined_at"),
        F.max("quarantined_at").alias("last_quarantined_at"),
    )
