"""Exact percentages and means for the summaries.

Counts are cast to DECIMAL(18,0) before dividing, so the quotient keeps at least 17
decimal places and rounding it to two places cannot be disturbed by the division's
own rounding for any group below 10^15 rows. Half-up rounding (SQL ROUND) is
``F.round``; half-even (Python's round on decimals) is ``F.bround``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENT = "decimal(5,2)"
MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
CONFIDENCE = "decimal(3,2)"
MEAN = "decimal(20,2)"


def _exact(count: Column) -> Column:
    return count.cast("decimal(18,0)")


def percent_half_up(hits: Column, total: Column) -> Column:
    """round(100 * hits / total, 2), half up; null when total is 0 or null."""
    share = F.lit(100).cast("decimal(3,0)") * _exact(hits) / _exact(total)
    return F.when(total > 0, F.round(share, 2)).cast(PERCENT)


def mean_half_up(total: Column, count: Column, dtype: str) -> Column:
    """round(total / count, 2), half up; null when count is 0 or total is null."""
    return F.when(count > 0, F.round(total / _exact(count), 2)).cast(dtype)


def mean_half_even(int_total: Column, count: Column, dtype: str = MEAN) -> Column:
    """round(int_total / count, 2) for an integer sum, half to even; null when count
    is 0 or the sum is null."""
    return F.when(count > 0, F.bround(int_total.cast("decimal(20,0)") / _exact(count), 2)).cast(dtype)
