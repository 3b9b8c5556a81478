"""Operators for time series and date intervals.

The window functions here run at daily or monthly grain. Callers aggregate to that grain first,
so window partition size is bounded by the date range, regardless of the group's row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def fill_missing_months(
    monthly: DataFrame, keys: Sequence[str], through: date | None = None
) -> DataFrame:
    """Add a zero-filled row for each month missing from a group's ``month_start`` series.

    Each series runs from its first month to its last, or to the month of ``through`` if later.
    """
    month = F.col("month_start")
    next_month = F.lead(month).over(Window.partitionBy(*keys).orderBy(month))
    trailing_gap = (
        F.greatest(calendar_months_between(month, F.lit(through)), F.lit(0))
        if through
        else F.lit(0)
    )
    measures = [name for name in monthly.columns if name not in (*keys, "month_start")]
    is_original_row = F.col("_step") == 0
    return (
        monthly.withColumn(
            "_gap",
            F.coalesce(calendar_months_between(month, next_month) - 1, trailing_gap),
        )
        .withColumn("_step", F.explode(F.sequence(F.lit(0), "_gap")))
        .select(
            *keys,
            F.add_months(month, F.col("_step")).alias("month_start"),
            *(
                F.when(is_original_row, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_days: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each group's date intervals that overlap or are at most ``max_gap_days`` apart."""
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_is_apart", F.datediff(start_col, max_previous_end) > max_gap_days
        )
        .withColumn("_span", F.count_if("_is_apart").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates,
        )
        .drop("_span")
    )
