"""Exact quantiles within groups of any size.

Spark's ``percentile`` and ``median`` hold every distinct value of a group in one task's memory.
These functions count each value first, then locate ranks using distributed cumulative counts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.operators.running import running_totals


def order_statistics(
    frame: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return one row per group with its ``group_size`` and the value at each of the ``ranks``.

    ``ranks`` maps each output column to a function that takes the group size and returns a 1-based
    rank in ascending order. Values must not be null.
    """
    value_counts = frame.groupBy(*keys, value_col).agg(F.count("*").alias("rows"))
    cumulative_count = F.col("running_rows")
    group_size = F.col("total_rows")
    agg_exprs = (
        F.min(F.when(cumulative_count >= rank_fn(group_size), F.col(value_col))).alias(
            name
        )
        for name, rank_fn in ranks.items()
    )
    ranked = running_totals(value_counts, keys, [value_col], ["rows"])
    return ranked.groupBy(*keys).agg(F.sum("rows").alias("group_size"), *agg_exprs)


def exact_quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with its ``group_size`` and linearly interpolated ``quantiles``."""
    ranks, quantile_cols = {}, []
    for name, probability in quantiles.items():
        ranks[f"{name}_below"] = partial(_interpolation_rank, probability, F.floor)
        ranks[f"{name}_above"] = partial(_interpolation_rank, probability, F.ceil)
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        weight = ((F.col("group_size") - 1) * probability) % 1
        interpolated = lower * (1 - weight) + upper * weight
        quantile_cols.append(
            F.when(lower == upper, lower).otherwise(interpolated).alias(name)
        )
    return order_statistics(frame, keys, value_col, ranks).select(
        *keys, "group_size", *quantile_cols
    )


def _interpolation_rank(
    share: float, to_whole: Callable[[Column], Column], size: Column
) -> Column:
    return to_whole((size - 1) * share) + 1
