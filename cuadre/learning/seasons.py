"""Seasonal factors pooled across all businesses.

Expected monthly sales are the product of a level per workbook-year and a factor per calendar month.
Raw monthly totals would confound seasonality with businesses opening and closing, so each business
contributes only to the months in which it was open.

The fit depends on a workbook-year only through the range of months it covers, and there are just 78
such ranges. Spark aggregates to that small table in one pass, so iterating on the driver is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MONTHS = 12
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 500


def fit_seasonal_factors(monthly: DataFrame) -> list[float]:
    """Fit the January to December factors on a gap-free ``monthly_sales`` series.

    Factors for months present in the data are normalized to a mean of 1. Other months default to 1.
    """
    month = F.month("month_start")
    totals = (
        monthly.select(
            F.min(month).over(_workbook_year_window()).alias("first"),
            F.max(month).over(_workbook_year_window()).alias("last"),
            month.alias("month"),
            "sale_rows",
        )
        .groupBy("first", "last", "month")
        .agg(F.sum("sale_rows").alias("sales"))
        .collect()
    )
    month_ranges = sorted({(row.first, row.last) for row in totals})
    sales = np.zeros((len(month_ranges), _MONTHS))
    is_open = np.zeros((len(month_ranges), _MONTHS), dtype=bool)
    for row in totals:
        idx = month_ranges.index((row.first, row.last)), row.month - 1
        sales[idx], is_open[idx] = row.sales, True

    is_observed = is_open.any(axis=0)
    month_has_sales = sales.any(axis=0)
    range_has_sales = sales.any(axis=1)
    factors = np.where(is_observed, 0.0, 1.0)
    if month_has_sales.any():
        factors[month_has_sales] = _fit_max_likelihood_factors(
            sales[range_has_sales][:, month_has_sales],
            is_open[range_has_sales][:, month_has_sales],
        )
        factors[is_observed] /= factors[is_observed].mean()
    return factors.tolist()


def get_seasonal_factor(month_start: Column | str, factors: Sequence[float]) -> Column:
    """Look up the seasonal factor for a date's calendar month."""
    return F.element_at(F.lit(list(factors)), F.month(month_start))


def with_expected_sales(monthly: DataFrame, factors: Sequence[float]) -> DataFrame:
    """Add ``season_factor`` and ``expected_rows``, the year's sales allocated by seasonal factor."""
    year_window = _workbook_year_window()
    level = F.try_divide(
        F.sum("sale_rows").over(year_window), F.sum("season_factor").over(year_window)
    )
    return monthly.withColumn(
        "season_factor", get_seasonal_factor("month_start", factors)
    ).withColumn(
        "expected_rows", F.coalesce(level * F.col("season_factor"), F.lit(0.0))
    )


def _workbook_year_window():
    return Window.partitionBy("workbook_id", F.year("month_start"))


def _fit_max_likelihood_factors(sales: np.ndarray, is_open: np.ndarray) -> np.ndarray:
    """Solve for the factors that make each month's expected total equal its observed total.

    Iterative proportional fitting always converges, but slowly when a factor approaches zero. Each
    iteration therefore also tries a Newton step and accepts it if it reduces the error.
    """
    observed = sales.sum(axis=0)
    range_totals = sales.sum(axis=1)

    def compute_shares(log_factors: np.ndarray) -> np.ndarray:
        masked = np.where(is_open, log_factors, -np.inf)
        weights = np.exp(masked - masked.max(axis=1, keepdims=True))
        return weights / weights.sum(axis=1, keepdims=True)

    def max_relative_error(log_factors: np.ndarray) -> float:
        return np.abs(range_totals @ compute_shares(log_factors) / observed - 1).max()

    log_factors = np.zeros(len(observed))
    for _ in range(_MAX_ITERATIONS):
        if max_relative_error(log_factors) < _TOLERANCE:
            break
        log_factors = log_factors + np.log(
            observed / (range_totals @ compute_shares(log_factors))
        )
        shares = compute_shares(log_factors)
        expected = range_totals @ shares
        hessian = np.diag(expected) - shares.T @ (shares * range_totals[:, None])
        step = np.linalg.lstsq(hessian / observed[:, None], 1 - expected / observed)[0]
        log_factors = min(
            log_factors,
            log_factors + step / max(1.0, np.abs(step).max()),
            key=max_relative_error,
        )
    return np.exp(log_factors - log_factors.max())
