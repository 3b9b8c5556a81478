"""Forecast monthly revenue for each business.

A small business has too few sales to estimate its own seasonality, so seasonal factors are pooled.
They are combined with each business's recent sales rate and its median price, which is robust to
mistyped amounts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.money import positive_or_null, total
from cuadre.learning.seasons import get_seasonal_factor, fit_seasonal_factors
from cuadre.marts.facts import filter_dated_entries
from cuadre.marts.finance import MONTH
from cuadre.marts.trends import monthly_sales
from cuadre.operators.periods import (
    fill_missing_months,
    truncate_to_month,
    calendar_months_between,
)
from cuadre.sources.scratch import materialize

# Half-life of the exponential decay that weights each month in the sales rate.
_HALF_LIFE_MONTHS = 4
_PRICE_MONTHS = 12

# Median monthly revenue is about this many sales below the mean.
_MEDIAN_SHORTFALL = 0.25


def forecast(sales: DataFrame, cutoff: date, horizon_months: int = 6) -> DataFrame:
    """Forecast each workbook's median revenue (``forecast_clp``) for the months after ``cutoff``.

    ``cutoff`` must be the last day of a month. Only sales dated on or before it are used.
    """
    history = materialize(monthly_sales(sales, cutoff))
    factors = fit_seasonal_factors(history)
    seasonal_factor = get_seasonal_factor("month_start", factors)
    age_months = calendar_months_between("month_start", F.lit(cutoff))
    weight = F.pow(0.5, age_months / _HALF_LIFE_MONTHS)
    mean_price = positive_or_null(F.try_divide("revenue", "sale_rows"))
    predicted_revenue = (F.col("pace") * seasonal_factor - _MEDIAN_SHORTFALL) * F.col(
        "price"
    )
    return (
        fill_missing_months(history, ["workbook_id"], through=cutoff)
        .groupBy("workbook_id")
        .agg(
            F.try_divide(
                F.sum(weight * F.col("sale_rows")), F.sum(weight * seasonal_factor)
            ).alias("pace"),
            F.median(F.when(age_months < _PRICE_MONTHS, mean_price)).alias("price"),
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_months))))
        .withColumn(
            "month_start", F.add_months(F.lit(cutoff.replace(day=1)), F.col("ahead"))
        )
        .select(
            *MONTH,
            F.coalesce(positive_or_null(predicted_revenue), F.lit(0.0)).alias(
                "forecast_clp"
            ),
        )
    )


def backtest(sales: DataFrame, cutoff: date, horizon_months: int = 6) -> DataFrame:
    """Compare the forecast with actuals and a seasonal naive baseline (same month, prior year)."""
    price = F.col("price_clp")
    year_offset = F.col("years_on")
    actuals_and_baselines = (
        filter_dated_entries(sales)
        .withColumn("years_on", F.explode(F.lit([0, 1])))
        .withColumn(
            "month_start",
            F.add_months(truncate_to_month("transaction_date"), 12 * year_offset),
        )
        .filter(
            calendar_months_between(F.lit(cutoff), "month_start").between(
                1, horizon_months
            )
        )
        .groupBy(*MONTH)
        .agg(
            total(F.when(year_offset == 0, price)).alias("actual_clp"),
            total(F.when(year_offset == 1, price)).alias("baseline_clp"),
        )
    )
    return actuals_and_baselines.join(
        forecast(sales, cutoff, horizon_months), list(MONTH), "right"
    ).fillna(0.0, ["actual_clp", "baseline_clp"])
