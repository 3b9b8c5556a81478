"""Estimate each campaign's incremental revenue over its channel's baseline.

Pooled seasonal factors and a business's rolling sales level give its expected daily sales across
all business lines. The channel's baseline share of those sales is measured on days with no active
campaign in that channel, then adjusted for trend by a local linear regression on the non-campaign
days around each month. A campaign's baseline is that share of the expected sales on the days
attributed to it, so overlapping campaigns never double-count revenue.

This is an observational estimate, not an experiment: if a campaign coincides with a local event,
the event's effect is attributed to the campaign.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cuadre.functions.money import total
from cuadre.functions.text import normalize_text
from cuadre.learning.seasons import get_seasonal_factor, fit_seasonal_factors
from cuadre.marts.campaigns import channel_days, credit
from cuadre.marts.trends import monthly_sales
from cuadre.operators.periods import truncate_to_month
from cuadre.operators.skew import salted_join
from cuadre.policy import CLOSING_DATE
from cuadre.sources.scratch import materialize

_CHANNEL_KEY = ("workbook_id", "channel")

# Weight of the market-wide channel share as a prior, in units of a business's own sales. The prior
# dominates when a business has advertised almost continuously.
_MARKET_WEIGHT = 20

# Number of months on each side of the centered window used for levels and trends.
_WINDOW_RADIUS_MONTHS = 6

# Weight of the zero-correction and zero-trend priors, each in non-campaign sessions. Keeps
# low-volume channels close to their baseline share.
_PRIOR_WEIGHT = 10


def estimate_incremental_lift(
    sales: DataFrame, campaigns: DataFrame, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Return actual and baseline sessions and revenue for every campaign.

    ``z_score`` measures excess sessions in standard errors; values below about 2 may be noise.
    A campaign with no attributed days in the recorded period gets zeros. The baseline is null if
    the channel had no non-campaign days in any business.
    """
    intervals = _build_channel_intervals(
        sales, campaigns.withColumn("channel", normalize_text("channel")), as_of
    )
    attributed = materialize(
        credit(intervals, campaigns, how="left")
        .groupBy(*_CHANNEL_KEY, "campaign_id", _month_number("day").alias("month"))
        .agg(
            F.sum("days").alias("credited_days"),
            F.sum("expected").alias("expected"),
            F.sum("sessions").alias("sessions"),
            total("revenue").alias("revenue"),
        )
    )
    # The Anscombe transform stabilizes variance, so small expected counts don't inflate the z-score.
    anscombe_diff = F.expr(
        "2 * (sqrt(sessions + 0.375) - sqrt(baseline_sessions + 0.375))"
    )
    estimates = (
        attributed.join(_estimate_local_shares(attributed), [*_CHANNEL_KEY, "month"])
        .groupBy("campaign_id", "workbook_id", "mean_price")
        .agg(
            *(F.sum(name).alias(name) for name in ("credited_days", "sessions")),
            total("revenue").alias("revenue"),
            F.expr("sum(share * expected)").alias("baseline_sessions"),
            F.avg("share_variance").alias("share_variance"),
        )
        .withColumn("baseline_clp", F.expr("baseline_sessions * mean_price"))
        .withColumn("incremental_clp", F.expr("revenue - baseline_clp"))
        .withColumn(
            "z_score",
            anscombe_diff / F.expr("sqrt(1 + baseline_sessions * share_variance)"),
        )
    )
    metric_columns = (
        "credited_days",
        "sessions",
        "baseline_sessions",
        "revenue",
        "baseline_clp",
        "incremental_clp",
    )
    return campaigns.join(estimates, ["campaign_id", "workbook_id"], "left").selectExpr(
        "campaign_id",
        "workbook_id",
        "spend_clp",
        *(f"if(credited_days IS NULL, 0, {name}) AS {name}" for name in metric_columns),
        "z_score",
    )


def _build_channel_intervals(
    sales: DataFrame, campaigns: DataFrame, as_of: date
) -> DataFrame:
    """Split each advertised channel's timeline at month starts, campaign boundaries and sessions.

    Each interval starts on ``day``, lasts ``days`` days and has a constant set of active campaigns.
    """
    monthly = materialize(monthly_sales(sales, as_of))
    seasonal_factor = get_seasonal_factor("month_start", fit_seasonal_factors(monthly))
    window = _centered_month_window(["workbook_id"])
    level = F.try_divide(
        F.sum("sale_rows").over(window), F.sum(seasonal_factor).over(window)
    )
    expected = monthly.withColumn("month", _month_number("month_start")).select(
        "workbook_id",
        F.col("month_start").alias("day"),
        (
            F.coalesce(level, F.lit(0))
            * seasonal_factor
            / F.day(F.last_day("month_start"))
        ).alias("per_day"),
    )
    channel_months = (
        campaigns.select(*_CHANNEL_KEY).distinct().join(expected, "workbook_id")
    )
    campaign_boundaries = campaigns.selectExpr(
        *_CHANNEL_KEY, "explode(array(start_date, end_date + 1)) AS day"
    )

    month_window = Window.partitionBy(*_CHANNEL_KEY, truncate_to_month("day")).orderBy(
        "day"
    )
    next_boundary = F.coalesce(F.lead("day").over(month_window), F.last_day("day") + 1)
    return (
        channel_months.unionByName(campaign_boundaries, allowMissingColumns=True)
        .unionByName(channel_days(sales), allowMissingColumns=True)
        .groupBy(*_CHANNEL_KEY, "day")
        .agg(*(F.sum(name).alias(name) for name in ("per_day", "sessions", "revenue")))
        .fillna(0, ["sessions", "revenue"])
        .withColumns(
            {
                "per_day": F.first("per_day").over(month_window),
                "days": F.datediff(next_boundary, "day"),
            }
        )
        .filter("per_day IS NOT NULL")
        .selectExpr(
            *_CHANNEL_KEY,
            "day",
            "days",
            "per_day * days AS expected",
            "sessions",
            "revenue",
        )
    )


def _estimate_local_shares(attributed: DataFrame) -> DataFrame:
    """Estimate the sales ``share``, its relative variance and the mean price per channel and month.

    Fits a ridge regression of the ratio of observed to predicted non-campaign sessions on the month
    offset. The fitted value at offset 0 adjusts the baseline share.
    """
    window = _centered_month_window(_CHANNEL_KEY)
    month = F.col("month")
    predicted = F.expr("usual_share * quiet_expected")
    residual = F.col("quiet_sessions") - predicted
    sum_w, sum_wx, sum_wxx = (
        F.sum(predicted * month**power).over(window) for power in range(3)
    )
    sum_wy, sum_wxy = (
        F.sum(residual * month**power).over(window) for power in range(2)
    )

    centered_wx = sum_wx - month * sum_w
    regularized_wxx = (
        sum_wxx
        - 2 * month * sum_wx
        + month**2 * sum_w
        + _PRIOR_WEIGHT * _WINDOW_RADIUS_MONTHS**2
    )
    determinant = (sum_w + _PRIOR_WEIGHT) * regularized_wxx - centered_wx**2
    correction = (
        sum_wy * regularized_wxx - (sum_wxy - month * sum_wy) * centered_wx
    ) / determinant
    return (
        attributed.groupBy(*_CHANNEL_KEY, "month")
        .agg(*_non_campaign_totals())
        .join(_compute_channel_baselines(attributed), list(_CHANNEL_KEY))
        .select(
            *_CHANNEL_KEY,
            "month",
            "mean_price",
            (F.col("usual_share") * F.greatest(1 + correction, F.lit(0))).alias(
                "share"
            ),
            (regularized_wxx / determinant).alias("share_variance"),
        )
    )


def _compute_channel_baselines(attributed: DataFrame) -> DataFrame:
    """Compute the sales share on non-campaign days and the mean price per workbook and channel."""
    non_campaign_aggs = _non_campaign_totals()
    mean_price = F.coalesce(
        F.try_divide(F.sum("revenue"), F.sum("sessions")), F.lit(0.0)
    )
    channel_stats = attributed.groupBy(*_CHANNEL_KEY).agg(
        *non_campaign_aggs, mean_price.alias("mean_price")
    )
    market_shares = (
        attributed.groupBy("channel")
        .agg(*non_campaign_aggs)
        .selectExpr(
            "channel", "try_divide(quiet_sessions, quiet_expected) AS market_share"
        )
    )
    return (
        salted_join(channel_stats, market_shares, ["channel"], ["workbook_id"])
        .withColumn("evidence", F.col("quiet_expected") + _MARKET_WEIGHT)
        .selectExpr(
            *_CHANNEL_KEY,
            f"(quiet_sessions + {_MARKET_WEIGHT} * market_share) / evidence AS usual_share",
            "mean_price",
        )
    )


def _non_campaign_totals() -> list[Column]:
    return [
        F.sum(F.when(F.isnull("campaign_id"), F.col(name)).otherwise(0)).alias(
            f"quiet_{name}"
        )
        for name in ("sessions", "expected")
    ]


def _month_number(date_column: str) -> Column:
    return (F.year(date_column) - 2000) * 12 + F.month(date_column)


def _centered_month_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("month")
        .rangeBetween(-_WINDOW_RADIUS_MONTHS, _WINDOW_RADIUS_MONTHS)
    )
