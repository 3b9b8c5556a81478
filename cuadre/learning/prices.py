"""Estimate a tattoo's price from its style, body zone, year and business.

Log price is modelled as a sum of effects, fitted one factor at a time. A level's effect is the
median residual after the previous factors, which is robust to mistyped amounts. Effects of rare
levels are shrunk toward zero, and unseen levels have no effect.

The model has a row per business, so it is kept as a table of ``factor``, ``level`` and ``effect``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.catalog import ROW_KEY
from cuadre.functions.text import normalize_text
from cuadre.operators.frames import union_all
from cuadre.operators.skew import hot_key_join
from cuadre.sources.scratch import materialize

# Factors fitted after the market-wide intercept, in order. Each value is the session count at which
# a level's effect is shrunk by half.
_FACTOR_SHRINKAGE = {"style": 3, "zone": 3, "year": 10, "business": 2}

# Residuals are rounded to 1% price steps to bound the distinct values each median has to buffer.
_STEP = 0.01

# Log prices are clipped to this magnitude so that exp() returns a finite, positive double.
_LOG_LIMIT = 700.0


def fit_price_effects(sessions: DataFrame) -> DataFrame:
    """Fit price effects on staged tattoo sessions, all of which must have a positive price.

    The running prediction is materialized after each factor to avoid recomputing joins.
    """
    df = materialize(
        _with_factor_levels(sessions).select(
            *ROW_KEY, "levels", F.log("price_clp").alias("log_price")
        )
    )
    market_effect = materialize(
        _estimate_factor_effects(df.withColumn("explained", F.lit(0.0)), "market", 0)
    )
    effects = [market_effect]
    intercept_row = market_effect.first()
    df = df.withColumn(
        "explained", F.lit(intercept_row.effect if intercept_row else 0.0)
    )
    for previous_factor, (factor, shrinkage) in zip(
        [None, *_FACTOR_SHRINKAGE], _FACTOR_SHRINKAGE.items()
    ):
        if previous_factor:
            df = materialize(
                _apply_factor_effects(df, previous_factor, effects[-1], df)
            )
        effects.append(materialize(_estimate_factor_effects(df, factor, shrinkage)))
    return union_all(effects)


def predict_prices(sessions: DataFrame, effects: DataFrame) -> DataFrame:
    """Add ``predicted_clp``, which is null only if the training set was empty."""
    intercept_row = effects.filter("factor = 'market'").first()
    if intercept_row is None:
        return sessions.withColumn("predicted_clp", F.lit(None).cast("double"))
    df = base_df = _with_factor_levels(sessions).withColumn(
        "explained", F.lit(intercept_row.effect)
    )
    for factor in _FACTOR_SHRINKAGE:
        df = _apply_factor_effects(
            df, factor, effects.filter(F.col("factor") == factor), base_df
        )
    clipped_log_price = F.greatest(
        F.least("explained", F.lit(_LOG_LIMIT)), F.lit(-_LOG_LIMIT)
    )
    return df.select(*sessions.columns, F.exp(clipped_log_price).alias("predicted_clp"))


def _with_factor_levels(sessions: DataFrame) -> DataFrame:
    levels = F.struct(
        F.lit("all").alias("market"),
        normalize_text("style").alias("style"),
        normalize_text("body_zone").alias("zone"),
        F.year("tattoo_date").cast("string").alias("year"),
        F.col("workbook_id").cast("string").alias("business"),
    )
    return sessions.withColumn("levels", levels)


def _estimate_factor_effects(df: DataFrame, factor: str, shrinkage: int) -> DataFrame:
    median_residual = F.median(F.rint(F.expr("log_price - explained") / _STEP)) * _STEP
    weight = F.count("*") / (F.count("*") + shrinkage)
    return (
        df.groupBy(
            F.lit(factor).alias("factor"), F.col("levels")[factor].alias("level")
        )
        .agg((median_residual * weight).alias("effect"))
        .filter("level IS NOT NULL")
    )


def _apply_factor_effects(
    df: DataFrame, factor: str, effects: DataFrame, base_df: DataFrame
) -> DataFrame:
    """Add one factor's effects to ``explained``, detecting hot keys in the pre-join ``base_df``."""
    keyed_df, keyed_base_df = (
        frame.withColumn("level", F.col("levels")[factor]) for frame in (df, base_df)
    )
    return (
        hot_key_join(
            keyed_df,
            effects.drop("factor"),
            ["level"],
            ROW_KEY,
            "left",
            counted_in=keyed_base_df,
        )
        .withColumn("explained", F.expr("explained + coalesce(effect, 0)"))
        .drop("level", "effect")
    )
