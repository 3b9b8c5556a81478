"""Predict an expense's category from its description and amount.

The model is a decision list (Yarowsky, 1994). Its features are the description's tokens, the amount
bucket, and each token crossed with that bucket. Each feature maps to its most frequent category,
and an expense takes the category of its highest-confidence feature.

Tokens and categories are both free text with unbounded cardinality, so the model is a table of
``clue`` (the feature), ``confidence`` and ``category``, fitted by aggregation and applied by join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.catalog import ROW_KEY
from cuadre.functions.text import normalize_text
from cuadre.operators.frames import prevent_filter_pushdown
from cuadre.operators.skew import hot_key_join

# Every expense has this feature, so predictions fall back to the most frequent category.
_DEFAULT_FEATURE = ""

# Pseudocount added to the confidence denominator to down-weight rare features.
_SMOOTHING = 5


def fit_category_rules(expenses: DataFrame) -> DataFrame:
    """Fit decision rules on the staged expenses that have a category."""
    normalized = prevent_filter_pushdown(
        expenses.withColumn("category", normalize_text("category")), "category"
    )
    return (
        _explode_features(normalized.filter("category IS NOT NULL"))
        .groupBy("clue", "category")
        .agg(F.count("*").alias("seen"))
        .groupBy("clue")
        .agg(
            (F.max("seen") / (F.sum("seen") + _SMOOTHING)).alias("confidence"),
            F.max(F.struct("seen", "category"))["category"].alias("category"),
        )
    )


def predict_categories(
    expenses: DataFrame, rules: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Return each expense's row key, ``carry`` passthrough columns and ``predicted_category``."""
    scored_rules = rules.select(
        "clue", F.struct("confidence", "category").alias("vote")
    )
    features = _explode_features(expenses).select(*ROW_KEY, *carry, "clue")
    return (
        hot_key_join(features, scored_rules, ["clue"], ROW_KEY, "left")
        .groupBy(*ROW_KEY, *carry)
        .agg(F.max("vote")["category"].alias("predicted_category"))
    )


def _explode_features(expenses: DataFrame) -> DataFrame:
    """Return one row per expense and feature (``clue``), bucketing amounts by power of two."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("description", F.lit(""))), F.lit(r"\pL+"), 0
    )
    amount_bucket = F.concat_ws(
        "", F.lit("$"), F.floor(F.log2(F.abs("amount_clp"))).cast("string")
    )
    return (
        expenses.withColumn("size", amount_bucket)
        .withColumn("word", F.explode(F.array_union(tokens, F.lit([_DEFAULT_FEATURE]))))
        .withColumn("clue", F.explode(F.array("word", F.concat("word", "size"))))
    )
