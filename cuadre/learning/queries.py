"""Jobs that fit models on the tables in an input folder and compare them with held-out data.

Fitted models are saved to ``output``, which defaults to a new folder in the shared scratch
directory. Scoring uses the saved model.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.catalog import EXPENSES, ROW_KEY, TATTOOS
from cuadre.functions.text import normalize_text, has_words
from cuadre.learning import categories, forecast, lift, prices, seasons, segments
from cuadre.learning.returns import ReturnModel
from cuadre.marts.facts import read_sales
from cuadre.marts.retention import compute_rfm_measures
from cuadre.sources.inputs import read_input
from cuadre.sources.scratch import materialize, scratch_folder
from cuadre.sources.tables import Table
from cuadre.staging.sheets import read_staged

# Six months before the closing date, so that actual outcomes are available for evaluation.
CUTOFF = date(2025, 6, 30)

# Every Nth sheet row is held out of training for evaluation. All rows are scored.
HOLD_OUT_EVERY = 5


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Return each business's forecast and actual revenue for the six months after the cutoff."""
    return forecast.backtest(read_sales(spark, root), CUTOFF)


def campaign_incremental_lift(spark: SparkSession, root: str) -> DataFrame:
    """Estimate each campaign's incremental revenue, adjusted for seasonality and trend."""
    return lift.estimate_incremental_lift(
        read_sales(spark, root), read_input(spark, root, "campaigns")
    )


def return_probability_model(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Predict, as of the cutoff, each client's probability of returning within 180 days."""
    sales = read_sales(spark, root)
    model_dir = output or scratch_folder(spark, "return-model")
    ReturnModel.fit(sales, CUTOFF).save(spark, model_dir)
    return ReturnModel.load(spark, model_dir).score(sales, CUTOFF)


def expense_category_model(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Predict a category for every expense, so that missing categories can be imputed."""
    expenses = read_staged(spark, root, EXPENSES).withColumns(
        {
            "split": _split(has_words("category"), "unlabelled"),
            "label": normalize_text("category"),
        }
    )
    rules_table = Table(spark, output or scratch_folder(spark, "category-model"))
    rules_table.overwrite(
        categories.fit_category_rules(expenses.filter("split = 'train'"))
    )
    return categories.predict_categories(
        expenses, rules_table.read(), carry=("split", "label")
    )


def price_model(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Predict a price for every tattoo session, so that missing or invalid prices can be imputed."""
    sessions = read_staged(spark, root, TATTOOS).withColumn(
        "split", _split(F.col("price_clp") > 0, "unpriced")
    )
    effects_table = Table(
        spark, output or scratch_folder(spark, "price-model"), partition_by=["factor"]
    )
    effects_table.overwrite(
        prices.fit_price_effects(sessions.filter("split = 'train'"))
    )
    return prices.predict_prices(sessions, effects_table.read()).select(
        *ROW_KEY, "split", "price_clp", "predicted_clp"
    )


def client_segments(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Assign each client to one of five segments and save the segment sizes and centroids."""
    rfm = compute_rfm_measures(read_sales(spark, root))
    segmented = segments.segment_clients(rfm)
    summary_table = Table(spark, output or scratch_folder(spark, "segments"))
    summary_table.overwrite(segments.describe_segments(segmented))
    return segmented.select(*rfm.columns, "segment")


def _split(has_label: Column, unlabelled_split: str) -> Column:
    is_held_out = F.col("row_num") % HOLD_OUT_EVERY == 0
    return F.when(has_label, F.when(is_held_out, "test").otherwise("train")).otherwise(
        unlabelled_split
    )
