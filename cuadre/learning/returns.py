"""Predict the probability that a client returns, using logistic regression on visit history.

Training examples are built at earlier as-of dates whose outcomes were already known at the cutoff.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.catalog import CLIENT_KEY, TATTOOS
from cuadre.marts.facts import filter_sales_as_of, filter_sales_with_client
from cuadre.policy import LAPSE_DAYS
from cuadre.sources.files import NotWrittenError, read_text, write_text
from cuadre.sources.scratch import materialize

# SQL expressions over the output of ``_build_client_features``. A client's mean gap between visits
# is smoothed with a 120-day prior.
_FEATURES = {
    "log_absence": "log1p(days_away / 90)",
    "root_absence": "sqrt(days_away / 365)",
    "absence_in_usual_gaps": "log1p(days_away * visit_days / (days_known - days_away + 120))",
    "log_visit_days": "ln(visit_days)",
    "log_visit_days_in_a_year": "log1p(visit_days_in_a_year)",
    "has_returned_before": "double(visit_days > 1)",
    "tattoo_share": "tattoos / visits",
}


@dataclass(frozen=True)
class ReturnModel:
    """Predicts a repeat sale within ``horizon_days``. Scoring uses only column expressions."""

    horizon_days: int
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, sales: DataFrame, cutoff: date, horizon_days: int = LAPSE_DAYS
    ) -> ReturnModel:
        """Fit the model on sales up to ``cutoff``.

        Examples are built as of the latest date with a fully observed horizon and, for horizons
        under a year, as of one year before the cutoff to match its season. If the history does not
        go back far enough, every client gets a probability of 0.5.
        """
        lookbacks = {horizon_days, max(horizon_days, 365)}
        as_of_dates = [cutoff - timedelta(days=days) for days in sorted(lookbacks)]
        training_df = materialize(
            _build_client_features(sales, as_of_dates, horizon_days).select(
                F.col("returned").cast("double").alias("label"),
                array_to_vector(F.array(*map(F.expr, _FEATURES.values()))).alias(
                    "features"
                ),
            )
        )
        if training_df.isEmpty():
            return cls(horizon_days, 0.0, {})
        model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
            training_df
        )
        weights = dict(zip(_FEATURES, model.coefficients.toArray().tolist()))
        return cls(horizon_days, model.intercept, weights)

    def score(self, sales: DataFrame, cutoff: date) -> DataFrame:
        """Return the predicted probability and actual outcome for each client seen by ``cutoff``."""
        terms = (
            F.expr(_FEATURES[name]) * weight for name, weight in self.weights.items()
        )
        log_odds = sum(terms, F.lit(self.intercept))
        return _build_client_features(sales, [cutoff], self.horizon_days).select(
            *CLIENT_KEY,
            "visits",
            "returned",
            (1 / (1 + F.exp(-log_odds))).alias("return_probability"),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        write_text(spark, f"{model_dir}/model.json", json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ReturnModel:
        text = read_text(spark, f"{model_dir}/model.json")
        if text is None:
            raise NotWrittenError(f"no model has been saved in {model_dir}")
        return cls(**json.loads(text))


def _build_client_features(
    sales: DataFrame, as_of_dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the ``returned`` label per client and as-of date."""
    days_ago = F.datediff("standpoint", "transaction_date")
    is_past = days_ago >= 0
    return (
        filter_sales_as_of(
            filter_sales_with_client(sales),
            max(as_of_dates) + timedelta(days=horizon_days),
        )
        .groupBy(*CLIENT_KEY, "transaction_date")
        .agg(
            F.count("*").alias("sales"),
            F.count_if(F.col("business_line") == TATTOOS.entry_type).alias("tattoos"),
        )
        .withColumn("standpoint", F.explode(F.lit(list(as_of_dates))))
        .groupBy(*CLIENT_KEY, "standpoint")
        .agg(
            F.sum(F.when(is_past, F.col("sales"))).alias("visits"),
            F.sum(F.when(is_past, F.col("tattoos"))).alias("tattoos"),
            F.count_if(is_past).alias("visit_days"),
            F.count_if(days_ago.between(0, 364)).alias("visit_days_in_a_year"),
            F.min(F.when(is_past, days_ago)).alias("days_away"),
            F.max(days_ago).alias("days_known"),
            F.bool_or(days_ago.between(-horizon_days, -1)).alias("returned"),
        )
        .filter("visit_days > 0")
    )
