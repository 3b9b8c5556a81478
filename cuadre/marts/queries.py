"""Queries that build the marts from a directory of input tables using default business rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.catalog import EXPENSES, OUTFLOW_SHEETS, SALE_SHEETS, TATTOOS
from cuadre.functions.money import total
from cuadre.marts import identity, market, retention
from cuadre.marts.facts import PERIOD, read_sales, build_revenue_facts, build_sale_facts
from cuadre.policy import CLOSING_DATE
from cuadre.sources.inputs import read_input
from cuadre.sources.open_tables import read_open_table, refresh_open_table
from cuadre.sources.scratch import scratch_folder
from cuadre.sources.tables import Table
from cuadre.staging.ledger import read_ledger


def fct_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Build the revenue fact table: one row per sale, with its client key and period."""
    return build_revenue_facts(read_sales(spark, root))


def mart_partitioned_sink(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Write revenue facts to ``output`` partitioned by year and month; return partition totals."""
    facts = fct_revenue(spark, root)
    path = output or scratch_folder(spark, "revenue")
    refresh_open_table(facts, path, PERIOD)
    return (
        read_open_table(facts, path)
        .groupBy(*PERIOD)
        .agg(
            F.count("*").alias("sale_rows"),
            F.count_distinct("workbook_id").alias("workbooks"),
            total("price_clp").alias("revenue"),
        )
    )


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate sales, revenue and clients for every combination of dashboard filters."""
    return market.build_sales_cube(read_sales(spark, root))


def price_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Compare each business's median price per line and style with market prices."""
    return market.compute_price_benchmarks(read_sales(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate yearly quantiles of prices, expenses and withdrawals."""
    return market.estimate_amount_distribution(read_ledger(spark, root))


def approx_active_clients(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Store monthly client sketches under ``output`` and estimate active clients from them."""
    sketch_table = Table(spark, output or scratch_folder(spark, "client-sketches"))
    sketch_table.overwrite(market.build_client_sketches(read_sales(spark, root)))
    return market.estimate_active_clients(sketch_table.read())


def cohort_retention(
    spark: SparkSession, root: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Compute monthly client retention for cohorts defined by first-visit month."""
    return retention.compute_cohort_retention(read_sales(spark, root), as_of)


def client_base_movement(
    spark: SparkSession, root: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Count new, lapsed, reactivated and active clients per month."""
    return retention.compute_growth_accounting(read_sales(spark, root), as_of)


def visit_rhythm(
    spark: SparkSession, root: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Compute each returning client's median visit interval and flag overdue clients."""
    return retention.compute_visit_cadence(read_sales(spark, root), as_of)


def rfm_scores(spark: SparkSession, root: str, as_of: date = CLOSING_DATE) -> DataFrame:
    """Score each client from 1 to 5 on recency, frequency and monetary value."""
    return retention.score_rfm_quintiles(read_sales(spark, root), as_of)


def cross_line_clients(spark: SparkSession, root: str) -> DataFrame:
    """Compute client overlap and cross-sell conversions between the three business lines."""
    return retention.compute_cross_sell(read_sales(spark, root))


def return_survival_curve(
    spark: SparkSession, root: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Compute survival curves for time to second visit, by acquisition channel."""
    return retention.compute_survival_curves(read_sales(spark, root), as_of)


def client_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Validate and normalize the national IDs, phones and emails from tattoo sessions."""
    return identity.validate_contacts(_read_tattoo_sessions(spark, root))


def client_contact_history(spark: SparkSession, root: str) -> DataFrame:
    """Build each client's phone and email history with validity periods."""
    return identity.build_contact_history(_read_tattoo_sessions(spark, root))


def client_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Find client names one edit apart, which may split a person's visits across two clients."""
    return identity.find_name_variants(read_sales(spark, root))


def client_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Merge client names linked by shared contacts and recompute loyalty per identity."""
    return identity.resolve_identities(read_sales(spark, root))


def _read_tattoo_sessions(spark: SparkSession, root: str) -> DataFrame:
    return build_sale_facts(read_ledger(spark, root, [TATTOOS]))
