"""Entry points that run data quality tests and monitors on the tables in a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.catalog import SHEETS
from cuadre.ingest.grids import good_fetches, get_latest_run_date
from cuadre.operators.frames import union_all
from cuadre.quality import repairs, suites
from cuadre.sources.inputs import read_input, read_raw_tables
from cuadre.sources.scratch import scratch_folder
from cuadre.sources.tables import Table
from cuadre.staging.ledger import OUTFLOWS_MODEL, SALES_MODEL, read_ledger

PAYMENT_METHODS = ("Efectivo", "Transferencia", "Débito", "Crédito")

COMPLETENESS_CHECKS = ()

VOCABULARY_CHECKS = ()


def declared_tests_run(
    spark: SparkSession, root: str, output: str | None = None, suite: str | None = None
) -> DataFrame:
    """Run the tests declared in a YAML file and return the results per test and workbook."""
    tests = suites.read_suite(suite or suites.STANDARD_SUITE)
    output = output or scratch_folder(spark, "data-tests")
    return suites.run_suite(suites.load_suite_models(spark, root), tests, output).read(
        "verdicts"
    )


def misplaced_headers(spark: SparkSession, root: str) -> DataFrame:
    """Return fetches whose header is not in the configured row, with the detected header row."""
    return repairs.find_moved_headers(read_input(spark, root, "sheet_rows"))


def cell_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Suggest corrections for dates and amounts that staging cannot parse correctly."""
    return repairs.suggest_cell_repairs(read_raw_tables(spark, root))
