"""Batch job entry points. Each reads input tables from a folder and returns its published result.

Tables are written under ``output``, which defaults to a new folder in the shared scratch location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.catalog import CLIENT_KEY, SALE_SHEETS, SHEETS, Sheet
from cuadre.functions.money import total
from cuadre.marts.facts import PERIOD, read_sales, build_revenue_facts, build_sale_facts
from cuadre.plans.merges import build_client_dimension, merge_clients, merge_margins
from cuadre.plans.star import load_star, read_denormalized_facts
from cuadre.sources.files import exists
from cuadre.sources.inputs import read_input
from cuadre.sources.open_tables import read_open_table, refresh_open_table
from cuadre.sources.scratch import scratch_folder
from cuadre.sources.tables import KeyedTable
from cuadre.staging.ledger import build_ledger, read_ledger, union_staged_sheets


def dim_clients_upsert(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Upsert the stored client dimension from the fetches and return the changed clients."""
    dimension = KeyedTable(
        spark, output or scratch_folder(spark, "clients"), CLIENT_KEY
    )
    ledger = read_ledger(spark, root, SALE_SHEETS)
    if not dimension.exists():
        dimension.overwrite(build_client_dimension(ledger))
    return merge_clients(dimension, ledger, read_input(spark, root, "sheet_rows"))
