"""Incremental merges of the daily fetches into stored marts.

Only workbooks with a successful fetch are recomputed, and only changed rows are written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.catalog import CLIENT_KEY, SALE_SHEETS, SHEETS, Sheet
from cuadre.functions.money import has_amount_changed
from cuadre.ingest.refresh import latest_fetches, refreshed_ledger
from cuadre.marts.clients import client_dimension
from cuadre.marts.facts import build_sale_facts
from cuadre.marts.finance import FLOWS, MONTH, monthly_margins
from cuadre.operators.frames import join_snapshots
from cuadre.operators.skew import salted_join
from cuadre.sources.tables import KeyedTable


def merge_margins(
    mart: KeyedTable, stored_ledger: DataFrame, grid: DataFrame
) -> DataFrame:
    """Merge the fetches into a ``monthly_margins`` table and return each month's merge action."""
    diff = _merge(mart, monthly_margins, stored_ledger, grid, SHEETS)
    return diff.select(
        *MONTH,
        _merge_action(reduce(or_, map(_has_changed, FLOWS))).alias("action"),
        *(f"after.{flow}" for flow in FLOWS),
        F.col("before.net_margin").alias("old_net_margin"),
        "after.net_margin",
    )


def merge_clients(
    dimension: KeyedTable, stored_ledger: DataFrame, grid: DataFrame
) -> DataFrame:
    """Merge the fetches into a ``client_dimension`` table and return the changed clients."""
    diff = _merge(dimension, build_client_dimension, stored_ledger, grid, SALE_SHEETS)
    before, after = (
        F.col(side).dropFields("lifetime_value") for side in ("before", "after")
    )
    action = _merge_action(_has_changed("lifetime_value") | (before != after))
    return diff.filter(action != "unchanged").select(
        *CLIENT_KEY, action.alias("action"), "after.*"
    )


def build_client_dimension(ledger: DataFrame) -> DataFrame:
    """Build the client dimension from a ledger."""
    return client_dimension(build_sale_facts(ledger))


def _merge(
    mart: KeyedTable,
    build_mart: Callable[[DataFrame], DataFrame],
    stored_ledger: DataFrame,
    grid: DataFrame,
    sheets: Sequence[Sheet],
) -> DataFrame:
    """Apply inserts, updates and deletes in one commit; return the joined before/after snapshots."""
    fetches = latest_fetches(grid, sheets)
    before = mart.read()
    fetched_workbooks = fetches.select("workbook_id").distinct()
    stale_rows = salted_join(
        before, fetched_workbooks, ["workbook_id"], mart.keys, "left_semi"
    )
    mart.replace_rows(
        stale_rows, build_mart(refreshed_ledger(stored_ledger, grid, fetches, sheets))
    )
    return join_snapshots(before, mart.read(), mart.keys)


def _has_changed(figure: str) -> Column:
    return has_amount_changed(F.col(f"before.{figure}"), F.col(f"after.{figure}"))


def _merge_action(is_updated: Column) -> Column:
    return (
        F.when(F.isnull("before"), "inserted")
        .when(F.isnull("after"), "deleted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
    )
