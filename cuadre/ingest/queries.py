"""Ingestion jobs for the grids and exports in an input folder.

Jobs that persist data write to ``output``, which defaults to a new folder in the shared scratch
directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.catalog import SHEETS, Sheet
from cuadre.functions.text import has_content
from cuadre.ingest import changes, exports, grids, inventory, snapshots
from cuadre.sources.inputs import read_input, read_raw_tables
from cuadre.sources.scratch import materialize, scratch_folder
from cuadre.sources.tables import DailyTable, Table
from cuadre.staging.sheets import RAW_ROW_KEY, union_raw_tables


def workbook_inventory(spark: SparkSession, root: str) -> DataFrame:
    """List every worksheet in every run with the size of its used range."""
    return inventory.compute_worksheet_sizes(_read_grid(spark, root))


def sheet_table_routing(spark: SparkSession, root: str) -> DataFrame:
    """Map worksheets to destination tables and flag titles that would overwrite each other."""
    return inventory.resolve_table_routes(_read_grid(spark, root))


def drop_blank_rows(spark: SparkSession, root: str) -> DataFrame:
    """Drop empty, whitespace-only and duplicate grid rows without trimming cell values."""
    non_blank_rows = _read_grid(spark, root).filter(has_content("cells"))
    return non_blank_rows.select(*grids.FETCH_KEY, "row_num", "cells").distinct()


def sheet_header_promote(spark: SparkSession, root: str) -> DataFrame:
    """Return the data rows of every valid fetch with their column headers."""
    return grids.promote_headers(_read_grid(spark, root))


def run_date_snapshots(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Snapshot every run date, rerun the latest, and return sheet sizes in the retention window."""
    grid = _read_grid(spark, root)
    run_dates = grids.get_run_dates(grid)
    rows = grids.promote_headers(grid)
    table = DailyTable(spark, output or scratch_folder(spark, "snapshots"))
    table.replace_days(rows, run_dates)
    retained_rows = table.read_days([])
    if run_dates:
        latest_date = run_dates[-1]
        snapshots.write_snapshot(
            table, rows.filter(F.col("run_date") == latest_date), latest_date
        )
        retained_rows = snapshots.read_snapshots(table, latest_date)
    return retained_rows.groupBy("run_date", *grids.WORKSHEET_KEY).agg(
        F.count("*").alias("data_rows"), F.max("row_num").alias("last_row_num")
    )


def fetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Return the entries inserted or deleted since each sheet's previous valid fetch."""
    return changes.build_change_feed(_read_grid(spark, root))


def sheet_row_history(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Persist each entry's validity period, preserving history beyond daily snapshot retention."""
    return changes.update_history(
        _read_grid(spark, root), output or scratch_folder(spark, "history")
    )


def sheet_grid_scan(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Parse the JSON exports into a grid of numbered rows and quarantine corrupt exports."""
    parsed = materialize(
        exports.parse_exports(read_input(spark, root, "sheet_exports"))
    )
    quarantine = Table(spark, output or scratch_folder(spark, "bad-exports"))
    quarantine.overwrite(exports.get_invalid_exports(parsed))
    return exports.build_export_grid(parsed)


def exports_to_ledger(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Ingest the JSON exports into a ledger table and read back its entries."""
    raw_exports = read_input(spark, root, "sheet_exports")
    release = exports.ingest_exports(
        raw_exports, output or scratch_folder(spark, "onboarding")
    )
    return release.read("ledger").select(
        "export_id",
        "row_num",
        "workbook_id",
        "entry_type",
        "client_name",
        "transaction_date",
        "description",
        "amount_clp",
    )


def _read_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "sheet_rows")
