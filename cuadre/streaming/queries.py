"""Streaming queries over the input tables in a directory.

Each query processes the available files and returns a snapshot of its table. Reusing ``output``
resumes from the checkpoint; by default it starts fresh in the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.catalog import SALE_SHEETS, TATTOOS
from cuadre.ingest.grids import FETCH_KEY, WORKSHEET_KEY
from cuadre.sources.inputs import read_input, stream_input
from cuadre.sources.scratch import scratch_folder
from cuadre.streaming.clients import ClientActivityPeriods, LoyaltyAlerts
from cuadre.streaming.sheets import CurrentWorksheets, ExportHealth, GridLanding


def stream_grid_ingest(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Ingest fetched rows exactly once and return row and cell counts per fetch."""
    job = GridLanding(spark, output or scratch_folder(spark, "landing"))
    job.catch_up(stream_input(spark, root, "sheet_rows"))
    return (
        job.table.read()
        .groupBy(*FETCH_KEY)
        .agg(
            F.count("*").alias("landed_rows"),
            F.sum(F.size("cells")).alias("cell_count"),
            F.max("row_num").alias("last_row_num"),
            F.max("fetched_at").alias("fetched_at"),
        )
    )


def stream_export_upsert(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest valid export of each worksheet and return its row and cell counts."""
    job = CurrentWorksheets(spark, output or scratch_folder(spark, "worksheets"))
    job.catch_up(stream_input(spark, root, "sheet_exports"))
    return job.table.read().selectExpr(
        *WORKSHEET_KEY,
        "export_id",
        "exported_at",
        "bigint(size(grid)) AS row_count",
        "reduce(grid, 0L, (cells, row) -> cells + size(row)) AS cell_count",
    )


def stream_export_health(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Count incoming exports in sliding windows and flag windows with too many corrupt exports."""
    job = ExportHealth(spark, output or scratch_folder(spark, "export-health"))
    job.catch_up(stream_input(spark, root, "sheet_exports"))
    return job.table.read()
