"""Inventory of the worksheets in each workbook, including unconfigured ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.text import has_content, table_name
from cuadre.ingest.grids import FETCH_KEY, WORKSHEET_KEY
from cuadre.operators.counting import count_in_word, word_of
from cuadre.operators.skew import with_group_aggregates
from cuadre.sources.scratch import materialize


def compute_worksheet_sizes(grid: DataFrame) -> DataFrame:
    """Compute the used range and non-blank row count of each fetch."""
    return (
        grid.groupBy(*FETCH_KEY, word_of("row_num"))
        .agg(
            F.max("row_num").alias("row_count"),
            F.max(F.size("cells")).alias("col_count"),
            count_in_word("row_num", has_content("cells")).alias("filled_rows"),
        )
        .groupBy(*FETCH_KEY)
        .agg(
            F.max("row_count").alias("row_count"),
            F.max("col_count").alias("col_count"),
            F.sum("filled_rows").alias("filled_rows"),
        )
    )


def resolve_table_routes(grid: DataFrame) -> DataFrame:
    """Map each worksheet title to its destination table and flag collisions within a workbook."""
    routes = materialize(
        grid.groupBy(*FETCH_KEY, word_of("row_num"))
        .agg(count_in_word("row_num").alias("grid_rows"))
        .groupBy(*WORKSHEET_KEY)
        .agg(F.sum("grid_rows").alias("grid_rows"))
        .select(
            *WORKSHEET_KEY, table_name("sheet_name").alias("table_name"), "grid_rows"
        )
    )
    aggregates = {"titles": (F.sum, F.lit(1))}
    with_counts = with_group_aggregates(
        routes, ["workbook_id", "table_name"], ["sheet_name"], aggregates
    )
    return with_counts.selectExpr(*routes.columns, "titles > 1 AS collides")
