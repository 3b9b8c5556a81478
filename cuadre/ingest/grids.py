"""Detect the header of each worksheet fetch and align its data rows to that header.

A grid has one row per worksheet row. A *run* is one workbook on one ``run_date``, and a *fetch* is
one worksheet of a run. Rows may be delivered more than once and are deduplicated.

An invalid sheet gets a status instead of raising, so it cannot block the others: ``missing``,
``no_header`` or ``duplicate_header``. A valid sheet has status ``ok``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.catalog import SHEETS, Sheet
from cuadre.functions.text import choose, has_content
from cuadre.operators.counting import count_in_word, word_of
from cuadre.operators.frames import top_n_per_group

RUN_KEY = ("workbook_id", "run_date")
FETCH_KEY = (*RUN_KEY, "sheet_name")
WORKSHEET_KEY = ("workbook_id", "sheet_name")

OK = "ok"
MISSING = "missing"
NO_HEADER = "no_header"
DUPLICATE_HEADER = "duplicate_header"

# To avoid join skew, rows are split into buckets of consecutive rows ("lanes") and the header is
# replicated to each. A typical sheet fits in one bucket; a huge one spreads over up to LANES tasks.
LANE_ROWS = 1 << 15
LANES = 1 << 12


@dataclass(frozen=True)
class PartitionStrategy:
    """Partitioning of row buckets for the header join, chosen so the next step needs no shuffle.

    ``assign`` takes a DataFrame and a partition count and adds the integer ``task`` column, derived
    only from ``FETCH_KEY`` and ``lane``. ``lane_rows`` must match the value used to compute the
    fetches.
    """

    assign: Callable[[DataFrame, int], DataFrame]
    lane_rows: int | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return self.assign(df, num_partitions).repartitionById(num_partitions, "task")


def get_run_dates(df: DataFrame) -> list[date]:
    """Return the distinct ``run_date`` values in ascending order, at most one per day."""
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())


def get_latest_run_date(df: DataFrame) -> date | None:
    """Return the latest ``run_date``, or None if there are no runs."""
    return df.agg(F.max("run_date")).first()[0]


def header_row(sheets: Sequence[Sheet]) -> Column:
    """Return the header row number for ``sheet_name``, or null if the sheet is not configured."""
    return choose(
        F.col("sheet_name"), {sheet.name: sheet.header_row for sheet in sheets}
    )


def destination_table(sheets: Sequence[Sheet]) -> Column:
    """Return the raw table name for ``sheet_name``, or null if the sheet is not configured."""
    return choose(F.col("sheet_name"), {sheet.name: sheet.table for sheet in sheets})


def required_headers(sheets: Sequence[Sheet]) -> Column:
    """Return the headers that staging requires for ``sheet_name``, in raw table column order."""
    return choose(F.col("sheet_name"), {sheet.name: sheet.headers for sheet in sheets})


def is_configured(sheets: Sequence[Sheet]) -> Column:
    return F.col("sheet_name").isin([sheet.name for sheet in sheets])


def is_data_row(sheets: Sequence[Sheet]) -> Column:
    """Check whether a grid row is below the header row and not blank."""
    return (F.col("row_num") > header_row(sheets)) & has_content("cells")


def header_names(header: Column | str) -> Column:
    """Return the non-null, non-empty header cells, left to right."""
    return F.array_remove(F.array_compact(header), "")


def header_status(header: Column | str) -> Column:
    """Return a fetch's validation status. ``header`` is null if the fetch has no header row."""
    names = header_names(header)
    return (
        F.when(F.size(names) > F.size(F.array_distinct(names)), DUPLICATE_HEADER)
        .when(F.size(names) > 0, OK)
        .otherwise(NO_HEADER)
    )


def stored_positions(header: Column | str, sheets: Sequence[Sheet]) -> Column:
    """Return the zero-based header index of each raw table column, or -1 if it is missing."""
    return _find_header_positions(header, required_headers(sheets))


def cells_at(cells: Column | str, positions: Column | str) -> Column:
    """Select cells by index, returning ``''`` for a null cell or short row and null for index -1."""
    return F.transform(
        positions,
        lambda idx: F.when(idx >= 0, F.coalesce(F.get(cells, idx), F.lit(""))),
    )


def profile_fetches(grid: DataFrame, sheets: Sequence[Sheet] = SHEETS) -> DataFrame:
    """Return each fetch's ``header`` cells, ``lanes``, ``status`` and ``data_rows`` count.

    Only header cells are shuffled; each data row is reduced to one bit in a bitmap. Unconfigured
    sheets have no header or data rows.
    """
    header = _header_cells(sheets).alias("header")
    return (
        grid.groupBy(
            *FETCH_KEY, header, _row_bucket().alias("lane"), word_of("row_num")
        )
        .agg(count_in_word("row_num", is_data_row(sheets)).alias("data_rows"))
        .groupBy(*FETCH_KEY)
        .agg(
            F.max("header").alias("header"),
            F.collect_set("lane").alias("lanes"),
            F.sum("data_rows").alias("data_rows"),
        )
        .withColumn("status", header_status("header"))
    )


def good_fetches(
    grid: DataFrame, sheets: Sequence[Sheet] = SHEETS, lane_rows: int | None = None
) -> DataFrame:
    """Return the fetches with status ``ok``, along with their ``header`` cells and ``lanes``."""
    row_num = F.col("row_num")
    lane_rows = lane_rows or LANE_ROWS
    is_header_candidate = row_num.isin(sorted({sheet.header_row for sheet in sheets}))
    return (
        grid.filter(
            is_configured(sheets) & (is_header_candidate | (row_num >= lane_rows))
        )
        .groupBy(*FETCH_KEY)
        .agg(
            F.max(_header_cells(sheets)).alias("header"),
            F.collect_set(_row_bucket(lane_rows)).alias("lanes"),
        )
        .filter(header_status("header") == OK)
    )


def filter_valid_fetches(profiles: DataFrame) -> DataFrame:
    """Return valid fetches like ``good_fetches``, reusing the output of ``profile_fetches``."""
    return profiles.filter(F.col("status") == OK).select(*FETCH_KEY, "header", "lanes")


def promote_headers(
    grid: DataFrame,
    sheets: Sequence[Sheet] = SHEETS,
    fetches: DataFrame | None = None,
    placement: PartitionStrategy | None = None,
) -> DataFrame:
    """Return the data rows of ``fetches`` as verbatim ``headers`` and ``cell_values`` arrays.

    ``fetches`` must be valid and defaults to all valid fetches. Headers are kept as data rather
    than column names because they can differ between workbooks.
    """
    header_positions = F.array_compact(
        F.transform("header", lambda name, idx: F.when(name != "", idx))
    )
    column_mappings = (
        good_fetches(grid, sheets) if fetches is None else fetches
    ).select(
        *FETCH_KEY,
        "lanes",
        header_names("header").alias("headers"),
        header_positions.alias("positions"),
    )
    rows = _extract_data_rows(grid, column_mappings, sheets, placement)
    return rows.select(
        *FETCH_KEY, "row_num", "headers", F.col("cells").alias("cell_values")
    )


def extract_raw_rows(
    grid: DataFrame,
    fetches: DataFrame,
    sheets: Sequence[Sheet] = SHEETS,
    include_extras: bool = False,
    placement: PartitionStrategy | None = None,
) -> DataFrame:
    """Return the given valid fetches' data rows, with ``cells`` in ``table_name`` column order.

    Columns are matched by exact header name, so source column order does not matter. With
    ``include_extras``, cells under all other headers are appended and their names are listed in
    ``extra_headers``. With ``placement``, the result is partitioned by ``task``.
    """
    positions = stored_positions("header", sheets)
    if include_extras:
        extra_headers = F.array_except(header_names("header"), required_headers(sheets))
        fetches = fetches.withColumn("extra_headers", extra_headers)
        positions = F.concat(
            positions, _find_header_positions("header", F.col("extra_headers"))
        )
    column_mappings = fetches.withColumn("positions", positions).drop("header")
    rows = _extract_data_rows(grid, column_mappings, sheets, placement)
    return rows.withColumn("table_name", destination_table(sheets))


def _extract_data_rows(
    grid: DataFrame,
    fetches: DataFrame,
    sheets: Sequence[Sheet],
    placement: PartitionStrategy | None = None,
) -> DataFrame:
    """Join data rows to their fetch and select the ``cells`` at the fetch's ``positions``.

    Deduplication runs after the join, when duplicates are already co-located and other fetches are
    filtered out. The grid is therefore shuffled once, whether or not the fetches are broadcast.
    With ``placement``, that shuffle comes first, and deduplication and the join share one sort.
    """
    replicated_fetches = fetches.withColumn("lane", F.explode("lanes")).drop("lanes")
    bucket = _row_bucket(placement.lane_rows if placement else None)
    rows = grid.filter(is_configured(sheets) & is_data_row(sheets)).select(
        *FETCH_KEY, bucket.alias("lane"), "row_num", "cells"
    )
    if placement:
        join_keys = [*FETCH_KEY, "lane", "task"]
        deduplicated = top_n_per_group(
            placement.apply(rows),
            [*join_keys, "row_num", "cells"],
            ["row_num"],
            1,
            "copy",
        )
        joined = deduplicated.drop("copy").join(
            placement.apply(replicated_fetches), join_keys
        )
    else:
        joined = rows.join(replicated_fetches, [*FETCH_KEY, "lane"]).distinct()
    return joined.withColumn("cells", cells_at("cells", "positions")).drop(
        "positions", "lane"
    )


def _find_header_positions(header: Column | str, names: Column) -> Column:
    return F.transform(
        names, lambda name: F.array_position(header, name).cast("int") - 1
    )


def _header_cells(sheets: Sequence[Sheet]) -> Column:
    return F.when(F.col("row_num") == header_row(sheets), F.col("cells"))


def _row_bucket(lane_rows: int | None = None) -> Column:
    return F.expr(f"pmod(row_num div {lane_rows or LANE_ROWS}, {LANES})")
