"""Suggestions that help owners fix their workbooks. No data is modified."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.catalog import SHEETS, Sheet
from cuadre.functions.cells import parse_date
from cuadre.ingest import grids
from cuadre.operators.frames import prevent_filter_pushdown, top_n_per_group
from cuadre.staging.sheets import RAW_ROW_KEY, union_raw_tables

# Input formats that staging does not support. Each rule holds the field, the format name, a regex
# matching the whole cell, and a replacement in the format staging expects.
_REPAIR_RULES = (
    ("date", "year_first", r"(\d{4})-(\d\d?)-(\d\d?)", "$3/$2/$1"),
    ("date", "dashes", r"(\d\d?)-(\d\d?)-(\d{4})", "$1/$2/$3"),
    ("date", "month_first", r"(\d\d?)/(1[3-9]|[23]\d)/(\d{4})", "$2/$1/$3"),
    ("date", "short_year", r"(\d\d?/\d\d?)/(\d\d)", "$1/20$2"),
    ("date", "time_of_day", r"(\d\d?/\d\d?/\d{4}) \d\d?:\d\d", "$1"),
    ("amount", "currency_sign", r"\$ ?(\d[\d,]*)", "$1"),
    ("amount", "thousands_point", r"(-?[1-9]\d{0,2})\.(\d{3})", "$1,$2"),
    ("amount", "millions_points", r"(-?[1-9]\d{0,2})\.(\d{3})\.(\d{3})", "$1,$2,$3"),
    ("amount", "thousands_in_words", r"(\d+) mil", "$1,000"),
    ("amount", "brackets_for_minus", r"\((\d[\d,]*)\)", "-$1"),
)


def find_moved_headers(grid: DataFrame, sheets: Sequence[Sheet] = SHEETS) -> DataFrame:
    """Find fetches where another row matches the required headers better than the configured row.

    ``found_row`` is the row with the most required headers and must contain more than half of them.
    Such a fetch either fails or, worse, has a data row parsed as its header.
    """
    required = grids.required_headers(sheets)
    candidates = (
        grid.filter(grids.is_configured(sheets) & F.arrays_overlap(required, "cells"))
        .select(
            *grids.FETCH_KEY,
            grids.header_row(sheets).alias("configured_row"),
            F.col("row_num").alias("found_row"),
            F.size(F.array_intersect(required, "cells")).alias("headers_found"),
        )
        .filter(2 * F.col("headers_found") > F.size(required))
    )
    has_moved = F.col("found_row") != F.col("configured_row")
    sort_order = [F.desc("headers_found"), has_moved, "found_row"]
    return (
        top_n_per_group(candidates, grids.FETCH_KEY, sort_order, 1, "rank")
        .filter(has_moved)
        .drop("rank")
    )


def suggest_cell_repairs(raw_tables: Mapping[Sheet, DataFrame]) -> DataFrame:
    """Return dates and amounts that match a repair rule (``habit``), with a ``suggested_text``."""
    text = F.col("raw_text")
    repair_exprs = []
    for field, format_name, pattern, replacement in _REPAIR_RULES:
        anchored_pattern = rf"\A\s*{pattern}\s*\z"
        suggestion = F.struct(
            F.lit(format_name).alias("habit"),
            F.regexp_replace(text, anchored_pattern, replacement).alias(
                "suggested_text"
            ),
        )
        repair_exprs.append(
            F.when((F.col("field") == field) & text.rlike(anchored_pattern), suggestion)
        )
    cells = (
        union_raw_tables(raw_tables)
        .filter("is_entry")
        .withColumnsRenamed({"date_text": "date", "amount_text": "amount"})
        .unpivot(list(RAW_ROW_KEY), ["date", "amount"], "field", "raw_text")
    )
    return (
        prevent_filter_pushdown(
            cells.withColumn("repair", F.coalesce(*repair_exprs)), "repair"
        )
        .filter("repair IS NOT NULL")
        .select(*cells.columns, "repair.*")
        .filter(
            (F.col("field") == "amount")
            | parse_date(F.col("suggested_text")).isNotNull()
        )
    )
