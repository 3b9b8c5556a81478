"""The ledger: entries from all sheets in a common schema, distinguished by ``entry_type``.

Building it requires no shuffle, and Spark prunes the columns that a job does not use. A column
that a sheet does not have is null, while a blank cell stays ``''``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.catalog import BUSINESS_LINES, CASHFLOW_TYPES, ROW_KEY, SHEETS, Sheet
from cuadre.functions.text import choose, is_filled
from cuadre.operators.frames import prevent_filter_pushdown, union_all
from cuadre.sources.inputs import read_raw_tables
from cuadre.staging.sheets import parse_date_and_amount, filter_raw_entries

LEDGER_COLUMNS = tuple(
    dict.fromkeys(field.ledger for sheet in SHEETS for field in sheet.fields)
)

SALES_MODEL = "int_sales_unioned"
SALE_COLUMNS = (
    *ROW_KEY,
    "business_line",
    "client_name",
    "transaction_date",
    "description",
    "style",
    "location",
    "payment_method",
    "price_clp",
    "notes",
)

OUTFLOWS_MODEL = "int_cashflow_unioned"
OUTFLOW_COLUMNS = (
    *ROW_KEY,
    "cashflow_type",
    "business",
    "transaction_date",
    "description",
    "category",
    "payment_method",
    "amount_clp",
    "notes",
)


def union_staged_sheets(
    staged_tables: Mapping[Sheet, DataFrame], carry: Sequence[str] = ()
) -> DataFrame:
    """Union staged sheets into a ledger, preserving duplicate entries and the sign of amounts."""
    return union_all(
        _conform(
            df, sheet, {field.ledger: field.staged for field in sheet.fields}, carry
        )
        for sheet, df in staged_tables.items()
    )


def build_ledger(
    raw_tables: Mapping[Sheet, DataFrame], strict: bool = False
) -> DataFrame:
    """Build the ledger from raw tables or streams. Equivalent to staging and unioning them."""
    unparsed_df = union_all(
        _conform(
            filter_raw_entries(df, sheet, strict),
            sheet,
            {field.ledger: field.raw for field in sheet.fields},
        )
        for sheet, df in raw_tables.items()
    )
    return unparsed_df.withColumns(
        parse_date_and_amount("transaction_date", "amount_clp")
    )


def read_ledger(
    spark: SparkSession,
    root: str,
    sheets: Sequence[Sheet] = SHEETS,
    strict: bool = False,
) -> DataFrame:
    """Build the ledger from the raw tables under ``root``, reading only those for ``sheets``."""
    return build_ledger(read_raw_tables(spark, root, sheets), strict)


def ledger_from_cells(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build the ledger from mixed raw rows with ``table_name`` and ``cells`` in stored order.

    Equivalent to staging and unioning the five tables, but scans ``df`` once instead of five times.
    """
    required_cell_sql = _cell_lookup_sql(
        {sheet.table: sheet.columns.index(sheet.required) for sheet in SHEETS}
    )
    return (
        prevent_filter_pushdown(df, "cells")
        .filter(is_filled(F.expr(required_cell_sql)))
        .withColumn("entry_type", entry_type_of(F.col("table_name")))
        .selectExpr(
            *ROW_KEY,
            "entry_type",
            *(
                f"{_cell_lookup_sql(_get_column_positions(name))} AS {name}"
                for name in LEDGER_COLUMNS
            ),
            *carry,
        )
        .withColumns(parse_date_and_amount("transaction_date", "amount_clp"))
    )


def entry_type_of(table_name: Column) -> Column:
    """Map a raw table name to its entry type."""
    return choose(table_name, {sheet.table: sheet.entry_type for sheet in SHEETS})


def is_sale() -> Column:
    return F.col("entry_type").isin(*BUSINESS_LINES)


def select_sales(ledger_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return tattoo, art and makeup sales, tagged with ``business_line``."""
    return as_sales(ledger_df.filter(is_sale()), carry)


def select_outflows(ledger_df: DataFrame) -> DataFrame:
    """Return expenses and owner withdrawals, tagged with ``cashflow_type``."""
    return as_outflows(ledger_df.filter(F.col("entry_type").isin(*CASHFLOW_TYPES)))


def as_sales(entries_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Project ledger entries onto the sales schema without filtering by entry type."""
    renames = {"entry_type": "business_line", "amount_clp": "price_clp"}
    return entries_df.withColumnsRenamed(renames).selectExpr(*SALE_COLUMNS, *carry)


def as_outflows(entries_df: DataFrame) -> DataFrame:
    """Project ledger entries onto the outflow schema without filtering by entry type."""
    return entries_df.withColumnRenamed("entry_type", "cashflow_type").selectExpr(
        *OUTFLOW_COLUMNS
    )


def _conform(
    df: DataFrame,
    sheet: Sheet,
    source_columns: Mapping[str, str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add a sheet's entry type, rename its columns and fill missing ledger columns with nulls."""
    return df.selectExpr(
        *ROW_KEY,
        f"'{sheet.entry_type}' AS entry_type",
        *(
            f"{source_columns.get(name, 'CAST(NULL AS STRING)')} AS {name}"
            for name in LEDGER_COLUMNS
        ),
        *carry,
    )


def _cell_lookup_sql(positions: Mapping[str, int]) -> str:
    """Build a SQL CASE expression that indexes ``cells`` at the position for the row's table."""
    cases = " ".join(
        f"WHEN '{table}' THEN cells[{index}]" for table, index in positions.items()
    )
    return f"CASE table_name {cases} END"


def _get_column_positions(ledger_column: str) -> dict[str, int]:
    """Return the position of a ledger column in each raw table that has it."""
    return {
        sheet.table: position
        for sheet in SHEETS
        for position, field in enumerate(sheet.fields)
        if field.ledger == ledger_column
    }
