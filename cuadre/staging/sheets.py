"""Staging: filter a sheet's raw rows to entries, then parse and rename its columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.catalog import ROW_KEY, Sheet
from cuadre.functions.cells import parse_amount, parse_date, require_readable_amount
from cuadre.functions.text import is_filled
from cuadre.operators.frames import union_all
from cuadre.sources.inputs import read_raw

RAW_ROW_KEY = ("table_name", *ROW_KEY)


def is_entry(sheet: Sheet) -> Column:
    """Check that the required cell is non-empty: the client for sales, the date for outflows.

    Subtotal and filler rows have neither.
    """
    return is_filled(F.col(sheet.required))


def filter_raw_entries(
    raw_df: DataFrame, sheet: Sheet, strict: bool = False
) -> DataFrame:
    """Return the raw rows that are entries."""
    return raw_df.filter(_is_entry_or_fail(sheet) if strict else is_entry(sheet))


def parse_date_and_amount(date_col: str, amount_col: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that parses the date and amount string columns."""
    return {
        date_col: parse_date(F.col(date_col)),
        amount_col: parse_amount(F.col(amount_col)),
    }


def stage(
    raw_df: DataFrame, sheet: Sheet, strict: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the sheet's entries with the date and amount parsed. All other text is unchanged.

    An unparseable date or amount becomes null and the entry is kept. With ``strict``, an
    unparseable amount instead fails the job that evaluates it, reporting the row's location.
    """
    rename_exprs = (f"{field.raw} AS {field.staged}" for field in sheet.fields)
    return (
        filter_raw_entries(raw_df, sheet, strict)
        .withColumns(parse_date_and_amount(sheet.date.raw, sheet.amount.raw))
        .selectExpr(*ROW_KEY, *rename_exprs, *carry)
    )


def read_staged(
    spark: SparkSession, root: str, sheet: Sheet, strict: bool = False
) -> DataFrame:
    """Read a sheet's raw table from ``root`` and stage it."""
    return stage(read_raw(spark, root, sheet), sheet, strict)


def union_raw_tables(
    tables: Mapping[Sheet, DataFrame], carry: tuple[str, ...] = ()
) -> DataFrame:
    """Union raw tables for jobs that process all sheets the same way.

    ``cells`` holds a row's text in its table's column order. ``is_entry``, ``date_text`` and
    ``amount_text`` expose the fields staging uses, so jobs that need only those can prune the rest.
    """
    return union_all(
        raw_df.withColumn("is_entry", is_entry(sheet)).selectExpr(
            f"'{sheet.table}' AS table_name",
            *ROW_KEY,
            f"array({', '.join(sheet.columns)}) AS cells",
            "is_entry",
            f"{sheet.date.raw} AS date_text",
            f"{sheet.amount.raw} AS amount_text",
            *carry,
        )
        for sheet, raw_df in tables.items()
    )


def _is_entry_or_fail(sheet: Sheet) -> Column:
    """Build an entry filter that raises an error if an entry's amount is unparseable.

    Using a single expression stops Spark from validating the amount of a row it should drop.
    """
    is_parseable = require_readable_amount(
        F.col(sheet.amount.raw), F.lit(sheet.table), *ROW_KEY
    )
    return F.when(is_entry(sheet), is_parseable).otherwise(False)
