"""Staging queries over the raw tables in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre import catalog
from cuadre.functions import cells, text
from cuadre.sources.inputs import read_raw_tables
from cuadre.staging.ledger import select_outflows, read_ledger, select_sales
from cuadre.staging.sheets import RAW_ROW_KEY, read_staged, union_raw_tables


def raw_parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Return all rows of the five raw tables, after validating that no columns are missing."""
    return union_raw_tables(read_raw_tables(spark, root)).select(*RAW_ROW_KEY, "cells")


def filter_named_rows(spark: SparkSession, root: str) -> DataFrame:
    """Return the raw rows that count as sales: those with a non-empty client name."""
    raw_df = union_raw_tables(read_raw_tables(spark, root, catalog.SALE_SHEETS))
    return raw_df.filter("is_entry").select(*RAW_ROW_KEY, "cells")


def filter_dated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Return the raw rows that count as outflows: those with a non-empty date, parseable or not."""
    raw_df = union_raw_tables(read_raw_tables(spark, root, catalog.OUTFLOW_SHEETS))
    return raw_df.filter("is_entry").select(*RAW_ROW_KEY, "cells")


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Return each raw row's date and amount text, with empty cells converted to null."""
    return union_raw_tables(read_raw_tables(spark, root)).select(
        *RAW_ROW_KEY,
        *(
            text.blank_to_null(name).alias(name)
            for name in ("date_text", "amount_text")
        ),
    )


def clean_dates(spark: SparkSession, root: str) -> DataFrame:
    """Parse dates in day-first order, with a status distinguishing blank from unparseable cells."""
    raw_text = F.col("raw_text")
    return (
        union_raw_tables(read_raw_tables(spark, root))
        .selectExpr(*RAW_ROW_KEY, "date_text AS raw_text")
        .withColumn("parsed_date", cells.parse_date(raw_text))
        .withColumn("status", cells.date_status(raw_text, F.col("parsed_date")))
    )


def clean_amounts(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Parse amounts as pesos, with a status distinguishing blank from unparseable cells.

    With ``strict``, an unparseable amount fails the job.
    """
    raw_text = F.col("raw_text")
    raw_df = union_raw_tables(read_raw_tables(spark, root)).selectExpr(
        *RAW_ROW_KEY, "amount_text AS raw_text"
    )
    if strict:
        raw_df = raw_df.filter(cells.require_readable_amount(raw_text, *RAW_ROW_KEY))
    parsed_df = raw_df.withColumn("amount_clp", cells.parse_amount(raw_text))
    return parsed_df.withColumn(
        "status", cells.amount_status(raw_text, F.col("amount_clp"))
    )


def stg_tatuajes(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Return tattoo sessions, typed and renamed, with client contacts and acquisition channel."""
    return read_staged(spark, root, catalog.TATTOOS, strict)


def stg_arte(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Return artwork sales, typed and renamed."""
    return read_staged(spark, root, catalog.ARTWORKS, strict)


def stg_maquillaje(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Return makeup bookings, typed and renamed."""
    return read_staged(spark, root, catalog.MAKEUP, strict)


def stg_gastos(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Return business expenses, typed and renamed."""
    return read_staged(spark, root, catalog.EXPENSES, strict)


def stg_retiros(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Return owner withdrawals, typed and renamed."""
    return read_staged(spark, root, catalog.WITHDRAWALS, strict)


def conform_and_tag(spark: SparkSession, root: str) -> DataFrame:
    """Return the full ledger: all five sheets in a common schema, tagged by entry type."""
    return read_ledger(spark, root)


def typed_null_padding(spark: SparkSession, root: str) -> DataFrame:
    """Return the sheet-specific sale columns: null if a sheet lacks one, ``''`` if left blank."""
    return int_sales_unioned(spark, root).select(
        *catalog.ROW_KEY, "business_line", "description", "location", "payment_method"
    )


def int_sales_unioned(
    spark: SparkSession, root: str, strict: bool = False
) -> DataFrame:
    """Union tattoo, art and makeup sales into one table, tagged by business line."""
    return select_sales(read_ledger(spark, root, catalog.SALE_SHEETS, strict))


def int_cashflow_unioned(
    spark: SparkSession, root: str, strict: bool = False
) -> DataFrame:
    """Union expenses and owner withdrawals into one table of cash outflows."""
    return select_outflows(read_ledger(spark, root, catalog.OUTFLOW_SHEETS, strict))
