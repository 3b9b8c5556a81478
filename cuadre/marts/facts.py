"""Sale facts, the common input of the sales, client and campaign marts.

The name is the only client field present in all three sales sheets, so a *client* is keyed by
workbook and normalized name. Clients from different workbooks are never merged.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.catalog import SALE_SHEETS
from cuadre.functions.text import normalize_text, has_words
from cuadre.operators.frames import prevent_filter_pushdown
from cuadre.policy import CLOSING_DATE, EARLIEST_PLAUSIBLE_DATE
from cuadre.staging.ledger import SALE_COLUMNS, read_ledger, select_sales

PERIOD = ("year", "month")

_TATTOO_DETAILS = (
    "client_rut",
    "client_phone",
    "client_email",
    "client_instagram",
    "acquisition_channel",
)


def build_sale_facts(ledger: DataFrame) -> DataFrame:
    """Return all sales with their client key, year, month and tattoo-specific columns."""
    return select_sales(ledger, carry=_TATTOO_DETAILS).withColumns(
        {
            "client_key": normalize_text("client_name"),
            "year": F.year("transaction_date"),
            "month": F.month("transaction_date"),
        }
    )


def read_sales(spark: SparkSession, root: str) -> DataFrame:
    """Read the three raw sales tables under ``root`` and apply ``build_sale_facts``."""
    return build_sale_facts(read_ledger(spark, root, SALE_SHEETS))


def build_revenue_facts(sales: DataFrame) -> DataFrame:
    """Build the published revenue fact table, which excludes client contact details."""
    return sales.select(*SALE_COLUMNS, "client_key", *PERIOD)


def filter_sales_with_client(sales: DataFrame) -> DataFrame:
    """Keep sales with a client key, filtering on the name to avoid normalizing it twice."""
    return sales.filter(has_words("client_name"))


def filter_dated_entries(entries: DataFrame) -> DataFrame:
    """Keep entries with a non-null transaction date, regardless of year."""
    return prevent_filter_pushdown(entries, "transaction_date").filter(
        "transaction_date IS NOT NULL"
    )


def is_in_reporting_range(date_col: Column, as_of: date) -> Column:
    """Return a predicate excluding bookings after ``as_of`` and mistyped, implausibly old dates."""
    return date_col.between(EARLIEST_PLAUSIBLE_DATE, as_of)


def filter_sales_as_of(sales: DataFrame, as_of: date = CLOSING_DATE) -> DataFrame:
    """Keep sales with a plausible date on or before ``as_of``."""
    return filter_dated_entries(sales).filter(
        is_in_reporting_range(F.col("transaction_date"), as_of)
    )
