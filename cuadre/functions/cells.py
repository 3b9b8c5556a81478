"""Parsers for manually entered dates and peso amounts.

Unparseable text returns null instead of raising, regardless of the session's ANSI mode, time zone
or date parser policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.functions.money import is_finite
from cuadre.functions.text import is_filled

BLANK = "blank"
OK = "ok"
UNREADABLE = "unreadable"

_ASCII_SPACE = " \t\n\x0b\f\r"
_DATE_PATTERN = r"\A\s*+\d{1,2}/\d{1,2}/\d{1,4}\s*+\z"

# Stricter than Spark's cast, which also accepts '10d', 'NaN' and hexadecimal.
_DIGITS = r"\d++(?:_\d++)*+"
_NUMBER_PATTERN = rf"\A\s*+[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?\s*+\z"


def parse_date(text: Column) -> Column:
    """Parse day/month/year, zero-padded or not. Years are literal: ``5/3/24`` is in year 24."""
    year = F.btrim(F.substring_index(text, "/", -1), F.lit(_ASCII_SPACE))
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    day = F.btrim(F.substring_index(text, "/", 1), F.lit(_ASCII_SPACE))
    iso_date = F.concat_ws("-", F.lpad(year, 4, "0"), month, day)
    return F.when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """Parse a finite number, ignoring commas. A dot is the decimal separator: ``45.000`` is 45."""
    cleaned_text = _remove_character(text, ",")
    number = _remove_character(cleaned_text, "_").try_cast("double")
    return F.when(cleaned_text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def date_status(text: Column, parsed: Column | None = None) -> Column:
    """Classify a date as ``blank``, ``ok`` or ``unreadable``. Pass ``parsed`` to skip reparsing."""
    return _parse_status(
        is_filled(text), parse_date(text) if parsed is None else parsed
    )


def amount_status(text: Column, parsed: Column | None = None) -> Column:
    """Classify an amount as in ``date_status``. A cell containing only commas is blank."""
    return _parse_status(
        is_filled(_remove_character(text, ",")),
        parse_amount(text) if parsed is None else parsed,
    )


def require_readable_amount(
    text: Column, table: Column | str, workbook_id: Column | str, row_num: Column | str
) -> Column:
    """Return a filter predicate that keeps every row but fails the job on an unparseable amount.

    Using a filter ensures the assertion runs even if the job never selects the amount column.
    """
    message = F.format_string(
        "unreadable amount '%s' in %s, workbook %s, row %s",
        text,
        table,
        workbook_id,
        row_num,
    )
    return F.assert_true(amount_status(text) != UNREADABLE, message).isNull()


def _parse_status(is_non_empty: Column, parsed: Column) -> Column:
    return (
        F.when(~is_non_empty, BLANK).when(parsed.isNotNull(), OK).otherwise(UNREADABLE)
    )


def _remove_character(text: Column, character: str) -> Column:
    return F.replace(text, F.lit(character))
