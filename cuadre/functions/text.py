"""Blank handling and normalization for manually entered text and worksheet titles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"

# Characters treated as blank in a cell: whitespace and the separators U+001C to U+001F.
_BLANK = _SPACE + r"\x1c-\x1f"

UNKNOWN = "unknown"


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return F.nullif(text, F.lit(""))


def is_filled(text: Column) -> Column:
    """Check that the text is neither null nor empty. Whitespace counts as non-empty."""
    return text.isNotNull() & (text != "")


def has_words(text: Column | str) -> Column:
    """Check for any non-whitespace character. Much cheaper than running ``normalize_text``."""
    return _starts_with_visible_ascii(text) | F.rlike(text, F.lit(f"[^{_SPACE}]"))


def has_content(cells: Column | str) -> Column:
    """Check whether a worksheet row has any non-blank cell."""
    first_cell = F.coalesce(F.get(cells, 0), F.lit(""))
    return _starts_with_visible_ascii(first_cell) | F.concat_ws("", cells).rlike(
        f"[^{_BLANK}]"
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and collapse and trim whitespace. Return null if the result is empty.

    Accents are preserved because they distinguish Spanish words and names.
    """
    return F.when(
        has_words(text), F.trim(F.regexp_replace(F.lower(text), f"{_SPACE}+", " "))
    )


def normalize_label(text: Column | str) -> Column:
    """Normalize a label for grouping, mapping null or blank labels to ``unknown``."""
    return F.coalesce(normalize_text(text), F.lit(UNKNOWN))


def table_name(title: Column | str) -> Column:
    """Convert a worksheet title to a table name: ``💸 Gastos`` becomes ``gastos``."""
    cleaned_title = F.lower(F.regexp_replace(title, rf"[^\p{{L}}\p{{N}}{_BLANK}]", ""))
    return F.array_join(
        F.regexp_extract_all(cleaned_title, F.lit(f"[^{_BLANK}]+"), 0), "_"
    )


def choose(key: Column, mapping: Mapping[str, object]) -> Column:
    """Build a CASE expression that maps ``key`` to a literal or column, or null if unmatched."""
    (first_key, first_value), *remaining_cases = mapping.items()
    case_expr = F.when(key == first_key, F.lit(first_value))
    for case_key, value in remaining_cases:
        case_expr = case_expr.when(key == case_key, F.lit(value))
    return case_expr


def _starts_with_visible_ascii(text: Column | str) -> Column:
    """Check for a leading visible ASCII character. This fast path avoids a regex for most text."""
    return (F.col(text) if isinstance(text, str) else text).between("!", "~")
