"""Tests for data quality checks and monitors, using deliberately invalid workbooks."""

from dataclasses import replace

import pytest

from cuadre.catalog import ARTWORKS, EXPENSES, WITHDRAWALS
from cuadre.quality import queries
from cuadre.sources.tables import Table
from tests.books import january
from tests.support import collect_sorted


@pytest.fixture
def models(spark):
    lines = ["art", "Art", "Art", "", None, None, None]
    return {
        "sales": spark.createDataFrame(list(enumerate(lines)), "id int, line string")
    }


def test_detects_misplaced_header_and_ignores_repeated_header(spark, books, tmp_path):
    books.fetch(
        ARTWORKS, january(1), [[], ARTWORKS.headers[:5]], header=["Ana", "Notas"]
    )
    books.fetch(ARTWORKS, january(2), [ARTWORKS.headers])
    misplaced_df = queries.misplaced_headers(spark, books.write(tmp_path))
    assert collect_sorted(misplaced_df) == [(1, january(1), "Arte", 6, 8, 5)]


def test_repairs_are_suggested_only_for_known_format_errors(spark, books, tmp_path):
    dates = {
        "2024-03-05": "05/03/2024",
        "5-3-2024": "5/3/2024",
        "03/25/2024": "25/03/2024",
        " 5/3/24": "5/3/2024",
        "5/3/2024 10:00": "5/3/2024",
    }
    amounts = {
        "$45,000": "45,000",
        "45.000": "45,000",
        "1.234.567": "1,234,567",
        "45 mil": "45,000",
        "(500)": "-500",
    }
    for day, amount in [
        *zip(dates, amounts),
        ("2024-02-31", "#REF!"),
        ("5/3/2024", "45.50"),
    ]:
        books.entry(ARTWORKS, client="Ana", day=day, amount=amount)
    repairs_df = queries.cell_repairs(spark, books.write(tmp_path))
    assert (
        dict(collect_sorted(repairs_df, "raw_text", "suggested_text"))
        == dates | amounts
    )
