"""Tests for sheet staging and ledger construction."""

from datetime import date

import pytest

from cuadre.catalog import ARTWORKS, EXPENSES, MAKEUP, SHEETS, TATTOOS, WITHDRAWALS
from cuadre.sources.inputs import read_raw_tables
from cuadre.staging import queries
from cuadre.staging.ledger import build_ledger, ledger_from_cells, union_staged_sheets
from cuadre.staging.sheets import read_staged, union_raw_tables, stage
from tests.support import collect_sorted


def test_sales_require_client_name_and_expenses_require_nonempty_date_cell(
    spark, books, tmp_path
):
    for text in (None, "", " ", "TOTAL"):
        books.entry(ARTWORKS, client=text, amount=1)
        books.entry(EXPENSES, day=text, amount=1)
    root = books.write(tmp_path)
    assert collect_sorted(queries.stg_arte(spark, root), "client_name") == [
        (" ",),
        ("TOTAL",),
    ]
    assert collect_sorted(queries.stg_gastos(spark, root), "expense_date") == [
        (None,),
        (None,),
    ]


@pytest.mark.parametrize("sheet", SHEETS, ids=lambda sheet: sheet.table)
def test_strict_staging_reports_invalid_amount_and_location(
    spark, books, tmp_path, sheet
):
    client_kwargs = {"client": "Ana"} if sheet.required == "nombre" else {}
    books.entry(sheet, 3, day="1/1/2025", amount="$45,000", **client_kwargs)
    root = books.write(tmp_path)
    assert collect_sorted(read_staged(spark, root, sheet), sheet.amount.staged) == [
        (None,)
    ]
    error_pattern = (
        rf"'\$45,000' in {sheet.table}, workbook 3, row {sheet.header_row + 1}"
    )
    with pytest.raises(Exception, match=error_pattern):
        read_staged(spark, root, sheet, strict=True).count()


def test_strict_staging_allows_blanks_and_ignores_dropped_rows(spark, books, tmp_path):
    books.entry(ARTWORKS, client="Ana", amount=",")
    books.entry(ARTWORKS, client="", amount="#REF!")
    root = books.write(tmp_path)
    assert queries.int_sales_unioned(spark, root, strict=True).count() == 1
    with pytest.raises(Exception, match="#REF!"):
        queries.clean_amounts(spark, root, strict=True).count()


def test_missing_columns_are_null_padded_and_blank_cells_are_preserved(
    spark, books, tmp_path
):
    for sheet in (TATTOOS, ARTWORKS, MAKEUP):
        books.entry(sheet, client="Ana")
    padded_df = queries.typed_null_padding(spark, books.write(tmp_path))
    assert [row[2:] for row in collect_sorted(padded_df)] == [
        ("art", "", None, None),
        ("makeup", None, "", None),
        ("tattoo", "", "", ""),
    ]


def test_all_ledger_builders_return_same_rows(spark, messy_root):
    raw_tables = read_raw_tables(spark, messy_root)
    expected = collect_sorted(
        union_staged_sheets(
            {sheet: stage(df, sheet) for sheet, df in raw_tables.items()}
        )
    )
    assert collect_sorted(build_ledger(raw_tables)) == expected
    assert collect_sorted(ledger_from_cells(union_raw_tables(raw_tables))) == expected
