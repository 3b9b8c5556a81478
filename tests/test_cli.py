"""Tests for the command-line interface."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cuadre.catalog import ARTWORKS
from cuadre.cli import main
from cuadre.registry import QUERIES
from tests.books import make_row_cells, january


@pytest.fixture
def run(spark, books, tmp_path):
    books.entry(ARTWORKS, client="Ana", day="1/12/2025", amount="45,000")
    books.fetch(ARTWORKS, january(2), [make_row_cells(ARTWORKS, client="Eva")])
    root = books.write(tmp_path / "in")
    return lambda *args: main([*map(str, args), "--input", root], spark)


def test_list_shows_every_query_with_a_description(capsys):
    assert main(["list"]) == 0
    assert list(
        dict(line.split(None, 1) for line in capsys.readouterr().out.splitlines())
    ) == [*QUERIES]


def test_sql_command_queries_registered_views(run, capsys):
    assert run("sql", "SELECT sum(price_clp) FROM int_sales_unioned") == 0
    assert "45000.0" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "option", "report"),
    [
        ("daily", "--lake", "serving/2026-01-02"),
        ("dashboard", "--lake", "dashboard/2026-01-02"),
        ("backfill", "--output", "1 dates finished"),
        ("publish", "--serving", "out/2025-12-31"),
    ],
)
def test_jobs_report_their_outputs(run, tmp_path, capsys, command, option, report):
    assert run(command, option, tmp_path / "out") == 0
    assert report in capsys.readouterr().out


def test_sheets_from_config_file_are_extracted_staged_and_queried(
    spark, books, tmp_path, capsys
):
    custom_sheet = replace(ARTWORKS, name="🎨 Arte", header_row=2)
    books.fetch(
        custom_sheet, january(1), [make_row_cells(ARTWORKS, client="Ana", amount=77)]
    )
    (tmp_path / "sheets.yml").write_text(
        "sheets: [{name: 🎨 Arte, header_row: 2}]", "utf-8"
    )
    root = books.write(tmp_path)
    raw_path = f"{tmp_path}/store"
    staged_path = f"{tmp_path}/staged"
    for command in (
        [
            "extract",
            "--input",
            root,
            "--output",
            raw_path,
            "--sheets",
            f"{tmp_path}/sheets.yml",
        ],
        ["stage", "--input", raw_path, "--output", staged_path],
        [
            "sql",
            "SELECT price_clp FROM int_sales_unioned",
            "--input",
            staged_path,
            "--staged",
        ],
    ):
        assert main(command, spark) == 0
    assert "77.0" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("declared", "status", "report"),
    [
        (
            "column: client_name, check: accepted_values, values: [Eva], severity: warn",
            0,
            "1 warn",
        ),
        ("column: client_name, check: accepted_values, values: [Eva]", 1, "1 error"),
        ("column: client_name, check: accepted_values", 1, "needs a list"),
        ("column: client_name, check: unique, severity: fatal", 1, "unknown severity"),
        ("column: client_name, check: positive", 1, "unknown check"),
        (
            "column: client_name, check: relationships, target: clients.name",
            1,
            "unknown model",
        ),
        ("column: name, check: unique", 1, "unknown column"),
        ("check: unique", 1, "column"),
    ],
)
def test_yaml_suite_fails_only_on_errors(
    run, tmp_path, capsys, declared, status, report
):
    suite_path = tmp_path / "suite.yml"
    suite_path.write_text(f"tests: [{{model: stg_arte, {declared}}}]")
    assert run("test", "--suite", suite_path, "--output", tmp_path / "out") == status
    assert report in "".join(capsys.readouterr())


def test_invalid_input_returns_nonzero_exit_code(spark, tmp_path, capsys):
    spark.range(1).write.parquet(str(tmp_path / "arte.parquet"))
    assert main(["query", "stg_arte", "--input", str(tmp_path)], spark) == 1
    assert "raw table arte lacks workbook_id" in capsys.readouterr().err
    assert main(["query", "stg_gastos", "--input", str(tmp_path)], spark) == 1
    assert "gastos.parquet" in capsys.readouterr().err
