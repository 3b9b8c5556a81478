"""Tests for ingesting sheet grids and JSON exports into raw tables."""

import pytest
from pyspark.sql import functions as F

from cuadre.catalog import ARTWORKS, EXPENSES, MAKEUP, TATTOOS
from cuadre.ingest import changes, grids, queries
from cuadre.ingest.exports import parse_exports
from cuadre.ingest.snapshots import read_snapshots
from cuadre.sources.inputs import read_input
from cuadre.sources.tables import DailyTable, Table
from tests.books import make_row_cells, january
from tests.support import assert_matches_definition, get_physical_plan, collect_sorted


def sales(*clients):
    return [make_row_cells(ARTWORKS, client=client) for client in clients]


def test_large_sheet_is_spread_across_partitions(
    spark, books, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(grids, "LANE_ROWS", 4)
    monkeypatch.setattr(grids, "LANES", 32)
    books.fetch(ARTWORKS, january(1), sales(*range(300)))
    root = books.write(tmp_path)
    promoted_df = queries.sheet_header_promote(spark, root)
    assert_matches_definition(promoted_df, root, "sheet_header_promote")
    assert (
        max(
            row[1]
            for row in promoted_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 100
    )


def test_expired_snapshots_are_retained_but_not_scanned(spark, books, tmp_path):
    for day in (1, 3, 4, 6):
        books.fetch(ARTWORKS, january(day), sales("Ana"))
    output = str(tmp_path / "out")
    active_df = queries.run_date_snapshots(spark, books.write(tmp_path), output)
    assert collect_sorted(active_df, "run_date", "data_rows") == [
        (january(4), 1),
        (january(6), 1),
    ]
    snapshot_table = DailyTable(spark, output)
    assert snapshot_table.read().count() == 4
    assert len(read_snapshots(snapshot_table, january(6)).inputFiles()) == 2


def test_history_tracks_rows_by_content_not_position(spark, books, tmp_path):
    books.fetch(ARTWORKS, january(1), sales("stays", "returns"))
    reversed_cells = [row[::-1] for row in sales("stays")]
    books.fetch(ARTWORKS, january(2), reversed_cells, header=ARTWORKS.headers[::-1])
    books.fetch(ARTWORKS, january(3), [], header=[])
    books.fetch(ARTWORKS, january(5), sales("returns", "returns", "stays"))
    root = books.write(tmp_path)
    client = F.get("cells", 0)
    assert collect_sorted(
        queries.fetch_changes(spark, root), client, "previous_run_date", "delta"
    ) == [
        ("returns", january(1), -1),
        ("returns", january(2), 2),
    ]
    history_df = queries.sheet_row_history(spark, root)
    assert collect_sorted(history_df, client, "valid_from", "valid_to", "copies") == [
        ("returns", january(1), january(2), 1),
        ("returns", january(5), None, 2),
        ("stays", january(1), None, 1),
    ]


def test_incremental_history_is_preserved_after_fetches_expire(
    spark, messy_root, tmp_path
):
    grid_df = read_input(spark, messy_root, "sheet_rows")
    for start_day, end_day in [(1, 2), (2, 3), (4, 6), (6, 6)]:
        retained_df = grid_df.filter(
            F.col("run_date").between(january(start_day), january(end_day))
        )
        history_df = changes.update_history(retained_df, str(tmp_path))
    assert_matches_definition(history_df, messy_root, "sheet_row_history")


# Deliberately invalid payloads mapped to their expected error codes (None marks a valid payload).
PAYLOAD_ERRORS = {
    None: "empty",
    " ": "empty",
    "<html>": "malformed",
    '[{"sheet_name":"a","values":[]}]': "malformed",
    '{"sheet_name":"a","values":[["x"],["y"': "malformed",
    '{"sheet_name":"a","values":[["x"]': "malformed",
    '{"sheet_name":"a","values":[]} x': "malformed",
    '{"sheet_name":"a","values":[]}]}': "malformed",
    '{"sheet_name":"a","values":[]},{}': "malformed",
    '{"sheet_name":"a","values":[["x"]]},null]}': "malformed",
    '{"sheet_name":"a","values":[["x"]]},{"values":[["seal"]]}]}': "malformed",
    "{'sheet_name':'a','values':[]}": "malformed",
    '{"sheet_name":"a","values":[[NaN]]}': "malformed",
    '{"sheet_name":"a","values":[[01]]}': "malformed",
    '{"sheet_name":"a","values":[["x"],"y"]}': "malformed",
    '{"sheet_name":"a","values":"none"}': "malformed",
    '{"sheet_name":"a","values":[["x"],null]}': "no_values",
    '{"sheet_name":"a"}': "no_values",
    '{"sheet_name": 5,"values":[]}': "no_sheet_name",
    '{"sheet_name":null,"values":[]}': "no_sheet_name",
    '{"Sheet_Name":"a","values":[]}': "no_sheet_name",
    "null": "no_sheet_name",
    ' {"values":[],"extra":{"n":[1]},"sheet_name":""}\n': None,
}


def test_invalid_payloads_are_quarantined_and_yield_no_rows(spark, books, tmp_path):
    for payload in PAYLOAD_ERRORS:
        books.export(payload)
    output = str(tmp_path / "out")
    assert queries.sheet_grid_scan(spark, books.write(tmp_path), output).collect() == []
    quarantined = dict(collect_sorted(Table(spark, output).read(), "payload", "fault"))
    assert quarantined == {
        payload: error for payload, error in PAYLOAD_ERRORS.items() if error
    }


def test_cells_preserve_original_json_literals(spark, books, tmp_path):
    long_text = r"1, \" 2] " * 20_000
    books.export(
        r'{"n": 3.5, "sheet_name":"a\tb","values":[[12345678.50, -0, 1e3 ,true,null],[],'
        rf'["[1, 2]","\\", 7,"{long_text}",8]]}}'
    )
    parsed_df = parse_exports(read_input(spark, books.write(tmp_path), "sheet_exports"))
    last_row = ["[1, 2]", "\\", "7", long_text.replace("\\", ""), "8"]
    assert collect_sorted(parsed_df, "sheet_name", "grid") == [
        ("a\tb", [["12345678.50", "-0", "1e3", "true", ""], [], last_row])
    ]
    assert get_physical_plan(parsed_df.filter("fault IS NULL")).count("from_json") == 1
