"""Tests for shuffle volume and result correctness on sheets that are refetched daily."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cuadre.catalog import ARTWORKS
from cuadre.ingest import changes, grids, queries
from cuadre.sources.inputs import read_input
from tests.books import Books, make_row_cells, january
from tests.support import assert_matches_definition, collect_sorted, count_shuffled_rows

DAYS, ENTRIES = 10, 300


def sales(*clients):
    return [make_row_cells(ARTWORKS, client=client) for client in clients]


@pytest.fixture
def written(monkeypatch):
    """Return a function that finds the last DataFrame written as Parquet, by path substring."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda part: next(
        dfs_by_path[path] for path in reversed(dfs_by_path) if part in path
    )


@pytest.fixture(scope="module")
def steady_root(tmp_path_factory):
    """Write daily fetches of a sheet, each dropping the first row and appending a new one."""
    books = Books()
    for day in range(1, DAYS + 1):
        books.fetch(ARTWORKS, january(day), sales(*range(day, day + ENTRIES)))
    return books.write(tmp_path_factory.mktemp("steady"))


@pytest.fixture(scope="module")
def restless_root(tmp_path_factory):
    """Write reordered fetches spanning several lanes (row ranges) and two month boundaries."""
    books, rng = Books(), random.Random(1)
    entries = sales(*range(3_000), *["Cliente de paso"] * 1_000)
    for day_offset in (0, 1, 2, 3, 40):
        books.fetch(
            ARTWORKS, january(30) + timedelta(day_offset), rng.sample(entries, 3_800)
        )
    sheet_rows = books.tables["sheet_rows"]
    sheet_rows += rng.sample(sheet_rows, 500)
    return books.write(tmp_path_factory.mktemp("restless"))


@pytest.fixture(scope="module")
def odd_root(tmp_path_factory):
    """Write two fetches plus synthetic rows with null keys or duplicate row numbers."""
    books = Books()
    for workbook_id in (1, None):
        books.fetch(ARTWORKS, january(1), sales("Ana", "Eva"), workbook_id)
        books.fetch(
            ARTWORKS, january(2), [["Ana", None], None, [], [None]], workbook_id
        )
    for sheet_name, row_num, cells in [
        (ARTWORKS.name, 7, ["Ana", None]),
        (ARTWORKS.name, 7, ["Ana", ""]),
        (ARTWORKS.name, 7, ["Luz"]),
        (ARTWORKS.name, None, ["nowhere"]),
        (None, 8, ["no sheet"]),
    ]:
        books.tables["sheet_rows"].append(
            (1, january(2), sheet_name, row_num, cells, None)
        )
    return books.write(tmp_path_factory.mktemp("odd"))


def test_history_shuffles_unchanged_rows_once(spark, steady_root, as_if_large, written):
    queries.sheet_row_history(spark, steady_root)
    assert (
        1 <= count_shuffled_rows(written("/history.parquet")) / (DAYS * ENTRIES) < 1.2
    )


def test_history_tracks_rows_across_lanes_and_months(spark, restless_root, as_if_large):
    history_df = queries.sheet_row_history(spark, restless_root)
    assert_matches_definition(history_df, restless_root, "sheet_row_history")


def test_history_merges_late_fetches_of_large_sheet(
    spark, restless_root, tmp_path, as_if_large
):
    sheet_rows_df = read_input(spark, restless_root, "sheet_rows")
    for batch_filter in ("day(run_date) % 2 = 0", "day(run_date) % 2 = 1"):
        history_df = changes.update_history(
            sheet_rows_df.filter(batch_filter), str(tmp_path)
        )
    assert_matches_definition(history_df, restless_root, "sheet_row_history")


def test_rows_are_partitioned_by_month_and_lane(spark, restless_root, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    df = read_input(spark, restless_root, "sheet_rows")
    colocated_df = changes._read_colocated_rows(
        df, grids.good_fetches(df, lane_rows=changes._REREAD_LANE_ROWS)
    )
    row_counts = [
        row[1] for row in colocated_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(row_counts) == 2 * changes._REREAD_LANE_ROWS


def test_history_handles_null_keys_and_duplicate_row_numbers(spark, odd_root):
    history_df = queries.sheet_row_history(spark, odd_root)
    assert collect_sorted(
        history_df, F.get("cells", 0), "valid_from", "valid_to", "copies"
    ) == [
        ("Ana", january(1), january(2), 1),
        ("Ana", january(2), None, 2),
        ("Eva", january(1), january(2), 1),
        ("Luz", january(2), None, 1),
    ]


def test_change_feed_shuffles_unchanged_rows_once(spark, steady_root, as_if_large):
    assert (
        1
        <= count_shuffled_rows(queries.fetch_changes(spark, steady_root))
        / (DAYS * ENTRIES)
        < 1.1
    )


def test_change_feed_tracks_rows_across_lanes_and_months(
    spark, restless_root, as_if_large
):
    changes_df = queries.fetch_changes(spark, restless_root)
    assert_matches_definition(changes_df, restless_root, "fetch_changes")


def test_change_feed_handles_null_keys_and_duplicate_row_numbers(spark, odd_root):
    changes_df = queries.fetch_changes(spark, odd_root)
    assert collect_sorted(changes_df, F.get("cells", 0), "delta") == [
        ("Ana", 1),
        ("Eva", -1),
        ("Luz", 1),
    ]
