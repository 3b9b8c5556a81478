"""Tests for input readers and the recovery of tables and releases from failed writes."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cuadre.catalog import ARTWORKS
from cuadre.ingest.exports import parse_exports
from cuadre.sources import files, inputs, open_tables
from cuadre.sources.open_tables import refresh_open_table
from cuadre.sources.scratch import shared_folder
from cuadre.sources.tables import BucketedTable, DailyTable, KeyedTable, Table
from cuadre.staging.sheets import stage
from tests.books import january
from tests.support import collect_sorted


def inject_failure(df):
    return df.filter(F.raise_error("the disk is full").isNull())


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_raw_columns_resolve_by_name_or_header_in_any_order(spark):
    columns = [
        "extra",
        "Precio ($)",
        "row_num",
        "Notas",
        "estilo",
        "cuadro",
        "fecha",
        "Nombre",
    ]
    raw_df = spark.createDataFrame([(1, *columns)], ["workbook_id", *columns])
    assert collect_sorted(inputs.select_raw_columns(raw_df, ARTWORKS)) == [
        (1, "row_num", "Nombre", "fecha", "cuadro", "Precio ($)", "estilo", "Notas")
    ]
    with pytest.raises(inputs.MissingColumnsError, match="arte lacks fecha, precio"):
        inputs.select_raw_columns(raw_df.drop("Precio ($)", "fecha"), ARTWORKS)


def test_single_workbook_files_can_be_staged(spark, tmp_path):
    cells = [
        ["Ana", ""],
        ["5/3/2024", ""],
        ["Faro", ""],
        ["45,000", "9"],
        ["", ""],
        ["", "TOTAL"],
    ]
    pq.write_table(pa.table(cells, names=ARTWORKS.headers), tmp_path / "arte.parquet")
    raw_tables = inputs.read_single_workbook(spark, str(tmp_path), 42, [ARTWORKS])
    assert collect_sorted(stage(raw_tables[ARTWORKS], ARTWORKS)) == [
        (42, 7, "Ana", date(2024, 3, 5), "Faro", 45000.0, "", "")
    ]


def test_json_lines_are_read_as_exports(spark, tmp_path):
    valid_line = json.dumps({"workbook_id": 4, "sheet_name": "Arte", "values": [["a"]]})
    # The last line is intentionally truncated.
    (tmp_path / "delivery.jsonl").write_text(
        f"{valid_line}\n{valid_line}\n{valid_line[:9]}\n"
    )
    exports_df = inputs.read_export_lines(spark, str(tmp_path))
    assert (
        ", ".join(map(" ".join, exports_df.dtypes)) == inputs.SCHEMAS["sheet_exports"]
    )
    assert collect_sorted(
        parse_exports(exports_df), "workbook_id", "grid", "fault"
    ) == [
        (-1, None, "malformed"),
        (4, [["a"]], None),
    ]


def test_overwrite_replaces_all_partitions_without_deleting_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["year"])
    table.overwrite(
        spark.createDataFrame([(24, "a"), (2024, "b")], "year int, value string")
    )
    previous_df = table.read()
    previous_files = list_parquet_files(tmp_path)
    table.overwrite(spark.createDataFrame([(None, "c")], "year int, value string"))
    assert collect_sorted(table.read()) == [(None, "c")]
    assert table.read().dtypes == [("year", "int"), ("value", "string")]
    assert previous_df.count() == 2 and previous_files < list_parquet_files(tmp_path)
    assert collect_sorted(spark.read.parquet(*table.current_paths()), "value") == [
        ("c",)
    ]
    assert list_parquet_files(*table.superseded_paths()) == previous_files


def test_small_batch_reads_and_compacts_only_matching_bucket(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), ["id"], buckets=4, compact_after=2)
    table.overwrite(spark.range(40).withColumn("value", F.lit(0)))
    initial_paths = set(table.current_paths())
    key_df = spark.range(7, 8)
    for value in (1, 2):
        table.upsert(key_df.withColumn("value", F.lit(value)))
        matched_df = table.read(matching=key_df)
        assert collect_sorted(matched_df) == [(7, value)]
        assert len({Path(path).parent.name for path in matched_df.inputFiles()}) == 1
    assert (
        len(table.current_paths()) == 4
        and len(initial_paths - set(table.current_paths())) == 1
    )
    assert dict(table.read().collect()) == {**dict.fromkeys(range(40), 0), 7: 2}
    with pytest.raises(ValueError, match="bucket_of_8"):
        BucketedTable(spark, str(tmp_path), ["id"], buckets=8).read(matching=key_df)


def test_open_table_replaces_only_changed_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def refresh(*rows):
        df = spark.createDataFrame(rows, "year int, a string, b string")
        return dict(
            collect_sorted(
                refresh_open_table(df, str(path), ["year"]), "year", "action"
            )
        )

    path = tmp_path / "mart"
    unchanged_row = (1, "same", None)
    refresh(unchanged_row, (2, "moves", None), (3, "goes", None), (None, "once", None))
    unchanged_files = list_parquet_files(path / "year=1")
    new_rows = [
        unchanged_row,
        (2, None, "moves"),
        (4, "comes", None),
        *[(None, "once", None)] * 2,
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(open_tables, "move", lambda *args: files.move(*args) or 1 / 0)
        refresh(*new_rows)
    refresh(*new_rows)
    assert collect_sorted(spark.read.parquet(str(path)), "year", "a", "b") == new_rows
    assert list_parquet_files(path / "year=1") == unchanged_files
    assert refresh(*new_rows) == dict.fromkeys([1, 2, 4, None], "kept")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(spark.range(3))
    for write in (table.overwrite, table.upsert):
        with pytest.raises(Exception, match="the disk is full"):
            write(inject_failure(spark.range(9)))
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted(table.read()) == [(0,), (1,)]
    with pytest.raises(ValueError, match="checkpoint"):
        table.append(spark.range(9), batch_id=0)


def test_stream_input_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="arte.parquet"):
        inputs.stream_input(spark, str(tmp_path), "arte")


def test_daily_partitions_are_replaced_and_read_independently(spark, tmp_path):
    def make_daily_df(*rows):
        return spark.createDataFrame(
            [(january(d), v) for d, v in rows], "run_date date, value int"
        )

    table = DailyTable(spark, str(tmp_path))
    table.replace_days(make_daily_df((1, 1), (2, 2), (3, 3)))
    table.replace_days(make_daily_df((2, 20)), [january(3)])
    assert collect_sorted(table.read(), "value") == [(1,), (20,)]
    assert table.days() == {january(1), january(2)}
    assert all(
        "run_date=2026-01-02" in path
        for path in table.read_days([january(2)]).inputFiles()
    )
    assert table.read_days([january(9)]).collect() == []


def test_compaction_preserves_rows_and_last_batch_id(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path))
    for batch_id in range(3):
        table.append(spark.range(1).withColumn("run_date", F.lit(january(1))), batch_id)
    table.compact()
    assert table.read().count() == 3 and table.has_batch(2)
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 1


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    expected = {}
    for batch_id in range(7):
        changes = [
            (None, batch_id, False),
            (batch_id, 0, False),
            (batch_id - 2, None, True),
        ]
        changes_df = spark.createDataFrame(
            changes, "key int, value int, is_deleted boolean"
        )
        table.upsert(changes_df, batch_id)
        expected |= {None: batch_id, batch_id: 0}
        expected.pop(batch_id - 2, None)
        assert dict(collect_sorted(table.read())) == expected
        assert table.has_batch(batch_id)
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 1


def test_marker_files_are_overwritten_on_each_file_system_type(
    spark, tmp_path, monkeypatch
):
    marker_path = str(tmp_path / "marker.txt")
    assert files.read_text(spark, marker_path) is None
    for text in ("año", "más"):
        files.write_text(spark, marker_path, text)
        assert files.read_text(spark, marker_path) == text

    (tmp_path / "draft").write_text("renamed")
    fs, target = files._resolve_hadoop_path(spark, marker_path)
    files._rename_with_overwrite(
        spark, fs, files._resolve_hadoop_path(spark, str(tmp_path / "draft"))[1], target
    )
    assert files.read_text(spark, marker_path) == "renamed"

    monkeypatch.setattr(files, "_OBJECT_STORES", {"file"})
    files.write_text(spark, marker_path, "uploaded")
    assert files.read_text(spark, marker_path) == "uploaded"
    assert files.list_names(spark, str(tmp_path)) == ["marker.txt"]


def fake_session(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda directory: setattr(context, "folder", directory)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert shared_folder(session) == session.sparkContext.folder == "hdfs:///shared"


def test_shared_folder_falls_back_to_local_dir_only_in_local_mode():
    assert Path(shared_folder(fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_session("yarn", {}))
