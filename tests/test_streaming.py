"""Tests for streaming jobs with late data, multiple micro-batches and injected failures."""

import os
import time
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from cuadre.catalog import ARTWORKS, SALE_SHEETS
from cuadre.registry import QUERIES
from cuadre.sources import tables
from cuadre.sources.inputs import SCHEMAS
from cuadre.streaming import queries
from cuadre.streaming.sheets import CurrentWorksheets
from tests.support import collect_sorted

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]


@pytest.fixture
def run_with_stops(spark, monkeypatch):
    """Return a runner that fails a job after each table's first commit and retries to success."""
    original_write_text = tables.write_text

    def run(query, root, output_path):
        committed_paths = set()

        def commit_then_fail(session, path, text):
            original_write_text(session, path, text)
            if path not in committed_paths:
                committed_paths.add(path)
                raise RuntimeError("stopped by the test")

        monkeypatch.setattr(tables, "write_text", commit_then_fail)
        for retry_count in count():
            try:
                result_df = query(spark, root, output_path)
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
            else:
                assert retry_count > 0
                return result_df

    return run


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_output_is_empty_without_input_files(spark, tmp_path, name):
    for table_name in SCHEMAS:
        (tmp_path / f"{table_name}.parquet").mkdir()
    assert QUERIES[name](spark, str(tmp_path)).collect() == []


def test_upsert_ignores_stale_export_and_quarantines_invalid_export_once(
    spark, books, run_with_stops, tmp_path
):
    books.export({"sheet_name": "Arte", "values": [["new"]]}, hour=2)
    books.export({"sheet_name": "Arte", "values": [["old"]]}, hour=1)
    books.export(None, hour=3)
    output = str(tmp_path / "out")
    for part in range(2):
        run_with_stops(
            queries.stream_export_upsert, books.write(tmp_path / "in", part, 2), output
        )
    job = CurrentWorksheets(spark, output)
    assert collect_sorted(job.table.read(), "grid") == [([["new"]],)]
    assert collect_sorted(job.quarantine.read(), "export_id") == [(3,)]
