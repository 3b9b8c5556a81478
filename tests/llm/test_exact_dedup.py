"""Tests for streaming exact deduplication with late files, restarts and digest collisions."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cuadre.llm import queries
from cuadre.llm.exact_dedup import SOURCE_SCHEMA, ExactDeduplicator, deduplicate_frame
from cuadre.sources.inputs import stream_files
from tests.llm.support import make_documents, generate_text
from tests.support import assert_matches_definition, collect_sorted

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size")


def write_input_file(directory, filename, rows, days_old=0):
    directory.mkdir(exist_ok=True)
    pq.write_table(pa.table(list(zip(*rows)), ["doc_id", "text"]), directory / filename)
    mtime = time.time() - days_old * 86_400
    os.utime(directory / filename, (mtime, mtime))


def test_sample_documents_match_reference(spark, sample_root):
    groups_df = queries.exact_duplicates(spark, sample_root)
    assert_matches_definition(groups_df, sample_root, "exact_duplicates")


def test_state_survives_restarts_and_digest_collisions_do_not_merge_groups(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "out")

    def process_available_files():
        job = ExactDeduplicator(
            spark, output_dir, digest=lambda text: F.length(text).cast("string")
        )
        job.catch_up(stream_files(spark, str(source_dir), SOURCE_SCHEMA))
        return collect_sorted(job.groups(), *RESULT_COLUMNS)

    write_input_file(
        source_dir, "first file 100%.parquet", [(5, "a b"), (6, "xy"), (7, "ab")]
    )
    assert process_available_files() == [(5, 5, 2), (6, 6, 1), (7, 5, 2)]

    write_input_file(
        source_dir,
        "late.parquet",
        [(1, "x\ty"), (2, "zz"), (7, "ab"), (9, " a b ")],
        days_old=30,
    )
    original_store = ExactDeduplicator.store
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            ExactDeduplicator, "store", lambda *args: original_store(*args) or 1 / 0
        )
        process_available_files()
    assert process_available_files() == [
        (1, 1, 2),
        (2, 2, 1),
        (5, 9, 3),
        (6, 1, 2),
        (7, 9, 3),
        (9, 9, 3),
    ]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "out/checkpoint/offsets/0").read_text()
    )


def test_handles_edge_case_rows_and_skewed_group(spark, as_if_large):
    long_text = generate_text(1, 200_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "\n\x0b"),
        (4, "a\xa0b"),
        (5, "a b"),
        (5, "a b"),
        (6, "ab "),
    ]
    edge_cases += [
        (7, long_text),
        (8, long_text + "."),
        (9, long_text + " "),
        (None, "a  b"),
    ]
    duplicates = [(doc_id, "the same") for doc_id in range(100, 700)]
    groups_df = deduplicate_frame(make_documents(spark, edge_cases + duplicates))
    assert sorted(collect_sorted(groups_df, *RESULT_COLUMNS)) == [
        *[(1, 3, 3), (2, 3, 3), (3, 3, 3), (4, 4, 1), (5, 5, 2), (6, 5, 2)],
        *[(7, 9, 2), (8, 8, 1), (9, 9, 2)],
        *[(doc_id, 100, 600) for doc_id, _ in duplicates],
    ]


def test_handles_empty_input(spark):
    assert collect_sorted(deduplicate_frame(make_documents(spark, []))) == []
