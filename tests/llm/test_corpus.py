"""Tests for reading corpus tables with different Parquet row group sizes."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cuadre.llm.corpus import read_corpus
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("rows", "group_rows", "is_shuffled", "tasks"),
    [
        (1_000, 1_000, True, 4),
        (1_000, 50, False, 4),
        (10, 10, False, 1),
        (0, 10, False, 0),
    ],
)
def test_repartitions_only_a_single_large_row_group(
    spark, configure, tmp_path, rows, group_rows, is_shuffled, tasks
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    texts = [random.Random(seed).randbytes(2_000).hex() for seed in range(rows)]
    columns = {
        "doc_id": pa.array(range(rows), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    path = tmp_path / "documents.parquet"
    pq.write_table(
        pa.table(columns), path, row_group_size=group_rows, compression="none"
    )
    docs_df = read_corpus(spark, str(tmp_path), "documents")
    actual_rows = sorted(
        docs_df.selectExpr("doc_id", "text", "spark_partition_id() AS task").collect()
    )
    assert [row.text for row in actual_rows] == texts
    assert (
        "Exchange" in get_physical_plan(docs_df),
        len({row.task for row in actual_rows}),
    ) == (is_shuffled, tasks)
