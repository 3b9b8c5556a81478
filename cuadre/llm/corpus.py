"""Corpus table schemas and helpers for reading, filtering and deduplicating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.operators.frames import broadcast_if_small, top_n_per_group
from cuadre.sources.inputs import table_path
from cuadre.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MIN_TASK_BYTES = 1 << 20


def read_corpus(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema, repartitioning it if it is one large row group."""
    return _repartition_single_row_group(
        spark.read.schema(SCHEMAS[table_name]).parquet(table_path(root, table_name))
    )


def null_to_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``.

    Operators call this first to avoid name collisions with other input columns.
    """
    return docs.select(F.col("doc_id").cast("bigint"), null_to_empty("text"))


def exclude_documents(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``rejected_docs``, with all columns.

    Rows with a null id are also dropped, since they cannot be joined to an operator's results.
    """
    rejected_ids = broadcast_if_small(materialize(rejected_docs.select("doc_id")))
    return (
        docs.filter("doc_id IS NOT NULL")
        .join(rejected_ids, "doc_id", "left_anti")
        .select(docs["*"])
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the longest text per ``doc_id``. Only duplicated ids' rows are shuffled."""
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    duplicate_docs = docs.join(duplicate_ids, "doc_id", "left_semi").select(
        F.struct("*").alias("row")
    )
    order_by = [F.desc(F.length("row.text")), "row.text"]
    longest_docs = top_n_per_group(
        duplicate_docs, ["row.doc_id"], order_by, 1, "rank"
    ).select("row.*")
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .select(docs["*"])
        .unionByName(longest_docs)
    )


def _repartition_single_row_group(df: DataFrame) -> DataFrame:
    """Repartition a single-file table that spans several splits but has all its rows in one.

    Spark cannot split a Parquet row group. The check reads no data columns, and other tables are
    returned unchanged, so at most one row group is ever shuffled.
    """
    if len(df.inputFiles()) != 1:
        return df
    split_cols = [
        f"_metadata.file_{field}" for field in ("block_start", "block_length", "size")
    ]
    nonempty_splits = df.select(*split_cols).distinct().take(2)
    if (
        len(nonempty_splits) != 1
        or nonempty_splits[0].file_block_length == nonempty_splits[0].file_size
    ):
        return df
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        min(shuffle_partitions, nonempty_splits[0].file_size // _MIN_TASK_BYTES + 1)
    )
