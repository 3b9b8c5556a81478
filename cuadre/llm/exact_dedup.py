"""Streaming exact deduplication of documents.

The state store, which is disk-backed and never expires, maps each digest to the first document seen
with it and to that document's locator (file and row index). A later document with the same digest
is a candidate duplicate: both texts are fetched by locator and compared in full, so a hash
collision can never merge different texts. Text is never stored in the state, and is compared only
for candidate duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.corpus import null_to_empty, select_texts
from cuadre.operators.frames import broadcast_if_small
from cuadre.operators.skew import hot_key_join
from cuadre.sources.files import temporary_folder
from cuadre.sources.inputs import stream_files
from cuadre.sources.parquet import write_parquet
from cuadre.sources.scratch import materialize, scratch_folder, shared_folder
from cuadre.sources.tables import Table
from cuadre.streaming.jobs import StreamJob

SOURCE_SCHEMA = "doc_id bigint, text string"

_DUPLICATE_GROUP_KEY = ["digest", "first_id", "collision"]


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


class ExactDeduplicator(StreamJob):
    """Streaming job that records each document with the first one seen with the same content.

    Texts are compared with ASCII whitespace removed, and null is treated as empty. Redelivered rows
    (same id and content) count once. Rows with a null id are dropped, and other columns are
    ignored. Source files must not change, because the state references their rows.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        super().__init__(root, Table(spark, f"{root}/table"))
        self.digest = digest

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Keep the first occurrence of each digest (null ``member``) and of each document.

        Partial aggregation runs before the shuffle, so a task emits one digest-level row however
        many copies it reads. Document-level rows are emitted only if they are new in this batch.
        Spark checkpoints a batch's timestamp before running it, so replays produce the same rows.
        """
        occurrence = F.struct(
            F.current_timestamp().alias("batch_time"),
            "doc_id",
            (-F.length(null_to_empty("text"))).alias("minus_chars"),
            _row_locator(),
        )
        return (
            stream.filter("doc_id IS NOT NULL")
            .select(
                self.digest(_normalized_content()).alias("digest"),
                occurrence.alias("sighting"),
            )
            .withColumn("member", F.explode(F.array(F.lit(None), "sighting.doc_id")))
            .groupBy("digest", "member")
            .agg(F.min("sighting").alias("first"))
            .filter(
                F.isnull("member")
                | (F.col("first.batch_time") == F.current_timestamp())
            )
            .select(
                "digest", "member", "first.doc_id", "first.minus_chars", "first.locator"
            )
        )

    def store(self, batch: DataFrame, batch_id: int | None) -> None:
        # Evaluate the batch even if it was already written, or its state will not be committed.
        state_updates = materialize(batch)
        if self.table.has_batch(batch_id):
            return
        first_docs = state_updates.filter("member IS NULL").selectExpr(
            "digest", "doc_id AS first_id", "locator AS first_locator"
        )
        new_docs = state_updates.filter("member IS NOT NULL")
        new_docs = materialize(
            hot_key_join(new_docs, first_docs, ["digest"], ["doc_id"])
        )
        original_docs = new_docs.filter("doc_id = first_id").withColumn(
            "collision", F.lit("")
        )
        output_df = original_docs.unionByName(
            _detect_hash_collisions(new_docs.filter("doc_id <> first_id"))
        )
        self.table.append(
            output_df.selectExpr(
                "doc_id", "-minus_chars AS chars", *_DUPLICATE_GROUP_KEY
            ),
            batch_id,
        )

    def groups(self) -> DataFrame:
        """Return the duplicate group of every document processed so far.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Each group
        keeps the document with the longest original text, breaking ties by smallest id.
        """
        members = self.table.read()
        group_summaries = members.groupBy(*_DUPLICATE_GROUP_KEY).agg(
            F.min_by("doc_id", F.struct(-F.col("chars"), "doc_id")).alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        return hot_key_join(
            members, group_summaries, _DUPLICATE_GROUP_KEY, ["doc_id"]
        ).selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
        )


def deduplicate_files(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    files_per_batch: int = 250_000,
) -> DataFrame:
    """Incrementally deduplicate the Parquet files at ``input_path`` and return all ``groups``.

    Files already processed into ``output_path`` are not ingested again. Each batch rereads the
    earlier files referenced by its candidate duplicates, so prefer a few large batches for a
    backlog.
    """
    job = ExactDeduplicator(spark, output_path or scratch_folder(spark, "exact-dedup"))
    job.catch_up(stream_files(spark, input_path, SOURCE_SCHEMA, files_per_batch))
    return job.groups()


def deduplicate_frame(docs: DataFrame) -> DataFrame:
    """Return a DataFrame's duplicate ``groups``, staging its texts only while the stream runs."""
    spark = docs.sparkSession
    with temporary_folder(spark, shared_folder(spark)) as staging_dir:
        write_parquet(select_texts(docs), f"{staging_dir}/texts")
        return deduplicate_files(spark, f"{staging_dir}/texts")


def _normalized_content() -> Column:
    return F.regexp_replace(null_to_empty("text"), r"[\x20\x09-\x0D]+", "")


def _row_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _detect_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Compare each candidate with the first document with its digest and add ``collision``.

    The value is empty if the contents match, and otherwise a space plus the candidate's content.
    """
    contents = _fetch_source_content(
        candidates.select(
            F.explode(F.array("locator", "first_locator")).alias("locator")
        )
    )
    first_contents = contents.toDF("first_locator", "first_content")
    with_first_content = hot_key_join(
        candidates, first_contents, ["first_locator"], ["doc_id"], "left"
    )
    content_pairs = with_first_content.join(contents, "locator", "left")
    collision = (
        F.when(F.expr("content = first_content"), "")
        .when(F.expr("content <> first_content"), F.concat(F.lit(" "), "content"))
        .otherwise(F.raise_error("a source file changed after it was deduplicated"))
    )
    return content_pairs.select(*candidates.columns, collision.alias("collision"))


def _fetch_source_content(locators: DataFrame) -> DataFrame:
    """Read ``locator`` and ``content`` for the given rows, opening only files that contain them."""
    files = locators.select("locator.file").distinct().collect()
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(row.file)) for row in files
    ]
    locator_hashes = materialize(
        locators.select(F.xxhash64("locator").alias("wanted")).distinct()
    )
    return materialize(
        locators.sparkSession.read.schema(SOURCE_SCHEMA)
        .parquet(*escaped_paths)
        .select(_row_locator(), "text")
        .join(
            broadcast_if_small(locator_hashes),
            F.xxhash64("locator") == F.col("wanted"),
            "left_semi",
        )
        .select("locator", _normalized_content().alias("content"))
    )
