"""Read and write ``.warc.zst`` web archives: a dictionary frame, then one frame per record."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cuadre.llm.batches import SLICE_BYTES, slice_batches
from cuadre.llm.corpus import null_to_empty
from cuadre.llm.warc_format import (
    encode_dictionary_frame,
    encode_message,
    encode_record,
    read_records,
)
from cuadre.operators.frames import broadcast_if_small
from cuadre.operators.skew import hot_key_join
from cuadre.sources.files import exists, qualified, write_text
from cuadre.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_BYTES = 64 << 10

_RECORD_SCHEMA = "path string, offset bigint, headers map<string, string>, payload binary, error string"


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 256 << 20,
    stream_above: int = 32 << 20,
) -> DataFrame:
    """Read all records from the ``*.warc.zst`` files at ``path``, decoding each file in one task.

    Returns ``path``, the frame ``offset``, ``headers`` with lowercase keys, ``payload`` (without
    HTTP headers) and ``error``. Records that are corrupt or exceed ``max_record_bytes`` have only
    ``path``, ``offset`` and ``error`` set. Empty files and directories produce no rows.

    Spark reads files of up to ``stream_above`` bytes directly. Larger files are streamed through
    Arrow's filesystem API one record at a time, to avoid loading a whole archive into memory.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    is_small = F.col("length") <= stream_above
    path_col = F.col("_metadata.file_path").alias("path")
    sources = files.where(is_small).select(path_col, "content")
    sources = sources.union(files.where(~is_small).select(path_col, F.lit(None)))
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri, content in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            with _open(uri.as_py(), content) as stream:
                for offset, headers, payload, error in read_records(
                    stream, max_record_bytes
                ):
                    rows.append((uri.as_py(), offset, headers, payload, error))
                    buffered_bytes += len(payload or b"") + 1024
                    if buffered_bytes > SLICE_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema)

    return sources.mapInArrow(decode_archives, _RECORD_SCHEMA)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: str = "1970-01-01T00:00:00Z",
    dictionary_sample_size: int = 1000,
) -> None:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest page ID is written as
    a response and the others as revisits that refer to it. Null HTML becomes an empty payload, a
    null URL becomes ``about:blank``, and control characters in URLs are percent-encoded. Duplicate
    rows are preserved, and rows without an ID are always responses. Other columns are ignored.

    The compression dictionary is trained on at most ``dictionary_sample_size`` pages and omitted
    if the sample is too small. Each task writes one archive to a hidden temporary file and then
    renames it, so a retried task overwrites its own output. ``_SUCCESS`` is written last.
    """
    spark = pages.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} already exists")
    uri = qualified(spark, output_dir)
    rows = pages.select(
        F.col("page_id").cast("bigint"), "url", null_to_empty("html").alias("text")
    )
    rows = rows.withColumns({"sha1": F.sha1("text"), "sha256": F.sha2("text", 256)})
    dictionary = _train_dictionary(rows, dictionary_sample_size, captured_at)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in slice_batches(batches) for page in batch.to_pylist())
        if (first_page := next(pages, None)) is None:
            return
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=compression_dict, write_checksum=True
        )
        filesystem, root = FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as archive:
            archive.write(dictionary and encode_dictionary_frame(dictionary))
            for page in chain([first_page], pages):
                archive.write(
                    compressor.compress(_encode_page_record(page, captured_at))
                )
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
        filesystem.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch({"name": [filename]})

    revisits = broadcast_if_small(
        _find_revisits(rows, min_revisit_bytes), max_rows=250_000
    )
    rows.join(revisits, ["page_id", "sha256"], "left").mapInArrow(
        write_partition, "name string"
    ).count()
    write_text(spark, f"{output_dir}/_SUCCESS", "")


def page_records(records: DataFrame) -> DataFrame:
    """Extract page fields from WARC records.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` and ``source_record``.
    ``source_record`` identifies the record that stores the payload: the referenced record for a
    revisit, otherwise the record itself. Any record with an error fails the job; filter those out
    first to process the valid records.
    """
    error_message = F.concat_ws(" ", "path", F.lit("at"), "offset", "error")
    validated_headers = F.when(F.isnull("error"), F.col("headers")).otherwise(
        F.raise_error(error_message)
    )
    headers = F.col("headers")
    return records.withColumn("headers", validated_headers).select(
        _extract_page_id(headers["warc-record-id"]).alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        _extract_page_id(headers["warc-refers-to"]).alias("refers_to"),
        "payload",
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "source_record"
        ),
    )


def resolve_revisits(pages: DataFrame, *columns: str) -> DataFrame:
    """Fill ``columns`` of each revisit in ``page_records`` output from the referenced response.

    Values are null if the response is missing. ``columns`` may include ``payload`` or columns
    derived from it, which are cheaper to shuffle.
    """
    pages = materialize(pages)
    responses = pages.where("record_type <> 'revisit'")
    revisits = pages.where("record_type = 'revisit'").drop(*columns)
    response_lookup = responses.select("source_record", *columns).dropDuplicates(
        ["source_record"]
    )
    resolved = hot_key_join(
        revisits, response_lookup, ["source_record"], ["page_id"], "left"
    )
    return responses.unionByName(resolved)


def _open(uri: str, content: pa.BinaryScalar) -> pa.NativeFile | io.BufferedReader:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    filesystem, path = FileSystem.from_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path), SLICE_BYTES)


def _extract_page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+):", 1).try_cast("bigint")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id``, ``sha256`` and ``refers_to`` for duplicate pages to write as revisits."""
    candidates = materialize(
        pages.where(F.octet_length("text") >= min_bytes).select("page_id", "sha256")
    )
    canonical_pages = candidates.groupBy("sha256").agg(
        F.max("page_id").alias("refers_to")
    )
    duplicates = hot_key_join(
        candidates, canonical_pages, ["sha256"], ["page_id"]
    ).where("page_id <> refers_to")
    return materialize(duplicates.distinct())


def _train_dictionary(pages: DataFrame, sample_size: int, captured_at: str) -> bytes:
    """Train a Zstandard dictionary on page prefixes, returning empty bytes if training fails.

    A dictionary helps most at the start of a record, before back-references are available.
    """
    prefix_cols = {
        "text": F.substring("text", 1, 8192),
        "url": F.substring("url", 1, 256),
    }
    sample = pages.withColumns(prefix_cols).limit(sample_size).collect()
    records = [_encode_page_record(page.asDict(), captured_at) for page in sample]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _encode_page_record(page: dict, captured_at: str) -> bytes:
    payload = page["text"].encode()
    refers_to = page.get("refers_to")
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or ""
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}:{page['sha1']}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": target_uri or "about:blank",
        "WARC-Payload-Digest": f"sha1:{page['sha1']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}:{page['sha1']}>"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    body = payload if refers_to is None else b""
    return encode_record(headers, encode_message("HTTP/1.1 200 OK", http_headers, body))
