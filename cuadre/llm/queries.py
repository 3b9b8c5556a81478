"""Queries that run each corpus operator on a full table and report one compact row per item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm import (
    decontamination,
    exact_dedup,
    licenses,
    packing,
    pii,
    quality,
    secret_scan,
)
from cuadre.llm.corpus import read_corpus
from cuadre.llm.simhash import find_near_duplicates
from cuadre.llm.warc import page_records, read_warc, resolve_revisits, write_warc
from cuadre.sources.inputs import table_path
from cuadre.sources.scratch import scratch_folder


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    components = find_near_duplicates(read_corpus(spark, root, "documents"))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = packing.tokenize_pieces(read_corpus(spark, root, "documents"))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Report PII per document, such as email and network addresses and card and phone numbers."""
    findings = pii.find_personal_data(read_corpus(spark, root, "documents"))
    return _build_span_report(findings, pii.CORE_KINDS)


def archived_pages(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, deduplicating payloads, and list the archived records."""
    output_dir = output or scratch_folder(spark, "warc")
    write_warc(read_corpus(spark, root, "pages"), output_dir)
    metadata = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    pages = (
        page_records(read_warc(spark, output_dir))
        .withColumns(metadata)
        .drop("payload", "url")
    )
    resolved = resolve_revisits(pages, *metadata)
    return resolved.select("page_id", *metadata, "record_type", "refers_to")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a quality model trained without the 20% holdout set."""
    docs = read_corpus(spark, root, "documents")
    return quality.score_quality(docs, train_corpus_quality_model(spark, root)).select(
        "doc_id",
        quality.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_THRESHOLD).cast("int").alias("predicted"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Flag documents containing copied or re-parameterised benchmark items and list the matches."""
    docs, benchmark = (
        read_corpus(spark, root, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Report passwords, access keys, long hex strings and random-looking tokens per document."""
    docs = read_corpus(spark, root, "documents")
    model = secret_scan.train_randomness_model(secret_scan.bootstrap_samples(docs))
    fixed_kinds = [kind for kind in secret_scan.PATTERNS if kind != secret_scan.RANDOM]
    return _build_span_report(secret_scan.find_secrets(docs, model), fixed_kinds)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Return the licences declared in each document."""
    return licenses.scan_licenses(read_corpus(spark, root, "documents"))


def exact_duplicates(
    spark: SparkSession, root: str, output: str | None = None
) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    groups = exact_dedup.deduplicate_files(spark, table_path(root, "documents"), output)
    return groups.withColumnRenamed("digest", "text_sha256")


def train_corpus_quality_model(spark: SparkSession, root: str) -> quality.QualityModel:
    """Train a quality model on the labelled documents outside the holdout set."""
    labels = read_corpus(spark, root, "labels").filter(~quality.is_held_out())
    return quality.train_quality_model(read_corpus(spark, root, "documents"), labels)


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarise each document's spans.

    Returns a count per base kind, a digest of those spans, and all spans as ``kind:start:end,...``.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
