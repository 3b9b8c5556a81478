"""Corpus pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py INPUT OUTPUT

INPUT contains the tables ``documents``, ``labels`` and ``benchmark``. Each stage consumes the
output of the previous stage, and all but the last preserve the input schema.

Every stage treats null text as empty and drops rows without a ``doc_id``, since results cannot be
joined back to them. Extra columns pass through regardless of name. Empty input gives empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.corpus import deduplicate_by_doc_id, read_corpus, exclude_documents
from cuadre.llm.decontamination import find_benchmark_matches
from cuadre.llm.exact_dedup import deduplicate_frame
from cuadre.llm.packing import pack_pieces, tokenize_pieces
from cuadre.llm.quality import KEEP_THRESHOLD, score_quality
from cuadre.llm.queries import train_corpus_quality_model
from cuadre.llm.simhash import find_near_duplicates
from cuadre.session import create_session
from cuadre.sources.files import temporary_folder
from cuadre.sources.parquet import write_and_read
from cuadre.sources.scratch import scratch_folder, shared_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. Duplicate rows are kept or dropped together."""
    scores = score_quality(docs, train_corpus_quality_model(spark, sf_dir))
    return exclude_documents(docs, scores.filter(F.col("score") < KEEP_THRESHOLD))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(docs, deduplicate_frame(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of texts linked by a SimHash Hamming distance <= 3."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs, find_near_duplicates(docs).filter("doc_id <> component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Duplicate rows are kept or dropped together."""
    return exclude_documents(
        docs, find_benchmark_matches(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, checksum and position."""
    packed = pack_pieces(tokenize_pieces(docs.filter("doc_id IS NOT NULL")))
    piece_columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
    ]
    return packed.select(*piece_columns, "sequence_id", "offset", "ids")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    The final result is written to ``output_path``, after which the intermediate ones are deleted.
    """
    output_path = output_path or scratch_folder(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_folder(spark, shared_folder(spark)) as temp_dir:
        for name, stage in filter_stages:
            docs = write_and_read(stage(spark, docs, sf_dir), f"{temp_dir}/{name}")
        return write_and_read(final_stage(spark, docs, sf_dir), output_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "input", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(create_session("cuadre-corpus"), options.input, options.output)
