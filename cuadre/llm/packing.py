"""Pack tokenized documents into training sequences, splitting only those over the capacity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.batches import slice_batches
from cuadre.llm.corpus import select_texts
from cuadre.llm.linear_grouping import PieceRange, plan_packing
from cuadre.llm.tokens import ENCODE_BYTES, WORD_TOKENIZER, broadcast_encoder
from cuadre.operators.running import running_totals
from cuadre.sources.scratch import materialize_wide

CAPACITY = 4096
END_ID = 1


def tokenize_pieces(
    docs: DataFrame,
    tokenizer: str = WORD_TOKENIZER,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length``
    and ``ids``, encoded as little-endian 32-bit integers. A null or blank text produces one piece
    containing only ``end_id``. Duplicate rows and rows with a null id are processed normally, and
    other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODE_BYTES):
            encoded = encoder.value.encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            token_ids = np.insert(
                encoded.values.to_numpy(), offsets[1:], end_id
            ).astype("<u4")
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = (
                np.arange(len(row_indices))
                - (np.cumsum(piece_counts) - piece_counts)[row_indices]
            )
            lengths = np.minimum(
                capacity, token_counts[row_indices] - piece_indices * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": [
                        piece_tokens.tobytes()
                        for piece_tokens in np.split(token_ids, np.cumsum(lengths)[:-1])
                    ],
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_texts(docs).mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    small_piece_ratio: float = 1 / 3,
    max_groups: int = 256,
) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to rows that have a ``length``.

    Spark computes a length histogram with at most ``capacity`` entries, ``plan_packing`` turns it
    into piece ranges, and each piece is joined to its range by its rank among pieces of the same
    length. Ranking is distributed over range partitions to handle skewed lengths. Ties are broken
    by ``doc_id`` and ``piece``. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    all other columns are preserved.
    """
    row_struct = F.struct(*pieces.drop("sequence_id", "offset").columns).alias("row")
    materialized_df = materialize_wide(
        pieces.select(row_struct, F.monotonically_increasing_id().alias("number"))
    )
    metadata_df = materialized_df.select(
        "number", "row.length", "row.doc_id", "row.piece", F.lit(1).alias("one")
    )
    histogram = dict(
        metadata_df.groupBy("length").count().limit(capacity + 1).collect()
    )
    piece_ranges = np.array(
        plan_packing(histogram, capacity, small_piece_ratio, max_groups), np.int64
    )
    plan = pa.table(
        list(piece_ranges.reshape(-1, len(PieceRange._fields)).T), PieceRange._fields
    )

    assignments_df = (
        running_totals(metadata_df, ["length"], ["doc_id", "piece", "number"], ["one"])
        .join(F.broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
        .filter("running_one > first_rank AND running_one <= end_rank")
        .withColumn("place", F.expr("running_one - 1 - first_rank"))
        .selectExpr(
            "number",
            "first_sequence + place DIV each AS sequence_id",
            "offset + place % each * length AS offset",
        )
    )
    return materialized_df.join(assignments_df, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and metadata for its ``pieces``."""
    metadata_columns = ["offset", "length", "doc_id", "piece"]
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct(*metadata_columns, "ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )
