"""Tests that tokenization and packing place each token once, in a near-minimal sequence count."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cuadre.llm import queries, tokens
from cuadre.llm.linear_grouping import plan_packing
from cuadre.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from tests.llm.support import make_documents, generate_text, sample_rows
from tests.support import sort_rows, collect_sorted


def load(filename):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def reference_pieces(rows, capacity):
    doc_ids, texts = zip(*rows)
    texts = [text or "" for text in texts]
    encodings = load(tokens.WORD_TOKENIZER).encode_batch(
        texts, add_special_tokens=False
    )
    for doc_id, encoding in zip(doc_ids, encodings):
        doc_tokens = np.array([*encoding.ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(doc_tokens), capacity)):
            piece_tokens = doc_tokens[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def count_sequences(placements, capacity):
    """Count sequences in (sequence, offset, length) placements; assert no gaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def count_planned_sequences(histogram, capacity, *options):
    placements, ranks = [], []
    for run in plan_packing(histogram, capacity, *options):
        for position, rank in enumerate(range(run.first_rank, run.end_rank)):
            sequence_index, slot_index = divmod(position, run.each)
            offset = run.offset + slot_index * run.length
            placements.append((run.first_sequence + sequence_index, offset, run.length))
            ranks.append((run.length, rank))
    assert sorted(ranks) == [
        (length, n) for length in sorted(histogram) for n in range(histogram[length])
    ]
    return count_sequences(placements, capacity)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.sampled_from([0.05, 0.2, 1 / 3, 1]),
    st.integers(1, 20),
)
def test_plan_places_every_piece_exactly_once(histogram, small_fraction, num_groups):
    count_planned_sequences(histogram, 60, small_fraction, num_groups)


def test_configuration_packing_beats_best_fit_on_worst_case_input():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_planned_sequences(histogram, 100, 1) == 1100
    assert count_planned_sequences(histogram, 100, 0.2, 5) == 900


@pytest.mark.parametrize("length", [None, 0, 61])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 60"):
        plan_packing({length: 1}, 60)


@pytest.mark.parametrize("name", [tokens.WORD_TOKENIZER, tokens.BYTE_TOKENIZER])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 20_000)
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0\u2028\u0301\0'sΣİé🙂7.,",
        "It",
        "<|endoftext|>",
        "'ll",
        "  ",
    ]
    fragments += ["<|ENDOFTEXT|>", "J\u030c", "ÑÉß", "!?", "! "]
    rng = random.Random(1)
    reference_tokenizer = load(name)
    encoder = tokens.Encoder(reference_tokenizer.to_str())
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(200)
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_sample_document_packing_is_near_optimal(spark, sample_root):
    rows = queries.packed_pieces(spark, sample_root).collect()
    expected = reference_pieces(
        sample_rows(sample_root, "documents", "doc_id", "text"), 4096
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in expected
    )
    num_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 4096
    )
    assert num_sequences <= sum(row.length for row in rows) / 4096 + 2


def test_edge_case_rows_round_trip_through_sequences(spark, as_if_large):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, generate_text(1, 5000)),
        (None, "b"),
    ]
    rows += [(6, "the same row")] * 300
    packed_df = pack_pieces(
        tokenize_pieces(make_documents(spark, rows), capacity=16), capacity=16
    )
    expected = list(reference_pieces(rows, 16))
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)
    unpacked_pieces = Counter(
        (part.doc_id, part.piece, sequence.ids[4 * part.offset :][: 4 * part.length])
        for sequence in assemble_sequences(packed_df).collect()
        for part in sequence.pieces
    )
    assert unpacked_pieces == Counter((row[0], row[1], row[4]) for row in expected)


def test_passes_through_extra_columns_without_name_conflicts(spark):
    pieces_df = spark.range(2).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "3 AS length",
        "7 AS row",
        "8 AS number",
        "9 AS offset",
    )
    assert collect_sorted(pack_pieces(pieces_df, 6)) == [
        (0, 0, 3, 7, 8, 0, 0),
        (1, 0, 3, 7, 8, 0, 3),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted(pack_pieces(tokenize_pieces(make_documents(spark, [])))) == []
