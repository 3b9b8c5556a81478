"""Tests for the quality classifier. Low-quality examples are deliberately corrupted."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cuadre.llm import queries
from cuadre.llm.quality import (
    HashedNgramFeatures,
    Ftrl,
    score_quality,
    train_quality_model,
)
from tests.llm.support import make_documents, generate_text, sample_rows
from tests.support import collect_sorted

LABEL_SCHEMA = "doc_id long, quality int"


def test_ftrl_step_matches_published_update_rule():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=2, updates=1)
    z, n = ftrl.learn([(np.array([0, 1]), np.array([2.0, 0.1]), 1)], size=3)
    assert z == pytest.approx([-1, -0.05, 0]) and n == pytest.approx([1, 0.0025, 0])
    assert ftrl.weights(z, n) == pytest.approx([0.9 / ((1 + 1) / 0.5 + 2), 0, 0])


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a a B!", "", "B! c", "c", " é  é "]
    featurizer = HashedNgramFeatures(ngram_words=3)
    batch_features, offsets = featurizer.of(pa.array(texts))
    for i, text in enumerate(texts):
        text_features = featurizer.of(pa.array([text]))[0]
        assert np.array_equal(
            batch_features[:, offsets[i] : offsets[i + 1]], text_features
        )


def test_held_out_accuracy(spark, sample_root):
    labels = dict(sample_rows(sample_root, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_root).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in held_out) >= 0.9 * len(held_out) > 0
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def train_weights(data_dir, held_out_label):
        make_documents(spark, map(generate_text, range(40))).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        spark.range(40).selectExpr(
            "id AS doc_id",
            f"if(crc32(string(id)) % 5 = 0, {held_out_label}, id % 2) AS quality",
        ).write.parquet(f"{data_dir}/labels.parquet")
        return queries.train_corpus_quality_model(spark, str(data_dir)).weights

    assert np.array_equal(
        train_weights(tmp_path / "a", 0), train_weights(tmp_path / "b", 1)
    )


def test_sharded_training_handles_edge_cases_and_generalizes_to_unseen_words(spark):
    def repeat_words(text):
        return " ".join(word for word in text.split() for _ in range(5))

    texts = [
        generate_text(n) if n % 2 else repeat_words(generate_text(n))
        for n in range(200)
    ] + [None, ""]
    labels = [(n, n % 2) for n in range(202)] + [(1, 1), (None, 0), (3, None), (999, 1)]
    model = train_quality_model(
        make_documents(spark, texts),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        shard_examples=60,
    )
    unseen_text = "quite new words make up this sentence"
    rows = [
        (1, unseen_text),
        (1, unseen_text),
        (2, repeat_words(unseen_text)),
        (3, generate_text(0, 300_000)),
        (None, unseen_text),
    ]
    scores = collect_sorted(
        score_quality(make_documents(spark, [*rows, (4, None), (5, " ")]), model)
    )
    assert [doc_id for doc_id, _ in scores] == [1, 1, 2, 3, 4, 5, None]
    scores_by_doc = dict(scores)
    assert (
        scores_by_doc[2] < 0.3 < min(scores_by_doc[1], scores_by_doc[3])
        and scores_by_doc[None] == scores_by_doc[1]
    )
    assert math.isfinite(scores_by_doc[4]) and scores_by_doc[4] == scores_by_doc[5]


def test_handles_empty_input(spark):
    model = train_quality_model(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert collect_sorted(
        score_quality(make_documents(spark, ["anything"]), model)
    ) == [(0, 0.5)]
    assert collect_sorted(score_quality(make_documents(spark, []), model)) == []
