"""Text quality classifier using logistic regression over hashed word n-grams.

Each word is featurised twice, by its text and by its shape: the character classes it contains, and
whether it repeats the previous word. Shape features let the model detect all-caps text, symbol
noise, menus and repetition in unseen words. A feature's value is its n-gram's relative frequency.

Training uses FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013). Shards are trained in
parallel, and their weights are averaged in proportion to each shard's exposure to the feature.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.batches import slice_batches, split_words
from cuadre.llm.corpus import select_texts
from cuadre.sources.scratch import materialize

KEEP_THRESHOLD = 0.3

_CHARACTER_KINDS = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Hashes n-grams of up to ``ngram_words`` words into ``2 ** bits`` features, plus a bias."""

    ngram_words: int = 2
    bits: int = 18

    @property
    def bias(self) -> int:
        return 1 << self.bits

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix of feature indices and the word offsets of each text.

        The matrix has one row per feature type and one column for the n-grams ending at each word.
        """
        vocabulary, codes, offsets = split_words(texts)
        hashes = pd.util.hash_array(
            vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )
        is_repeat = codes == np.roll(codes, 1)
        is_repeat[offsets[:-1]] = False
        rows = []
        for word_hashes in (hashes[codes], _shapes(vocabulary)[codes] + is_repeat):
            ngram_hashes = np.zeros_like(word_hashes)
            for length in range(self.ngram_words):
                prefix_hashes = np.roll(ngram_hashes, 1)
                prefix_hashes[offsets[:-1]] = length
                ngram_hashes = (prefix_hashes ^ word_hashes) * _HASH_MULTIPLIER
                rows.append(
                    (ngram_hashes >> np.uint64(64 - self.bits)).astype(np.int32)
                )
        return np.array(rows), offsets


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with a per-feature learning rate of ``alpha / (beta + sqrt(n))``."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.05
    updates: int = 4_000

    def learn(self, examples: list[tuple], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Train on (features, values, label) tuples and return the accumulators ``z`` and ``n``.

        Runs enough full epochs to reach ``updates`` steps, so smaller datasets get more epochs.
        """
        z, n = np.zeros(size), np.zeros(size)
        for features, values, label in examples * math.ceil(
            self.updates / len(examples)
        ):
            old_n = n[features]
            weights = self.weights(z[features], old_n)
            gradient = (_sigmoid(weights @ values) - label) * values
            n[features] = new_n = old_n + gradient**2
            z[features] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )
        return z, n

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights, which are exactly 0 wherever ``abs(z) <= l1``."""
        thresholded = z - z.clip(-self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class QualityModel:
    features: HashedNgramFeatures
    weights: np.ndarray


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    ftrl: Ftrl = Ftrl(),
    max_examples: int = 20_000,
    shard_examples: int = 1_000,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) on at most ``max_examples`` documents.

    Documents are sampled by id hash, so the model does not depend on partitioning. Label rows with
    a null are skipped and duplicate labels are averaged. With no examples, every text scores 0.5.
    """
    sampled_labels = materialize(
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    n_shards = max(1, math.ceil(sampled_labels.count() / shard_examples))

    def train_shard(shard: pa.Table) -> pa.Table:
        examples = []
        for batch in slice_batches(shard.sort_by("draw").to_batches()):
            indices, offsets = features.of(batch["text"])
            for (start, end), label in zip(
                pairwise(offsets), batch["label"].to_numpy()
            ):
                doc_indices, counts = np.unique(
                    indices[:, start:end], return_counts=True
                )
                values = np.append(counts / (end - start), 1)
                examples.append((np.append(doc_indices, features.bias), values, label))
        z, n = ftrl.learn(examples, features.bias + 1)
        (nonzero,) = np.nonzero(ftrl.weights(z, n))
        return pa.table(
            {"feature": nonzero, "z": z[nonzero], "root_n": np.sqrt(n[nonzero])}
        )

    merged = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        .dropDuplicates(["doc_id"])
        .groupBy("shard")
        .applyInArrow(train_shard, "feature bigint, z double, root_n double")
        .groupBy("feature")
        .agg(
            (F.sum("z") / n_shards).alias("z"),
            ((F.sum("root_n") / n_shards) ** 2).alias("n"),
        )
        .toArrow()
    )
    nonzero, z, n = (column.to_numpy() for column in merged.columns)
    weights = np.zeros(features.bias + 1)
    weights[nonzero] = ftrl.weights(z, n)
    return QualityModel(features, weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1 given only the row's full text.

    Null and blank texts are scored as one empty word. Duplicate rows and null ids are preserved,
    other columns are ignored, and no shuffle is needed. The broadcast model has a fixed size.
    """
    features = model.features
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            indices, offsets = features.of(batch["text"])
            totals = np.add.reduceat(
                sum(weights.value[row] for row in indices), offsets[:-1]
            )
            margins = totals / np.diff(offsets) + weights.value[features.bias]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": _sigmoid(margins)}
            )

    return select_texts(docs).mapInArrow(score_batches, "doc_id bigint, score double")


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash the set of character classes in each word. Each punctuation mark is its own class."""
    class_masks = np.ones(256, np.uint64)
    for bit, characters in enumerate([*_CHARACTER_KINDS, *string.punctuation], start=1):
        class_masks[list(characters.encode())] = 1 << bit
    _, offsets_buffer, data = vocabulary.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(vocabulary) + 1)
    masks = np.append(
        class_masks[np.frombuffer(data, np.uint8, offsets[-1])], np.uint64(0)
    )
    return pd.util.hash_array(
        np.bitwise_or.reduceat(masks, offsets[:-1]) * (np.diff(offsets) > 0)
    )
