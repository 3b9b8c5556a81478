"""Shared helpers for Python tasks: Arrow text batches and broadcast variables."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    For text ``i``, ``codes[bounds[i]:bounds[i + 1]]`` holds its words' indices in ``vocabulary``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``text`` to limit memory usage."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(byte_lengths) - byte_lengths) // target_bytes, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode. A blank text yields a single empty word."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = word_lists.flatten().dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definitions, which standard pickle only references."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)
