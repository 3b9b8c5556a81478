"""Near-duplicate document detection using SimHash (Charikar, 2002) and vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cuadre.llm.batches import slice_batches
from cuadre.llm.corpus import select_texts
from cuadre.llm.vantage import spanning_links
from cuadre.operators.components import connected_components
from cuadre.operators.skew import hot_key_join
from cuadre.sources.scratch import materialize

HASH_SEED = 42


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each row's full text.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half the shingles, counting duplicates, so a tie gives 0. A text shorter than
    ``shingle_words`` is treated as one shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            hashes = pa.array(
                [_compute_simhash(text, shingle_words) for text in texts], pa.int64()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": hashes})

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are connected if their fingerprints are within Hamming distance ``max_bits``, and each
    component is identified by its smallest id. Fingerprints are deduplicated before the search;
    null and blank texts all share one. Duplicate rows are preserved. A row with a null id adds no
    edges and gets its fingerprint's component, or null if there is none. Other columns are ignored,
    and empty input gives an empty result.
    """
    hashed = materialize(compute_fingerprints(docs, shingle_words))
    points = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).dropna()
    )
    roots = connected_components(spanning_links(points, max_bits), scope=[])
    components = points.join(roots, points.id == roots.node, "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id")
    )
    labelled = hot_key_join(hashed, components, ["fingerprint"], ["doc_id"], "left")
    return labelled.select("doc_id", "fingerprint", "component_id")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )
