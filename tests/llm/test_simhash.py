"""Tests for SimHash connected components and vantage-point search against brute-force results."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from cuadre.llm import queries
from cuadre.llm.simhash import find_near_duplicates
from cuadre.llm.vantage import find_close_pairs, spanning_links
from tests.llm.support import make_documents, generate_text, sample_rows
from tests.support import collect_sorted


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def brute_force_close_pairs(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    within_radius = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1
    )
    return set(map(tuple, np.argwhere(within_radius).tolist()))


def reference_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def values():
    """Return random fingerprints, neighbors within and beyond the radius, a chain and two clusters."""
    rng = random.Random(1)

    def flip_random_bits(value, count, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    random_points = [rng.getrandbits(64) for _ in range(1500)]
    neighbors = [flip_random_bits(value, rng.randint(1, 6)) for value in random_points]
    chain = [(1 << length) - 1 for length in range(0, 65, 3)]
    dense_cluster = [
        flip_random_bits(random_points[0], rng.randint(1, 5)) for _ in range(600)
    ]
    shared_prefix_cluster = [
        flip_random_bits(random_points[1], rng.randint(1, 9), range(32))
        for _ in range(700)
    ]
    return list(
        dict.fromkeys(
            random_points + neighbors + chain + dense_cluster + shared_prefix_cluster
        )
    )


def make_points_df(spark, values):
    fingerprints = np.array(values, np.uint64).view(np.int64)
    return spark.createDataFrame(
        pa.table({"id": range(len(values)), "fingerprint": fingerprints})
    )


@pytest.mark.parametrize(
    ("radius", "max_sample"), [(3, 10_000), (3, 1), (1, 500), (6, 500)]
)
def test_close_pairs_match_brute_force(spark, values, radius, max_sample):
    pairs_df = find_close_pairs(make_points_df(spark, values), radius, max_sample)
    assert sorted(map(tuple, pairs_df.collect())) == sorted(
        brute_force_close_pairs(values, radius)
    )


def test_spanning_links_preserve_connected_components(spark, values):
    edges = spanning_links(make_points_df(spark, values), 3).collect()
    assert reference_components(len(values), edges) == reference_components(
        len(values), brute_force_close_pairs(values, 3)
    )


def test_dense_cluster_produces_few_edges(spark):
    hamming_ball = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(24), n)
    ]
    edges = spanning_links(make_points_df(spark, hamming_ball), 3).collect()
    assert set(reference_components(len(hamming_ball), edges)) == {0}
    assert len(edges) < len(brute_force_close_pairs(hamming_ball, 3)) / 10


def test_sample_document_components_match_reference(spark, sample_root):
    doc_ids, texts = zip(
        *sorted(sample_rows(sample_root, "documents", "doc_id", "text"))
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    labels = reference_components(
        len(doc_ids), brute_force_close_pairs(fingerprints, 3)
    )
    assert sorted(
        map(tuple, queries.simhash_components(spark, sample_root).collect())
    ) == [
        (doc_id, f"{fingerprint:016x}", doc_ids[label])
        for doc_id, fingerprint, label in zip(doc_ids, fingerprints, labels)
    ]


def test_handles_edge_case_rows(spark, as_if_large):
    long_text = generate_text(1, 50_000)
    expected = [
        (-5, None, -5),
        (1, "", -5),
        (2, " \t\x0b\n", -5),
        (3, "One", 3),
        (3, "One", 3),
        (4, "oNE\r", 3),
        (5, "É a", 5),
        (6, "é\xa0a", 6),
        (7, "two shingles can tie", 7),
        (8, long_text, 8),
        (9, long_text + " more", 8),
        (None, "one", 3),
        (None, "nobody else says this", None),
    ]
    actual = find_near_duplicates(
        make_documents(spark, [row[:2] for row in expected])
    ).collect()
    assert sorted(
        ((row[0], row[1] % 2**64, row[2]) for row in actual), key=repr
    ) == sorted(
        (
            (doc_id, reference_fingerprint(text), component_id)
            for doc_id, text, component_id in expected
        ),
        key=repr,
    )


def test_handles_empty_input(spark):
    assert collect_sorted(find_near_duplicates(make_documents(spark, []))) == []
