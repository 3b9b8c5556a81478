"""Tests for secret scanning. All keys and passwords are synthetic."""

import hashlib
import random
import re
import string
import unittest
import xml.dom.minidom

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm import queries
from cuadre.llm.secret_scan import (
    bootstrap_samples,
    find_secrets,
    train_randomness_model,
)
from tests.llm.support import make_documents, generate_text, sample_rows
from tests.support import get_physical_plan, collect_sorted

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        bootstrap_samples(make_documents(spark, map(generate_text, range(300))))
    )


def test_fixed_patterns_match_full_regex_scan(spark, model):
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "to\u212aen",
        "AKIA",
        "MADEUP01",
        "deadbeef0123",
        "abc",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments + [*" =:'é🙂\n"], k=30)) for _ in range(2000)
    ]
    secrets_df = find_secrets(make_documents(spark, texts), model)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(secrets_df))
    spans_by_doc = dict(secrets_df.collect())
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_doc[doc_id] if span.kind in RULES
        ] == reference_spans(text)
    assert {span.kind for spans in spans_by_doc.values() for span in spans} >= set(
        RULES
    )


def test_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = (
        string.ascii_letters,
        string.ascii_uppercase,
        string.ascii_lowercase,
        "ABCDEF",
    )
    keys = [
        "".join(rng.choices(alphabet + string.digits, k=32))
        for alphabet in alphabets * 100
    ]
    sources = (F, DataFrame, unittest.TestCase, xml.dom.minidom.Document)
    identifiers = [
        name for source in sources for name in dir(source) if len(name) >= 16
    ]
    identifiers = [name for name in identifiers if not name.startswith("_")]
    spans_by_doc = dict(
        find_secrets(make_documents(spark, keys + identifiers), model).collect()
    )
    flagged = [bool(spans_by_doc[doc_id]) for doc_id in range(len(spans_by_doc))]
    assert sum(flagged[: len(keys)]) >= 0.97 * len(keys)
    assert len(identifiers) > 100 and sum(flagged[len(keys) :]) <= 0.03 * len(
        identifiers
    )


def test_sample_documents_match_reference(spark, sample_root):
    texts = dict(sample_rows(sample_root, "documents", "doc_id", "text"))
    rows = queries.leaked_secrets(spark, sample_root).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "secret=madeup"), (4, "é token:madeup" * 20_000)]
    rows += [(5, "f" * 10**6), (None, "secret=madeup")]
    actual = collect_sorted(
        find_secrets(make_documents(spark, [*rows, rows[2]]), model)
    )
    assert [(doc_id, [span[:3] for span in spans]) for doc_id, spans in actual] == [
        (doc_id, reference_spans(text)) for doc_id, text in rows
    ]


def test_model_has_zero_log_ratios_without_valid_samples(spark):
    empty_df = make_documents(spark, [])
    schema = "value string, is_random boolean"
    invalid_samples_df = spark.createDataFrame([(None, True), ("abc", None)], schema)
    untrained_model = train_randomness_model(
        bootstrap_samples(empty_df).union(invalid_samples_df)
    )
    assert set(untrained_model.log_ratios) == {0}
    assert collect_sorted(find_secrets(empty_df, untrained_model)) == []
