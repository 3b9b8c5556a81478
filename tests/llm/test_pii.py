"""Tests for PII detection and redaction. All addresses, numbers and passwords are synthetic."""

import hashlib
import random
import re

import pytest

from cuadre.llm import queries
from cuadre.llm.pii import CORE_KINDS, find_personal_data
from tests.llm.support import make_documents, sample_rows
from tests.support import collect_sorted


def digits(value):
    return re.sub(r"[^0-9]", "", value)


def passes_luhn(number):
    weighted_digits = (
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
    )
    return sum(map(int, "".join(weighted_digits))) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_anchor_search_matches_full_regex_scan(spark):
    fragments = [
        *"@@..++  --(a1902é🙂\n",
        "4111 1111 1111 1111",
        "1.2.3",
        "255",
        "256",
        "a.b",
        "55501",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(5000)]
    spans_by_doc = dict(find_personal_data(make_documents(spark, texts)).collect())
    for doc_id, text in enumerate(texts):
        assert [
            span for span in spans_by_doc[doc_id] if span.kind in CORE_KINDS
        ] == reference_spans(text)
    assert {span.kind for spans in spans_by_doc.values() for span in spans} >= set(
        CORE_KINDS
    )


def test_sample_documents_match_reference(spark, sample_root):
    texts = dict(sample_rows(sample_root, "documents", "doc_id", "text"))
    rows = queries.personal_data(spark, sample_root).collect()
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


REDACTED = {
    "write to ana [at] mail [dot] example.": "write to <MASKED_EMAIL>.",
    "mailto:ana%40mail.example?x": "mailto:<MASKED_EMAIL>?x",
    "🙂 ftp://ana:pw@files.example/a": "🙂 ftp://<LOGIN>/a",
    "thanks, @ana_paz!": "thanks, <HANDLE>!",
    "from 2001:db8::8a2e:370:7334.": "from <IPV6>.",
    "Tel. (02) 5550 0100, or not": "Tel. <LOCAL_PHONE>, or not",
    "IBAN: GB82 WEST 1234 5698 7654 32.": "IBAN: <IBAN>.",
    "account no. 0012-3456-78 is": "account no. <ACCOUNT> is",
    "SSN 078-05-1120": "SSN <SSN>",
    "rut: 12.345.678-5": "rut: <RUT>",
    "Passport number X1234567": "Passport number <PASSPORT>",
    "Address: 12 Made Up Street, Town": "Address: <STREET>, Town",
}
NON_PII_TEXTS = [
    "IBAN: GB83 WEST 1234 5698 7654 32",
    "SSN 000-05-1120, rut 12.345.678-4",
    "hotel 5550 0100 22 takes into account 12 cases at 12:30:45",
    "std::vector https://docs.example/a@ and @decorator(x) 1.2.3.400",
]


def test_validates_and_redacts_contextual_identifiers(spark):
    redacted_df = find_personal_data(
        make_documents(spark, [*REDACTED, *NON_PII_TEXTS]), redact=True
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *REDACTED.values(),
        *NON_PII_TEXTS,
    ]


@pytest.mark.parametrize("filler", ["a", "1", "1.", "@", "+1", "a:", "1 "])
def test_scans_long_repetitive_text_in_linear_time(spark, filler):
    (row,) = find_personal_data(
        make_documents(spark, [filler * 100_000 + "; a@b.example"])
    ).collect()
    assert row.spans[0][::2] == ("email", len(filler) * 100_000 + 13)


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "a@b.c"), (3, "a@b.c"), (None, "a@b.c")]
    assert collect_sorted(find_personal_data(make_documents(spark, rows))) == [
        (doc_id, reference_spans(text)) for doc_id, text in rows
    ]
    assert collect_sorted(find_personal_data(make_documents(spark, []))) == []
