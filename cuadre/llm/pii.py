"""Detect personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds the anchors: at-signs, URL schemes, digits and
keywords. A small deterministic parser expands each anchor to a full span and validates it.
A parser never backtracks into the previous match of its kind, so a scan takes linear time.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from itertools import cycle
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from cuadre.llm.batches import slice_batches
from cuadre.llm.corpus import select_texts

CORE_KINDS = ("email", "ip", "card", "phone")

_ALPHANUMERIC = string.ascii_letters + string.digits
_EMAIL_LOCAL_CHARACTERS = _ALPHANUMERIC + "._%+-"
_DOMAIN_PATTERN = r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"

# Matches the text allowed between a keyword and its value, as in "account no.: ".
_KEYWORD_SUFFIX_PATTERN = r"(?:\x20(?i:number|no|nr|n°|nº)\.?)?[\x20:#=]{1,4}"


class Parser(NamedTuple):
    """Rules for expanding an anchor into a span.

    If ``left`` is set, the span starts with a required, non-empty run of those characters before
    the anchor. ``right`` is matched only at the anchor position. If it has a capture group, the
    span is just that group, and the anchor (a keyword or URL scheme) must start a word.
    """

    kind: str
    anchors: list[str]
    right: re.Pattern
    left: str = ""
    is_valid: Callable[[str], bool] = bool

    def expand(
        self, text: str, anchor_start: int, min_start: int
    ) -> tuple[int, int] | None:
        start = anchor_start
        while start > min_start and text[start - 1] in self.left:
            start -= 1
        if self.left and start == anchor_start:
            return None
        if self.right.groups and anchor_start and text[anchor_start - 1].isalnum():
            return None
        match = self.right.match(text, anchor_start)
        if match is None:
            return None
        return match.span(1) if self.right.groups else (start, match.end())


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(_extract_digits(value)) >= 3 and len(value.partition(":")[0]) == 4


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ssn(value: str) -> bool:
    digits = "".join(map(str, _extract_digits(value)))
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_rut(value: str) -> bool:
    digit_weight_pairs = zip(reversed(_extract_digits(value[:-1])), cycle(range(2, 8)))
    check_digit = -sum(digit * weight for digit, weight in digit_weight_pairs) % 11
    return "0123456789K"[check_digit] == value[-1].upper()


def _build_keyword_parser(
    kind: str, keywords: str, value: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for a value that only counts as PII when it follows one of ``keywords``."""
    anchors = [
        convert_case(keyword)
        for keyword in keywords.split()
        for convert_case in (str.lower, str.upper, str.title)
    ]
    pattern = re.compile(
        f"(?:{'|'.join(anchors)})\\.?{_KEYWORD_SUFFIX_PATTERN}({value})(?![A-Za-z0-9])"
    )
    return Parser(kind, anchors, pattern, is_valid=is_valid)


def _with_digit_suffixes(prefix: str) -> list[str]:
    return [prefix + digit for digit in string.digits]


_URL_SCHEMES = "http https ftp sftp ssh smtp imap mysql postgres postgresql mongodb redis amqp".split()

PARSERS = (
    Parser("email", ["@"], re.compile(f"@{_DOMAIN_PATTERN}"), _EMAIL_LOCAL_CHARACTERS),
    Parser(
        "ip",
        _with_digit_suffixes("."),
        re.compile(r"(?:\.[0-9]+){3}"),
        string.digits,
        _is_ip,
    ),
    Parser(
        "card",
        _with_digit_suffixes(""),
        re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
        "",
        _is_card,
    ),
    Parser(
        "phone",
        _with_digit_suffixes("+"),
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        "",
        _is_phone,
    ),
    Parser(
        "masked_email",
        ["%40", "[at]", "(at)", " [at] ", " (at) "],
        re.compile(
            r"(?:%40|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9-]+"
            r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z][A-Za-z0-9-]+)+"
        ),
        _EMAIL_LOCAL_CHARACTERS.replace("%", ""),
    ),
    Parser(
        "login",
        [f"{scheme}://" for scheme in _URL_SCHEMES],
        re.compile(r"[a-z]+://([^\s/@?#]{1,256})@[A-Za-z0-9\[]"),
    ),
    Parser(
        "handle", ["@"], re.compile(r"(?<![^\s(])(@[A-Za-z_]\w{2,29})(?![\w(]|\.\w)")
    ),
    Parser(
        "ipv6",
        [":"],
        re.compile(r"(?::[0-9A-Fa-f]{0,4}){2,7}\b"),
        string.hexdigits,
        _is_ipv6,
    ),
    _build_keyword_parser(
        "local_phone",
        "tel phone mobile fax",
        r"\(?[0-9][\x20().0-9-]{5,20}[0-9]",
        _is_phone,
    ),
    _build_keyword_parser(
        "iban",
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?",
        _is_iban,
    ),
    _build_keyword_parser(
        "account", "account acct cuenta konto compte", r"[0-9](?:[\x20-]?[0-9]){6,19}"
    ),
    _build_keyword_parser(
        "ssn", "ssn", r"[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}", _is_ssn
    ),
    _build_keyword_parser(
        "rut", "rut", r"[0-9]{1,2}\.?[0-9]{3}\.?[0-9]{3}-[0-9Kk]", _is_rut
    ),
    _build_keyword_parser("passport", "passport pasaporte", r"[A-Z]{0,2}[0-9]{6,9}"),
    _build_keyword_parser(
        "street",
        "address",
        r"[0-9]{1,5}(?:\x20[A-Z][a-z]{1,20}){1,3}\x20(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive)",
    ),
)

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Scan each row's full text and return ``doc_id`` and the detected PII ``spans``.

    A span has ``kind``, ``start`` and an exclusive ``end``, with offsets in code points. Spans are
    sorted by kind in ``PARSERS`` order, then by start. Within a kind, matches are leftmost and
    non-overlapping, and an invalid match is dropped without a retry.

    With ``redact``, the output also has a ``text`` column in which each group of overlapping spans
    is replaced by a tag such as ``<EMAIL>``. Null texts are treated as empty, duplicate rows and
    null ids pass through, and other columns are ignored. No shuffle is required.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _build_automaton()
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        for batch in slice_batches(batches):
            texts = batch["text"].to_pylist()
            spans = [_find_spans(text, automaton) for text in texts]
            columns = {
                "doc_id": batch["doc_id"],
                "spans": pa.array(spans, pa.list_(span_type)),
            }
            if redact:
                columns["text"] = pa.array(
                    map(_redact_spans, texts, spans), batch["text"].type
                )
            yield pa.record_batch(columns)

    schema = f"doc_id bigint, spans {_SPANS_SCHEMA}" + (
        ", text string" if redact else ""
    )
    return select_texts(docs).mapInArrow(scan_batches, schema)


def _build_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the indices of its parsers."""
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for parser in PARSERS for anchor in parser.anchors}:
        parser_indices = [
            index for index, parser in enumerate(PARSERS) if anchor in parser.anchors
        ]
        automaton.add_word(anchor, (len(anchor), parser_indices))
    automaton.make_automaton()
    return automaton


def _find_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    matches, previous_ends = [], [0] * len(PARSERS)
    for last_index, (length, parser_indices) in automaton.iter(text):
        anchor_start = last_index + 1 - length
        for parser_index in parser_indices:
            parser = PARSERS[parser_index]
            min_start = previous_ends[parser_index]
            if anchor_start >= min_start and (
                span := parser.expand(text, anchor_start, min_start)
            ):
                start, end = span
                previous_ends[parser_index] = end
                if parser.is_valid(text[start:end]):
                    matches.append((parser_index, start, end))
    return [
        (PARSERS[parser_index].kind, start, end)
        for parser_index, start, end in sorted(matches)
    ]


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
