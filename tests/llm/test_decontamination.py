"""Tests for benchmark decontamination. All questions and personal names are synthetic."""

import re
from unittest.mock import Mock

import pytest

from cuadre.llm import decontamination, queries
from cuadre.llm.decontamination import canonicalize, flag_contamination
from tests.llm.support import make_documents, generate_text, sample_rows
from tests.support import collect_sorted

QUESTION = (
    "{} walks {} {} to the market, where {} sells {} pears. "
    "If {} pays ${} for each pear, how much money does {} get from {} in all?"
)
ORIGINAL = QUESTION.format(
    "Alice", 3, "miles", "Bob", 12, "Alice", "1.50", "Bob", "Alice"
)
SHORT = "Name the longest river there."
OPENING = "which of the following is the best answer"
CLOSING = "explain your reasoning and show all of your work"


@pytest.fixture
def flag(spark):
    def flag_documents(rows, items):
        benchmark_df = spark.createDataFrame(items, "item_id long, text string")
        conflicting_columns_df = benchmark_df.selectExpr(
            "*", "0 AS doc_id", "0 AS words"
        )
        return flag_contamination(make_documents(spark, rows), conflicting_columns_df)

    return flag_documents


def test_canonicalizes_numbers_names_and_units_to_typed_slots(spark):
    (row,) = canonicalize(
        make_documents(spark, ["Émile RAN 1,200.5km, two hours"]), "doc_id"
    ).collect()
    assert row.template == ["<name>", "ran", "<number>", "<unit>", "<number>", "<unit>"]


def test_flags_copies_and_consistent_variants(flag, as_if_large):
    cases = {
        ORIGINAL: (True, 0),
        ORIGINAL.upper().replace(" ", "\n "): (True, 0),
        re.sub("[,?]", "", ORIGINAL.title()): (True, 0),
        " ".join(ORIGINAL.split()[:13]): (True, 0),
        " ".join(ORIGINAL.split()[:12]): (False, 0),
        QUESTION.format("Zoe", "ten", "km", "Ivan", 7, "Zoe", 2, "Ivan", "Zoe"): (
            True,
            9,
        ),
        QUESTION.format("Zoe", "ten", "km", "Ivan", 7, "Ivan", 2, "Ruth", "Max"): (
            False,
            0,
        ),
        QUESTION.format("Zoe", "ten", "km", "Zoe", 7, "Zoe", 2, "Zoe", "Zoe"): (
            False,
            0,
        ),
        QUESTION.format(1, "Ana", 2, 3, "Eva", 4, "Max", 5, 6): (False, 0),
        SHORT: (True, 0),
        SHORT.replace("river", "road"): (False, 0),
        " ".join(map(str, range(50, 90))): (False, 0),
        " ".join(map(str, range(20))): (True, 0),
    }
    texts = [f"{generate_text(1)} {text} {generate_text(2)}" for text in cases]
    flagged_df = flag(
        texts, [(1, ORIGINAL), (2, SHORT), (3, " ".join(map(str, range(20))))]
    )
    actual = [
        (row.contaminated, row.changed_slots) for row in sorted(flagged_df.collect())
    ]
    assert dict(zip(cases, actual)) == cases


def test_flags_variants_of_items_with_few_fixed_words(flag):
    distance_template = (
        "{} ran {} miles on Monday, {} miles on Tuesday and {} miles on Friday. "
        "How many miles did {} run?"
    )
    # Every window of this template has fewer than four fixed words, and some have none.
    sum_template = (
        "add {} {} {} to {} {} {} {} {} {} {} {} {} then {} {} {} minus {} {}"
    )
    mean_template = "find the mean and then the median of all the values in this list: {} {} {} {} {} {}"
    items = [
        distance_template.format("Tom", 5, 3, 4, "Tom"),
        sum_template.format(*range(17)),
        mean_template.format(*"123451"),
    ]
    cases = {
        distance_template.format("Tom", 7, 2, 9, "Tom"): ([0], 21, 3),
        distance_template.format("Eva", 7, 2, 9, "Eva"): ([0], 21, 5),
        distance_template.format("Eva", 7, 2, 9, "Max"): ([], 0, 0),
        sum_template.format(*range(50, 67)): ([1], 21, 17),
        "50 51 52 to " + " ".join(map(str, range(60, 90))): ([], 0, 0),
        mean_template.format(*"678923"): ([2], 18, 4),
    }
    flagged_df = flag(
        [f"{generate_text(1)} {text} {generate_text(2)}" for text in cases],
        list(enumerate(items)),
    )
    assert dict(zip(cases, (row[2:] for row in sorted(flagged_df.collect())))) == cases


def test_flags_items_with_little_or_no_whitespace(flag):
    items = [
        "世界上最长的河流是哪一条，它流经哪些国家？",
        "日本で一番高いタワーはどこにありますか",
        "แม่น้ำที่ยาวที่สุดในโลกคืออะไร",
        "Define pneumonoultramicroscopicsilicovolcanoconiosis.",
    ]
    cases = {
        f"老师问我们{items[0][:-1]}但是没有人知道": [0],
        f"先生は{items[1]}と聞いた": [1],
        f"ครูถามว่า{items[2]}ครับ": [2],
        f"{generate_text(1)} {items[3]} {generate_text(2)}": [3],
        "世界上最长的桥在哪里？": [],
        items[3].replace("Define", "Chronic"): [],
    }
    flagged_rows = sorted(flag(cases, list(enumerate(items))).collect())
    assert [row.item_ids for row in flagged_rows] == list(cases.values())


def test_sample_documents_match_13_gram_reference(spark, sample_root):
    def extract_ngrams(text):
        words = re.findall(r"[^\W\d_]+|\d+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    ngrams_by_item = {
        item_id: extract_ngrams(text)
        for item_id, text in sample_rows(sample_root, "benchmark", "item_id", "text")
    }
    item_ids_by_doc = dict(
        collect_sorted(
            queries.contaminated_documents(spark, sample_root), "doc_id", "item_ids"
        )
    )
    for doc_id, text in sample_rows(sample_root, "documents", "doc_id", "text"):
        doc_ngrams = extract_ngrams(text)
        assert item_ids_by_doc[doc_id] == sorted(
            item_id
            for item_id, item_ngrams in ngrams_by_item.items()
            if item_ngrams & doc_ngrams
        )
    assert any(item_ids_by_doc.values())


def test_handles_edge_case_rows_and_item_skew(flag, as_if_large):
    rows = [(1, None), (2, ""), (3, "too short"), (4, SHORT), (4, SHORT), (None, SHORT)]
    rows += [
        (5, f"{generate_text(1, 100_000)} {SHORT}"),
        *((n, SHORT) for n in range(6, 400)),
    ]
    items = [
        (1, None),
        (2, ""),
        (3, "too short"),
        *((n, SHORT) for n in (4, 4, 5, None)),
    ]
    assert collect_sorted(flag(rows, items), "doc_id", "item_ids") == sorted(
        ((doc_id, [4, 5] if SHORT in (text or "") else []) for doc_id, text in rows),
        key=lambda row: repr(row[0]),
    )


def test_repeated_phrase_in_item_counts_once(flag):
    item = f"{OPENING} {generate_text(1, 10)} {OPENING} {generate_text(2, 10)}"
    flagged_df = flag(
        [f"{generate_text(3)} {OPENING} {generate_text(4)}", item], [(1, item)]
    )
    assert collect_sorted(flagged_df, "doc_id", "matched_tokens") == [(0, 0), (1, 36)]


def test_prunes_boilerplate_candidates_that_cannot_match(flag, monkeypatch):
    bodies = {
        n: f"{'q' * (n + 1)} {generate_text(n, 10)} {'q' * (n + 1)}" for n in range(30)
    }
    bodies[None] = bodies.pop(0)
    items = [(n, f"{OPENING} {body} {CLOSING}") for n, body in bodies.items()]
    body_prefixes = {n: " ".join(body.split()[:5]) for n, body in bodies.items()}
    cases = {
        1: (f"{OPENING} {body_prefixes[7]}", [7], 13),
        2: (f"{OPENING} {body_prefixes[7].rpartition(' ')[0]}", [], 0),
        3: (f"{CLOSING} and {OPENING}", list(range(1, 30)), 17),
        None: (f"{OPENING} {body_prefixes[None]}", [], 13),
        **{
            n: (f"{generate_text(n)} {(OPENING, CLOSING)[n % 2]} " * 2, [], 0)
            for n in range(100, 400)
        },
    }
    alignments_spy = Mock(wraps=decontamination._alignments)
    monkeypatch.setattr(decontamination, "_alignments", alignments_spy)

    flagged_rows = flag(
        [(doc_id, case[0]) for doc_id, case in cases.items()], items
    ).collect()
    actual = {row.doc_id: (row.item_ids, row.matched_tokens) for row in flagged_rows}
    assert actual == {doc_id: case[1:] for doc_id, case in cases.items()}
    (candidates_df,) = alignments_spy.call_args.args
    assert {row.doc_id for row in candidates_df.select("doc.*").collect()} == {
        1,
        2,
        3,
        None,
    }


def test_handles_empty_input(flag):
    assert collect_sorted(flag([SHORT], [])) == [(0, False, [], 0, 0)]
    assert collect_sorted(flag([], [(1, SHORT)])) == []
