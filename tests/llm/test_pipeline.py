"""Tests for the corpus pipeline, using synthetic documents that trigger each filter."""

import pytest

import corpus_pipeline
from tests.llm.support import make_documents, generate_text
from tests.support import collect_sorted

ITEM = generate_text("item", 30)
LONG = generate_text("long", 6000)


def uppercase_and_punctuate(text):
    return "!! ".join(text.upper().split())


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, generate_text(n) if n % 2 else uppercase_and_punctuate(generate_text(n)))
        for n in range(60)
    ]
    rows += [
        (100, generate_text(1) + " "),
        (101, LONG),
        (102, LONG + " ba"),
        (103, f"{generate_text(103)} {ITEM}"),
    ]
    tables = {
        "documents": make_documents(spark, rows),
        "labels": spark.range(60).selectExpr("id AS doc_id", "int(id % 2) AS quality"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages(spark, root):
    pieces = corpus_pipeline.run(spark, root).collect()
    assert {row.doc_id for row in pieces} == {*range(3, 60, 2), 100, 101}
    assert all(len(row.ids) == 4 * row.length for row in pieces)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [3, 3, 4, 5]),
        ("exact_dedup", [3, 5]),
        ("simhash_near_dedup", [3, 5]),
        ("benchmark_decontamination", [3, 3, 4, 5]),
    ],
)
def test_filter_stage_preserves_schema_with_edge_case_rows(spark, root, name, kept):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3)),
        (3, generate_text(3)),
        (4, generate_text(3)),
        (5, LONG),
    ]
    docs_df = make_documents(spark, [*rows, (None, generate_text(6))])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, root)
    assert result_df.dtypes == docs_df.dtypes
    retained_rows = collect_sorted(result_df, "doc_id", "text")
    assert (
        set(retained_rows) <= set(rows)
        and [doc_id for doc_id, text in retained_rows if text] == kept
    )
    if "dedup" in name:
        assert [doc_id for doc_id, text in retained_rows if not text] == [1]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_handles_empty_input(spark, root, name):
    assert (
        collect_sorted(
            dict(corpus_pipeline.STAGES)[name](spark, make_documents(spark, []), root)
        )
        == []
    )
