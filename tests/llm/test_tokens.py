"""Tests that word caching preserves token IDs regardless of whitespace and punctuation."""

import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadre.llm.tokens import BYTE_TOKENIZER, WORD_TOKENIZER, Encoder

FRAGMENTS = [
    *" \n\r\t\xa0,.:;?!'\"(aZ7ñ🙂",
    "\n",
    "the",
    "It",
    "'s",
    "'ll",
    "! ",
    "<|endoftext|>",
]


@cache
def load_encoder(name):
    return Encoder(Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_token_ids_match_full_text_tokenization(name, texts):
    encoder = load_encoder(name)
    sliced_texts = pa.array(["before", *texts, "after"]).slice(1, len(texts))
    expected_ids = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(sliced_texts).to_pylist() == expected_ids
