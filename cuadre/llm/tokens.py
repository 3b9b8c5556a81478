"""Conversion between text and token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer, decoders, pre_tokenizers

from cuadre.llm.batches import EncodedWords, broadcast_by_value, split_words

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

REMEMBERED_BYTES = 32 << 20

# Each ``encode`` call scans the whole word cache, so pass this much text to amortise the cost.
ENCODE_BYTES = 8 << 20

_WORDS_PER_CALL = 500
_SPACING_PROBE = " It's  one,\ttwo\n\n3 4 of the... \r\nIt ends.\nSo? No!"

# Safe as a separator: no splitter produces a word with a space after a visible character.
_WORD_SEPARATOR = "! "

# Matches Latin-1 letters with optional trailing punctuation. The probes cover all those characters.
_PLAIN_WORD_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!#$%&)*,.:;?]*)$"
_PLAIN_PROBES = [
    f"The{chr(code)}{mark}" for code in range(256) for mark in "!#$%&)*,.:;?"
]


class Encoder:
    """Per-worker tokenizer wrapper with a word-level cache.

    Most tokenizers never emit tokens that cross word boundaries, which is checked with a probe
    text. In that case each distinct word is tokenised once and cached, which is several times
    faster. If the tokenizer is also case-insensitive and splits off punctuation, "Word," and "word"
    share a cache entry.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return self._load()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode full texts as token ids, without adding special tokens."""
        if self._split is None:
            return pa.array(map(self.ids, texts.to_pylist()), pa.list_(pa.int32()))
        vocabulary, codes, bounds = self._split(texts.cast(pa.string()))
        ids_by_word = self._of_words(vocabulary).take(codes)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(bounds), ids_by_word.values
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode ``ids`` into one text per pair of consecutive offsets in ``bounds``."""
        if isinstance(self.tokenizer.decoder, decoders.ByteLevel):
            texts = (
                b"".join(self._token_bytes[ids[a:b]].tolist())
                for a, b in pairwise(bounds)
            )
        else:
            texts = (
                self.tokenizer.decode(ids[a:b].tolist(), False)
                for a, b in pairwise(bounds)
            )
        return pa.array(texts, pa.string())

    def ids(self, text: str) -> list[int]:
        return _encode_text(self.tokenizer, text)

    def _load(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _split(self) -> Callable[[pa.Array], EncodedWords] | None:
        """A word splitter that preserves the probe text's token ids, or None if there is none."""
        splitters = [split_words, _split_before_spaces]
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        ):
            splitters.insert(1, partial(_split_before_spaces, marks_apart=True))
        added = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_SPACING_PROBE, *added])
        for splitter in splitters:
            vocabulary, codes, _ = splitter(pa.array([probe]))
            ids_by_word = map(self.ids, vocabulary.take(codes).to_pylist())
            if sum(ids_by_word, []) == self.ids(probe):
                return splitter
        return None

    @cached_property
    def _word_tokenizer(self) -> Tokenizer:
        """A tokenizer copy with a ``_WORD_SEPARATOR`` token, to encode many words in one call."""
        tokenizer = self._load()
        tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """A lookup table from token id to raw bytes.

        Byte-level tokens keep visible bytes as is and map the rest to code points from U+0100 up.
        """
        visible = [
            code for code in map(ord, pre_tokenizers.ByteLevel.alphabet()) if code < 256
        ]
        byte_map = dict(enumerate(sorted(set(range(256)) - set(visible)), start=256))
        added = self.tokenizer.get_added_tokens_decoder()
        table = np.empty(self.tokenizer.get_vocab_size(), object)
        for token, i in self.tokenizer.get_vocab().items():
            table[i] = (
                token.encode()
                if i in added
                else token.translate(byte_map).encode("latin-1")
            )
        return table

    @cached_property
    def _reads_plain_words_in_parts(self) -> bool:
        matches = list(
            filter(None, map(re.compile(_PLAIN_WORD_PATTERN).match, _PLAIN_PROBES))
        )
        normalized = " ".join(
            f"{word['stem'].lower()} {word['marks']}" for word in matches
        )
        return self.ids(" ".join(word[0] for word in matches)) == self.ids(normalized)

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        if not self._reads_plain_words_in_parts:
            return self._look_up(words)
        stems, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        part_arrays = [
            pc.coalesce(pc.utf8_lower(stems), words),
            punctuation.fill_null(""),
        ]
        parts = pa.concat_arrays(part_arrays).dictionary_encode()
        interleaved = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids_by_part = self._look_up(parts.dictionary).take(interleaved)
        return pa.ListArray.from_arrays(ids_by_part.offsets[::2], ids_by_part.values)

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(vocabulary, self._words).fill_null(-1).to_numpy().copy()
        )
        uncached = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        starts = range(0, len(uncached), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(uncached.slice(start, _WORDS_PER_CALL))
            for start in starts
        ]
        self._words = pa.concat_arrays([self._words, uncached])
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        joined = _WORD_SEPARATOR.join(["", *words.to_numpy(zero_copy_only=False), ""])
        ids = np.array(_encode_text(self._word_tokenizer, joined), np.int32)
        is_separator = ids == ids[0]
        offsets = np.flatnonzero(is_separator) - np.arange(len(words) + 1)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[~is_separator])


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast[Encoder]:
    """Broadcast an ``Encoder`` for a vocabulary file of a few megabytes.

    A relative path is resolved against the ``TOKENIZER_DIR`` environment variable, if set.
    """
    definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )
    return broadcast_by_value(spark, Encoder(definition))


def _split_before_spaces(texts: pa.Array, marks_apart: bool = False) -> EncodedWords:
    """Split texts before each space that follows a visible ASCII character, preserving whitespace.

    With ``marks_apart``, also split before punctuation that follows a lowercase letter and around
    single newlines, which yields far fewer distinct words.
    """
    _, offsets_buffer, data = texts.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    content = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    is_visible = (content > ord(" ")) & (content <= ord("~"))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (content[1:] == ord(" "))
    if marks_apart:
        is_lowercase = (content >= ord("a")) & (content <= ord("z"))
        for mark in b",.:;?!":
            is_boundary[1:-1] |= is_lowercase[:-1] & (content[1:] == mark)
        is_single_newline = (
            is_visible[:-2] & (content[1:-1] == ord("\n")) & is_visible[2:]
        )
        is_boundary[1:-2] |= is_single_newline
        is_boundary[2:-1] |= is_single_newline
    is_boundary[bounds - bounds[0]] = True
    offsets = (np.flatnonzero(is_boundary) + bounds[0]).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(offsets, bounds)
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
