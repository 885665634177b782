"""Subword tokenization with a pretrained tokenizer, run once per distinct pre-token instead of once per occurrence.

A pre-token is a span of text that the tokenizer never merges with adjacent spans: a word with its leading
whitespace, or the punctuation after a word.
"""

from __future__ import annotations

import os
import string
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from smeltery.llm.arrays import lengths_to_offsets, to_ragged_bytes, to_binary_array
from smeltery.llm.sentence_pieces import SentencePieceTokenizer
from smeltery.llm.terms import Terms

# Character class lookup tables, indexed by byte value.
_IS_SPACE, _IS_PUNCTUATION, _IS_LETTER = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.whitespace, ".,;:!?", string.ascii_letters)
)
# The last two UTF-8 bytes of each non-ASCII character currently or formerly classified as whitespace.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:])
    for character in [
        "\N{MONGOLIAN VOWEL SEPARATOR}",
        *filter(str.isspace, map(chr, range(0x80, 0x3001))),
    ]
]
# Synthetic text with every type of pre-token boundary, used to check whether a tokenizer merges across them.
_PROBE_TEXT = "It's one of the best, isn't it?! In the U.S.A.  \n\n\tof course: Çà et là; 12.5 日本語   end... "
# Matches pre-tokens that keep their boundaries when concatenated with each other.
_SPACE_PREFIXED_WORD_PATTERN = r"^[ \n][\pL\pM\pN\pP\pS]+$"
_ENCODE_AT_ONCE, _JOINED_WORDS = 32, 32
# In scripts without spaces, a pre-token is a whole paragraph and is unlikely to produce a cache hit.
_MAX_CACHED_PRETOKENS = 2**20
_LONGEST_CACHED_BYTES = 32


class SubwordTokenizer:
    """A tokenizer loaded from a `tokenizers` JSON file and broadcast, so executors do not need access to `path`.

    No special tokens are added, and truncation and padding are disabled. If the tokenizer merges across pre-token
    boundaries, each text is treated as a single pre-token.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        tokenizer = self.load()
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [_PROBE_TEXT + "".join(f"a{token} b {token}, " for token in added_tokens)]
        )
        pretokens = split_pretokens(probe)
        ids_per_pretoken = encode(tokenizer, pretokens.distinct).take(pretokens.codes)
        self.is_separable = ids_per_pretoken.flatten().equals(
            encode(tokenizer, probe).flatten()
        )
        self.token_bytes = (
            _token_bytes(tokenizer, self.vocabulary_size) if self.is_separable else None
        )

    def load(self) -> Tokenizer:
        """Load the underlying tokenizer, single-threaded by default because Spark runs one task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def split(self, texts: pa.Array) -> Terms:
        """Split texts into this tokenizer's pre-tokens. Implements `Splitter`."""
        return (
            split_pretokens(texts)
            if self.is_separable
            else Terms.encode(texts, np.arange(len(texts) + 1))
        )


AnyTokenizer = SubwordTokenizer | SentencePieceTokenizer


def open_tokenizer(spark: SparkSession, path: str) -> AnyTokenizer:
    """Load a tokenizer from a SentencePiece `.model` file or, for any other suffix, a `tokenizers` JSON file."""
    return (
        SentencePieceTokenizer(spark, path)
        if Path(path).suffix == ".model"
        else SubwordTokenizer(spark, path)
    )


class CachingEncoder:
    """Encodes one task's texts as token ids, with a bounded cache for short pre-tokens."""

    def __init__(self, tokenizer: AnyTokenizer):
        self._split = tokenizer.split
        self._token_bytes = tokenizer.token_bytes
        self._tokenizer = tokenizer.load()
        self._capacity = _MAX_CACHED_PRETOKENS if tokenizer.is_separable else 0
        self._pretokens = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids as a ragged array with one segment per text."""
        terms = self._split(texts)
        cache_indices = (
            pc.index_in(terms.distinct, self._pretokens).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            terms.distinct.take(misses), _SPACE_PREFIXED_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        can_concat = is_word & (self._token_bytes is not None)
        words = terms.distinct.take(misses[can_concat])
        other_pretokens = terms.distinct.take(misses[~can_concat])
        cache_indices[np.concatenate([misses[can_concat], misses[~can_concat]])] = len(
            self._ids
        ) + np.arange(len(misses))
        pretokens = pa.concat_arrays([self._pretokens, words, other_pretokens])
        token_ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_joined(words),
                encode(self._tokenizer, other_pretokens),
            ]
        )
        is_cacheable = pc.less_equal(pc.binary_length(pretokens), _LONGEST_CACHED_BYTES)
        self._pretokens, self._ids = (
            values.filter(is_cacheable)[: self._capacity]
            for values in (pretokens, token_ids)
        )
        ids_per_pretoken = token_ids.take(cache_indices[terms.codes])
        return (
            ids_per_pretoken.flatten().to_numpy(),
            lengths_to_offsets(ids_per_pretoken.value_lengths().to_numpy())[
                terms.bounds
            ],
        )

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words and split the ids by byte offset. Equivalent to `encode` at half the cost."""
        if not len(words):
            return self._ids[:0]
        data, offsets = to_ragged_bytes(words)
        texts = to_binary_array(
            np.frombuffer(data, np.uint8),
            np.append(offsets[:-1:_JOINED_WORDS], len(data)),
        )
        token_ids = encode(self._tokenizer, texts.view(pa.string())).flatten()
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids.to_numpy()]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), token_ids)


def encode(
    tokenizer: Tokenizer | SentencePieceProcessor, texts: pa.Array
) -> pa.ListArray:
    """Return the token ids for each text."""
    list_type = pa.list_(pa.uint32())
    batches = [pa.array([], list_type)]
    for start in range(0, len(texts), _ENCODE_AT_ONCE):
        strings = texts.slice(start, _ENCODE_AT_ONCE).to_pylist()
        if isinstance(tokenizer, Tokenizer):
            token_ids = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
        else:
            token_ids = tokenizer.encode(strings)
        batches.append(pa.array(token_ids, list_type))
    return pa.concat_arrays(batches)


def count_pieces(
    tokenizer: Tokenizer | SentencePieceProcessor, texts: pa.Array
) -> pa.Array:
    """Return the number of subword tokens in each text."""
    if isinstance(tokenizer, Tokenizer):
        return pa.array(
            map(
                len,
                tokenizer.encode_batch_fast(
                    texts.to_pylist(), add_special_tokens=False
                ),
            ),
            pa.int32(),
        )
    return encode(tokenizer, texts).value_lengths()


def split_pretokens(texts: pa.Array) -> Terms:
    """Split before whitespace runs that start with ASCII whitespace, and between an ASCII letter and punctuation."""
    data, offsets = to_ragged_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    prev_bytes = byte_values[:-1]
    next_bytes = byte_values[1:]
    is_boundary[1:-1] = (
        _IS_SPACE[next_bytes] & (prev_bytes > ord(" "))
        | _IS_PUNCTUATION[next_bytes] & _IS_LETTER[prev_bytes]
    )
    non_ascii_indices = np.flatnonzero(is_boundary[1:-1] & (prev_bytes >= 0x80))
    is_boundary[non_ascii_indices + 1] = ~np.isin(
        byte_values[non_ascii_indices - 1].astype(int) << 8
        | byte_values[non_ascii_indices],
        _UNICODE_SPACE_SUFFIXES,
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Terms.encode(
        to_binary_array(byte_values, boundaries).view(pa.string()),
        np.searchsorted(boundaries, offsets),
    )


def _token_bytes(tokenizer: Tokenizer, vocabulary_size: int) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if tokens may not reproduce the input bytes exactly."""
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    affixes = (
        getattr(tokenizer.model, name, None)
        for name in ("continuing_subword_prefix", "end_of_word_suffix")
    )
    is_byte_level = isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    ) and vocabulary.keys() >= set(ByteLevel.alphabet())
    if not is_byte_level or tokenizer.normalizer is not None or any(affixes):
        return None
    lengths = np.zeros(vocabulary_size, np.uint16)
    lengths[list(vocabulary.values())] = [
        len(token.encode() if token_id in added_tokens else token)
        for token, token_id in vocabulary.items()
    ]
    return (
        None
        if any(token.lstrip or token.rstrip for token in added_tokens.values())
        else lengths
    )
