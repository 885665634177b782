"""Language-independent features for each line of a text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import (
    to_ragged_bytes,
    mix64,
    segment_ids,
    positions_in_segment,
    rolling_hashes,
    segment_sum,
)
from smeltery.llm.terms import flatten_nonempty_strings, split_words

# Character classes whose fraction of a line is a feature. Lowercase letters and non-ASCII bytes use a default class.
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STOPS = b".,;:"
_CHAR_CLASSES = (
    _CAPITALS,
    _STOPS,
    b"!?",
    b"0123456789",
    b" \t",
    b"#*$%&|<>",
    b"\"'()+-/=@[\\]^_`{}~",
)
_BYTE_TO_CHAR_CLASS = np.select(
    [np.isin(np.arange(256), list(chars)) for chars in _CHAR_CLASSES],
    range(len(_CHAR_CLASSES)),
    len(_CHAR_CLASSES),
)
_PHRASE_WORDS = 4
FEATURE_COUNT = len(_CHAR_CLASSES) + 8


@dataclass(frozen=True)
class LineFeatures:
    """Ragged array of `features` and character `lengths` for the non-blank lines in a batch of texts."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute character class, length and repetition features per non-blank line, each scaled to roughly [0, 1]."""
    raw_lines = pc.split_pattern(texts, "\n")
    lines, bounds = flatten_nonempty_strings(
        pa.ListArray.from_arrays(
            raw_lines.offsets, pc.ascii_trim_whitespace(raw_lines.values)
        )
    )
    data, offsets = to_ragged_bytes(lines)
    char_classes = _BYTE_TO_CHAR_CLASS.astype(np.uint8)[np.frombuffer(data, np.uint8)]
    byte_lengths = np.diff(offsets)
    words = split_words(lines)
    word_counts = np.diff(words.bounds)
    word_to_line = segment_ids(words.bounds)
    line_to_text = segment_ids(bounds)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return segment_sum(mask, words.bounds) / word_counts

    text_word_hashes = mix64(
        (line_to_text[word_to_line] << 32 | words.codes).astype(np.uint64) + 1
    )
    ngram_hashes = rolling_hashes(
        np.append(text_word_hashes, np.zeros(_PHRASE_WORDS - 1, np.uint64)),
        _PHRASE_WORDS,
    )
    features = [
        *(
            np.sqrt(segment_sum(char_classes == class_id, offsets) / byte_lengths)
            for class_id in range(len(_CHAR_CLASSES))
        ),
        char_classes[offsets[:-1]] == _CHAR_CLASSES.index(_CAPITALS),
        char_classes[offsets[1:] - 1] == _CHAR_CLASSES.index(_STOPS),
        np.minimum(np.log(word_counts) / 5, 2),
        np.minimum(byte_lengths / word_counts / 10, 2),
        word_fraction(
            (words.codes == np.roll(words.codes, 1))
            & (positions_in_segment(words.bounds) > 0)
        ),
        word_fraction(_is_repeated(word_to_line << 32 | words.codes)),
        word_fraction(_is_repeated(ngram_hashes)),
        _is_repeated(line_to_text << 32 | lines.dictionary_encode().indices.to_numpy()),
    ]
    return LineFeatures(
        np.column_stack(features).astype(np.float32),
        pc.utf8_length(lines).to_numpy(),
        bounds,
    )


def _is_repeated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
