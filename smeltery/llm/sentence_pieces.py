"""SentencePiece tokenizer that encodes each distinct pre-token once, like `subwords.SubwordTokenizer`.

SentencePiece prepends a space to every input, so a word encoded on its own without its leading space produces the
same pieces as it does in context.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from smeltery.llm.arrays import to_ragged_bytes, to_binary_array
from smeltery.llm.terms import Terms

# SentencePiece's whitespace marker. It is also treated as a space when it appears in the input.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class SentencePieceTokenizer:
    """Broadcasts a SentencePiece model for use in Spark tasks, so executors do not need access to `path`.

    No BOS or EOS token is added. If the model does not prepend a space or has pieces that span word boundaries,
    each text is treated as a single pre-token.
    """

    # The prepended space means the pieces do not map exactly to the input bytes.
    token_bytes = None

    def __init__(self, spark: SparkSession, path: str):
        self._model = spark.sparkContext.broadcast(Path(path).read_bytes())
        model = self.load()
        self.vocabulary_size = model.vocab_size()
        pieces = model.id_to_piece(list(range(self.vocabulary_size)))
        spans_words = any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
        self.is_separable = (
            model.normalize("a b") == f"{_SPACE_MARK}a{_SPACE_MARK}b"
            and not spans_words
        )

    def load(self) -> SentencePieceProcessor:
        """Load the SentencePiece processor. It is single-threaded because Spark runs one task per core."""
        return SentencePieceProcessor(model_proto=self._model.value, num_threads=1)

    def split(self, texts: pa.Array) -> Terms:
        """Split texts into pre-tokens for this model. Implements the `Splitter` interface."""
        return (
            _split_at_spaces(texts)
            if self.is_separable
            else Terms.encode(texts, np.arange(len(texts) + 1))
        )


def _split_at_spaces(texts: pa.Array) -> Terms:
    """Split on and drop the first space in each run of spaces, unless it is the text's first or last character."""
    data, offsets = to_ragged_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[offsets] = True
    space_indices = np.flatnonzero(
        (byte_values == ord(" ")) & ~is_boundary[:-1] & ~is_boundary[1:]
    )
    space_indices = space_indices[
        ~np.isin(byte_values[space_indices - 1], [ord(" "), _SPACE_MARK.encode()[-1]])
    ]
    is_boundary[space_indices] = True
    boundaries = np.flatnonzero(is_boundary)
    pretokens = to_binary_array(
        np.delete(byte_values, space_indices),
        boundaries - np.searchsorted(space_indices, boundaries),
    )
    return Terms.encode(
        pretokens.view(pa.string()), np.searchsorted(boundaries, offsets)
    )
