"""Split Arrow batches of texts into terms, in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    lengths_to_offsets,
    to_ragged_bytes,
    hash_slices,
    run_starts,
)

# Approximate amount of text a task processes at once. A single text is never split, even if it is larger.
CHUNK_BYTES = 4 * 2**20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded terms: a ragged array of indices into `distinct`, with one segment per text."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def encode(strings: pa.Array, offsets: np.ndarray) -> "Terms":
        """Dictionary-encode a ragged array of strings."""
        encoded = strings.dictionary_encode()
        return Terms(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def distinct_hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each distinct term."""
        data, offsets = to_ragged_bytes(self.distinct)
        return hash_slices(data, offsets[:-1], offsets[1:])


Splitter = Callable[[pa.Array], Terms]


def word_strings(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace into a ragged array of words with one segment per text."""
    return flatten_nonempty_strings(pc.ascii_split_whitespace(texts))


def flatten_nonempty_strings(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists of strings into a ragged array, dropping empty strings."""
    strings = lists.flatten()
    is_nonempty = pc.binary_length(strings).to_numpy() > 0
    return (
        strings.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[lists.offsets.to_numpy()],
    )


def split_words(texts: pa.Array) -> Terms:
    """Split texts into dictionary-encoded words. Implements `Splitter`."""
    return Terms.encode(*word_strings(texts))


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    column: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, slicing batches into chunks of about `size` bytes of `column`."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(_iter_chunks(batches, column, size)), schema
    )


def make_text_udf(
    func: Callable[[pa.Array], np.ndarray], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF of SQL type `return_type` from `func`, which maps a chunk of non-null texts to numbers."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = _iter_chunks([pa.record_batch({"text": texts})], "text", CHUNK_BYTES)
        return pa.array(np.concatenate([func(chunk["text"]) for chunk in chunks]))

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `CHUNK_BYTES`, unless the session already configures a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, CHUNK_BYTES)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, end in pairwise([*run_starts(byte_offsets // size), len(batch)]):
            yield batch.slice(start, end - start)
    # Spark reuses idle workers for later tasks, and their memory pools would otherwise retain their peak allocation.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
