"""A log-frequency Bloom filter: approximate counts of 64-bit keys in about two bytes per key.

Based on Talbot and Osborne, "Smoothed Bloom filter language models" (2007). Each count is quantised to a level (its
bit length), and the filter stores the events (key, 1) to (key, level). A lookup probes successive levels until one is
absent. Levels are never underestimated, and are overestimated about 1% of the time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.execution import materialize_as_parquet
from smeltery.llm.arrays import (
    MULTIPLIERS,
    lengths_to_offsets,
    mix64,
    positions_in_segment,
    run_starts,
)
from smeltery.llm.parcels import MessageCodec, group_by_partition_id

BITS_PER_EVENT = 12
# Bits set per event. All fall in one 64-bit word, so a probe costs a single memory access.
_BITS_PER_KEY = 5
_MAX_LEVEL = 63

COUNT_MESSAGES = MessageCodec(keys=np.uint64, counts=np.uint32)
LOOKUP_REQUESTS = MessageCodec(keys=np.uint64)
LOOKUP_RESPONSES = MessageCodec(keys=np.uint64, levels=np.uint8)


@dataclass(frozen=True)
class CountFilter:
    """A materialized filter. Key `k` belongs to shard `k % shard_count`; each shard is sized for its event count."""

    shards: DataFrame
    shard_count: int
    size_bytes: int

    @staticmethod
    def build(counts_df: DataFrame, shard_count: int) -> "CountFilter":
        """Build a filter from `COUNT_MESSAGES` addressed to shards, summing the counts for each key."""
        shards_df = materialize_as_parquet(
            group_by_partition_id(counts_df).applyInArrow(
                _build_shard, "shard int, size long, words binary"
            )
        )
        return CountFilter(
            shards_df, shard_count, shards_df.agg(F.sum("size")).first()[0] or 0
        )

    def gather(self) -> tuple[np.ndarray, np.ndarray]:
        """Collect all shards to the driver as one ragged array for `probe`. Check `size_bytes` first."""
        sizes = dict(self.shards.select("shard", "size").collect())
        offsets = lengths_to_offsets(
            np.array([sizes.get(shard, 8) // 8 for shard in range(self.shard_count)])
        )
        words = np.zeros(offsets[-1], np.uint64)
        for shard, shard_bytes in self.shards.select(
            "shard", "words"
        ).toLocalIterator():
            words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
                shard_bytes, np.uint64
            )
        return words, offsets

    def answer(self, questions: DataFrame) -> DataFrame:
        """Route `LOOKUP_REQUESTS` to their shards and return `LOOKUP_RESPONSES` addressed to the senders.

        The lookup is distributed, so it works for filters of any size.
        """
        cogrouped = group_by_partition_id(questions).cogroup(
            group_by_partition_id(self.shards, "shard")
        )
        return cogrouped.applyInArrow(_handle_lookups, LOOKUP_RESPONSES.schema)


def probe(words: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up the level of each key in a ragged array of shards, returning 0 for keys that are not found."""
    shard_ids = keys % np.uint64(len(offsets) - 1)
    starts = offsets[shard_ids]
    sizes = np.diff(offsets)[shard_ids]
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        word_indices, masks = _locate(
            keys[active_indices], np.full(1, level), sizes[active_indices]
        )
        active_indices = active_indices[
            words[starts[active_indices] + word_indices] & masks == masks
        ]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range: 0, 1, 2.5, 5.5 and so on."""
    lower_bounds = 2.0 ** np.arange(_MAX_LEVEL)
    return np.concatenate([[0], (3 * lower_bounds - 1) / 2])[levels]


def _locate(
    keys: np.ndarray, levels: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's word index in a shard of `sizes` words, and its bitmask within that word."""
    event_hashes = mix64(keys + levels.astype(np.uint64) * MULTIPLIERS[0])
    masks = np.zeros(len(event_hashes), np.uint64)
    for bit in range(_BITS_PER_KEY):
        masks |= np.uint64(1) << (event_hashes >> 6 * bit & 63)
    return (event_hashes >> 33).astype(np.int64) * sizes >> 31, masks


def _build_shard(shard: tuple[pa.Scalar], parcels: pa.Table) -> pa.Table:
    _, keys, counts = COUNT_MESSAGES.unpack(parcels)
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    _, levels = np.frexp(np.add.reduceat(counts[order], group_starts, dtype=np.int64))
    event_offsets = lengths_to_offsets(levels)
    words = np.zeros(event_offsets[-1] * BITS_PER_EVENT // 64 + 1, np.uint64)
    word_indices, masks = _locate(
        np.repeat(keys[order[group_starts]], levels),
        positions_in_segment(event_offsets) + 1,
        np.full(1, len(words)),
    )
    np.bitwise_or.at(words, word_indices, masks)
    return pa.table(
        {"shard": pa.array(shard), "size": [words.nbytes], "words": [words.tobytes()]}
    )


def _handle_lookups(questions: pa.Table, shard: pa.Table) -> pa.Table:
    senders, keys = LOOKUP_REQUESTS.unpack(questions)
    words = np.frombuffer(
        shard["words"][0].as_py() if len(shard) else bytes(8), np.uint64
    )
    levels = probe(words, np.array([0, len(words)]), keys)
    is_present = levels > 0
    return LOOKUP_RESPONSES.pack(
        senders[is_present], 0, keys[is_present], levels[is_present]
    )
