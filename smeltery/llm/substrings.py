"""Substring deduplication: remove passages that appear in an earlier document, using fixed-size anchor blocks.

Each document is divided into aligned blocks of half of `min_words`, so every window of `min_words` words contains
at least one complete block. The algorithm has three steps:

1. Index the aligned blocks (anchors) and probe the index with a sliding window at every word position.
2. Extend each hit in both directions. Comparing hits and anchors pairwise would take quadratic time for heavily
   duplicated passages. Instead, each occurrence emits all of its extensions to `min_words` words, and these are
   grouped by fingerprint to find the earliest document.
3. Merge the extensions that appear in an earlier document into maximal spans, and remove those spans.

Documents are processed in bundles. A bundle emits each distinct hash once, however many of its documents contain
it, so duplicates are combined before the shuffle and share one response.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions.columns import quoted
from smeltery.llm.arrays import (
    MULTIPLIERS,
    find_in_sorted,
    positions_in_segment,
    rolling_hashes,
    run_starts,
    segment_sum,
)
from smeltery.llm.documents import WORD_PATTERN, sanitize_text
from smeltery.llm.parcels import MessageCodec, group_by_partition_id, group_into_bundles
from smeltery.llm.terms import split_words

# A 32-bit tag identifies a block within its shard. A collision only costs an extension that is never confirmed.
_PROBE_MESSAGES = MessageCodec(tags=np.uint32, is_anchor=bool, is_shared=bool)
_HIT_MESSAGES = MessageCodec(tags=np.uint32)
_EXTENSION_MESSAGES = MessageCodec(
    fingerprints=np.uint64, earliest=np.int64, is_shared=bool
)
_REPEAT_MESSAGES = MessageCodec(fingerprints=np.uint64, earliest=np.int64)
_ADDED_COLUMNS_SCHEMA = "remainder string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"
_WORD_AND_SPACE = re.compile(rf"{WORD_PATTERN}\s*", re.ASCII)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every word in a window of `min_words` words that also appears in a document with a smaller `doc_id`.

    Words must match exactly, but the whitespace between them may differ. Windows are matched against the original
    input by 64-bit fingerprint and sharded by a second hash. Each word is removed with its trailing whitespace.

    Returns all input rows and columns with `text` deduplicated, and adds `n_words` (before removal), `n_removed` and
    `repeats`, the removed spans as word positions `[start, end)`. These replace input columns of the same names.
    Texts without repeats, including null and empty texts, are unchanged. Rows with equal ids are not deduplicated
    against each other, and a text is not deduplicated against itself. Null ids sort last.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    passthrough_cols = [quoted(name) for name in docs.columns if name != "text"]
    input_df = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
        sanitize_text().alias("text"),
        F.isnotnull("text").alias("has_text"),
        F.struct(*passthrough_cols).alias("others"),
    )
    bundles, num_bundles = group_into_bundles(input_df)
    search = _SearchConfig(min_words, shard_count=num_bundles)

    def index_and_probe(bundle: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        return _index_and_probe(search, bundle, rows)

    probes = bundles.applyInArrow(index_and_probe, _PROBE_MESSAGES.schema)
    hits = group_by_partition_id(probes).applyInArrow(_find_hits, _HIT_MESSAGES.schema)
    extensions = bundles.cogroup(group_by_partition_id(hits)).applyInArrow(
        partial(_extend_hits, search), _EXTENSION_MESSAGES.schema
    )
    repeats = group_by_partition_id(extensions).applyInArrow(
        _confirm_repeats, _REPEAT_MESSAGES.schema
    )
    schema = StructType(
        [
            *input_df.select("has_text", "others").schema,
            *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA),
        ]
    )
    deduped_df = bundles.cogroup(group_by_partition_id(repeats)).applyInArrow(
        partial(_remove_repeats, search), schema
    )

    added_cols = ["n_words", "n_removed", "repeats"]
    text = F.when(F.col("has_text"), F.col("remainder"))
    retained_cols = [name for name in docs.columns if name.lower() not in added_cols]
    return deduped_df.select(
        *(
            (text if name == "text" else F.col("others")[name]).alias(name)
            for name in retained_cols
        ),
        *added_cols,
    )


@dataclass(frozen=True)
class _SearchConfig:
    min_words: int
    shard_count: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2


class _BundleWords:
    """A bundle's words as flat arrays of hashes, document ids and positions within each document."""

    def __init__(self, rows: pa.Table):
        words = split_words(rows["text"].combine_chunks())
        lengths = np.diff(words.bounds)
        self.bounds = words.bounds
        self.hashes = words.distinct_hashes()[words.codes]
        self.doc_ids = np.repeat(rows["doc_id"].to_numpy(), lengths)
        self.places = positions_in_segment(words.bounds)
        self._remaining = np.repeat(lengths, lengths) - self.places

    def starts(self, window_size: int) -> np.ndarray:
        """Return the start of every window of `window_size` words that fits within one document."""
        return np.flatnonzero(self._remaining >= window_size)

    def sorted_blocks(self, search: _SearchConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return each sliding block's start and key, sorted by key. A key is the shard id followed by a 32-bit tag."""
        starts = self.starts(search.block_words)
        keys = rolling_hashes(self.hashes, search.block_words)[starts] % np.uint64(
            search.shard_count << 32
        )
        order = np.argsort(keys)
        return starts[order], keys[order]

    def holders(
        self, starts: np.ndarray, group_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group `starts` at `group_offsets`; return each group's minimum doc id and whether it has multiple ids."""
        min_doc_ids = np.minimum.reduceat(self.doc_ids[starts], group_offsets)
        return (
            min_doc_ids,
            np.maximum.reduceat(self.doc_ids[starts], group_offsets) > min_doc_ids,
        )


def _index_and_probe(
    search: _SearchConfig, bundle: tuple[pa.Scalar], rows: pa.Table
) -> pa.Table:
    """Send each distinct block in a bundle to its shard, flagged as an anchor if any occurrence is block-aligned."""
    words = _BundleWords(rows)
    starts, keys = words.sorted_blocks(search)
    group_offsets = run_starts(keys)
    is_anchor = np.logical_or.reduceat(
        words.places[starts] % search.block_words == 0, group_offsets
    )
    _, is_shared = words.holders(starts, group_offsets)
    return _PROBE_MESSAGES.pack(
        keys[group_offsets] >> 32,
        bundle[0].as_py(),
        keys[group_offsets],
        is_anchor,
        is_shared,
    )


def _find_hits(shard: tuple[pa.Scalar], probes: pa.Table) -> pa.Table:
    """Send each bundle the tags of its blocks that match an anchor and occur in more than one document."""
    bundle_ids, tags, is_anchor, is_shared = _PROBE_MESSAGES.unpack(probes)
    matched, anchor_indices = find_in_sorted(np.sort(tags[is_anchor]), tags)
    hits = matched[
        np.bincount(anchor_indices, 1 + is_shared[matched])[anchor_indices] > 1
    ]
    return _HIT_MESSAGES.pack(bundle_ids[hits], shard[0].as_py(), tags[hits])


def _extend_hits(
    search: _SearchConfig, bundle: tuple[pa.Scalar], rows: pa.Table, hits: pa.Table
) -> pa.Table:
    """Send each distinct window of `min_words` words that contains one of the bundle's hits to its shard."""
    words = _BundleWords(rows)
    window_size = search.min_words
    starts, keys = words.sorted_blocks(search)
    shard_ids, tags = _HIT_MESSAGES.unpack(hits)
    hit_starts = starts[
        find_in_sorted(np.sort(shard_ids.astype(np.uint64) << 32 | tags), keys)[0]
    ]
    contains_hit = _coverage_mask(
        np.maximum(hit_starts + search.block_words - window_size, 0),
        hit_starts + 1,
        len(words.hashes),
    )
    starts = words.starts(window_size)
    starts = starts[contains_hit[starts]]
    fingerprints = rolling_hashes(words.hashes, window_size)
    starts = starts[np.argsort(fingerprints[starts])]
    group_offsets = run_starts(fingerprints[starts])
    shard_ids = rolling_hashes(words.hashes, window_size, MULTIPLIERS[1])[
        starts[group_offsets]
    ] % np.uint64(search.shard_count)
    return _EXTENSION_MESSAGES.pack(
        shard_ids,
        bundle[0].as_py(),
        fingerprints[starts[group_offsets]],
        *words.holders(starts, group_offsets),
    )


def _confirm_repeats(extensions: pa.Table) -> pa.Table:
    """Send each bundle the extensions it repeats from an earlier document, with their minimum doc ids."""
    bundle_ids, fingerprints, local_min_ids, is_shared = _EXTENSION_MESSAGES.unpack(
        extensions
    )
    distinct_fingerprints, group_ids = np.unique(fingerprints, return_inverse=True)
    global_min_ids = np.full(len(distinct_fingerprints), np.iinfo(np.int64).max)
    np.minimum.at(global_min_ids, group_ids, local_min_ids)
    is_repeat = is_shared | (global_min_ids[group_ids] < local_min_ids)
    return _REPEAT_MESSAGES.pack(
        bundle_ids[is_repeat],
        0,
        fingerprints[is_repeat],
        global_min_ids[group_ids[is_repeat]],
    )


def _remove_repeats(
    search: _SearchConfig, rows: pa.Table, repeats: pa.Table
) -> pa.Table:
    """Remove confirmed repeats from a bundle's documents, keeping each in its earliest document."""
    words = _BundleWords(rows)
    window_size = search.min_words
    _, fingerprints, min_doc_ids = _REPEAT_MESSAGES.unpack(repeats)
    order = np.argsort(fingerprints)
    starts = words.starts(window_size)
    matched, lookup_indices = find_in_sorted(
        fingerprints[order], rolling_hashes(words.hashes, window_size)[starts]
    )
    starts = starts[matched][
        min_doc_ids[order[lookup_indices]] < words.doc_ids[starts[matched]]
    ]
    is_removed = _coverage_mask(starts, starts + window_size, len(words.hashes))

    removed_counts = segment_sum(is_removed, words.bounds)
    texts = rows["text"].to_pylist()
    for i in np.flatnonzero(removed_counts):
        keep_mask = ~is_removed[words.bounds[i] : words.bounds[i + 1]]
        texts[i] = (
            "".join(compress(_WORD_AND_SPACE.findall(texts[i]), keep_mask.tolist()))
            if keep_mask.any()
            else ""
        )
    added_cols = [
        pa.array(texts, pa.string()),
        np.diff(words.bounds),
        removed_counts,
        _removed_spans(is_removed, words),
    ]
    column_names = [
        "has_text",
        "others",
        "remainder",
        "n_words",
        "n_removed",
        "repeats",
    ]
    return pa.table([rows["has_text"], rows["others"], *added_cols], column_names)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any `[start, end)` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _removed_spans(is_removed: np.ndarray, words: _BundleWords) -> pa.ListArray:
    """Return the maximal spans of removed words for each document."""
    continues_span = np.append(
        is_removed & np.roll(is_removed, 1) & (words.places > 0), False
    )
    first_indices = np.flatnonzero(is_removed & ~continues_span[:-1])
    last_indices = np.flatnonzero(is_removed & ~continues_span[1:])
    spans = pa.StructArray.from_arrays(
        [words.places[first_indices], words.places[last_indices] + 1], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_indices, words.bounds).astype(np.int32), spans
    )
