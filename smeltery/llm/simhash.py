"""Near-duplicate detection with SimHash, which maps similar texts to fingerprints with a small Hamming distance."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.execution import settle, materialize_as_parquet
from smeltery.llm.arrays import (
    lengths_to_offsets,
    to_ragged_bytes,
    hash_slices,
    segment_ids,
    positions_in_segment,
    segment_sum,
)
from smeltery.llm.components import connected_components
from smeltery.llm.documents import filter_by_ids, select_id_and_text
from smeltery.llm.hamming import near_neighbours
from smeltery.llm.terms import make_text_udf, word_strings
from smeltery.operators.joins import Lookup


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (long) and `component_id`, the smallest ID in the document's connected component.

    Text is ASCII-lowercased. A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes;
    a text with fewer than `shingle_words` words is a single shingle. Documents are linked if their fingerprints are
    within Hamming distance `max_distance`. Fingerprints are deduplicated first, and the neighbor search is exact.

    A text with no words has fingerprint 0 and is matched as usual. Duplicate rows are preserved. Rows with a null
    ID are matched but never supply the component ID; a group with only null IDs has a null `component_id`.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance from 0 to 63"
        )
    simhash_udf = make_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )
    fingerprints_df = materialize_as_parquet(
        select_id_and_text(docs).select(
            "doc_id", simhash_udf(F.col("text")).alias("fingerprint")
        )
    )
    distinct_df = settle(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(near_neighbours(distinct_df, max_distance)).toDF(
        "fingerprint", "root"
    )

    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_by_root = Lookup(
        components_df.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    component_by_fingerprint = Lookup(
        component_by_root.attach(components_df).select("fingerprint", "component_id"),
        ["fingerprint"],
    )
    return component_by_fingerprint.attach(fingerprints_df).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest ID in each of the `near_duplicate_groups`, preserving all columns.

    Rows with the same ID are kept or dropped together, and rows with the same ID and text are deduplicated. Rows
    with a null ID are always kept.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        F.isnotnull("doc_id")
    )
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id"))
    id_summary_df = groups_df.groupBy("doc_id").agg(
        is_canonical.alias("stays"), F.count("*").alias("rows")
    )
    duplicate_ids_df = settle(
        id_summary_df.filter(~F.col("stays") | (F.col("rows") > 1))
    )
    deduplicated_df = filter_by_ids(
        docs, duplicate_ids_df.filter("stays"), "semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_ids(docs, duplicate_ids_df, "anti").union(deduplicated_df)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, doc_offsets = word_strings(pc.ascii_lower(texts))
    word_bytes, byte_offsets = to_ragged_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    word_counts = np.diff(doc_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_offsets = lengths_to_offsets(shingle_counts)
    doc_indices = segment_ids(shingle_offsets)
    starts = doc_offsets[doc_indices] + positions_in_segment(shingle_offsets)
    hashes = hash_slices(
        word_bytes,
        byte_offsets[starts],
        byte_offsets[np.minimum(starts + shingle_words, doc_offsets[doc_indices + 1])]
        - 1,
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        fingerprints |= (
            2 * segment_sum(hashes >> bit & 1, shingle_offsets) > shingle_counts
        ).astype(np.uint64) << bit
    return fingerprints.view(np.int64)
