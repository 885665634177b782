"""Compute exact corpus term counts and sum per-term values for each document."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import find_in_sorted, segment_ids, segment_sum
from smeltery.llm.documents import select_id_and_text
from smeltery.llm.terms import Splitter, map_chunks

# A term is frequent if it accounts for more than 1 / MAX_FREQUENT_TERMS of all occurrences. This bounds the number
# of frequent terms in any corpus; natural text reaches about a tenth of the bound.
MAX_FREQUENT_TERMS = 2**23
# Composite key that distinguishes documents with duplicate ids.
ROW_KEY = ("doc_id", "checksum")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the `ROW_KEY` columns and text of each document."""
    return select_id_and_text(docs).withColumn("checksum", F.hash("text"))


def count_terms(docs: DataFrame, splitter: Splitter) -> DataFrame:
    """Return each distinct `term` with its `occurrences`, pre-aggregating within each task before the shuffle."""

    def count_chunk_terms(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            terms = splitter(chunk["text"])
            yield pa.record_batch(
                {"term": terms.distinct, "occurrences": np.bincount(terms.codes)}
            )

    partial_counts_df = map_chunks(
        select_id_and_text(docs).select("text"),
        count_chunk_terms,
        "term string, occurrences long",
    )
    return partial_counts_df.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences")
    )


def sum_term_values(
    docs: DataFrame,
    splitter: Splitter,
    vocabulary: DataFrame,
    value_cols: Sequence[str],
) -> DataFrame:
    """Sum the `value_cols` of a materialized `vocabulary` over each text's terms, one row per distinct `ROW_KEY`.

    Term frequencies are joined to the vocabulary in two parts to avoid skew. Frequent terms, which would be hot
    keys, are broadcast by 64-bit hash and summed map-side. Only the per-document frequencies of rare terms are
    shuffled. Out-of-vocabulary terms contribute nothing.
    """
    total_occurrences = vocabulary.agg(F.sum("occurrences")).first()[0] or 0
    is_frequent = F.col("occurrences") > max(1, total_occurrences // MAX_FREQUENT_TERMS)
    frequent_terms = (
        vocabulary.filter(is_frequent)
        .select(F.xxhash64("term").alias("hash"), *value_cols)
        .toArrow()
        .sort_by("hash")
    )
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(
        {name: frequent_terms[name].to_numpy() for name in frequent_terms.column_names}
    )

    def compute_frequencies(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            yield from _split_frequencies(
                chunk, splitter, broadcast_terms.value, value_cols
            )

    schema = "doc_id long, checksum int, term string, frequency long, subtotals array<double>"
    frequencies_df = map_chunks(keyed_texts(docs), compute_frequencies, schema)
    # Subtotal rows have a null term. Salt the join key with `lane` to spread them across partitions.
    salt = F.when(F.col("term").isNull(), F.hash(*ROW_KEY)).otherwise(0)
    rare_terms_df = vocabulary.filter(~is_frequent).select(
        "term", F.isnull("term").cast("int").alias("lane"), *value_cols
    )
    joined_df = frequencies_df.withColumn("lane", salt).join(
        rare_terms_df, ["term", "lane"], "left"
    )
    contributions = [
        F.coalesce(F.col("subtotals")[i], F.col(name) * F.col("frequency"))
        for i, name in enumerate(value_cols)
    ]
    num_copies = F.count("subtotals")
    return joined_df.groupBy(*ROW_KEY).agg(
        *(
            (F.sum(expr) / num_copies).alias(name)
            for expr, name in zip(contributions, value_cols)
        )
    )


def _split_frequencies(
    chunk: pa.RecordBatch,
    splitter: Splitter,
    frequent_terms: dict[str, np.ndarray],
    value_cols: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield one row of frequent-term subtotals per text, then one frequency row per (text, rare term) pair."""
    terms = splitter(chunk["text"])
    keys = chunk.select(ROW_KEY)
    matched, lookup_indices = find_in_sorted(
        frequent_terms["hash"], terms.distinct_hashes().view(np.int64)
    )
    subtotals = np.zeros((len(chunk), len(value_cols)))
    for i, name in enumerate(value_cols):
        weights = np.zeros(len(terms.distinct))
        weights[matched] = frequent_terms[name][lookup_indices]
        subtotals[:, i] = segment_sum(weights[terms.codes], terms.bounds)
    subtotal_lists = pa.FixedSizeListArray.from_arrays(
        pa.array(subtotals.ravel()), len(value_cols)
    ).cast(pa.list_(pa.float64()))
    column_names = [*ROW_KEY, "term", "frequency", "subtotals"]
    yield pa.record_batch(
        [
            *keys,
            pa.nulls(len(chunk), pa.string()),
            pa.nulls(len(chunk), pa.int64()),
            subtotal_lists,
        ],
        column_names,
    )

    is_rare = np.ones(len(terms.distinct), bool)
    is_rare[matched] = False
    doc_term_pairs, counts = np.unique(
        (segment_ids(terms.bounds) << 32 | terms.codes)[is_rare[terms.codes]],
        return_counts=True,
    )
    rare_terms = terms.distinct.take(doc_term_pairs & 0xFFFFFFFF)
    yield pa.record_batch(
        [
            *keys.take(doc_term_pairs >> 32),
            rare_terms,
            counts,
            pa.nulls(len(doc_term_pairs), subtotal_lists.type),
        ],
        column_names,
    )
