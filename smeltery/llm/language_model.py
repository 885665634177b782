"""Score documents with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Each text is tokenized into ASCII-lowercased words, followed by one end token.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.execution import materialize_as_parquet
from smeltery.llm.arrays import MULTIPLIERS, mix64, segment_sum
from smeltery.llm.count_filter import (
    LOOKUP_RESPONSES,
    COUNT_MESSAGES,
    LOOKUP_REQUESTS,
    CountFilter,
    expected_counts,
    probe,
)
from smeltery.llm.documents import select_id_and_text
from smeltery.llm.parcels import group_by_partition_id, group_into_bundles
from smeltery.llm.terms import CHUNK_BYTES, Terms, map_chunks, split_words
from smeltery.llm.vocabulary import ROW_KEY, count_terms, keyed_texts, sum_term_values
from smeltery.operators.joins import join_null_safe

# Additive smoothing constant, so that unseen tokens have a nonzero probability.
PSEUDO_COUNT = 0.1
# N-grams whose history occurs c times get the interpolation weight HISTORY_WEIGHT * c / (c + HISTORY_DOUBT).
HISTORY_WEIGHT, HISTORY_DOUBT = 0.3, 10.0
# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_NGRAMS_PER_SHARD, _MIN_SHARDS = 1_000_000, 64
_SCORES_SCHEMA = "doc_id long, checksum int, n_tokens long, score double"


def score_documents(
    docs: DataFrame,
    training: DataFrame,
    order: int = 2,
    max_broadcast_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Compute each document's log10 probability under models trained on all of `training`.

    * `score`: from an interpolated model of n-grams of up to `order` tokens. Counts are quantised into a
      `CountFilter`, which grows with the training corpus. A filter of up to `max_broadcast_bytes` is
      broadcast, so no text is shuffled. A larger one stays sharded, and lookups are routed to the shards.
      Both strategies produce the same scores.
    * `base_score`: a baseline from exact, smoothed unigram counts.
    * `n_tokens` and `n_known`: the document's total and in-vocabulary tokens. `train_tokens`: total training tokens.

    A null or empty text has only the end token. Duplicate rows are each counted in training; in scoring, duplicates
    and null ids each keep their own row. Without training data, every token is the unknown token and scores are 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    vocabulary = materialize_as_parquet(count_terms(training, _split_tokens))
    occurrences = F.col("occurrences")
    totals = vocabulary.agg(
        F.sum(occurrences),
        F.count("*"),
        F.sum(F.when(F.col("term") == _END_TOKEN, occurrences)),
    ).first()
    model = _Model(order, *(total or 0 for total in totals))

    partial_counts = map_chunks(
        select_id_and_text(training).select("text"), model.count, COUNT_MESSAGES.schema
    )
    counts = CountFilter.build(partial_counts, model.shard_count)
    score_fn = (
        _score_by_broadcast
        if counts.size_bytes <= max_broadcast_bytes
        else _score_by_shards
    )
    scores = score_fn(keyed_texts(docs), model, counts)

    term_values = vocabulary.withColumns(
        {
            "known": F.lit(1).cast("byte"),
            "gain": F.log10(occurrences / PSEUDO_COUNT + 1),
        }
    )
    doc_totals = sum_term_values(docs, _split_tokens, term_values, ["known", "gain"])
    return join_null_safe(scores, doc_totals, ROW_KEY).select(
        "doc_id",
        "n_tokens",
        F.col("known").cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (
            F.col("gain") + F.col("n_tokens") * math.log10(PSEUDO_COUNT / model.mass)
        ).alias("base_score"),
        "score",
    )


@dataclass(frozen=True)
class _Model:
    """Parameters tasks need besides the filter: n-gram order and training counts (tokens, distinct tokens, texts)."""

    order: int
    tokens: int
    distinct: int
    texts: int

    @property
    def mass(self) -> float:
        return self.tokens + PSEUDO_COUNT * (self.distinct + 1)

    @property
    def shard_count(self) -> int:
        return max(_MIN_SHARDS, math.ceil(self.tokens * self.order / _NGRAMS_PER_SHARD))

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram keys and text offsets. Row n holds the key of the (n + 1)-gram ending at each token."""
        tokens = _split_tokens(texts)
        keys = [tokens.distinct_hashes()[tokens.codes]]
        for length in range(1, self.order):
            history_keys = np.roll(keys[-1], 1)
            history_keys[tokens.bounds[:-1]] = length
            keys.append(mix64(history_keys * MULTIPLIERS[0] + keys[0]))
        return np.stack(keys), tokens.bounds

    def count(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate n-gram counts so that a frequent n-gram is shuffled only once per chunk."""
        for chunk in chunks:
            keys, counts = np.unique(self.ngrams(chunk["text"])[0], return_counts=True)
            yield from COUNT_MESSAGES.pack(
                keys % np.uint64(self.shard_count), 0, keys, counts
            ).to_batches()

    def score(
        self, batch: pa.RecordBatch, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.RecordBatch:
        """Return each row's key, `n_tokens` and `score`. `lookup_levels` probes the filter for sorted n-gram keys."""
        ngrams, bounds = self.ngrams(batch["text"])
        keys, inverse = np.unique(ngrams, return_inverse=True)
        ngram_counts, *higher_order_counts = expected_counts(lookup_levels(keys))[
            inverse
        ].reshape(ngrams.shape)
        probabilities = (
            np.minimum(ngram_counts, self.tokens) + PSEUDO_COUNT
        ) / self.mass
        for counts in higher_order_counts:
            history_counts = np.roll(ngram_counts, 1)
            history_counts[bounds[:-1]] = self.texts
            # An n-gram cannot outnumber its prefix or suffix, so capping it corrects many filter overestimates.
            ngram_counts = np.minimum(counts, np.minimum(history_counts, ngram_counts))
            weight = HISTORY_WEIGHT / (history_counts + HISTORY_DOUBT)
            probabilities = (
                weight * ngram_counts + (1 - weight * history_counts) * probabilities
            )
        scores = segment_sum(np.log10(probabilities), bounds)
        return pa.record_batch(
            [*batch.select(ROW_KEY), np.diff(bounds), scores],
            [*ROW_KEY, "n_tokens", "score"],
        )


def _split_tokens(texts: pa.Array) -> Terms:
    words = split_words(pc.ascii_lower(texts))
    return Terms(
        pa.concat_arrays([words.distinct, pa.array([_END_TOKEN], words.distinct.type)]),
        np.insert(words.codes, words.bounds[1:], len(words.distinct)),
        words.bounds + np.arange(len(words.bounds)),
    )


def _score_by_broadcast(
    texts: DataFrame, model: _Model, counts: CountFilter
) -> DataFrame:
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(counts.gather())

    def score_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            yield model.score(chunk, lambda keys: probe(*broadcast_filter.value, keys))

    # Use smaller chunks because each worker also holds the entire filter in memory.
    return map_chunks(texts, score_chunks, _SCORES_SCHEMA, size=CHUNK_BYTES // 4)


def _score_by_shards(texts: DataFrame, model: _Model, counts: CountFilter) -> DataFrame:
    def build_requests(bundle_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        keys = np.unique(model.ngrams(rows["text"].combine_chunks())[0])
        return LOOKUP_REQUESTS.pack(
            keys % np.uint64(model.shard_count), bundle_key[0].as_py(), keys
        )

    def score_bundle(rows: pa.Table, responses: pa.Table) -> pa.Table:
        _, response_keys, response_levels = LOOKUP_RESPONSES.unpack(responses)

        def lookup_levels(keys: np.ndarray) -> np.ndarray:
            levels = np.zeros(len(keys), np.uint8)
            levels[np.searchsorted(keys, response_keys)] = response_levels
            return levels

        return pa.Table.from_batches(
            [model.score(rows.combine_chunks().to_batches()[0], lookup_levels)]
        )

    bundles, _ = group_into_bundles(texts)
    responses = counts.answer(
        bundles.applyInArrow(build_requests, LOOKUP_REQUESTS.schema)
    )
    return bundles.cogroup(group_by_partition_id(responses)).applyInArrow(
        score_bundle, _SCORES_SCHEMA
    )
