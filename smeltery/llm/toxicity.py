"""A toxicity classifier trained with positive-unlabelled (PU) learning, which requires no negative examples.

It minimises the non-negative risk of Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator"
(2017). Unlabelled text is a mixture with a known fraction of toxic text, the class prior. The loss on non-toxic text
is therefore the loss on the mixture minus the prior times the loss on toxic text, clamped at zero.

The features are word stems, so inflected and invented forms of a slur also match, in any language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.execution import settle, materialize_with_metric
from smeltery.llm.arrays import (
    MULTIPLIERS,
    to_ragged_bytes,
    find_in_sorted,
    segment_ids,
    sigmoid,
)
from smeltery.llm.descent import minimize_with_adam
from smeltery.llm.documents import select_id_and_text, sanitize_text, training_sample
from smeltery.llm.terms import Terms, map_chunks, make_text_udf, split_words

# Byte lengths of the word prefixes used as stems. The end-of-word marker counts as one extra byte.
STEM_BYTES = range(4, 13)
# Stem frequencies are per 100 words. This is added to the word count to smooth them for short texts.
_ADDED_WORDS = 50
_MIN_SUPPORT = 3
# L1 penalty: one unit of weight costs as much as misclassifying this many positive examples.
_WEIGHT_PENALTY = 0.1
_STEPS, _RATE = 400, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: sorted hashes of predictive `stems`, their non-negative `weights`, and a log-odds `bias`."""

    stems: np.ndarray
    weights: np.ndarray
    bias: float

    def toxicity(self, column: str = "text") -> Column:
        """Score each full text from 0 to 1, where 0.5 or higher is toxic. Null text is scored as empty text."""

        def score(texts: pa.Array) -> np.ndarray:
            row_indices, stem_indices, frequencies = _stem_frequencies(
                texts, self.stems
            )
            return sigmoid(
                self.bias
                + np.bincount(
                    row_indices, self.weights[stem_indices] * frequencies, len(texts)
                )
            )

        return make_text_udf(score, "double")(sanitize_text(column))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_documents: int = 12_000,
    max_bytes: int = 32 * 2**20,
) -> ToxicityModel:
    """Fit a model using documents with `toxic` = 1 in `labels` as positives and all documents as unlabelled examples.

    Texts are deduplicated first. The positive and unlabelled samples are each limited to `max_documents` and
    `max_bytes`, and `prior` is the toxic fraction of distinct texts, not of rows.
    No document is used as a negative example. Labels of 0 are only used to estimate `prior` when it is not given.

    Null labels and labels without a matching document are ignored, and a text with conflicting labels is toxic.
    Without positive examples, the model classifies nothing as toxic.
    """
    deduped_df = _deduplicate_texts(docs, labels)
    if prior is None:
        prior = deduped_df.agg(
            (F.count_if("is_toxic") + 1) / (F.count("is_toxic") + 2)
        ).first()[0]
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    positive_df, unlabelled_df = (
        training_sample(
            docs,
            candidates_df.select("doc_id"),
            max_documents,
            F.octet_length("text"),
            max_bytes,
        )
        for candidates_df in (deduped_df.filter("is_toxic"), deduped_df)
    )
    sample_df = positive_df.select("text", F.lit(True).alias("is_confirmed")).union(
        unlabelled_df.select("text", F.lit(False))
    )
    stems = _select_predictive_stems(sample_df, prior)
    if not len(stems):
        return ToxicityModel(stems, np.zeros(0), -np.inf)

    def vectorise(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            row_indices, *feature_arrays = _stem_frequencies(chunk["text"], stems)
            offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1)).astype(
                np.int32
            )
            feature_lists = [
                pa.ListArray.from_arrays(offsets, values) for values in feature_arrays
            ]
            yield pa.record_batch(
                [chunk["draw"], chunk["is_confirmed"], *feature_lists],
                ["draw", "is_confirmed", "at", "x"],
            )

    schema = "draw long, is_confirmed boolean, at array<long>, x array<double>"
    features = (
        map_chunks(sample_df.withColumn("draw", F.xxhash64("*")), vectorise, schema)
        .toArrow()
        .sort_by("draw")
    )
    coo_arrays = (
        pc.list_parent_indices(features["at"]),
        pc.list_flatten(features["at"]),
        pc.list_flatten(features["x"]),
    )
    examples = _Examples(
        *(values.to_numpy() for values in coo_arrays),
        features["is_confirmed"].to_numpy(),
    )
    return _minimise_risk(examples, stems, prior)


def risk_gradient(
    log_odds: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative risk under sigmoid loss with respect to each example's log-odds.

    A negative estimated loss on non-toxic text indicates overfitting. The gradient then only corrects that term.
    """
    scores = sigmoid(log_odds)
    positive_weights = prior * is_positive / max(is_positive.sum(), 1)
    negative_weights = ~is_positive / max((~is_positive).sum(), 1) - positive_weights
    return (
        scores
        * (1 - scores)
        * (
            negative_weights - positive_weights
            if negative_weights @ scores >= 0
            else -negative_weights
        )
    )


@dataclass(frozen=True)
class _Examples:
    """A sparse matrix of stem frequencies in COO format, with a mask of the positive (confirmed toxic) rows."""

    rows: np.ndarray
    stems: np.ndarray
    frequencies: np.ndarray
    is_confirmed: np.ndarray


def _deduplicate_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the minimum `doc_id` and `is_toxic` (null if unlabelled) per distinct text. Shuffles hashes, not texts."""
    doc_labels_df = (
        labels.filter(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("is_toxic"))
    )
    digests_df = (
        select_id_and_text(docs)
        .filter(F.isnotnull("doc_id"))
        .select("doc_id", F.xxhash64("text").alias("digest"))
    )
    grouped_by_digest = digests_df.join(
        doc_labels_df.hint("merge"), "doc_id", "left"
    ).groupBy("digest")
    return settle(
        grouped_by_digest.agg(
            F.min("doc_id").alias("doc_id"), F.max("is_toxic").alias("is_toxic")
        ).drop("digest")
    )


def _minimise_risk(
    examples: _Examples, stems: np.ndarray, prior: float
) -> ToxicityModel:
    l1_penalty = _WEIGHT_PENALTY * prior / max(examples.is_confirmed.sum(), 1)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weighted_features = parameters[examples.stems] * examples.frequencies
        log_odds = parameters[-1] + np.bincount(
            examples.rows, weighted_features, len(examples.is_confirmed)
        )
        log_odds_grad = risk_gradient(log_odds, examples.is_confirmed, prior)
        weight_grad = np.bincount(
            examples.stems,
            log_odds_grad[examples.rows] * examples.frequencies,
            len(stems),
        )
        return np.append(weight_grad + l1_penalty, log_odds_grad.sum())

    lower_bounds = np.append(np.zeros(len(stems)), -np.inf)
    parameters = minimize_with_adam(
        compute_gradient, np.zeros(len(stems) + 1), _STEPS, _RATE, lower_bounds
    )
    is_nonzero = parameters[:-1] > 0
    return ToxicityModel(
        stems[is_nonzero], parameters[:-1][is_nonzero], float(parameters[-1])
    )


def _select_predictive_stems(sample_df: DataFrame, prior: float) -> np.ndarray:
    """Return all stems that occur mostly in toxic text. Their number is bounded by the positive sample's size."""
    positive_count = F.col("confirmed")
    unlabelled_count = F.col("unlabelled")
    agg_exprs = [F.sum(name).alias(name) for name in ("confirmed", "unlabelled")]
    counts_df = (
        map_chunks(
            sample_df, _count_stems, "stem long, confirmed long, unlabelled long"
        )
        .groupBy("stem")
        .agg(*agg_exprs)
    )
    counts_df, stem_ratio = materialize_with_metric(
        counts_df, F.try_divide(F.sum(positive_count), F.sum(unlabelled_count))
    )
    doc_ratio = sample_df.agg(
        F.try_divide(F.count_if("is_confirmed"), F.count_if(~F.col("is_confirmed")))
    ).first()[0]
    # If toxic texts are much longer, the stem ratio alone would reject even stems that occur only in toxic text.
    expected_count = unlabelled_count * min(stem_ratio or 1.0, doc_ratio or 1.0)
    is_predictive = (positive_count >= _MIN_SUPPORT) & (
        prior * positive_count >= (1 + prior) / 2 * expected_count
    )
    return np.sort(
        counts_df.filter(is_predictive).select("stem").toArrow()["stem"].to_numpy()
    )


def _count_stems(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each stem's occurrences in positive and unlabelled texts. Each distinct word counts once per text."""
    for chunk in chunks:
        words = split_words(chunk["text"])
        doc_word_pairs, _ = np.unique(
            segment_ids(words.bounds) << 32 | words.codes, return_counts=True
        )
        is_positive = chunk["is_confirmed"].to_numpy(zero_copy_only=False)[
            doc_word_pairs >> 32
        ]
        stems = _hash_stems(words)
        word_indices, _ = np.nonzero(stems)
        distinct_stems, stem_indices = np.unique(stems[stems != 0], return_inverse=True)
        columns = {"stem": distinct_stems}
        for name, weights in (("confirmed", is_positive), ("unlabelled", ~is_positive)):
            columns[name] = np.bincount(
                stem_indices,
                np.bincount(doc_word_pairs & 0xFFFFFFFF, weights)[word_indices],
            ).astype(np.int64)
        yield pa.record_batch(columns)


def _stem_frequencies(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the frequencies of the `vocabulary` stems in `texts` as sparse (rows, columns, values), sorted by row."""
    words = split_words(texts)
    stems = _hash_stems(words)
    column_indices = np.full(stems.shape, -1, np.int32)
    matched, lookup_indices = find_in_sorted(vocabulary, stems.ravel())
    column_indices.flat[matched] = lookup_indices
    matched_positions = np.flatnonzero((column_indices >= 0).any(axis=1)[words.codes])
    doc_stem_pairs = (
        segment_ids(words.bounds)[matched_positions, None] << 32
        | column_indices[words.codes[matched_positions]]
    )
    doc_stem_pairs, counts = np.unique(
        doc_stem_pairs[doc_stem_pairs >= 0], return_counts=True
    )
    row_indices = doc_stem_pairs >> 32
    return (
        row_indices,
        doc_stem_pairs & 0xFFFFFFFF,
        100 * counts / (np.diff(words.bounds)[row_indices] + _ADDED_WORDS),
    )


def _hash_stems(words: Terms) -> np.ndarray:
    """Hash the stems of each distinct word after lowercasing and removing punctuation. Missing stems are 0."""
    data, offsets = to_ragged_bytes(
        pc.replace_substring_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", "")
    )
    byte_values = np.frombuffer(data + bytes(STEM_BYTES[-1]), np.uint8)
    lengths = np.diff(offsets)
    hashes = np.ones(len(lengths), np.uint64)
    stems = []
    for prefix_len in range(1, STEM_BYTES[-1] + 1):
        hashes = (
            hashes
            ^ np.where(
                prefix_len <= lengths, byte_values[offsets[:-1] + prefix_len - 1], 0
            )
        ) * MULTIPLIERS[0]
        if prefix_len in STEM_BYTES:
            stems.append(
                np.where(
                    prefix_len <= np.maximum(lengths + 1, STEM_BYTES[0]), hashes, 0
                )
            )
    return np.column_stack(stems).view(np.int64)
