"""Score document quality with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's emission score is linear in its own features and those of the adjacent lines, and transition weights link
neighbouring labels. A document's quality is the expected fraction of its characters in good lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    lengths_to_offsets,
    to_ragged_bytes,
    positions_in_segment,
    sigmoid,
    segment_sum,
    to_binary_array,
)
from smeltery.llm.descent import minimize_with_adam
from smeltery.llm.documents import select_id_and_text, sanitize_text, training_sample
from smeltery.llm.line_features import (
    FEATURE_COUNT,
    LineFeatures,
    extract_line_features,
)
from smeltery.llm.terms import map_chunks, make_text_udf

_PENALTY, _STEPS, _RATE = 1e-5, 80, 0.5
# Flip a line's inherited document label if the per-line model gives the opposite label more than this probability.
_RELABEL_THRESHOLD = 0.9


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: emission `weights` for the good label, and `transitions[a, b]` for label b following label a."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return the marginal probability that each line is good, given its full text."""
        emissions = (_add_context_features(lines) * self.weights).sum(axis=1)
        return sigmoid(
            emissions + sum(forward_backward(emissions, lines.bounds, self.transitions))
        )

    def quality(self, column: str = "text") -> Column:
        """Return the length-weighted mean of each text's `marginals`. Null, empty and blank texts score 0."""

        def score_quality(texts: pa.Array) -> np.ndarray:
            lines = extract_line_features(texts)
            expected_good_chars = segment_sum(
                self.marginals(lines) * lines.lengths, lines.bounds
            )
            return np.minimum(
                expected_good_chars
                / np.maximum(segment_sum(lines.lengths, lines.bounds), 1),
                1,
            )

        return make_text_udf(score_quality, "double")(sanitize_text(column))

    def label_lines(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `good_lines`, the `marginals` of the document's non-blank lines in order."""

        def label_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunks:
                lines = extract_line_features(chunk["text"])
                marginals = pa.ListArray.from_arrays(
                    lines.bounds.astype(np.int32), self.marginals(lines)
                )
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "good_lines": marginals}
                )

        return map_chunks(
            select_id_and_text(docs),
            label_chunks,
            "doc_id long, good_lines array<double>",
        )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_lines: int = 150_000,
) -> LineModel:
    """Fit the CRF on a sample limited by `max_documents` and `max_lines`, using `quality` (0 or 1) from `labels`.

    Labels are per document, so each line initially inherits its document's label. A per-line logistic regression
    flips the labels it strongly disagrees with, such as a clean heading in a low-quality document. The CRF is
    then fitted to the line labels by L2-regularised maximum likelihood.

    Null labels are ignored, documents with conflicting labels count as bad, and identical texts are deduplicated.
    If there are no labelled lines, the model predicts 0.5 for every line.
    """
    doc_labels = (
        labels.filter(F.isnotnull("quality"))
        .groupBy("doc_id")
        .agg((F.min("quality") != 0).alias("is_good"))
    )
    sample = training_sample(
        docs, doc_labels, max_documents, F.size(F.split("text", "\n")), max_lines
    )
    doc_features = map_chunks(
        sample,
        _extract_feature_batches,
        "doc_id long, is_good boolean, features binary, lengths binary",
    )
    table = doc_features.toArrow().sort_by(
        [("doc_id", "ascending"), ("lengths", "ascending")]
    )
    (features, _), (lengths, offsets) = (
        to_ragged_bytes(table[name].combine_chunks())
        for name in ("features", "lengths")
    )
    features = np.frombuffer(features, np.float32).reshape(-1, FEATURE_COUNT)
    lines = LineFeatures(features, np.frombuffer(lengths, np.int32), offsets // 4)
    return fit_crf(lines, _infer_line_labels(lines, table["is_good"].to_numpy()))


def fit_crf(lines: LineFeatures, is_good: np.ndarray) -> LineModel:
    """Fit a CRF to `lines` and their `is_good` labels by L2-regularised maximum likelihood."""
    inputs = _add_context_features(lines)
    pair_ends = np.flatnonzero(positions_in_segment(lines.bounds))
    observed_transitions = np.bincount(
        2 * is_good[pair_ends - 1] + is_good[pair_ends], minlength=4
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        emissions = inputs @ parameters[:-4].astype(np.float32)
        transitions = parameters[-4:]
        forward, backward = forward_backward(
            emissions, lines.bounds, transitions.reshape(2, 2)
        )
        prev_logits = (emissions + forward)[pair_ends - 1]
        next_logits = (emissions + backward)[pair_ends]
        pair_scores = (
            np.stack(
                [
                    np.zeros(len(pair_ends)),
                    next_logits,
                    prev_logits,
                    prev_logits + next_logits,
                ]
            )
            + transitions[:, None]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        errors = (sigmoid(emissions + forward + backward) - is_good).astype(np.float32)
        loss_gradient = np.concatenate(
            [
                errors @ inputs,
                (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
                - observed_transitions,
            ]
        )
        return loss_gradient / max(len(inputs), 1) + _PENALTY * parameters

    parameters = minimize_with_adam(
        compute_gradient, np.zeros(inputs.shape[1] + 4), _STEPS, _RATE
    )
    return LineModel(parameters[:-4], parameters[-4:].reshape(2, 2))


def forward_backward(
    emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contributions of all preceding and all following lines to each line's log-odds of being good."""
    backward = _forward(
        emissions[::-1], lengths_to_offsets(np.diff(bounds)[::-1]), transitions.T
    )[::-1]
    return _forward(emissions, bounds, transitions), backward


def _forward(
    emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute forward messages one line position at a time, vectorised across all texts."""
    (bad_to_bad, bad_to_good), (good_to_bad, good_to_good) = transitions
    lengths = np.diff(bounds)
    starts_by_length_desc = bounds[np.argsort(-lengths)]
    messages = np.zeros(len(emissions))
    for position, active_count in enumerate(
        len(lengths) - np.cumsum(np.bincount(lengths))[1:-1]
    ):
        indices = starts_by_length_desc[:active_count] + position
        logits = emissions[indices] + messages[indices]
        messages[indices + 1] = np.logaddexp(
            bad_to_good, logits + good_to_good
        ) - np.logaddexp(bad_to_bad, logits + good_to_bad)
    return messages


def _add_context_features(lines: LineFeatures) -> np.ndarray:
    """Stack an intercept, each line's features, and the feature deltas to the previous and next lines."""
    is_first = positions_in_segment(lines.bounds) == 0
    features = lines.features
    prev_delta = np.roll(features, 1, axis=0) - features
    next_delta = np.roll(features, -1, axis=0) - features
    prev_delta[is_first], next_delta[np.roll(is_first, -1)] = 0, 0
    return np.column_stack(
        [np.ones(len(features), np.float32), features, prev_delta, next_delta]
    )


def _infer_line_labels(lines: LineFeatures, doc_labels: np.ndarray) -> np.ndarray:
    weak_labels = np.repeat(doc_labels, np.diff(lines.bounds))
    inputs = np.column_stack([np.ones(len(weak_labels)), lines.features])

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return (sigmoid(inputs @ weights) - weak_labels) @ inputs / max(
            len(inputs), 1
        ) + _PENALTY * weights

    good_probs = sigmoid(
        inputs
        @ minimize_with_adam(compute_gradient, np.zeros(inputs.shape[1]), _STEPS, _RATE)
    )
    return weak_labels ^ (np.abs(good_probs - weak_labels) > _RELABEL_THRESHOLD)


def _extract_feature_batches(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        lines = extract_line_features(chunk["text"])
        features = to_binary_array(lines.features.ravel(), lines.bounds * FEATURE_COUNT)
        lengths = to_binary_array(lines.lengths.astype(np.int32), lines.bounds)
        yield chunk.select(["doc_id", "is_good"]).append_column(
            "features", features
        ).append_column("lengths", lengths)
