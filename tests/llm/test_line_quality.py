from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.llm import queries
from smeltery.llm.arrays import lengths_to_offsets, sigmoid
from smeltery.llm.documents import training_sample
from smeltery.llm.line_features import FEATURE_COUNT, LineFeatures
from smeltery.llm.line_quality import fit_crf, fit_line_model, forward_backward
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_rows_equal, make_df, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def generate_spam(seed, num_words):
    """Generate synthetic spam text."""
    return generate_prose(seed, num_words).upper().replace(" ", "$$$ ")


def brute_force_marginals(emissions, transitions):
    label_seqs = np.array(list(product((0, 1), repeat=len(emissions))))
    weights = np.exp(
        [
            labels @ emissions + sum(transitions[pair] for pair in pairwise(labels))
            for labels in label_seqs
        ]
    )
    return weights @ label_seqs / weights.sum()


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(np.array([3, 0, 1, 8, 2, 8, 0]))
    emissions = rng.normal(size=offsets[-1])
    transitions = rng.normal(size=(2, 2))
    expected = [
        brute_force_marginals(emissions[start:end], transitions)
        for start, end in pairwise(offsets)
    ]
    actual = sigmoid(emissions + sum(forward_backward(emissions, offsets, transitions)))
    assert actual == pytest.approx(np.concatenate(expected))


def test_crf_corrects_noisy_feature_using_adjacent_lines():
    rng = np.random.default_rng(0)
    is_good = np.cumsum(rng.random(4_000) < 0.05) % 2 == 0
    features = np.zeros((4_000, FEATURE_COUNT), np.float32)
    features[:, 0] = is_good ^ (rng.random(4_000) < 0.2)
    lines = LineFeatures(features, np.ones(4_000), np.arange(0, 4_001, 40))
    assert ((fit_crf(lines, is_good).marginals(lines) > 0.5) == is_good).mean() > 0.9


def test_quality_reflects_fraction_of_good_text_and_handles_edge_cases(spark):
    rows = [
        (
            100 + n,
            (
                generate_prose(n, 120)
                if n % 4
                else f"{generate_prose(n, 12)}\n{generate_spam(n, 120)}"
            ),
        )
        for n in range(80)
    ] + EDGE_CASE_ROWS
    edge_case_labels = [(1, 1), (1, 0), (4, None), (None, 0)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(100 + n, int(n % 4 > 0)) for n in range(80)] + edge_case_labels,
    )
    model = fit_line_model(documents(spark, rows), labels_df)

    prose = generate_prose(1, 72)
    spam = generate_spam(2, 48)
    mixed_df = documents(spark, [(1, f"{prose}\n\n{spam}")])
    ((_, line_scores),) = collect_tuples(model.label_lines(mixed_df))
    assert [score > 0.5 for score in line_scores] == [True] * 6 + [False] * 4
    assert mixed_df.select(model.quality()).first()[0] == pytest.approx(
        len(prose) / len(prose + spam), abs=0.05
    )

    scores = collect_tuples(
        documents(spark, EDGE_CASE_ROWS).select("doc_id", model.quality())
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in (1, 2, 3)] == [0, 0, 0] and dict(scores)[
        8
    ] > 0.9


def test_quality_is_neutral_without_training_labels(spark):
    model = fit_line_model(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert collect_tuples(documents(spark, [(1, "a\nb")]).select(model.quality())) == [
        (0.5,)
    ]
    assert documents(spark, []).select(model.quality()).collect() == []


def test_training_sample_is_bounded_and_deterministic(spark):
    rows = [(i, f"{i % 150:010d}") for i in range(200)] + [(200, "too long " * 10_000)]

    def sample(max_documents, max_total_chars, num_partitions=3):
        docs_df = documents(spark, rows, num_partitions)
        return training_sample(
            docs_df,
            docs_df.select("doc_id"),
            max_documents,
            F.length("text"),
            max_total_chars,
        )

    assert (sample(1_000, 10**6).count(), sample(100, 305).count()) == (150, 30)
    assert sample(20, 10**6).count() <= 20
    assert_rows_equal(
        sample(100, 305, num_partitions=1), sample(100, 305, num_partitions=5)
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = data_root / "sf0.1"
    scored_df = queries.quality_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    predictions = collect_tuples(
        scored_df.filter("held_out").select("quality", "predicted")
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for quality, predicted in predictions
                    if quality == label
                ]
            )
            > 0.95
        )
