import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.llm import queries, queries_sql
from smeltery.llm.count_filter import COUNT_MESSAGES, CountFilter, probe
from smeltery.llm.language_model import HISTORY_DOUBT, HISTORY_WEIGHT, score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_prose,
    words,
)
from tests.support import assert_rows_equal, run_duckdb_query, collect_tuples


def tokens(text):
    return [*words(lower_ascii(text)), None]


def reference_score(text, train_texts, order):
    """Score `text` with an interpolated n-gram model that uses quantized counts from an in-memory dictionary."""
    counts = Counter()
    for train_text in train_texts:
        padded = [0] * (order - 1) + tokens(train_text)
        counts.update(
            tuple(padded[end - n : end + 1])
            for end in range(order - 1, len(padded))
            for n in range(order)
        )
        counts.update((0,) * n for n in range(1, order))
    unigrams = Counter(
        token for train_text in train_texts for token in tokens(train_text)
    )

    def quantize_count(ngram):
        return (
            counts[ngram]
            if set(ngram) == {0}
            else counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2
        )

    padded, score = [0] * (order - 1) + tokens(text), 0
    for end in range(order - 1, len(padded)):
        prob = (quantize_count((padded[end],)) + 0.1) / (
            unigrams.total() + 0.1 * (len(unigrams) + 1)
        )
        for n in range(1, order):
            history_count = quantize_count(tuple(padded[end - n : end]))
            weight = HISTORY_WEIGHT / (history_count + HISTORY_DOUBT)
            count = min(quantize_count(tuple(padded[end - n : end + 1])), history_count)
            prob = weight * count + (1 - weight * history_count) * prob
        score += math.log10(prob)
    return score


def test_unigram_statistics_are_exact_for_edge_case_rows(spark):
    train_rows = EDGE_CASE_ROWS[::2]
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            counts.total(),
            round(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens(text)
                ),
                4,
            ),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    actual = collect_tuples(
        score_documents(documents(spark, EDGE_CASE_ROWS), documents(spark, train_rows))
    )
    assert_rows_equal([(*row[:4], round(row[4], 4)) for row in actual], expected)
    assert all(-math.inf < row[5] < 0 for row in actual)


def test_broadcast_and_sharded_trigram_scores_match_reference(spark):
    rows = [(i, generate_prose(i, 300, vocabulary=30)) for i in range(40)] + [
        (40, None),
        (41, "never seen"),
    ]
    docs_df = documents(spark, rows[28:])
    train_df = documents(spark, rows[:30])
    broadcast, sharded = (
        dict(
            collect_tuples(
                score_documents(docs_df, train_df, 3, limit).select("doc_id", "score")
            )
        )
        for limit in (2**30, 0)
    )
    assert sharded == pytest.approx(broadcast, rel=1e-12)
    texts = [text for _, text in rows[:30]]
    assert broadcast == pytest.approx(
        {doc_id: reference_score(text, texts, 3) for doc_id, text in rows[28:]},
        rel=0.01,
    )


def test_count_filter_never_undercounts_and_size_scales_with_key_count(spark):
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=40_000, dtype=np.uint64)
    counts = rng.zipf(1.7, 40_000).clip(max=10**6)

    def build_filter(size):
        messages_df = spark.createDataFrame(
            COUNT_MESSAGES.pack(
                keys[:size] % np.uint64(5), 0, keys[:size], counts[:size]
            )
        )
        return CountFilter.build(messages_df.union(messages_df), 5)

    half_filter = build_filter(20_000)
    full_filter = build_filter(40_000)
    levels = probe(*half_filter.gather(), keys)
    true_levels = np.where(np.arange(40_000) < 20_000, np.frexp(2 * counts)[1], 0)
    assert (levels >= true_levels).all() and (levels > true_levels).mean() < 0.02
    assert full_filter.size_bytes == pytest.approx(2 * half_filter.size_bytes, rel=0.05)


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "two words")])
    assert score_documents(empty_df, docs_df).isEmpty()
    assert collect_tuples(score_documents(docs_df, empty_df)) == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]


def test_unigram_baseline_matches_sql_reference(spark, data_root):
    docs_df = queries.read_table(spark, data_root / "sf0.001", "documents")
    actual = sorted(
        collect_tuples(
            score_documents(docs_df, docs_df, order=1).select(
                "doc_id", "n_tokens", "base_score"
            )
        )
    )
    expected = sorted(
        collect_tuples(
            run_duckdb_query(queries_sql.UNIGRAM_SCORES, data_root / "sf0.001")
        )
    )
    assert np.allclose(actual, expected, rtol=1e-9)


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, data_root):
    held_out_df = queries.language_model_scores(spark, data_root / "sf0.01").filter(
        "held_out"
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("score") > F.col("base_score")).cast("int"))
        ).first()[0]
        > 0.9
    )
