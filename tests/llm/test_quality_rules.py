import random
import re
from collections import Counter

from pyspark.sql import functions as F

from smeltery.llm import queries
from smeltery.llm.documents import is_held_out
from smeltery.llm.quality_rules import (
    first_matching_rule,
    evaluate_quality,
    learn_rules,
)
from smeltery.llm.text_statistics import text_statistics
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    generate_prose,
    words,
)
from tests.support import assert_rows_equal, make_df, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_counts(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "<a>\r\n", "\n", " \n"]
    rows = EDGE_CASE_ROWS + [
        (100 + size, "".join(rng.choices(fragments, k=size))) for size in range(150)
    ]
    stats_df = text_statistics(documents(spark, rows))
    assert_native_plan(stats_df)
    counts_df = stats_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(counts_df, [reference_quality_counts(*row) for row in rows])


def test_recovers_decision_list_from_noisy_labels(spark):
    rng = random.Random(0)
    points = [
        (doc_id, rng.random(), rng.random(), rng.random()) for doc_id in range(6_000)
    ]
    true_labels = [x > 0.8 or (y > 0.5 and z < 0.3) for _, x, y, z in points]
    rows = [
        (*point, label, label != (rng.random() < 0.03))
        for point, label in zip(points, true_labels)
    ]
    examples_df = make_df(
        spark,
        "doc_id long, x double, y double, z double, truth boolean, is_bad boolean",
        rows,
    )
    rules = learn_rules(examples_df.filter("doc_id < 4500"), ["x", "y", "z"])
    assert len(rules) <= 4 and any(
        {c.statistic for c in rule.conditions} == {"y", "z"} for rule in rules
    )
    assert (
        examples_df.filter("doc_id >= 4500")
        .filter(first_matching_rule(rules).isNotNull() != F.col("truth"))
        .count()
        < 30
    )


def test_learns_no_rules_from_random_labels(spark):
    rng = random.Random(0)
    rows = [(doc_id, rng.random(), 1.0, rng.random() < 0.1) for doc_id in range(2_000)]
    assert (
        learn_rules(
            make_df(spark, "doc_id long, x double, tied double, is_bad boolean", rows),
            ["x", "tied"],
        )
        == []
    )


def test_falls_back_to_base_rules_without_usable_labels(spark):
    text_at_repeat_limit = (
        f"{generate_prose(1, 9)} {generate_prose(2, 42)} {generate_prose(1, 9)}"
    )
    boundary_rows = [
        (20, generate_prose(0, 19)),
        (21, generate_prose(0, 20)),
        (22, text_at_repeat_limit),
        (23, text_at_repeat_limit.replace(".\n", "", 1)),
    ]
    evaluated_df = evaluate_quality(
        documents(spark, EDGE_CASE_ROWS + boundary_rows),
        make_df(spark, LABELS_SCHEMA, [(10, None), (None, 0), (99, 0)]),
    )
    assert evaluated_df.count() == len(EDGE_CASE_ROWS + boundary_rows)
    assert_rows_equal(
        evaluated_df.filter("kept")[["doc_id"]],
        [(doc_id,) for doc_id in (8, 10, 10, 11, 12, 12, None, 21, 22)],
    )
    assert evaluate_quality(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    ).isEmpty()


def test_held_out_accuracy(spark, data_root):
    data_dir = data_root / "sf0.01"
    evaluated_df = queries.quality_rules(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = collect_tuples(
        evaluated_df.filter(is_held_out(5) & ~F.col("base_failed")).select(
            "kept", "quality"
        )
    )
    assert not all(predicted for predicted, _ in outcomes)
    assert sum(predicted == label for predicted, label in outcomes) >= 0.97 * len(
        outcomes
    )
