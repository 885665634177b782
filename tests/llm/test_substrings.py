import random

import pytest

from smeltery.llm import queries, queries_sql
from smeltery.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_prose,
    words,
)
from tests.support import assert_rows_equal, run_duckdb_query, collect_tuples


def brute_force_substring_dedup(rows, width):
    """Yield each row's ID, word count, removed word count and remaining words, using an index of all n-grams."""
    ranked_docs = [
        (2**63 if doc_id is None else doc_id, words(text)) for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, tokens in sorted(ranked_docs):
        for start in range(len(tokens) - width + 1):
            min_rank_by_ngram.setdefault(tuple(tokens[start : start + width]), rank)
    for (doc_id, _), (rank, tokens) in zip(rows, ranked_docs):
        duplicate_starts = [
            i
            for i in range(len(tokens) - width + 1)
            if min_rank_by_ngram[tuple(tokens[i : i + width])] < rank
        ]
        removed_positions = {
            i for start in duplicate_starts for i in range(start, start + width)
        }
        yield doc_id, len(tokens), len(removed_positions), tuple(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )


def assert_matches_brute_force(spark, rows, width):
    actual_df = remove_repeated_passages(documents(spark, rows), width).select(
        "doc_id", "n_words", "n_removed", "text"
    )
    assert_rows_equal(
        [(*row[:3], tuple(words(row[3]))) for row in collect_tuples(actual_df)],
        list(brute_force_substring_dedup(rows, width)),
    )


@pytest.mark.parametrize("width", [1, 2, 7, 10])
def test_matches_brute_force_on_highly_repetitive_text(spark, spread_out, width):
    rng = random.Random(width)
    doc_ids = rng.sample(range(1_000), 60)
    assert_matches_brute_force(
        spark,
        [
            (doc_id, " ".join(rng.choices("ab", k=rng.randrange(40))))
            for doc_id in doc_ids
        ],
        width,
    )


def test_detects_passages_at_any_offset_unless_below_min_length(spark):
    rows = []
    for offset in range(27):
        passage = words(generate_prose(offset, 50))
        rows.append(
            (
                offset,
                " ".join(
                    [*words(generate_prose(100 + offset, offset)), *passage, "end"]
                ),
            )
        )
        rows.append((100 + offset, "start\n" + "\t".join(passage)))
        rows.append((200 + offset, " ".join(["start", *passage[1:], "stop"])))
    assert_matches_brute_force(spark, rows, 50)


def test_deduplicates_common_passage_with_suffix_shared_only_by_later_documents(
    spark, spread_out
):
    passage = generate_prose(0, 60)
    suffix = generate_prose(1, 10)
    rows = [
        (
            i,
            f"{generate_prose(i + 2, i % 30)} {passage} {suffix if i > 300 else generate_prose(-i, 10)}",
        )
        for i in range(400)
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, 50)
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_preserves_whitespace_and_other_columns_and_reports_maximal_spans(spark):
    docs_df = documents(
        spark,
        [(1, " a b c d "), (2, "x\ny  a b\nc d\tz a b c"), (3, None), (4, "b c d")],
    )
    deduped_df = remove_repeated_passages(docs_df, 3)
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "repeats"),
        [
            (1, " a b c d ", ()),
            (2, "x\ny  z ", ((2, 6), (7, 10))),
            (3, None, ()),
            (4, "", ((0, 3),)),
        ],
    )
    assert_rows_equal(
        deduped_df.drop("text", "n_words", "n_removed", "repeats"),
        docs_df.drop("text", "n_words", "n_removed"),
    )


def test_substring_dedup_query_matches_sql_and_scans_input_once(spark, data_root):
    result_df = queries.substring_dedup(spark, data_root / "sf0.001")
    assert_rows_equal(
        list(map(tuple, result_df.collect())),
        run_duckdb_query(queries_sql.SUBSTRING_DEDUP, data_root / "sf0.001"),
    )
    assert get_executed_plan(result_df).split("Initial Plan")[0].count("FileScan") == 1
