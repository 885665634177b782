import random
import re
from itertools import combinations

import pytest

from smeltery.execution import settle
from smeltery.llm import decontamination, queries
from smeltery.llm.decontamination import (
    OverlapRule,
    benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    generate_prose,
)
from tests.support import assert_rows_equal, make_df, collect_tuples

BENCHMARK_WORDS = [f"w{i}" for i in range(16)]
# Minimum number of matching tokens for each item length; longer items all require 13.
MIN_MATCHES_BY_LENGTH = {
    2: 2,
    3: 3,
    4: 4,
    5: 5,
    6: 6,
    7: 7,
    8: 7,
    9: 8,
    10: 9,
    11: 9,
    12: 10,
    13: 11,
    14: 12,
    15: 13,
}


def benchmark(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


@pytest.fixture(
    params=[decontamination.CROWDED_USES, 2, 1],
    ids=["as set", "some crowded", "all crowded"],
)
def crowding(request, monkeypatch):
    monkeypatch.setattr(decontamination, "CROWDED_USES", request.param)


def brute_force_overlaps(docs, items):
    """Yield overlaps by comparing every benchmark item with every document at every offset."""
    for doc_id, doc_text in docs:
        for item_id, item_text in items:
            doc_tokens, item_tokens = doc_text.split(), item_text.split()
            min_matches = MIN_MATCHES_BY_LENGTH.get(len(item_tokens), 13)
            for offset in range(-len(item_tokens), len(doc_tokens)):
                matches = [
                    i
                    for i, token in enumerate(item_tokens, offset)
                    if 0 <= i < len(doc_tokens) and token == doc_tokens[i]
                ]
                starts = [
                    i
                    for i in range(len(matches) - min_matches + 1)
                    if matches[i + min_matches - 1] - matches[i] < 16
                ]
                if starts:
                    last = starts[-1] + min_matches - 1
                    yield doc_id, item_id, matches[starts[0]], matches[
                        last
                    ] + 1, last - starts[0] + 1


def test_matches_any_three_substitutions_but_not_four(spark, crowding):
    substitutions = [*combinations(range(16), 3), (0, 5, 10, 15), (1, 2, 3, 4)]
    texts = (
        " ".join(
            "other" if i in replaced else token
            for i, token in enumerate(BENCHMARK_WORDS)
        )
        for replaced in substitutions
    )
    docs_df = documents(
        spark, [(doc_id, f"before {text} after") for doc_id, text in enumerate(texts)]
    )
    overlaps_df = benchmark_overlaps(
        docs_df, benchmark(spark, [(7, " ".join(BENCHMARK_WORDS))])
    )
    assert_rows_equal(
        overlaps_df.select("doc_id", "item_id", "n_matched"),
        [(i, 7, 13) for i in range(len(substitutions) - 2)],
    )


def test_substitution_limit_depends_on_length_for_short_items(spark, crowding):
    items, docs, expected = [], [], []
    for length, min_matches in MIN_MATCHES_BY_LENGTH.items():
        tokens = [f"item{length}x{i}" for i in range(length)]
        items.append((length, " ".join(tokens)))
        for replaced in [
            *combinations(range(length), length - min_matches),
            range(length - min_matches + 1),
        ]:
            if len(replaced) == length - min_matches:
                expected.append((len(docs), length, min_matches))
            text = " ".join(
                "other" if i in replaced else token for i, token in enumerate(tokens)
            )
            docs.append((len(docs), f"before {text} after"))
    overlaps_df = benchmark_overlaps(documents(spark, docs), benchmark(spark, items))
    assert_rows_equal(overlaps_df.select("doc_id", "item_id", "n_matched"), expected)


def test_overlaps_match_brute_force(spark, spread_out, crowding):
    rng = random.Random(1)
    items = [
        (size, " ".join(rng.choices("abcde", k=size)))
        for size in (7, 8, 12, 13, 14, 30, 60)
    ]

    def make_noisy_excerpt():
        tokens = rng.choice(items)[1].split()[rng.choice((0, 0, 5)) :]
        return [token if rng.random() > 0.1 else "z" for token in tokens] + rng.choices(
            "abcde", k=3
        )

    docs = [
        (i, " ".join(token for _ in range(i % 4) for token in make_noisy_excerpt()))
        for i in range(80)
    ]
    expected = list(brute_force_overlaps(docs, items))
    assert len(expected) > 30
    assert_rows_equal(
        benchmark_overlaps(documents(spark, docs), benchmark(spark, items)), expected
    )


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    def render_template(name, replaced=()):
        suffix = [f"{'other' if i in replaced else name}x{i}" for i in range(6)]
        return " ".join([*BENCHMARK_WORDS[:10], *suffix])

    # Replace the three tokens after the template so that these overlaps contain only seeds from the template.
    contaminated_docs = [
        (100 + i, render_template(f"item{i}", replaced=(0, 1, 2))) for i in range(5)
    ]
    docs = [*((i, render_template(f"doc{i}")) for i in range(50)), *contaminated_docs]
    items = [(i, render_template(f"item{i}")) for i in range(40)]
    materialized = []
    monkeypatch.setattr(
        decontamination,
        "settle",
        lambda df: materialized.append(settle(df)) or materialized[-1],
    )
    overlaps_df = benchmark_overlaps(documents(spark, docs), benchmark(spark, items))
    assert_rows_equal(overlaps_df, [(100 + i, i, 0, 16, 13) for i in range(5)])
    assert [df.count() for df in materialized if "shift" in df.columns] == [
        len(contaminated_docs)
    ]


def test_edge_case_rows(spark, crowding):
    obfuscated = "!!\n".join(BENCHMARK_WORDS).upper()
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (20, obfuscated),
            (20, obfuscated),
            (21, generate_prose(1, 20_000) + " " + obfuscated),
        ],
    )
    too_short = [(1, None), (2, ""), (3, "one")]
    items_df = benchmark(
        spark,
        [
            *too_short,
            (5, " ".join(BENCHMARK_WORDS)),
            (4, obfuscated),
            (None, "again " * 9),
        ],
    )
    flags_df = flag_contaminated(docs_df, items_df)
    assert_native_plan(flags_df)
    assert flags_df.count() == docs_df.count()
    assert_rows_equal(
        flags_df.filter("contaminated").select("doc_id", "n_items"),
        [(20, 1), (20, 1), (21, 1), (-(2**62), 1), (2**62, 1)],
    )
    assert_rows_equal(
        drop_contaminated(docs_df, items_df), documents(spark, EDGE_CASE_ROWS[:-2])
    )


def test_empty_tables(spark):
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))])
    ).isEmpty()
    assert collect_tuples(
        flag_contaminated(documents(spark, [(1, "text")]), benchmark(spark, []))
    ) == [(1, False, 0, 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("1111111",))


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, data_root):
    def load_normalized_texts(table_name):
        rows = collect_tuples(
            queries.read_table(spark, data_root / "sf0.01", table_name)
        )
        return {
            row[0]: " ".join(re.findall(r"[^\W_]+", row[1].lower())) for row in rows
        }

    items = load_normalized_texts("benchmark").values()
    expected = [
        (doc_id,)
        for doc_id, text in load_normalized_texts("documents").items()
        if any(item in text for item in items)
    ]
    assert expected
    assert_rows_equal(
        queries.benchmark_contamination(spark, data_root / "sf0.01").filter(
            "contaminated"
        )[["doc_id"]],
        expected,
    )
