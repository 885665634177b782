import random
from itertools import product

import numpy as np
import pytest
import xxhash

from smeltery.llm import hamming, queries
from smeltery.llm.components import connected_components
from smeltery.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_prose,
    words,
)
from tests.support import assert_rows_equal, make_df, collect_tuples


def simhash(text):
    tokens = words(lower_ascii(text))
    shingles = [
        tokens[start : start + 3] for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    for doc_id, fingerprint in fingerprints:
        group, expanded = set(), {fingerprint}
        while expanded != group:
            group = expanded
            expanded = {
                other
                for _, other in fingerprints
                if any((other ^ member).bit_count() <= 3 for member in group)
            }
        yield doc_id, fingerprint, min(
            other_id
            for other_id, other in fingerprints
            if other in group and other_id is not None
        )


def generate_clustered_fingerprints():
    """Return unique fingerprints: a dense cluster, values with similar low 32 bits, and scattered near-duplicates."""
    rng = random.Random(0)

    def flip_random_bits(value, n_flips, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_flips))

    fingerprints = [
        flip_random_bits(2**63 + 12345, rng.randrange(6), range(0, 64, 5))
        for _ in range(500)
    ]
    for mask in (2**64 - 1, 2**64 - 2**32):
        centres = [rng.getrandbits(64) & mask for _ in range(150)]
        fingerprints += [
            flip_random_bits(centre, rng.randrange(4))
            for centre in centres
            for _ in range(3)
        ]
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize(
    ("distance", "most_for_three_parts"), [(0, 10**6), (3, 10**6), (3, 0), (6, 10**6)]
)
def test_finds_all_pairs_within_hamming_distance(
    spark, monkeypatch, spread_out, distance, most_for_three_parts
):
    monkeypatch.setattr(hamming, "LANE_SIZE", 16)
    monkeypatch.setattr(hamming, "PROBE_COST", 0.1)
    monkeypatch.setattr(hamming, "_MOST_FOR_THREE_PARTS", most_for_three_parts)
    fingerprints = generate_clustered_fingerprints()
    is_near = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance
    )
    neighbours_df = hamming.near_neighbours(
        make_df(
            spark, "fingerprint long", [(value,) for value in fingerprints.tolist()]
        ),
        distance,
    )
    pairs = {
        (node, neighbour)
        for node, neighbours in collect_tuples(neighbours_df)
        for neighbour in neighbours
    }
    assert pairs == {
        (fingerprints[a], fingerprints[b])
        for a, b in zip(*np.nonzero(np.tril(is_near, -1)))
    }


def test_allocates_lowest_cost_valid_thresholds():
    costs = np.random.default_rng(0).random((3, 5, 200)).cumsum(axis=1)
    valid_choices = [
        choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 3 - 3 + 1
    ]
    expected = [
        min(
            valid_choices,
            key=lambda choice: costs[range(3), np.add(choice, 1), i].sum(),
        )
        for i in range(200)
    ]
    assert list(map(tuple, hamming.allocate_thresholds(costs).T)) == expected


def test_groups_correlated_bits_together():
    bits = np.random.default_rng(0).integers(2, size=(2_000, 65))
    bits[:, 64], bits[:, 3:64:4] = 1, bits[:, [3]]
    bit_groups = hamming.group_correlated_bits(bits.T @ bits, 4)
    assert sorted(sum(bit_groups, [])) == list(range(64)) and list(
        range(3, 64, 4)
    ) in map(sorted, bit_groups)


def test_connected_components_of_chain_and_star_graphs(spark, spread_out):
    chain = random.Random(0).sample(range(-100, 100), 200)
    adjacency_rows = (
        [(a, [b]) for a, b in zip(chain, chain[1:])]
        + [(leaf, [999]) for leaf in range(500, 900)]
        + [(2_000, [])]
    )
    roots_df = connected_components(
        make_df(spark, "node long, neighbours array<long>", adjacency_rows).repartition(
            4
        )
    )
    assert_rows_equal(
        roots_df,
        [(node, -100) for node in range(-99, 100)]
        + [(node, 500) for node in [*range(501, 900), 999]],
    )


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + i, f"{generate_prose(0, 400)} {generate_prose(i, i % 9)}")
        for i in range(60)
    ]
    docs_df = documents(spark, rows)
    expected = list(brute_force_groups(rows))
    actual = collect_tuples(near_duplicate_groups(docs_df))
    assert_rows_equal(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        expected,
    )
    retained_ids = {None, *(group_id for *_, group_id in expected)}
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        documents(spark, [row for row in set(rows) if row[0] in retained_ids]),
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicates_query_matches_brute_force(spark, data_root):
    rows = collect_tuples(
        queries.read_table(spark, data_root / "sf0.001", "documents").select(
            "doc_id", "text"
        )
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in brute_force_groups(rows)
    ]
    assert_rows_equal(queries.near_duplicates(spark, data_root / "sf0.001"), expected)
