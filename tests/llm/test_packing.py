import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from smeltery.llm import queries
from smeltery.llm.packing import UNITS, Schedule, assemble_sequences, pack_documents
from smeltery.llm.subwords import CachingEncoder, open_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    get_tokenizer_path,
)
from tests.support import assert_rows_equal, collect_tuples


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


def reference_deficit_round_robin(sizes, weights, window):
    """Run deficit round-robin sequentially and return the (queue, offset in queue) pairs in output order."""
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    stream = []
    while any(remaining):
        active_weights = np.where(remaining, weights, 0)
        for queue, quantum in enumerate(
            np.ceil(active_weights / active_weights.sum() * window * UNITS).astype(int)
        ):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= UNITS:
                stream.append((queue, sizes[queue] - remaining[queue]))
                remaining[queue], deficits[queue] = (
                    remaining[queue] - 1,
                    deficits[queue] - UNITS,
                )
    return stream


def assert_packed(pieces, rows, tokenizer_path, window):
    """Assert that each token is in exactly one piece, sequences have no gaps, and all but the last are full."""
    encode = Tokenizer.from_file(tokenizer_path).encode
    encoded_docs = [
        (row[0], [*encode(row[1] or "", add_special_tokens=False).ids, 1])
        for row in rows
    ]
    actual, positions = Counter(), []
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert 0 < len(ids) == piece.length <= window - piece.offset
        actual.update(
            (piece.doc_id, piece.doc_tokens, piece.start + i, token)
            for i, token in enumerate(ids)
        )
        positions += [
            piece.sequence_id * window + piece.offset + i for i in range(piece.length)
        ]
    assert actual == Counter(
        (doc_id, len(ids), i, token)
        for doc_id, ids in encoded_docs
        for i, token in enumerate(ids)
    )
    assert sorted(positions) == list(range(len(positions)))


@pytest.mark.parametrize("seed", range(30))
def test_schedule_matches_sequential_reference_for_any_queue_range(seed):
    rng = random.Random(seed)
    sizes = [rng.choice((0, 1, 30, 700)) for _ in range(rng.randrange(6))] + [100]
    weights = [rng.choice((0.001, 0.3, 1, 7)) for _ in sizes]
    window = rng.choice((1, 3, 16, 64))
    schedule = Schedule.of(sizes, weights, window)
    stream = {}
    for queue, size in enumerate(sizes):
        boundaries = np.unique([0, size, *rng.choices(range(size + 1), k=5)])
        for _, queue_offset, length, position in zip(
            *schedule.servings(queue, boundaries[:-1], boundaries[1:])
        ):
            stream |= {position + i: (queue, queue_offset + i) for i in range(length)}
    assert stream == dict(
        enumerate(reference_deficit_round_robin(sizes, weights, window))
    )


def test_windows_match_target_mixture_regardless_of_partitioning(
    spark, path, spread_out
):
    rows = [(i, generate_prose(i, 60), "abbbcd"[i % 6]) for i in range(120)]
    pieces_df, repartitioned_df = (
        pack_documents(documents(spark, rows, n), path, 1, 100, {"a": 0.5})
        for n in (1, 5)
    )
    assert_rows_equal(pieces_df, repartitioned_df)
    assert_packed(pieces_df.collect(), rows, path, 100)
    mixtures = defaultdict(Counter)
    for sequence_id, source, length in collect_tuples(
        pieces_df.select("sequence_id", "source", "length")
    ):
        mixtures[sequence_id][source] += length
    last_sequence_with_a = max(
        sequence_id for sequence_id, mixture in mixtures.items() if mixture["a"]
    )
    for sequence_id in range(last_sequence_with_a):
        assert mixtures[sequence_id] == pytest.approx(
            {"a": 50, "b": 30, "c": 10, "d": 10}, abs=2
        )
    assert last_sequence_with_a > 30 and mixtures[
        last_sequence_with_a + 2
    ] == pytest.approx({"b": 60, "c": 20, "d": 20}, abs=2)


def test_shared_queue_preserves_source_proportions(spark, path, spread_out):
    # Each document has five tokens, so one cycle of sources is the target mixture for a 100-token window.
    cycle = [*"aaaaaaaabbbbcccdde", None, None]
    rows = [(i, " a" * 4, cycle[i % 20]) for i in range(2_000)]
    pieces_df, repartitioned_df = (
        pack_documents(documents(spark, rows, n), path, 1, 100, max_queues=2)
        for n in (1, 5)
    )
    assert_rows_equal(pieces_df, repartitioned_df)
    pieces = pieces_df.collect()
    token_counts = {source: np.zeros(100) for source in cycle}
    assert_packed(pieces, rows, path, 100)
    for piece in pieces:
        token_counts[piece.source][piece.sequence_id] += piece.length
    max_drift = max(
        abs(np.cumsum(counts - 5 * cycle.count(source))).max()
        for source, counts in token_counts.items()
    )
    assert max_drift <= 5


def test_edge_case_rows_and_more_sources_than_queues(spark, path):
    rows = EDGE_CASE_ROWS + [
        (100 + i, generate_prose(i, 20), f"source {i}") for i in range(20)
    ]
    assert_packed(
        pack_documents(documents(spark, rows), path, 1, 64, max_queues=4).collect(),
        rows,
        path,
        64,
    )
    assert pack_documents(documents(spark, []), path, 1).isEmpty()


@pytest.mark.parametrize(
    ("words", "last"), [(11, [257, 257, 257, 1]), (10, [257, 257, 1, 9, 9, 9, 9, 9])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, path, words, last
):
    pieces_df = pack_documents(
        documents(spark, [(1, " a" * words)]).drop("source"), path, 1, 8
    )
    sequences = sorted(
        collect_tuples(assemble_sequences(pieces_df, pad_id=9, window=8))
    )
    assert [np.frombuffer(ids, "<u4").tolist() for *_, ids in sequences] == [
        [257] * 8,
        last,
    ]


def test_text_without_spaces_is_encoded_but_not_cached(spark, path):
    rng = random.Random(0)
    texts = [
        "".join(chr(0x4E00 + rng.randrange(3_000)) for _ in range(500)) + " the end"
        for _ in range(200)
    ]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    encoder = CachingEncoder(open_tokenizer(spark, path))
    bytes_before = pa.total_allocated_bytes()

    def encode_texts():
        ids, offsets = encoder(pa.array(texts))
        return [part.tolist() for part in np.split(ids, offsets[1:-1])]

    assert encode_texts() == encode_texts() == expected
    assert pa.total_allocated_bytes() - bytes_before < 10_000


def test_packing_queries_end_to_end(spark, data_root, path):
    docs_df = queries.read_table(spark, data_root / "sf0.001", "documents")
    pieces_df = queries.pack_for_training(docs_df)
    assert_packed(pieces_df.collect(), collect_tuples(docs_df), path, 2048)
    assert all(
        zlib.crc32(ids) == checksum
        for ids, checksum in collect_tuples(pieces_df.select("ids", "ids_crc32"))
    )
    digests_df = queries.packed_pieces(spark, data_root / "sf0.001")
    assert_rows_equal(digests_df, pieces_df.select(digests_df.columns))
