import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from smeltery.llm import queries
from smeltery.llm.subwords import CachingEncoder, SubwordTokenizer
from smeltery.llm.token_counts import count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, documents, get_tokenizer_path
from tests.support import assert_rows_equal, collect_tuples

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　᠎.,!'aZ1é́Σ日",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "  ",
]


def reference_token_counts(path, rows):
    encode = Tokenizer.from_file(path).encode
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return [
        (doc_id, len(text.encode()), len(encode(text, add_special_tokens=False)))
        for doc_id, text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_token_counts_match_reference(spark, name):
    path = get_tokenizer_path(name)
    assert_rows_equal(
        count_tokens(documents(spark, EDGE_CASE_ROWS), path),
        reference_token_counts(path, EDGE_CASE_ROWS),
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pretokenization_preserves_token_ids(spark, name):
    tokenizer = SubwordTokenizer(spark, get_tokenizer_path(name))
    assert tokenizer.is_separable
    caching_encoder = CachingEncoder(tokenizer)
    reference_tokenizer = tokenizer.load()

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
            min_size=1,
            max_size=3,
        )
    )
    def check_token_ids(texts):
        token_ids, offsets = caching_encoder(pa.array(texts))
        actual = [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    check_token_ids()


def test_text_is_not_split_when_tokenizer_merges_across_spaces(spark, tmp_path):
    path = str(tmp_path / "merging.json")
    Tokenizer(
        models.BPE(
            {"f": 0, " ": 1, "t": 2, "f ": 3, "f t": 4}, [("f", " "), ("f ", "t")]
        )
    ).save(path)
    rows = [(1, "f t f t"), (2, None), (3, "f t f t")]
    assert_rows_equal(
        count_tokens(documents(spark, rows), path), reference_token_counts(path, rows)
    )


def test_handles_empty_input(spark):
    assert count_tokens(
        documents(spark, []), get_tokenizer_path(TOKENIZERS[0])
    ).isEmpty()


def test_token_counts_query_matches_reference(spark, data_root, spread_out):
    rows = collect_tuples(
        queries.read_table(spark, data_root / "sf0.001", "documents").select(
            "doc_id", "text"
        )
    )
    expected = [
        (*row, row[2] > 2048)
        for row in reference_token_counts(get_tokenizer_path(TOKENIZERS[0]), rows)
    ]
    assert_rows_equal(queries.token_counts(spark, data_root / "sf0.001"), expected)
