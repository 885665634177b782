import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from smeltery.llm.packing import pack_documents
from smeltery.llm.subwords import CachingEncoder, open_tokenizer
from smeltery.llm.token_counts import count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, documents, get_tokenizer_path
from tests.support import assert_rows_equal, collect_tuples

MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t\r\xa0.;aZ1éÁ日\N{LOWER ONE EIGHTH BLOCK}",
    "the",
    "<s>",
    "  ",
    " " * 17,
]


@pytest.fixture(scope="module")
def encode_whole():
    return SentencePieceProcessor(model_file=get_tokenizer_path(MODEL)).encode


def test_splitting_on_spaces_preserves_token_ids(spark, encode_whole):
    tokenizer = open_tokenizer(spark, get_tokenizer_path(MODEL))
    assert tokenizer.is_separable
    caching_encoder = CachingEncoder(tokenizer)

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
            min_size=1,
            max_size=3,
        )
    )
    def check_token_ids(texts):
        token_ids, offsets = caching_encoder(pa.array(texts))
        assert [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(encode_whole, texts))

    check_token_ids()


def test_edge_case_token_counts_match_sentencepiece(spark, encode_whole):
    expected = [
        (doc_id, len((text or "").encode()), len(encode_whole(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        count_tokens(documents(spark, EDGE_CASE_ROWS), get_tokenizer_path(MODEL)),
        expected,
    )


def test_packed_pieces_reconstruct_each_document(spark, encode_whole):
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(EDGE_CASE_ROWS)]
    pieces_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(MODEL), end_id=2
    )
    token_ids_by_doc = {doc_id: [] for doc_id, _ in rows}
    for doc_id, _, id_bytes in sorted(
        collect_tuples(pieces_df.select("doc_id", "start", "ids"))
    ):
        token_ids_by_doc[doc_id] += np.frombuffer(id_bytes, "<u4").tolist()
    assert token_ids_by_doc == {
        doc_id: [*encode_whole(text or ""), 2] for doc_id, text in rows
    }
