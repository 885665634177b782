"""Count the subword tokens in each document without materializing token ids."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.execution import materialize_as_parquet
from smeltery.llm.subwords import AnyTokenizer, count_pieces, open_tokenizer
from smeltery.llm.terms import map_chunks
from smeltery.llm.vocabulary import ROW_KEY, count_terms, keyed_texts, sum_term_values
from smeltery.operators.joins import join_null_safe


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each document. Counts exactly match tokenizing the full text.

    Each distinct pre-token in the corpus is tokenized once. Its token count is then joined to the per-document
    pre-token frequencies, and the products are summed.

    Null and empty texts have zero bytes and tokens. Duplicate rows and rows with null ids are preserved.
    """
    tokenizer = open_tokenizer(docs.sparkSession, tokenizer_path)
    vocabulary = materialize_as_parquet(
        _with_piece_counts(count_terms(docs, tokenizer.split), tokenizer)
    )
    token_counts_df = sum_term_values(docs, tokenizer.split, vocabulary, ["pieces"])
    byte_counts_df = keyed_texts(docs).select(
        *ROW_KEY, F.octet_length("text").cast("long").alias("n_bytes")
    )
    joined_df = join_null_safe(byte_counts_df, token_counts_df, ROW_KEY)
    return joined_df.select(
        "doc_id", "n_bytes", F.col("pieces").cast("long").alias("n_tokens")
    )


def _with_piece_counts(vocabulary: DataFrame, tokenizer: AnyTokenizer) -> DataFrame:
    def append_piece_counts(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loaded_tokenizer = tokenizer.load()
        for chunk in chunks:
            yield chunk.append_column(
                "pieces", count_pieces(loaded_tokenizer, chunk["term"])
            )

    return map_chunks(
        vocabulary,
        append_piece_counts,
        "term string, occurrences long, pieces int",
        column="term",
    )
