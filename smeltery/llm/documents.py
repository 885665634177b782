"""Column expressions and helpers shared by all document operators. Uses built-in functions only."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.execution import settle, materialize_with_metric, get_shuffle_partitions

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum number of ids for a broadcast join.
MAX_BROADCAST_IDS = 1_000_000


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` cleaned by `sanitize_text`."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def extract_words(text: Column) -> Column:
    """Split the text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def is_held_out(folds: int) -> Column:
    """Return true for about one in `folds` documents, based on the CRC32 of `doc_id`. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(0)


def filter_by_ids(
    docs: DataFrame, ids: DataFrame, how: Literal["semi", "anti"]
) -> DataFrame:
    """Semi- or anti-join `docs` with `ids` on `doc_id`. Small id sets are broadcast to avoid shuffling the texts."""
    distinct_ids, id_count = materialize_with_metric(
        ids.select(F.col("doc_id").alias("listed_id")).distinct(), F.count("*")
    )
    join_condition = docs["doc_id"] == distinct_ids["listed_id"]
    return docs.join(
        F.broadcast(distinct_ids) if id_count <= MAX_BROADCAST_IDS else distinct_ids,
        join_condition,
        how,
    )


def training_sample(
    docs: DataFrame,
    candidates: DataFrame,
    max_documents: int,
    size: Column,
    size_budget: int,
) -> DataFrame:
    """Return a pseudo-random sample of `candidates`, joined to their full texts on `doc_id`.

    The sample has at most `max_documents` documents with a total `size` of at most `size_budget`, and is independent
    of partitioning. To keep any one text from dominating training, identical texts are deduplicated and texts
    larger than 1/16 of the budget are skipped.
    """
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    # Prefilter to about twice the requested rows so the sort stays small regardless of table size.
    fraction = min(2 * (max_documents + 10) / max(candidates.count(), 1), 1)
    prefiltered = candidates.filter(id_hash <= (2 * fraction - 1) * 2.0**63)
    selected = (
        prefiltered.distinct()
        .orderBy(id_hash, *candidates.columns)
        .limit(max_documents)
    )
    texts = select_id_and_text(docs).join(F.broadcast(selected), "doc_id")
    deduplicated = (
        texts.groupBy("text")
        .agg(F.min(F.struct(*candidates.columns)).alias("first"))
        .select("first.*", "text")
    )
    text_hash = F.xxhash64("text")
    sample = settle(
        deduplicated.repartition(get_shuffle_partitions(docs.sparkSession), text_hash)
    ).filter(size <= size_budget // 16)
    for doc_count, (row_hash, row_size) in enumerate(
        sample.select(text_hash, size).orderBy(1).head(max_documents + 1)
    ):
        size_budget -= row_size
        if size_budget < 0 or doc_count == max_documents:
            return sample.filter(text_hash < row_hash)
    return sample
