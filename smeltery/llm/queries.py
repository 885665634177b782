"""Run each corpus operator with its production settings on a directory with one `<name>.parquet` per table.

* `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`.
* `labels`: `doc_id` and the 0/1 labels `quality` and `toxic`, for a subset of the documents.
* `benchmark`: `item_id`, `text`, the test items that must be excluded from training.
* `pages`: `page_id`, `url`, `html`.

Tokenizer files are loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.execution import new_scratch_path, materialize_as_parquet
from smeltery.llm.decontamination import flag_contaminated
from smeltery.llm.documents import is_held_out, sanitize_text
from smeltery.llm.language_model import score_documents
from smeltery.llm.line_quality import fit_line_model
from smeltery.llm.packing import pack_documents
from smeltery.llm.quality_rules import evaluate_quality
from smeltery.llm.simhash import near_duplicate_groups
from smeltery.llm.substrings import remove_repeated_passages
from smeltery.llm.token_counts import count_tokens
from smeltery.llm.toxicity import fit_toxicity_model
from smeltery.llm.warc_reading import read_warc, resolve_revisits
from smeltery.llm.warc_writing import PAGE_ID_FIELD, base32, write_warc

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
MIN_QUALITY, MIN_TOXICITY = 0.3, 0.5
# Fold counts for the classifiers and the language model, respectively. One fold is held out for evaluation.
LABEL_FOLDS, TEXT_FOLDS = 5, 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(LABEL_FOLDS))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack full-context sequences that match the corpus source mixture. Return their pieces with token ID checksums."""
    tokenizer_path = _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, CONTEXT_TOKENS
    ).withColumn("ids_crc32", F.crc32("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under an n-gram model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(TEXT_FOLDS)
    scores_df = score_documents(docs, training=docs.filter(~held_out))
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents. Return per-document word counts and a hash of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(sanitize_text(), r"\s\s+|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's payload metadata with revisits resolved."""
    folder = new_scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), folder)
    metadata_cols = {
        "page_id": F.col("fields")[PAGE_ID_FIELD.lower()].cast("long"),
        "size": F.octet_length("payload").cast("long"),
        "sha1": F.sha1("payload"),
    }
    records_df = read_warc(spark, folder).withColumns(metadata_cols)
    resolved_df = resolve_revisits(
        materialize_as_parquet(
            records_df.select("record_type", "record_id", "refers_to", *metadata_cols)
        ),
        metadata_cols,
    )
    return resolved_df.select(
        "page_id",
        F.coalesce("original.size", "size").alias("payload_bytes"),
        base32(F.coalesce("original.sha1", "sha1")).alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes the base and learned rules, and any rule that rejects it."""
    evaluated_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces_df = pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the expected fraction of its content in high-quality lines."""
    docs = read_table(spark, data_dir, "documents")
    return _predict_labels(
        docs,
        fit_line_model(docs, training_labels(spark, data_dir)).quality(),
        MIN_QUALITY,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity."""
    docs = read_table(spark, data_dir, "documents")
    return _predict_labels(
        docs,
        fit_toxicity_model(docs, training_labels(spark, data_dir)).toxicity(),
        MIN_TOXICITY,
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out(LABEL_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _resolve_tokenizer_path(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
