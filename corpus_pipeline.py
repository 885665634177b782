"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the other input tables
(see `smeltery.llm.queries`). Every stage except the last preserves its input columns, regardless of their names.
Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.execution import materialize_as_parquet
from smeltery.functions.columns import quoted
from smeltery.llm.decontamination import drop_contaminated
from smeltery.llm.queries import (
    MIN_TOXICITY,
    pack_for_training,
    read_table,
    training_labels,
)
from smeltery.llm.simhash import drop_near_duplicates
from smeltery.llm.substrings import remove_repeated_passages
from smeltery.llm.toxicity import fit_toxicity_model
from smeltery.session import build_session


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the confirmed toxic examples in `docs`.

    Each row is scored on its text only. Null text is treated as empty.
    """
    model = fit_toxicity_model(docs, training_labels(spark, sf_dir))
    return docs.filter(model.toxicity() < MIN_TOXICITY)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the first document in each cluster.

    Documents are linked when the SimHashes of their three-word shingles are within a Hamming distance of 3.
    Null and empty texts form one cluster. Duplicate rows are deduplicated, and rows with a null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents this leaves empty.

    `n_chars` is recomputed for modified text. Rows with nothing removed, including null and empty texts, are unchanged.
    """
    nested_df = docs.select(
        "doc_id",
        "text",
        F.struct(*map(quoted, docs.drop("text").columns)).alias("others"),
    )
    is_modified = F.col("n_removed") > 0
    deduped_df = remove_repeated_passages(nested_df, min_words=50).filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, length).otherwise(columns["n_chars"])
    return deduped_df.select(*(value.alias(name) for name, value in columns.items()))


def reject_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item, even with a few words replaced.

    Rows that share an id are dropped together. Rows with a null id or text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating null text as empty, and return the training sequence segments with their ids."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", reject_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
