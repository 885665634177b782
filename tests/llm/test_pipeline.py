import pytest

import corpus_pipeline
from smeltery.execution import materialize_as_parquet
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    get_tokenizer_path,
    words,
)
from tests.llm.test_packing import assert_packed
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import make_df, collect_tuples

PASSAGE = generate_prose("passage", 60)
TEST_ITEM = generate_prose("item", 30)
CLEAN_DOCS = [
    (100 + i, generate_prose(100 + i, 300), f"source {i % 3}") for i in range(100)
]
TOXIC_DOCS = [(300 + i, generate_toxic_text(300 + i)) for i in range(25)]
DUPLICATE_DOCS = [(400, CLEAN_DOCS[0][1]), (401, CLEAN_DOCS[0][1].upper())]
SHARED_PASSAGE_DOCS = [
    (500, f"{generate_prose(500, 200)} {PASSAGE}"),
    (501, f"{PASSAGE} {generate_prose(501, 200)}"),
    (502, PASSAGE),
]
CONTAMINATED_DOCS = [
    (600, f"{generate_prose(600, 100)} {TEST_ITEM} {generate_prose(601, 100)}")
]


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rows = (
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_ROWS
    )
    labels = (
        [(row[0], 0) for row in CLEAN_DOCS[:80]]
        + [(row[0], 1) for row in TOXIC_DOCS[:18]]
        + [(None, None)]
    )
    write_tables(spark, tmp_path, rows, labels, [(1, TEST_ITEM), (None, None)])
    docs_df = original_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    removed_ids = []
    for _, stage in filter_stages:
        previous_df, docs_df = docs_df, materialize_as_parquet(
            stage(spark, docs_df, str(tmp_path))
        )
        assert docs_df.dtypes == original_df.dtypes
        removed_ids.append(
            {
                row[0]
                for row in collect_tuples(
                    previous_df[["doc_id"]].subtract(docs_df[["doc_id"]])
                )
            }
        )
    assert removed_ids == [
        {row[0] for row in TOXIC_DOCS},
        {2, 3, 11, 2**62, 400, 401},
        {502},
        {600},
    ]

    ((text, n_chars),) = collect_tuples(
        docs_df.filter("doc_id = 501").select("text", "n_chars")
    )
    assert words(text) == words(generate_prose(501, 200)) and n_chars == len(text)
    assert docs_df.filter("doc_id <> 501").exceptAll(original_df).isEmpty()
    assert_packed(
        pack_stage(spark, docs_df, str(tmp_path)).collect(),
        collect_tuples(docs_df),
        get_tokenizer_path("byte_bpe_50k.json"),
        2048,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_pipeline_handles_empty_input_and_null_text(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
