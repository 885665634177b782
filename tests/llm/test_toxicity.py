import random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.llm import queries
from smeltery.llm.arrays import sigmoid
from smeltery.llm.documents import is_held_out
from smeltery.llm.toxicity import fit_toxicity_model, risk_gradient
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_rows_equal, make_df, collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, suffixes=("ish", "ery", "s")):
    """Generate prose followed by one variant of a synthetic toxic word per suffix."""
    return " ".join(
        [generate_prose(seed, 100), *(f"zorblat{suffix}" for suffix in suffixes)]
    )


@pytest.mark.parametrize("shift", [0, 6], ids=["ordinary", "overfitted"])
def test_non_negative_risk_gradient_matches_finite_differences(shift):
    is_positive = np.arange(30) < 10
    log_odds = np.random.default_rng(0).normal(size=30) + shift * (is_positive - 0.5)

    def objective(logits):
        positive_mean = sigmoid(logits[is_positive]).mean()
        unlabelled_mean = sigmoid(logits[~is_positive]).mean()
        negative_class_risk = unlabelled_mean - 0.3 * positive_mean
        assert (negative_class_risk < 0) == (shift > 0)
        return (
            0.3 * (1 - positive_mean) + negative_class_risk
            if negative_class_risk >= 0
            else -negative_class_risk
        )

    expected = [
        (objective(log_odds + step) - objective(log_odds - step)) / 2e-6
        for step in np.eye(30) * 1e-6
    ]
    assert risk_gradient(log_odds, is_positive, 0.3) == pytest.approx(
        expected, abs=1e-8
    )


def test_detects_unlabelled_toxic_documents_from_few_positive_labels(spark):
    rows = [
        (100 + i, generate_prose(i, 100) if i % 5 else generate_toxic_text(i))
        for i in range(400)
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(100 + i, 1) for i in range(0, 100, 5)] + [(None, 1), (101, None)],
    )
    model = fit_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), labels_df, prior=0.2
    )
    unseen_variants = [
        (
            1_000,
            generate_toxic_text(1, ("ify", "ness", "oid")).upper().replace(" ", "!! "),
        )
    ]
    scores = collect_tuples(
        documents(spark, rows + EDGE_CASE_ROWS + unseen_variants).select(
            "doc_id", model.toxicity()
        )
    )
    assert len(scores) == 401 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score >= 0.5} == {
        *range(100, 500, 5),
        1_000,
    }


def test_detects_rare_words_in_large_toxic_vocabulary(spark):
    # Generate 600 synthetic toxic words with nine stems each. Each toxic document uses one group of six words.
    rng = random.Random(0)
    word_groups = [
        " ".join("".join(rng.choices(ascii_lowercase, k=12)) for _ in range(6))
        for _ in range(100)
    ]
    toxic_rows = [
        (doc_id, f"{generate_prose(doc_id, 40, 300)} {word_groups[doc_id % 100]}")
        for doc_id in range(450)
    ]
    docs_df = documents(
        spark,
        toxic_rows
        + [(doc_id, generate_prose(doc_id, 46, 300)) for doc_id in range(450, 2_250)],
    )
    model = fit_toxicity_model(
        docs_df,
        make_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id, _ in toxic_rows]),
        prior=0.2,
    )
    unseen_rows = [
        (doc_id, f"{generate_prose(-doc_id - 9_000, 40, 300)} {words}")
        for doc_id, words in enumerate(word_groups + [""] * 50)
    ]
    flagged_df = documents(spark, unseen_rows).filter(model.toxicity() >= 0.5)
    assert flagged_df.count() == 100 and flagged_df.filter("doc_id >= 100").isEmpty()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_flags_no_documents_without_positive_labels(spark, rows):
    model = fit_toxicity_model(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, [])
    )
    assert documents(spark, EDGE_CASE_ROWS).filter(model.toxicity() >= 0.5).isEmpty()


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, data_root, tmp_path, query
):
    docs_df, labels_df = (
        queries.read_table(spark, data_root / "sf0.001", name)
        for name in ("documents", "labels")
    )
    flipped_cols = {
        name: F.when(is_held_out(5), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    labels_df.withColumns(flipped_cols).write.parquet(str(tmp_path / "labels.parquet"))
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(query(spark, tmp_path), query(spark, data_root / "sf0.001"))


@pytest.mark.parametrize("label", [0, 1], ids=["clean", "toxic"])
@pytest.mark.parametrize("copies_per_row", [0.5, 9], ids=["a third", "nine tenths"])
def test_precision_and_recall_are_robust_to_duplicate_documents(
    spark, data_root, label, copies_per_row
):
    docs_df, labels_df = (
        queries.read_table(spark, data_root / "sf0.1", name)
        for name in ("documents", "labels")
    )
    labelled_docs_df = docs_df.join(labels_df, "doc_id")
    text = (
        labelled_docs_df.filter(~is_held_out(5) & (F.col("toxic") == label))
        .orderBy("doc_id")
        .first()["text"]
    )
    duplicate_ids_df = spark.range(
        10**9, 10**9 + int(docs_df.count() * copies_per_row)
    ).toDF("doc_id")
    labelled_ids_df = duplicate_ids_df.filter(
        F.pmod(F.hash("doc_id"), F.lit(docs_df.count())) < labels_df.count()
    )
    model = fit_toxicity_model(
        docs_df.select("doc_id", "text").union(
            duplicate_ids_df.withColumn("text", F.lit(text))
        ),
        labels_df.select("doc_id", "toxic")
        .union(labelled_ids_df.withColumn("toxic", F.lit(label)))
        .filter(~is_held_out(5)),
    )
    y_true, y_pred = np.array(
        collect_tuples(
            labelled_docs_df.filter(is_held_out(5)).select(
                "toxic", model.toxicity() >= 0.5
            )
        )
    ).T
    recall = y_pred[y_true == 1].mean()
    precision = y_true[y_pred == 1].sum() / max(y_pred.sum(), 1)
    assert min(recall, precision) > 0.9


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = data_root / "sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    y_true, y_pred = np.array(
        collect_tuples(scored_df.filter("held_out").select("toxic", "predicted"))
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_true[y_pred == 1].mean() > 0.9
