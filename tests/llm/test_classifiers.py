"""Tests for the quality and toxicity classifiers. The low-quality and toxic texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from starloom.llm import queries
from starloom.llm.corpus import in_fold, read_table
from starloom.llm.quality import fit_quality, minimise_risk
from starloom.llm.toxicity import fit_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import sample_folder

LABELS_SCHEMA = "doc_id long, toxic int"
CLASSIFIERS = {
    "quality": (queries.quality_scores, queries.QUALITY_HOLD_OUT),
    "toxic": (queries.toxicity_scores, queries.TOXICITY_HOLD_OUT),
}


def make_low_quality_text(seed: int) -> str:
    text = make_random_text(seed, 80)
    return [
        text.upper(),
        text.replace(" ", "### "),
        f"{make_random_text(seed, 4)} " * 20,
    ][seed % 3]


def insulting(seed: int, words: int = 40) -> str:
    return f"{make_random_text(seed, words)} Grxyz{make_random_text(seed, 1)}, {make_random_text(seed + 1, 3)}"


def score_texts(spark, model, texts: list) -> list[float]:
    docs = with_conflicting_columns(make_documents_df(spark, texts), "score", "cell")
    scores = by_id(docs.select("doc_id", model.score("text")))
    assert all(0 <= score <= 1 for score in scores.values())
    return [scores[n] for n in range(len(texts))]


@pytest.mark.parametrize("good", [120, 320])
def test_learns_quality_and_class_prior_without_negative_labels(spark, good):
    positives = make_documents_df(
        spark, [make_random_text(seed, 80) for seed in range(1000, 1200)]
    )
    mixed = [
        make_random_text(seed, 80) if seed < good else make_low_quality_text(seed)
        for seed in range(400)
    ]
    unlabelled = with_conflicting_columns(
        make_documents_df(spark, [*mixed, None]), "trusted", "cell"
    )
    model = fit_quality(positives, unlabelled)
    assert model.prior == pytest.approx(good / 400, abs=0.03)
    assert (
        min(
            score_texts(
                spark, model, [make_random_text(seed, 80) for seed in range(500, 530)]
            )
        )
        > 0.5
    )
    assert (
        max(
            score_texts(
                spark, model, [make_low_quality_text(seed) for seed in range(500, 530)]
            )
        )
        < 0.5
    )
    null_score, empty_score, *_ = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, make_random_text(1, 300_000)]
    )
    assert null_score == empty_score


def test_negative_class_risk_is_clamped_at_zero():
    # With too high a prior, the unbiased risk would fall without bound as the first weight grows.
    design = np.eye(2)
    positive_counts = np.array([10, 0])
    unlabelled_counts = np.array([5, 5])
    assert (
        np.abs(
            minimise_risk(
                design, positive_counts, unlabelled_counts, prior=0.9, l2=1e-4
            )
        ).max()
        < 10
    )


def test_all_texts_pass_without_positive_examples(spark):
    model = fit_quality(make_documents_df(spark, []), make_documents_df(spark, []))
    assert score_texts(spark, model, [None, make_low_quality_text(1)]) == [0.5, 0.5]


def test_detects_toxic_word_with_unseen_suffixes_and_at_end_of_long_text(spark):
    texts = [
        insulting(n) if n % 5 == 0 else make_random_text(n, 44) for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (300, 0),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*texts, None]), "toxic", "digest"
    )
    model = fit_toxicity(docs.union(docs), spark.createDataFrame(labels, LABELS_SCHEMA))
    toxic_texts = [*map(insulting, range(500, 520)), insulting(1, 100_000)]
    assert min(score_texts(spark, model, toxic_texts)) > 0.5
    clean_texts = [make_random_text(seed, 44) for seed in range(500, 520)]
    assert (
        max(
            score_texts(
                spark,
                model,
                [*clean_texts, *EDGE_CASE_TEXTS, make_random_text(1, 100_000)],
            )
        )
        < 0.5
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(9, 1)]])
def test_predicts_non_toxic_without_toxic_examples(spark, labels):
    model = fit_toxicity(
        make_documents_df(spark, ["", "a"]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert max(score_texts(spark, model, [None, insulting(1)])) < 0.5
    assert make_documents_df(spark, []).select(model.score("text")).collect() == []


@pytest.mark.parametrize(
    ("label", "least_recall"), [("quality", 0.97), ("toxic", 0.93)]
)
def test_held_out_recall_meets_threshold_for_both_classes(spark, label, least_recall):
    folder = sample_folder("sf0.1")
    query, _ = CLASSIFIERS[label]
    predictions = query(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    fraction_correct = avg((col("predicted") == col(label)).cast("int"))
    recall = by_id(predictions.where("held_out").groupBy(label).agg(fraction_correct))
    assert min(recall[0], recall[1]) >= least_recall


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_scores_are_independent_of_held_out_labels_and_extra_columns(
    spark, tmp_path, label
):
    folder, (query, hold_out) = sample_folder("sf0.001"), CLASSIFIERS[label]
    flipped = when(in_fold(*hold_out), 1 - col(label)).otherwise(col(label))
    labels = read_table(spark, folder, "labels").withColumn(label, flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    texts = (
        read_table(spark, folder, "documents").select("doc_id", "text").repartition(3)
    )
    texts.write.parquet(str(tmp_path / "documents.parquet"))
    assert by_id(query(spark, str(tmp_path))) == by_id(query(spark, folder))
