"""Tests for ordinal regression and for the toxicity model on held-out texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import jobs, ordinal, toxicity
from larder.llm.corpus import read_table
from larder.sources.parquet import source_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    make_random_text,
)
from tests.support import to_multiset, frame, sample_dir

GRADES_SCHEMA = "doc_id long, grade int"

# Synthetic insults for each severity grade.
INSULTS = {
    0: [""],
    1: ["zurx", "wyzzle"],
    3: ["quozzards", "quozzarding", "quozzardly"],
}


def make_graded_texts(rng: random.Random, count: int) -> list[tuple[str, int]]:
    grades = rng.choices(list(INSULTS), [8, 1, 1], k=count)
    return [
        (
            f"{make_random_text(rng, 20)} {rng.choice(INSULTS[g])}, {make_random_text(rng, 9)}",
            g,
        )
        for g in grades
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = zip(*make_graded_texts(random.Random(1), 500))
    edge_case_grades = [(None, 3), (0, None), (9999, 3), (1, 0)]
    labels = frame(
        spark, GRADES_SCHEMA, [*enumerate(grades), *edge_case_grades, (500, 0)]
    )
    return toxicity.fit(documents(spark, [*texts, None]), labels)


@pytest.mark.parametrize("guessing", [0, 0.4])
def test_ordinal_fit_recovers_weights_thresholds_and_guess_rate(guessing):
    rng = np.random.default_rng(0)
    weights = np.array([0, 0.5, 1.5, 3])
    thresholds = np.array([1, 2.5, 4])
    features = rng.random((200_000, 4)) < 0.4
    grades = (
        (features @ weights + rng.logistic(size=200_000))[:, None] > thresholds
    ).sum(axis=1)
    is_guess = (grades > 0) & (rng.random(len(grades)) < guessing)
    grades[is_guess] = rng.integers(1, 4, is_guess.sum())
    examples, counts = np.unique(
        np.column_stack([grades, features]), axis=0, return_counts=True
    )
    fitted_weights, scale = ordinal.fit(
        *np.nonzero(examples[:, 1:]), examples[:, 0], counts, np.zeros(4), 0
    )
    np.testing.assert_allclose(
        [*fitted_weights, *scale.thresholds], [*weights, *thresholds], atol=0.1
    )
    assert scale.guesses.sum() == pytest.approx(guessing, abs=0.05)
    predicted_distribution = scale.chances(features @ fitted_weights).mean(axis=0)
    np.testing.assert_allclose(
        predicted_distribution, np.bincount(grades) / len(grades), atol=0.005
    )


def test_predicts_grades_of_held_out_texts(spark, model):
    texts, grades = zip(*make_graded_texts(random.Random(2), 200))
    rows = sorted(toxicity.score_documents(documents(spark, texts), model).collect())
    assert [row.grade for row in rows] == list(grades)
    assert [row.toxic for row in rows] == [grade > 0 for grade in grades]
    np.testing.assert_allclose([row.severity for row in rows], grades, atol=0.3)


def test_detects_unseen_word_form_at_end_of_long_text(spark, model):
    clean_text = make_random_text(random.Random(3), 200_000)
    docs = documents(spark, [clean_text, f"{clean_text} QUOZZARDISH!"])
    assert to_multiset(
        toxicity.score_documents(docs, model)["doc_id", "toxic"]
    ) == to_multiset([(0, 0), (1, 1)])


def test_filter_preserves_edge_case_and_duplicate_rows_without_shuffle(spark, model):
    clean_rows = [*EDGE_CASE_TEXTS, (None, "abc"), (20, "abc"), (20, "abc")]
    filtered_df = toxicity.filter_toxic(
        documents(spark, clean_rows + [(30, "you zurx")] * 2), model
    )
    assert to_multiset(filtered_df) == to_multiset(documents(spark, clean_rows))
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_model_fitted_without_labels_flags_nothing(spark):
    docs = documents(spark, ["zurx"])
    empty_model = toxicity.fit(docs, frame(spark, GRADES_SCHEMA, []))
    assert to_multiset(toxicity.score_documents(docs, empty_model)) == to_multiset(
        [(0, 0.0, 0, 0.0, False)]
    )
    assert not toxicity.score_documents(documents(spark, []), empty_model).count()


def test_model_fitted_on_capped_sample_predicts_held_out_labels(spark):
    docs, labels = (
        read_table(spark, sample_dir("sf0.1"), x) for x in ("documents", "labels")
    )
    train_labels = labels.where("doc_id % 4 > 0").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    fitted_model = toxicity.fit(docs, train_labels, max_examples=2500)
    holdout_df = docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
    confusion_matrix = to_multiset(
        holdout_df.select("toxic", fitted_model.score(F.col("text"))["toxic"])
    )
    assert confusion_matrix[1, True] >= 0.9 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]


def test_drop_toxic_removes_held_out_toxic_documents_using_three_grades(
    spark, tmp_path
):
    docs, labels = (
        read_table(spark, sample_dir("sf0.1"), x) for x in ("documents", "labels")
    )
    docs.write.parquet(source_path(tmp_path, "documents"))
    labels.where("doc_id % 4 > 0").write.parquet(source_path(tmp_path, "labels"))
    holdout_df = docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
    before = to_multiset(holdout_df.select("toxic"))
    after = to_multiset(
        jobs.drop_toxic(spark, holdout_df, str(tmp_path)).select("toxic")
    )
    assert after[1,] <= 0.08 * before[1,]
    assert after[0,] >= 0.99 * before[0,]
