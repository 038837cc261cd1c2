"""Test the ordinal quality model on held-out documents."""

import random

import numpy as np
import pytest

from kerbside.llm import plans
from kerbside.llm.quality import QualityModel, train_quality
from tests.compare import assert_same_rows, read_table, collect_records
from tests.llm.corpus import (
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    random_words,
)

RATING_SCHEMA = "doc_id long, grade int"
NOISE_BY_GRADE = {1: 0.7, 2: 0.35, 3: 0.1, 5: 0.0}


def make_graded_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    """Generate synthetic texts and their grades, injecting more noise at lower grades."""
    rng = random.Random(seed)
    grades = rng.choices(list(NOISE_BY_GRADE), k=count)

    def make_noisy_text(noise_rate: float) -> str:
        return " ".join(
            w.upper() + "!!" if rng.random() < noise_rate else w
            for w in random_words(rng, 150)
        )

    return [make_noisy_text(NOISE_BY_GRADE[grade]) for grade in grades], grades


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = make_graded_texts(1, 400)
    ratings = [
        *enumerate(grades),
        (0, grades[0]),
        (None, 9),
        (1, None),
        (1001, 1),
        (1007, 5),
    ]
    docs_df = make_documents_df(
        spark, make_documents(texts) + make_edge_case_documents()
    )
    return train_quality(docs_df, spark.createDataFrame(ratings, RATING_SCHEMA))


def test_predicts_grades_for_held_out_texts(spark, model):
    texts, grades = make_graded_texts(2, 200)
    predictions = sorted(
        model.score(
            make_documents_df(spark, make_documents(texts)), min_grade=3
        ).collect()
    )
    probabilities = np.array([row.probabilities for row in predictions])
    assert (
        model.grades.tolist() == [1, 2, 3, 5] and (np.diff(model.thresholds) > 0).all()
    )
    assert (probabilities >= 0).all() and probabilities.sum(axis=1) == pytest.approx(1)
    assert np.mean(model.grades[probabilities.argmax(axis=1)] == grades) > 0.95
    assert [row.expected_grade for row in predictions] == pytest.approx(
        probabilities @ model.grades
    )
    assert [row.tail_probability for row in predictions] == pytest.approx(
        probabilities[:, 2:].sum(axis=1)
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    docs_df = make_documents_df(spark, make_documents(make_graded_texts(4, 10)[0]))
    loaded = QualityModel.load(spark, f"{tmp_path}/model")
    assert_same_rows(
        loaded.score(docs_df, 3), collect_records(model.score(docs_df, 3)), tolerance=0
    )


def test_edge_case_rows_are_scored_and_selected_with_all_columns(spark, model):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    predictions = collect_records(model.score(docs_df, min_grade=2))
    assert len(predictions) == len(make_edge_case_documents())
    rows_without_words = [
        row for row in predictions if row["doc_id"] in (1001, 1002, 1003, 1004)
    ]
    assert {
        (row["expected_grade"], row["tail_probability"]) for row in rows_without_words
    } == {(1, 0)}
    selected_df = model.select(docs_df, 2).filter("doc_id IN (1001, 1005, 1007)")
    assert_same_rows(
        selected_df,
        [row for row in make_edge_case_documents() if row["doc_id"] in (1005, 1007)],
    )
    assert model.score(make_documents_df(spark, []), 2).count() == 0


@pytest.mark.parametrize("bound", [{"max_rows": 1}, {"max_bytes": 1200}])
def test_training_sample_respects_size_limits(spark, bound):
    texts, grades = make_graded_texts(3, 30)
    ratings_df = spark.createDataFrame(list(enumerate(grades)), RATING_SCHEMA)
    (grade,) = train_quality(
        make_documents_df(spark, make_documents(texts)), ratings_df, **bound
    ).grades
    assert grade in NOISE_BY_GRADE


def test_grade_defaults_to_zero_without_ratings(spark):
    model = train_quality(
        make_documents_df(spark, []), spark.createDataFrame([], RATING_SCHEMA)
    )
    assert model.score(
        make_documents_df(spark, make_documents(["text"])), 1
    ).collect() == [(0, 0.0, 0.0, [1.0])]


def test_plan_filters_held_out_documents_by_quality(spark, large_data_dir):
    predictions = {
        row["doc_id"]: row
        for row in collect_records(plans.quality_grades(spark, large_data_dir))
    }
    labels = [
        row
        for row in read_table(large_data_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    keep_flags = [
        [predictions[row["doc_id"]]["kept"] for row in labels if row["quality"] == q]
        for q in (0, 1)
    ]
    assert np.mean(keep_flags[0]) < 0.1 and np.mean(keep_flags[1]) > 0.99
