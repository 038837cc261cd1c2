"""Test toxicity scoring and toxic passage detection on held-out documents."""

import random
import zlib

import pytest

from kerbside.llm import plans
from kerbside.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from tests.compare import assert_same_rows, read_table, collect_records, write_table
from tests.llm.corpus import (
    replace_random_words,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    random_text,
    random_words,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Nonsense words used as placeholders for insults.
TOXIC_WORDS = ["grawlix", "jarns", "nittles", "quimps"]
NEUTRAL_TEXT = "zebra walrus yonder xylem vellum umbra"


def make_toxic_text(rng: random.Random, num_clean_words: int) -> str:
    words = random_words(rng, num_clean_words) + rng.choices(
        TOXIC_WORDS, k=2 + num_clean_words // 40
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    """Train on data with edge-case rows and labels, and many near-duplicates of one toxic text."""
    rng = random.Random(1)
    base_text = f"{make_toxic_text(rng, 300)} {NEUTRAL_TEXT}"
    toxic_texts = [make_toxic_text(rng, rng.randint(10, 200)) for _ in range(60)]
    toxic_texts += [replace_random_words(rng, base_text, 1) for _ in range(60)]
    texts = toxic_texts + [random_text(rng, rng.randint(10, 200)) for _ in range(400)]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    labels += [
        (None, 1),
        (1003, None),
        (1001, 0),
        (1007, 0),
        (1007, 0),
        (0, 0),
        (99_999, 1),
    ]
    docs_df = make_documents_df(
        spark, make_documents(texts) + make_edge_case_documents()
    )
    return train_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def score_texts(spark, model, texts):
    return sorted(
        collect_records(model.score(make_documents_df(spark, make_documents(texts)))),
        key=lambda r: r["doc_id"],
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    sizes = [5, 30, 200, 3000] * 10
    texts = [make_toxic_text(rng, size) for size in sizes] + [
        random_text(rng, size) for size in sizes
    ]
    predictions = [
        row["score"] >= THRESHOLD for row in score_texts(spark, model, texts)
    ]
    assert predictions == [True] * len(sizes) + [False] * len(sizes)


def test_each_toxic_passage_in_long_text_is_detected_and_adds_evidence(spark, model):
    rng = random.Random(3)
    first = "Grawlix ña jarns, quimps nittles"
    second = "quimps çe jarns grawlix NITTLES"
    prefix = random_text(rng, 30_000)
    middle = random_text(rng, 30_000)
    texts = [f"{prefix} {first}. {middle} {second}", f"{prefix} {first}. {middle}"]
    two_passage_row, one_passage_row = score_texts(spark, model, texts)
    assert [texts[0][p["start"] : p["end"]] for p in two_passage_row["passages"]] == [
        first,
        second,
    ]
    assert all(
        0 < passage["p_value"] <= 0.01 for passage in two_passage_row["passages"]
    )
    assert (
        two_passage_row["evidence"] > one_passage_row["evidence"]
        and one_passage_row["score"] >= THRESHOLD
    )


def test_matches_unseen_inflections_by_stem_and_ignores_duplicated_neutral_words(
    spark, model
):
    inflected, neutral = score_texts(
        spark, model, ["ba grawlixes de nittlesque", NEUTRAL_TEXT]
    )
    assert inflected["score"] >= THRESHOLD and neutral["evidence"] == 0


def test_consecutively_repeated_word_counts_once(spark, model):
    repeated, single = score_texts(
        spark, model, ["ba " + "jarns, " * 40, "ba jarns" + " de" * 39]
    )
    assert repeated["evidence"] == single["evidence"] > 0


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model")
    texts = ["ba jarns de", "ba"]
    assert score_texts(spark, loaded, texts) == score_texts(spark, model, texts)


def test_edge_case_rows_are_scored_and_retained_with_all_columns(spark, model):
    docs_df = make_documents_df(
        spark, make_edge_case_documents() + make_documents([" ".join(TOXIC_WORDS)])
    )
    scores = [row["score"] for row in collect_records(model.score(docs_df))]
    assert len(scores) == len(make_edge_case_documents()) + 1 and all(
        0 <= score <= 1 for score in scores
    )
    assert_same_rows(model.drop_toxic(docs_df), make_edge_case_documents())
    assert model.score(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("texts", [[], ["only toxic examples"]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, texts):
    model = train_toxicity(
        make_documents_df(spark, make_documents(texts)),
        spark.createDataFrame([(0, 1)], LABEL_SCHEMA),
    )
    scores = [
        row["score"] for row in score_texts(spark, model, ["only toxic examples", None])
    ]
    assert scores == pytest.approx([0.01, 0.01], abs=1e-3)


def test_plan_is_accurate_on_held_out_documents_with_flipped_labels(
    spark, large_data_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    labels = read_table(large_data_dir, "labels")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    write_table(tmp_path, "labels", flipped_labels)
    write_table(tmp_path, "documents", read_table(large_data_dir, "documents"))
    predictions = {
        row["doc_id"]: row
        for row in collect_records(plans.toxicity_scores(spark, str(tmp_path)))
    }
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    held_out_labels = [row for row in labels if is_held_out(row["doc_id"])]
    pairs = [
        (row["toxic"], predictions[row["doc_id"]]["predicted"])
        for row in held_out_labels
    ]
    true_positives = pairs.count((1, 1))
    assert (
        true_positives / (true_positives + pairs.count((1, 0))) > 0.9
        and true_positives / (true_positives + pairs.count((0, 1))) > 0.9
    )
