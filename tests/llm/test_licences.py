"""Test licence scanning against reference SQL and hand-written notices."""

import random

import pytest

from kerbside.llm import plans
from kerbside.llm.licence_templates import NOTICES, TEMPLATES, Template
from kerbside.llm.licences import LicenceIndex, scan_licences
from tests.compare import assert_same_rows, collect_records, run_sql
from tests.llm.corpus import (
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    get_physical_plan,
    random_text,
    write_corpus,
)


def scan_texts(spark, texts, *scan_args):
    rows = collect_records(
        scan_licences(make_documents_df(spark, make_documents(texts)), *scan_args)
    )
    return sorted(rows, key=lambda row: row["doc_id"])


def test_plan_matches_reference_sql_without_shuffle_or_python_udf(spark, data_dir):
    result_df = plans.licence_labels(spark, data_dir)
    assert not any(
        operator in get_physical_plan(result_df) for operator in ("Exchange", "Python")
    )
    assert_same_rows(result_df, run_sql(plans.BASE_LICENCE_PLACES_SQL, data_dir))


def test_edge_cases_and_random_phrases_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["under the", "MIT License", "Apache license", "version 2"]
    fragments += "mit version CC by NC cc-by mİt é".split()
    texts = [
        rng.choice(" _\n.").join(rng.choices(fragments, k=1 + n % 40))
        for n in range(300)
    ]
    texts += [
        "by nc",
        "mit license",
        "cc by",
        "cc by nc " * 5000,
        random_text(rng, 50_000) + " cc by nc",
    ]
    corpus_dir = write_corpus(
        tmp_path, make_documents(texts) + make_edge_case_documents()
    )
    actual = collect_records(plans.licence_labels(spark, corpus_dir))
    assert_same_rows(actual, run_sql(plans.BASE_LICENCE_PLACES_SQL, corpus_dir))
    assert all(
        set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        for row in actual
    )
    assert all(row["score"] == (1 if row["labels"] else 0) for row in actual)


def test_every_template_matches_at_expected_offset(spark):
    results = scan_texts(
        spark, [f"one two three {template.text} four" for template in TEMPLATES]
    )
    for template, row in zip(TEMPLATES, results):
        assert row["labels"] == [template.label]
        assert [m["coverage"] for m in row["matches"] if m["start"] == 3] == [1]


def test_notice_matching_allows_rewording_but_requires_key_phrases(spark):
    notice = NOTICES[0].text
    reworded = notice.replace("any person", "any natural or legal person").replace(
        "files", "pages"
    )
    texts = [
        reworded,
        notice.replace("free of", "for a"),
        " ".join(sorted(notice.split())),
    ]
    results = scan_texts(spark, texts)
    assert [len(row["matches"]) for row in results] == [1, 0, 0]
    assert 0.9 < results[0]["score"] < 1


def test_custom_templates_and_empty_input(spark):
    index = LicenceIndex([Template.phrase("private", "not for publication")])
    assert scan_texts(spark, ["NOT for publication. CC BY-NC"], index)[0]["labels"] == [
        "private"
    ]
    assert scan_licences(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        LicenceIndex([Template.phrase("mit", "MIT")])
