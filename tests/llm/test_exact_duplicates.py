"""Tests for Bloom filters and the exact deduplication that uses them as a prefilter."""

from pyspark.sql import functions as F

from kerbside.llm import plans
from kerbside.llm.bloom import BloomFilter
from kerbside.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_same_rows, collect_records, run_sql
from tests.llm.corpus import (
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    get_physical_plan,
    write_corpus,
)


def test_bloom_filter_matches_all_duplicates_with_few_false_positives(spark):
    keys_df = (
        spark.range(20_000)
        .union(spark.range(500))
        .union(spark.range(9000).select(F.lit(7)))
    )
    candidates_df, unmatched_df = BloomFilter.of_repeats(keys_df, "id").split(
        spark.range(20_000), "id"
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert set(range(500)) <= candidate_ids and len(candidate_ids) < 600
    assert unmatched_df.count() == 20_000 - len(candidate_ids)


def test_bloom_filter_respects_size_limit_and_never_matches_null(
    spark, saturated_filters
):
    bloom = BloomFilter.of(spark.range(5000), "id", 5000)
    candidates_df, unmatched_df = bloom.split(
        spark.range(5000).selectExpr("nullif(id, 3) AS key"), "key"
    )
    assert (bloom.size, candidates_df.count(), unmatched_df.collect()) == (
        1,
        4999,
        [(None,)],
    )


def test_plan_matches_reference_sql(spark, data_dir):
    result_df = plans.exact_duplicate_groups(spark, data_dir)
    assert_same_rows(result_df, run_sql(plans.EXACT_DUPLICATE_GROUPS_SQL, data_dir))
    assert "Python" not in get_physical_plan(result_df)


def test_handles_edge_cases_and_skewed_duplicates_with_saturated_filter(
    spark, tmp_path, saturated_filters
):
    rows = make_edge_case_documents() + make_documents(
        ["flood"] * 300 + ["Flood", "flood "]
    )
    corpus_dir = write_corpus(tmp_path, rows)
    expected = run_sql(plans.EXACT_DUPLICATE_GROUPS_SQL, corpus_dir)
    assert_same_rows(plans.exact_duplicate_groups(spark, corpus_dir), expected)


def test_keeps_one_row_per_text_and_preserves_all_columns(spark):
    rows = sorted(
        make_edge_case_documents(),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0),
    )
    last_row_by_text = {row["text"] or "": row for row in rows}
    assert_same_rows(
        drop_exact_duplicates(make_documents_df(spark, rows)),
        list(last_row_by_text.values()),
    )


def test_finds_duplicates_by_normalised_text(spark):
    docs_df = make_documents_df(spark, make_documents(["Same ", "same", "other"]))
    actual = collect_records(find_exact_duplicates(docs_df, F.lower(F.trim("text"))))
    assert {row["doc_id"]: row["keep_id"] for row in actual} == {0: 1, 1: 1, 2: 2}


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0
