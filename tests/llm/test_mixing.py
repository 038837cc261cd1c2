"""Test source mix targets and systematic sampling against their definitions."""

import math
from collections import Counter, defaultdict

import pytest

from kerbside.llm import plans
from kerbside.llm.mixing import SourceMix
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    get_physical_plan,
)


def compute_source_targets(spark, source_sizes: dict, *mix_args) -> dict:
    docs_df = make_documents_df(
        spark,
        [
            make_document(0, "w " * size, source)
            for source, size in source_sizes.items()
        ],
    )
    return {
        row.source: row.target
        for row in SourceMix(docs_df, *mix_args).targets.collect()
    }


def test_assigns_weights_in_code_point_order_and_redistributes_excess(spark):
    source_sizes = {"B": 500, "a": 10, "b": 120, "é": 370, "ﬁ": 0, "🙂": 200, None: 0}
    # Of 1,200 words, "a" is capped at 30, and its excess pushes "b" to its cap of 360.
    # The remainder is split by weight, 1:1:3.
    expected = {"B": 162, "a": 30, "b": 360, "é": 162, "ﬁ": 0, "🙂": 486, None: 0}
    assert compute_source_targets(spark, source_sizes, (1, 2, 3)) == pytest.approx(
        expected
    )


def test_named_weights_distinguish_null_from_empty_and_may_leave_budget_unused(spark):
    targets = compute_source_targets(
        spark, {"": 10, None: 20, "unnamed": 970}, {"": 1, None: 5}, 0.5, 2
    )
    assert targets == {"": 20, None: 40, "unnamed": 0}


def test_each_source_is_within_one_document_of_target(spark, data_dir):
    result_df = plans.source_mix(spark, data_dir)
    assert "Python" not in get_physical_plan(result_df)
    assert "parquet" not in get_physical_plan(result_df).lower()
    by_source = defaultdict(list)
    for row in collect_records(result_df):
        by_source[row["source"]].append(row)
    for rows in by_source.values():
        rate = rows[0]["target"] / rows[0]["source_size"]
        assert sum(row["size"] for row in rows) == rows[0]["source_size"]
        assert {row["copies"] for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row["copies"] for row in rows) - rate * len(rows)) < 1
        error = sum(row["taken"] for row in rows) - rows[0]["target"]
        assert abs(error) <= max(row["size"] for row in rows)
    first_rows = [rows[0] for rows in by_source.values()]
    assert sum(row["target"] for row in first_rows) == pytest.approx(
        sum(row["source_size"] for row in first_rows)
    )


def test_mix_with_tied_sizes_depends_on_seed_not_row_order_or_partitioning(spark):
    rows = [make_document(n // 2, "same size") for n in range(3000)]

    def build_mix(rows, num_partitions, seed):
        return SourceMix(
            make_documents_df(spark, rows, num_partitions), [1], budget=1.37, seed=seed
        )

    def collect_copy_counts(rows, num_partitions, seed):
        return sorted(
            build_mix(rows, num_partitions, seed)
            .plan()
            .select("doc_id", "copies")
            .collect()
        )

    plan_rows = collect_copy_counts(rows, 1, seed=0)
    assert (
        plan_rows
        == collect_copy_counts(rows[::-1], 5, seed=0)
        != collect_copy_counts(rows, 1, seed=1)
    )
    assert sum(row.copies for row in plan_rows) == 4110
    actual_counts = Counter(
        row.doc_id for row in build_mix(rows, 3, seed=0).rows().collect()
    )
    assert actual_counts == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )


def test_skew_handling_for_duplicate_rows_does_not_change_mix(spark):
    rows = [make_document(n, "w " * (n % 7), "ab"[n % 2]) for n in range(600)]
    rows += [make_document(None, "one flood", "a")] * 401 + [
        make_document(5, "and another one", None)
    ] * 77
    docs_df = make_documents_df(spark, rows)
    baseline_mix, split_mix = (
        SourceMix(docs_df, (1, 2, 3), 1.37, max_cell_rows=limit) for limit in (1000, 20)
    )
    plan_rows = collect_records(baseline_mix.plan())
    assert "Union" in get_physical_plan(split_mix.plan())
    assert_same_rows(split_mix.plan(), plan_rows)
    actual_counts = Counter(row.doc_id for row in split_mix.rows().collect())
    assert actual_counts == Counter(
        row["doc_id"] for row in plan_rows for _ in range(row["copies"])
    )


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    mixed_df = SourceMix(
        make_documents_df(spark, make_edge_case_documents()), [1], budget=10
    ).rows()
    assert_same_rows(
        mixed_df, [row for row in make_edge_case_documents() if row["source"] != ""] * 3
    )


@pytest.mark.parametrize(
    "options", [{"budget": -1}, {"budget": math.nan}, {"max_repeats": 0}]
)
def test_rejects_invalid_limits(spark, options):
    with pytest.raises(ValueError):
        SourceMix(make_documents_df(spark, []), [1], **options)


def test_empty_input(spark):
    assert SourceMix(make_documents_df(spark, []), (1, 2, 3)).plan().count() == 0
