"""Tests for benchmark leak detection against a brute-force containment reference."""

import random

import pyarrow as pa
import pytest

from kerbside.llm import plans
from kerbside.llm.containment import ContainmentIndex, required_num_hashes
from kerbside.llm.decontamination import ContainmentSettings, drop_leaks, find_leaks
from tests.compare import assert_same_rows, read_table, collect_records
from tests.llm.corpus import (
    replace_random_words,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    reference_shingles,
    random_text,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def find_contained_items(texts: list[str], items: list[str]) -> list[dict[int, float]]:
    item_shingles = [set(reference_shingles(item)) for item in items]
    scores = [
        {
            n: len(shingles & doc_shingles) / len(shingles)
            for n, shingles in enumerate(item_shingles)
            if shingles
        }
        for doc_shingles in (set(reference_shingles(text)) for text in texts)
    ]
    return [{n: score for n, score in row.items() if score >= 0.8} for row in scores]


def make_contaminated_corpus() -> tuple[list[str], list[str]]:
    rng = random.Random(5)
    items = [
        random_text(rng, size) for size in (3, 5, 6, 9, 14, 20, 21, 37, 59, 130, 400)
    ]
    texts = list(items)
    for item in items:
        truncated = " ".join(item.split()[: len(item.split()) * 9 // 10])
        for variant in (
            item,
            item.upper(),
            truncated,
            replace_random_words(rng, item, 1),
            replace_random_words(rng, item, 3),
        ):
            prefix, suffix = (
                random_text(rng, rng.choice([0, 7, 300, 5000])) for _ in range(2)
            )
            texts.append(f"{prefix} {variant}. {suffix}")
    return [*texts, " ".join(items), random_text(rng, 20_000), ""], items


def test_containment_index_matches_brute_force():
    texts, items = make_contaminated_corpus()
    index = ContainmentIndex(pa.array(range(len(items))), pa.array(items), 0.8, 5, 1e-6)
    matches = index.search(pa.array(texts)).to_pylist()
    scores = [{leak["item_id"]: leak["containment"] for leak in row} for row in matches]
    assert scores == find_contained_items(texts, items)
    assert len(index.partitions) > 5


def test_narrower_size_partition_requires_fewer_hash_functions():
    assert (
        required_num_hashes(64, 128, 0.8, 1e-6)
        < required_num_hashes(33, 128, 0.8, 1e-6)
        < 70
    )


@pytest.mark.parametrize("block_bytes", [2**20, 3000])
def test_leaks_are_independent_of_benchmark_block_size(spark, block_bytes):
    texts, items = make_contaminated_corpus()
    benchmark_df = spark.createDataFrame(list(enumerate(items)) * 2, BENCHMARK_SCHEMA)
    docs_df = make_documents_df(spark, make_documents(texts))
    leaks_df = find_leaks(
        docs_df, benchmark_df, ContainmentSettings(block_bytes=block_bytes)
    )
    leaks = [list(map(tuple, row.leaks)) for row in sorted(leaks_df.collect())]
    assert leaks == [list(row.items()) for row in find_contained_items(texts, items)]


def test_plan_flags_contaminated_documents(spark, data_dir):
    docs = read_table(data_dir, "documents")
    items = read_table(data_dir, "benchmark")
    leaks = find_contained_items(
        [doc["text"] for doc in docs], [item["text"] for item in items]
    )
    expected = [
        {
            "doc_id": doc["doc_id"],
            "contaminated": bool(doc_leaks),
            "n_items": len(doc_leaks),
        }
        for doc, doc_leaks in zip(docs, leaks)
    ]
    assert any(leaks)
    assert_same_rows(plans.benchmark_leaks(spark, data_dir), expected)


def test_drop_leaks_handles_edge_case_documents_and_items(spark, saturated_filters):
    rows = make_edge_case_documents()
    suffix = " ".join(rows[4]["text"].split()[-12:])
    items = [(None, suffix), (1, None), (2, ""), (3, "?!")]
    items += [(4, rows[8]["text"]), (4, rows[10]["text"])]
    clean_df = drop_leaks(
        make_documents_df(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        clean_df, [row for n, row in enumerate(rows) if n not in (4, 8, 10, 11)]
    )


def test_handles_empty_benchmark_or_corpus(spark):
    empty_df, single_item_df = (
        spark.createDataFrame(rows, BENCHMARK_SCHEMA)
        for rows in ([], [(1, "a b c d e")])
    )
    leaks_df = find_leaks(
        make_documents_df(spark, make_documents(["a b c d e"])), empty_df
    )
    assert collect_records(leaks_df) == [{"doc_id": 0, "leaks": []}]
    assert find_leaks(make_documents_df(spark, []), single_item_df).count() == 0
