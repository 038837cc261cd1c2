"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

from kerbside.llm.components import connected_components
from kerbside.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from kerbside.llm.open_buckets import find_remaining_pairs
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import (
    replace_random_words,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    reference_shingles,
    random_text,
)


def find_similar_pairs(texts: list[str]) -> set[tuple[int, int]]:
    bags = [reference_shingles(text) for text in texts]
    return {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (bags[a] & bags[b]).total() / (bags[a] | bags[b]).total() >= 0.8
    }


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [high if label == low else label for label in labels]
    return labels


def make_near_duplicate_texts() -> list[str]:
    """Generate near-duplicate test texts.

    Includes variants above and below the similarity threshold, a chain of successive edits,
    texts that share a passage, and repetitive texts.
    """
    rng = random.Random(1)
    base = random_text(rng, 250)
    passage = random_text(rng, 100)
    chain = [random_text(rng, 120)]
    for _ in range(20):
        chain.append(replace_random_words(rng, chain[-1], 2))
    overlapping_texts = [f"{passage} {random_text(rng, 22)}" for _ in range(40)]
    return [
        *[replace_random_words(rng, base, rng.randint(1, 7)) for _ in range(60)],
        *chain,
        *overlapping_texts,
        *[replace_random_words(rng, text, 1) for text in overlapping_texts[:10]],
        *["la " * count for count in (50, 57, 100, 1000)],
        *[chain[0]] * 5,
        chain[3].upper().replace(" ", ", "),
        *["two words", "Two, words!", "two words more"],
    ]


def test_clusters_match_brute_force_reference(spark):
    texts = make_near_duplicate_texts()
    labels = label_connected_components(len(texts), find_similar_pairs(texts))
    cluster_sizes = Counter(labels)
    expected = [
        {
            "doc_id": doc_id,
            "class_id": label,
            "class_size": cluster_sizes[label],
            "kept": doc_id == label,
        }
        for doc_id, label in enumerate(labels)
    ]
    assert 40 < len(cluster_sizes) < 110
    result_df = find_near_duplicates(
        make_documents_df(spark, make_documents(texts)), SimilaritySettings(block=6)
    )
    assert_same_rows(result_df, expected)


def test_large_bucket_yields_all_similar_pairs_with_few_false_positives(spark):
    texts = list(dict.fromkeys(make_near_duplicate_texts()))
    num_merged = 30
    members = [
        (0, node, 0 if node < num_merged else node) for node in range(len(texts))
    ]
    candidates = find_remaining_pairs(
        spark.createDataFrame(members, "bucket long, node long, component long"),
        spark.createDataFrame(list(enumerate(texts)), "node long, text string"),
        threshold=0.8,
        width=5,
        block=8,
    )
    candidates, expected = set(map(tuple, candidates.collect())), {
        p for p in find_similar_pairs(texts) if p[1] >= num_merged
    }
    assert expected <= candidates and len(candidates) < 2 * len(expected)
    assert all(partner >= num_merged for _, partner in candidates)


def test_connected_components_across_many_small_tasks(spark):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 220)]
        + [(99, 99)]
    )
    edges += [(rng.randrange(220, 300), rng.randrange(220, 300)) for _ in range(40)]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "a long, b long"), 40
        ).collect()
    )
    labels = label_connected_components(300, edges)
    assert set(actual) == {node for edge in edges for node in edge}
    assert all(labels[node] == labels[component] for node, component in actual.items())
    assert len(set(actual.values())) == len({labels[node] for node in actual})


def test_deduplicating_edge_cases_keeps_one_full_row_per_cluster(
    spark, saturated_filters
):
    rows = sorted(
        make_edge_case_documents(),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0),
    )
    longest_doc = next(row for row in rows if row["doc_id"] == 1005)
    shared_prefix_text = longest_doc["text"][
        : len(longest_doc["text"]) // 2
    ] + random_text(random.Random(3), 60_000)
    extra_rows = make_documents(
        [
            replace_random_words(random.Random(4), longest_doc["text"], 500),
            shared_prefix_text,
        ]
    )
    expected = [*{row["text"] or "": row for row in rows}.values(), extra_rows[1]]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, rows + extra_rows)), expected
    )


def test_empty_input(spark):
    assert collect_records(find_near_duplicates(make_documents_df(spark, []))) == []
