"""Test shard assignment and the balance and stability of the lookup table."""

from collections import Counter

import pytest

from kerbside.llm import plans
from kerbside.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.compare import assert_same_rows, read_table, collect_records
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    get_physical_plan,
)


def test_slot_counts_are_proportional_to_shard_weights():
    assert set(Counter(build_lookup_table(100)).values()) == {655, 656}
    slot_counts = Counter(build_lookup_table({3: 1, 8: 2, 20: 5}, 8009))
    assert slot_counts == pytest.approx(
        {3: 8009 / 8, 8: 8009 / 4, 20: 8009 * 5 / 8}, abs=1
    )


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    reassigned = Counter(
        new
        for old, new in zip(build_lookup_table(100), build_lookup_table(101))
        if old != new
    )
    assert reassigned[100] in (648, 649)
    assert reassigned.total() < 0.02 * 65_537


@pytest.mark.parametrize(
    "shards, slots", [(4, 1001), (0, 13), (14, 13), ({1: 0}, 13), (4, 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_plan_assigns_every_document_without_shuffle(spark, data_dir):
    result_df = plans.shard_placement(spark, data_dir)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("hashpartitioning", "Python", "RDD")
    )
    actual = result_df.selectExpr(
        "shard", "pmod(xxhash64(string(doc_id)), 65537) AS slot"
    ).collect()
    lookup_table = build_lookup_table(plans.NUM_SHARDS)
    assert len(actual) == len(read_table(data_dir, "documents"))
    assert all(row.shard == lookup_table[row.slot] for row in actual)


def test_preserves_edge_case_rows_and_distributes_null_ids_across_shards(spark):
    rows = make_edge_case_documents() + [
        make_document(None, f"text {n}") for n in range(200)
    ]
    stale_df = make_documents_df(spark, rows).selectExpr("*", "'stale' AS shard")
    sharded_rows = collect_records(assign_shards(stale_df, 4, 401))
    assert_same_rows(sharded_rows, rows)
    assert len({row["shard"] for row in sharded_rows if row["doc_id"] == 1007}) == 1
    assert sorted(
        Counter(row["shard"] for row in sharded_rows if row["doc_id"] is None)
    ) == [0, 1, 2, 3]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_manifest_matches_input_regardless_of_partitioning(spark, tmp_path, rows):
    dfs_by_path = {
        f"{tmp_path}/{n}": assign_shards(make_documents_df(spark, rows, n), 3, 307)
        for n in (1, 4)
    }
    manifests = [
        sorted(write_shards(sharded_df, path).collect())
        for path, sharded_df in dfs_by_path.items()
    ]
    assert manifests[0] == manifests[1]
    assert sum(shard.documents for shard in manifests[0]) == len(rows)
    text_bytes = sum(len((row["text"] or "").encode()) for row in rows)
    assert sum(shard.text_bytes for shard in manifests[0]) == text_bytes
