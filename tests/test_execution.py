"""Test the physical plan properties that determine performance and reliability at scale."""

import re
from types import SimpleNamespace

import pytest

from kerbside.dashboard import panels
from kerbside.dashboard.board import Dashboard, flatten
from kerbside.feeds.builtin import FEED_TOPICS
from kerbside.feeds.decoding import get_valid_rows
from kerbside.functions.clock import Span
from kerbside.operators.frames import filter_trailing_window
from kerbside.plans.defaults import REPORT_TIME
from kerbside.plans.definitions import load_sql_definition
from kerbside.plans.registry import PLANS
from kerbside.session import broadcast_if_small, materialize, get_shared_folder
from kerbside.sources.catalog import Catalog
from kerbside.sources.snapshots import deduplicate_snapshots, split_snapshots
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("feed", FEED_TOPICS, ids=lambda feed: feed.name)
def test_decoding_parses_once_in_jvm_without_shuffle(
    spark, small_data_dir, explain, feed
):
    plan = explain(
        get_valid_rows(feed.decode(Catalog(spark, small_data_dir)[FEED_TOPICS[feed]]))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("parseJson(concat(") == 1


def test_snapshot_split_avoids_python_udfs_and_shuffles_only_duplicates(
    spark, small_data_dir, explain
):
    snapshots_df = Catalog(spark, small_data_dir)["station_snapshots"]
    plan = explain(split_snapshots(deduplicate_snapshots(snapshots_df)))
    assert not re.search("Python|Arrow|Pandas", plan)
    assert plan.count("hashpartitioning") == 1
    assert plan.index("Join type: LeftSemi") < plan.index("hashpartitioning")


def test_line_reprojection_avoids_shuffle(spark, small_data_dir, explain):
    assert "hashpartitioning" not in explain(
        PLANS["reproject_lines"](spark, small_data_dir)
    )


def test_station_panels_share_single_scan(spark, small_data_dir, explain, monkeypatch):
    plans = []

    def explain_and_materialize(df):
        plans.append(explain(df))
        return materialize(df)

    monkeypatch.setattr("kerbside.dashboard.board.materialize", explain_and_materialize)
    panel_dfs = Dashboard(map_layers=()).evaluate(
        Catalog(spark, small_data_dir), REPORT_TIME
    )
    assert len(panel_dfs) == 6
    assert "".join([*plans, explain(flatten(panel_dfs))]).count("ReadSchema") == 1


def test_hourly_flows_use_single_scan_with_hot_keys(
    spark, small_data_dir, explain, tiny_slices
):
    assert (
        explain(PLANS["station_hourly_flows"](spark, small_data_dir)).count(
            "ReadSchema"
        )
        == 1
    )


def test_reconciliation_uses_single_sort_and_no_join(spark, small_data_dir, explain):
    plan = explain(PLANS["trip_count_reconciliation"](spark, small_data_dir))
    # Four shuffles: one per table to deduplicate, one to combine them, one to aggregate by hour.
    assert plan.count("hashpartitioning") == 4
    assert len(re.findall(r"\(\d+\) Sort\b", plan)) == 1
    assert not re.search("Join|Broadcast", plan)


def test_trailing_window_prunes_partitions_row_groups_and_columns(
    spark, small_data_dir, warehouse, explain
):
    table = warehouse.table("station_status")
    table.append(Catalog(spark, small_data_dir)["station_status"], "all")
    recent_df = filter_trailing_window(table.read(), REPORT_TIME, Span(minutes=7))
    plan = explain(panels.top_names(recent_df, "free_bikes"))
    assert re.search(r"PartitionFilters: .*obs_date#\d+ >= 2020-09-30", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts", plan)
    assert "ReadSchema: struct<ts:timestamp,name:string,free_bikes:bigint>" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name, step",
    [
        ("latest_station_status", "row_number(), 1, Partial"),
        ("congested_length_hourly", "row_number(), 1, Partial"),
        ("station_regular_series", "partial_max_by(free_bikes"),
    ],
)
def test_latest_record_selection_reduces_rows_before_shuffle(
    spark, small_data_dir, explain, name, step
):
    assert step in explain(PLANS[name](spark, small_data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "nearest_stations_with_bikes",
        "parking_near_stations",
        "counter_nearest_segment",
        "bike_flow_by_traffic_state",
        "neighbour_station_correlation",
        "map_time_lapse",
        "map_colour_scale",
    ],
)
def test_spatial_and_temporal_joins_are_equi_joins(
    spark, small_data_dir, explain, name
):
    assert not re.search(
        "Cartesian|NestedLoop", explain(PLANS[name](spark, small_data_dir))
    )


@pytest.mark.parametrize(
    "bound, join", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, explain, bound, join):
    joined_df = spark.range(1000).join(broadcast_if_small(spark.range(10), bound), "id")
    assert join in explain(joined_df)
    assert joined_df.count() == 10


@pytest.mark.parametrize(
    "name", ["station_walk_clusters", "congestion_corridors", "stations_needing_slots"]
)
def test_results_survive_loss_of_executor_shuffle_and_cache_data(
    spark, awkward_dir, name
):
    result_df = PLANS[name](spark, awkward_dir)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist()
    assert_same_rows(result_df, run_sql(load_sql_definition(name), awkward_dir))


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
