"""End-to-end tests of jobs and reports on a table built by splitting and ingesting snapshots."""

import json
import random
from datetime import timedelta

import pytest

from kerbside.plans.definitions import load_sql_definition
from kerbside.plans.registry import PLANS
from kerbside.session import run_concurrently
from kerbside.sources.catalog import Catalog
from kerbside.sources.snapshots import SNAPSHOT_SCHEMA, split_snapshots
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.application import refresh_from_snapshots
from tests.awkward_messages import VALID_DOCUMENTS
from tests.compare import assert_same_rows, collect_records, run_sql, utc, write_table

STREAMING_JOBS = [
    "stream_empty_station_alerts",
    "stream_gauge_totals",
    "stream_silent_stations",
    "stream_top_stations",
    "stream_trailing_averages",
]
REPORTS = [
    "dashboard_history",
    "latest_station_status",
    "neighbourhood_shortages",
    "network_availability",
    "station_attribute_history",
    "station_daily_availability",
    "station_hourly_flows",
    "station_outage_episodes",
    "station_regular_series",
    "station_weekly_profile",
]
START = utc("2020-09-29 23:40:00")


def make_snapshot(snapshot_id: int, minute: int, bikes: list[int]) -> dict:
    stations = [
        VALID_DOCUMENTS["stations"] | {"id": f"s{n}", "free_bikes": b}
        for n, b in enumerate(bikes)
    ]
    return {
        "snapshot_id": snapshot_id,
        "fetched_at": START + timedelta(minutes=minute),
        "feed_url": "city",
        "body": json.dumps({"network": {"stations": stations}}),
    }


@pytest.fixture(scope="module")
def deployment(spark, tmp_path_factory):
    """Run the split, ingest and streaming jobs on two successive batches of snapshots.

    All five stations become empty in the second snapshot.
    """
    base_dir = tmp_path_factory.mktemp("deployment")
    rng = random.Random(1)
    warehouse = Warehouse(spark, base_dir / "warehouse")
    later_snapshots = [
        make_snapshot(n, 5 * n * n, rng.choices([0, 0, 2, 7], k=5)) for n in range(2, 6)
    ]
    for batch_id, snapshots in enumerate(
        [
            [make_snapshot(0, 0, [3] * 5)],
            [make_snapshot(1, 5, [0] * 5), *later_snapshots],
        ]
    ):
        write_table(base_dir / "landed" / "polls.parquet", f"wave{batch_id}", snapshots)
        refresh_from_snapshots(
            Catalog(spark, base_dir / "landed").stream("polls"), warehouse, START
        )
        jobs = [
            lambda name=name: PLANS[name](
                spark, f"{warehouse.root}/tables", warehouse.root
            )
            for name in STREAMING_JOBS
        ]
        results = dict(zip(STREAMING_JOBS, run_concurrently(spark, jobs)))
    status_df = warehouse.catalog()["station_status"].drop("obs_date", "batch")
    write_table(base_dir / "copy", "station_status", collect_records(status_df))
    return f"{warehouse.root}/tables", results, base_dir / "copy"


def test_stations_emptied_in_same_snapshot_each_trigger_an_alert(deployment):
    _, results, _ = deployment
    alerts = collect_records(results["stream_empty_station_alerts"])
    assert sum(alert["ts"] == START + timedelta(minutes=5) for alert in alerts) == 5
    assert len({alert["seq"] for alert in alerts}) == len(alerts)


@pytest.mark.parametrize("name", STREAMING_JOBS + REPORTS)
def test_plan_matches_sql_definition(spark, deployment, name):
    tables_dir, results, reference_dir = deployment
    expected = run_sql(load_sql_definition(name), reference_dir)
    assert expected
    assert_same_rows(
        results[name] if name in results else PLANS[name](spark, tables_dir), expected
    )


def test_sequence_numbers_are_unique_and_ordered_with_extreme_snapshot_ids(spark):
    ids = [-5, 0, 7, 2**46, 2**62, 2**62 + 2**50, -(2**63)]
    snapshots_df = spark.createDataFrame(
        [make_snapshot(snapshot_id, 0, [1, 2, 3]) for snapshot_id in ids],
        SNAPSHOT_SCHEMA,
    )
    messages = (
        split_snapshots(snapshots_df)
        .sort("seq")
        .select("seq", "snapshot_id", "pos")
        .collect()
    )
    assert len({message.seq for message in messages}) == 21
    assert [message.pos for message in messages] == [0, 1, 2] * 7
    assert [
        snapshot_id for _, snapshot_id, _ in messages[::3] if snapshot_id in ids[:4]
    ] == ids[:4]
