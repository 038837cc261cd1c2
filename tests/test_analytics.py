"""Test reports against known results that are sensitive to rounding or partitioning."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from kerbside.analytics.counters import find_stuck_episodes
from kerbside.analytics.neighbours import correlations, nearest_with_bikes, shortages
from kerbside.analytics.register import attribute_history
from kerbside.analytics.stations import (
    availability,
    empty_alerts,
    network_availability,
    outage_episodes,
)
from kerbside.analytics.trips import reconcile_counts
from kerbside.operators.timeline import SLICE_ROWS_SETTING
from kerbside.plans.definitions import load_sql_definition
from kerbside.plans.registry import PLANS
from tests.compare import assert_same_rows, collect_records, run_sql, utc
from tests.geometry import position_at, metres, make_open_stations

START = utc("2020-09-01")
OBSERVATION_SCHEMA = "seq long, id string, ts timestamp, free_bikes long"
TRIP_SCHEMA = "trip_id long, start_id string, started_at timestamp, end_id string, ended_at timestamp"


@pytest.fixture
def many_partitions(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_constant_series_has_null_correlation_across_partitions(spark, many_partitions):
    rng = random.Random(0)
    rows = [
        (
            hour,
            START + timedelta(hours=hour),
            f"s{bikes:02}",
            bikes or rng.randrange(9),
            0.0,
            0.0,
        )
        for bikes in range(30)
        for hour in range(60 + 3 * bikes if bikes else 200)
    ]
    history_df = spark.createDataFrame(
        rows, "seq ts id free_bikes longitude latitude".split()
    )
    actual = [row["correlation"] for row in collect_records(correlations(history_df))]
    assert actual == [None] * (30 * 29 // 2)


def test_fully_covered_day_totals_exactly_86400_seconds(spark):
    rng = random.Random(1)
    times = [
        START + timedelta(seconds=300 * poll + rng.random())
        for poll in range(-1, 6 * 288)
    ]
    rows = [(seq, ts, "a", 0, 9) for seq, ts in enumerate(times)]
    history_df = spark.createDataFrame(rows, "seq ts id free_bikes empty_slots".split())
    days = collect_records(availability(history_df).orderBy("period_start"))[1:-1]
    assert [(day["covered_seconds"], day["empty_seconds"]) for day in days] == [
        (86400, 86400)
    ] * 6


def test_attribute_history_handles_multi_day_versions_and_intraday_changes(spark):
    days = ["AAA", "A-A", "--A", "---", "-BB", "BAB", "BBB", "AAA"]
    names = [None if letter == "-" else letter for letter in "".join(days)]
    rows = [
        (seq, START + timedelta(hours=8 * seq), "a", name, "street", True, 1.0, 2.0)
        for seq, name in enumerate(names)
    ]
    columns = "seq ts id name address banking latitude longitude".split()
    versions = collect_records(
        attribute_history(spark.createDataFrame(rows, columns)).sort("version_no")
    )
    assert [(version["name"], version["observations"]) for version in versions] == [
        ("A", 13),
        ("B", 3),
        ("A", 1),
        ("B", 4),
        ("A", 3),
    ]


@pytest.mark.parametrize("report", [empty_alerts, outage_episodes])
def test_hot_key_split_into_many_slices_matches_unsliced_result(spark, report):
    row_id = F.col("id")
    skewed_df = spark.range(200_000).select(
        F.lit("flood").alias("id"),
        row_id.alias("seq"),
        F.timestamp_seconds(F.floor(row_id / 2)).alias("ts"),
        F.pmod(F.xxhash64(row_id), F.lit(3)).alias("free_bikes"),
        F.lit(1).alias("empty_slots"),
    )

    def compute_checksum(slice_rows: int):
        spark.conf.set(SLICE_ROWS_SETTING, slice_rows)
        try:
            result_df = report(skewed_df)
        finally:
            spark.conf.unset(SLICE_ROWS_SETTING)
        return result_df.agg(F.count("*"), F.sum(F.hash(*result_df.columns))).first()

    assert compute_checksum(2) == compute_checksum(10**12)


def create_station_status_df(spark, rows: list[tuple]):
    """Create a DataFrame of open stations from (id, metres east, minute, bikes, free docks)."""
    status_rows = [
        (
            name,
            seq,
            START + timedelta(minutes=minute),
            bikes,
            docks,
            "OPEN",
            *position_at(east_m),
        )
        for seq, (name, east_m, minute, bikes, docks) in enumerate(rows)
    ]
    columns = "id seq ts free_bikes empty_slots status longitude latitude"
    return spark.createDataFrame(status_rows, columns.split())


def test_network_availability_counts_each_station_once_per_tick_for_15_minutes(spark):
    rows = [*[("flood", 0, 0, 9, 1)] * 50, ("flood", 0, 0, 10, 0), ("b", 0, 3, 0, 8)]
    ticks_df = network_availability(
        create_station_status_df(spark, [*rows, ("faulty", 0, 0, 255, 0)])
    )
    assert [tuple(row)[1:] for row in ticks_df.sort("tick").collect()] == [
        (1, 10, 0, 0, 1),
        *[(2, 10, 8, 1, 1)] * 3,
    ]


def test_counter_is_stuck_after_one_hour_of_constant_flow(spark):
    flows = {0: 7, 30: 7, 45: -1, 60: 7, 70: 8, 129: 8, 140: 9, 201: 9, 210: 0, 270: 0}
    rows = [
        ("c", minute, START + timedelta(minutes=minute), flow)
        for minute, flow in flows.items()
    ]
    counters_df = spark.createDataFrame(
        rows, ["punto_medida", "seq", "ts", "intensidad"]
    )
    (episode,) = collect_records(find_stuck_episodes(counters_df))
    assert list(episode.values()) == ["c", START, START + timedelta(hours=1), 7, 3]


def test_shortage_requires_no_bikes_within_walking_distance(spark):
    rows = [("a", 0, 0, 0, 5), ("near", 390, 0, 2, 3), ("near", 390, 10, 0, 5)]
    rows.append(("far", -410, 0, 9, 0))
    assert sorted(shortages(create_station_status_df(spark, rows)).collect()) == [
        ("a", 4, 4, 2, 0.5),
        ("far", 4, 0, 0, 0.0),
        ("near", 6, 4, 4, 4 / 6),
    ]


def test_nearest_stations_match_brute_force_in_dense_and_sparse_areas(spark):
    rng = random.Random(4)
    std_devs = [150] * 700 + [3000] * 60
    positions = {
        f"s{n}": position_at(rng.gauss(0, std), rng.gauss(0, std))
        for n, std in enumerate(std_devs)
    }
    stations_df = make_open_stations(
        spark, {name: (pos, 1, 1) for name, pos in positions.items()}
    )
    expected = set()
    for name, pos in positions.items():
        nearest = sorted(
            (metres(pos, other_pos), other) for other, other_pos in positions.items()
        )[1:4]
        expected |= {
            (name, rank, other)
            for rank, (dist, other) in enumerate(nearest, 1)
            if dist <= 1000
        }
    assert {row[:3] for row in nearest_with_bikes(stations_df).collect()} == expected


def timestamp_at_minute(minute: float):
    return START + timedelta(minutes=minute)


def run_reconciliation(spark, observations, trips, **options) -> dict:
    """Return reconciliation counts keyed by (station ID, hour).

    Each value lists steps, taken, returned, rentals, returns, unobserved, added and removed.
    """
    tables = spark.createDataFrame(
        observations, OBSERVATION_SCHEMA
    ), spark.createDataFrame(trips, TRIP_SCHEMA)
    rows = [
        list(row.values())
        for row in collect_records(reconcile_counts(*tables, **options))
    ]
    counts_by_key = {(station, hour): counts for station, hour, *counts in rows}
    assert len(counts_by_key) == len(rows)
    return counts_by_key


@pytest.mark.parametrize("max_gap", [timedelta(minutes=11), timedelta(minutes=15)])
def test_step_across_midnight_is_reconciled_with_events_from_both_days(spark, max_gap):
    observations = [
        (1, "a", timestamp_at_minute(-5), 9),
        (2, "a", timestamp_at_minute(5), 7),
        (3, "b", timestamp_at_minute(-5), 4),
    ]
    trips = [
        (1, "a", timestamp_at_minute(-5), "b", timestamp_at_minute(-1)),
        (2, "a", timestamp_at_minute(-2), "b", timestamp_at_minute(1)),
        (3, "a", timestamp_at_minute(0), "a", timestamp_at_minute(5)),
    ]
    assert run_reconciliation(spark, observations, trips, max_gap=max_gap) == {
        ("a", timestamp_at_minute(-60)): [0, 0, 0, 0, 0, 1, 0, 0],
        ("a", timestamp_at_minute(0)): [1, 2, 0, 2, 1, 0, 0, 1],
        ("b", timestamp_at_minute(-60)): [0, 0, 0, 0, 0, 1, 0, 0],
        ("b", timestamp_at_minute(0)): [0, 0, 0, 0, 0, 1, 0, 0],
    }


def test_reconciliation_handles_nulls_duplicates_and_empty_tables(spark):
    observations = [
        (1, "a", timestamp_at_minute(20), 5),
        (3, "a", timestamp_at_minute(30), 6),
        (2, "a", timestamp_at_minute(30), 9),
        (4, "a", timestamp_at_minute(30), None),
        (5, "a", timestamp_at_minute(25), -1),
        (6, "a", None, 3),
        (7, None, timestamp_at_minute(25), 3),
    ] * 2
    trips = [
        (1, "a", timestamp_at_minute(22), "a", timestamp_at_minute(28)),
        (1, "a", timestamp_at_minute(22), None, timestamp_at_minute(28)),
        (2, None, timestamp_at_minute(22), "a", None),
        (3, "", timestamp_at_minute(22), "a", timestamp_at_minute(31)),
    ] * 2
    assert run_reconciliation(spark, observations, trips) == {
        ("a", START): [1, 0, 1, 2, 1, 1, 2, 0],
        ("", START): [0, 0, 0, 0, 0, 1, 0, 0],
    }
    assert run_reconciliation(spark, observations, []) == {
        ("a", START): [1, 0, 1, 0, 0, 0, 1, 0]
    }
    assert run_reconciliation(spark, [], trips[:1]) == {
        ("a", START): [0, 0, 0, 0, 0, 2, 0, 0]
    }
    assert run_reconciliation(spark, [], []) == {}


@pytest.mark.parametrize("name", ["trip_count_reconciliation", "station_hourly_flows"])
def test_plan_matches_sql_with_ties_and_gaps_around_midnight(
    spark, tmp_path, many_partitions, name
):
    rng = random.Random(2)

    def sample_id_and_ts():
        return f"s{rng.randrange(200)}", timestamp_at_minute(5 * rng.randrange(-9, 10))

    observations = [(seq, *sample_id_and_ts(), rng.randrange(9)) for seq in range(1500)]
    trips = [
        (trip_id, *sample_id_and_ts(), *sample_id_and_ts()) for trip_id in range(2000)
    ]
    tables = {
        "station_status": (observations, OBSERVATION_SCHEMA),
        "trips": (trips, TRIP_SCHEMA),
    }
    for table, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert_same_rows(
        PLANS[name](spark, str(tmp_path)), run_sql(load_sql_definition(name), tmp_path)
    )
