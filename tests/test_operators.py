"""Check generic operators against brute-force results with ties, skew and extreme coordinates."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from kerbside.operators.as_of import as_of_join
from kerbside.operators.graph import connected_components, distances_to_sources
from kerbside.operators.latest import (
    latest_per_key,
    latest_values,
    latest_n_per_group,
    prefilter_latest_candidates,
    recency_key,
)
from kerbside.operators.matching import match_nearest_first
from kerbside.operators.quantiles import with_median
from kerbside.operators.ranking import rank_all
from kerbside.operators.spatial import with_other_prefix, assign_districts, pairs_within
from kerbside.operators.timeline import Timeline
from tests import brute_force
from tests.awkward_tables import TOWN_CENTRES, make_skewed_observations, random_position
from tests.compare import assert_same_rows, collect_records, utc
from tests.geometry import position_at, metres, lon_lat

READING_SCHEMA = "seq long, ts timestamp, key string, value long"
PARTICIPANT_SCHEMA = "id string, lon double, lat double, amount long"
EDGE_SCHEMA = "node long, neighbour long, length_m double, lon double, lat double"


def readings(seed: int, count: int = 600) -> list[dict]:
    rng = random.Random(seed)

    def make_fields(key):
        return {"key": key, "value": rng.choice([None, 1, 1, 1, 2])}

    rows = make_skewed_observations(rng, count, ["flood", "", "a", "A"], make_fields)
    rows = [{name: row[name] for name in ("seq", "ts", "key", "value")} for row in rows]
    return sorted(rows, key=lambda row: (row["key"], row["ts"], row["seq"]))


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_latest_per_key_is_independent_of_broadcast_limit(spark, max_broadcast):
    rows = readings(1)
    df = spark.createDataFrame(
        rows + [rows[0] | {"key": None, "seq": 10**9}], READING_SCHEMA
    )
    expected = {row["key"]: row for row in rows}
    assert_same_rows(latest_per_key(df, "key", max_broadcast), list(expected.values()))


def test_prefilter_drops_most_rows_when_keys_exceed_broadcast_limit(spark):
    history_df = spark.range(100_000).select(
        (F.col("id") % 1000).alias("key"),
        F.timestamp_seconds(F.expr("id div 1000")).alias("ts"),
    )
    candidates_df = prefilter_latest_candidates(history_df, "key", max_broadcast=200)
    assert candidates_df.filter(F.unix_seconds("ts") == 99).count() == 1000
    assert candidates_df.count() < 5000


def test_latest_n_per_group_keeps_most_recent_rows(spark):
    rows = readings(2)
    expected = [
        row for key in ("flood", "", "a", "A") for row in brute_force.of(rows, key)[-3:]
    ]
    assert_same_rows(
        latest_n_per_group(spark.createDataFrame(rows, READING_SCHEMA), ["key"], 3),
        expected,
    )


def test_recency_key_orders_extreme_timestamps_and_sequence_numbers(spark):
    timestamps = map(
        utc, ["1900-01-01", "1970-01-01", "1970-01-01 00:00:00.000001", "2999-01-01"]
    )
    rows = [
        {"ts": ts, "seq": seq}
        for ts in timestamps
        for seq in (-(2**63), -1, 0, 2**63 - 1)
    ]
    df = spark.createDataFrame(rows[::-1], "ts timestamp, seq long")
    assert collect_records(df.orderBy(recency_key())) == rows


def test_latest_values_orders_by_seq_only_when_grouped_by_timestamp(spark, capsys):
    rows = readings(2)
    rows += [
        rows[0] | {"key": None, "seq": seq, "value": seq}
        for seq in (-(2**63), 2**63 - 1)
    ]
    latest_df = latest_values(
        spark.createDataFrame(rows * 2, READING_SCHEMA), ["key", "ts"], ["value"]
    )
    expected = {(row["key"], row["ts"]): row["value"] for row in rows}
    assert latest_df.columns == ["key", "ts", "value"]
    assert_same_rows(
        latest_df, [dict(key=k, ts=ts, value=v) for (k, ts), v in expected.items()]
    )
    latest_df.explain()
    plan = capsys.readouterr().out
    assert "partial_max_by(value" in plan
    assert "max(ts" not in plan and "decimal" not in plan


def test_timeline_propagates_values_and_row_numbers_across_slices(spark, tiny_slices):
    rows = readings(3)
    df = spark.createDataFrame(rows, READING_SCHEMA)
    timeline = Timeline(df, "key")
    lag_lead_df = timeline.with_next(timeline.with_previous(df, "value"), "value")
    result = collect_records(timeline.with_row_number(lag_lead_df, "number"))
    expected = []
    for key in {row["key"] for row in rows}:
        values = [row["value"] for row in brute_force.of(rows, key)]
        for index, row in enumerate(brute_force.of(rows, key)):
            before = next((v for v in reversed(values[:index]) if v is not None), None)
            after = next((v for v in values[index + 1 :] if v is not None), None)
            expected.append(
                dict(row, previous_value=before, next_value=after, number=index + 1)
            )
    assert_same_rows(result, expected)


def test_timeline_splits_hot_key_with_identical_timestamps(spark, tiny_slices):
    hot_key_df = spark.range(700).select(
        F.lit("flood").alias("key"),
        F.lit(utc("2020-09-30")).alias("ts"),
        F.col("id").alias("seq"),
    )
    timeline = Timeline(hot_key_df, "key")
    slice_sizes_df = timeline.with_previous(hot_key_df, "seq").groupBy("_slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 100
    (run,) = collect_records(timeline.runs(hot_key_df, []))
    assert (run["seq"], run["observations"]) == (0, 700)


def test_as_of_join_matches_latest_row_within_tolerance(spark):
    history = readings(4)
    probes = readings(5)
    tolerance = timedelta(minutes=7)
    expected = []
    for probe in probes:
        rows = brute_force.of(history, probe["key"])
        candidates = [
            row["value"]
            for row in rows
            if probe["ts"] - tolerance <= row["ts"] <= probe["ts"]
        ]
        expected.append(probe | {"value": candidates[-1] if candidates else None})
    probes_df = spark.createDataFrame(probes, READING_SCHEMA).drop("value")
    joined_df = as_of_join(
        probes_df,
        spark.createDataFrame(history, READING_SCHEMA),
        "key",
        "value",
        tolerance,
    )
    assert_same_rows(joined_df, expected)


def test_rank_all_numbers_rows_across_partitions(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    try:
        ranked_df = rank_all(
            spark.range(1000).withColumn("tie", F.col("id") < 700), ["tie", "id"]
        )
        ranks = {row.id: row.place for row in ranked_df.collect()}
    finally:
        spark.conf.unset(config_key)
    assert ranks == {
        value: n for n, value in enumerate([*range(700, 1000), *range(700)], 1)
    }


def test_medians_of_histograms_are_exact(spark):
    groups = {
        "odd": [5, 1, 1],
        "even": [1, 2, 2, 8, 9, 9],
        "one": [-4],
        "flood": [3] * 99 + [7],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    histogram_df = (
        spark.createDataFrame(rows, ["name", "value"]).groupBy("name", "value").count()
    )
    result_df = with_median(histogram_df, ["name"], "value", "median")
    medians = {row.name: row.median for row in result_df.collect()}
    assert medians == {
        name: statistics.median(values) for name, values in groups.items()
    }


@pytest.mark.parametrize("radius_m", [0.0, 150.0, 900.0])
def test_pairs_within_finds_all_pairs_at_poles_and_date_line(spark, radius_m):
    rng = random.Random(6)
    points = [
        dict(zip(("lon", "lat"), random_position(rng, rng.choice(TOWN_CENTRES))), id=n)
        for n in range(200)
    ]
    points_df = spark.createDataFrame(points, "id long, lon double, lat double")
    expected = [
        {"id": a["id"], "other_id": b["id"], "distance_m": distance}
        for a in points
        for b in points
        if (distance := metres(lon_lat(a), lon_lat(b))) <= radius_m
    ]
    assert_same_rows(
        pairs_within(points_df, with_other_prefix(points_df), radius_m), expected
    )


def test_dense_tile_is_split_into_size_limited_districts(spark):
    df = spark.range(900).withColumn(
        "tile", F.array(F.least("id", F.lit(10)), F.lit(0))
    )
    by_district = assign_districts(df, ["id"], 100).groupBy("district")
    sizes_df = by_district.agg(
        F.count("*").alias("rows"), F.count_distinct("tile").alias("tiles")
    )
    assert sizes_df.agg(F.sum("rows"), F.max("rows"), F.max("tiles")).first() == (
        900,
        100,
        1,
    )


def make_random_graph(seed: int) -> list[dict]:
    """Build edges for a sparse grid, a long chain, a hub and a self-loop, with random node IDs."""
    rng = random.Random(seed)
    edges = [
        ((x, y), (x + d, y + 1 - d))
        for x in range(14)
        for y in range(14)
        for d in (0, 1)
    ]
    edges = [edge for edge in edges if rng.random() < 0.5]
    edges += [((x, -3), (x + 1, -3)) for x in range(40)] + [((50, 50), (50, 50))]
    edges += [((30, 9), (30 + n % 9, 10 + n // 9)) for n in range(80)] * 2
    points = sorted({point for edge in edges for point in edge})
    node_ids = dict(zip(points, rng.sample(range(10_000), len(points))))
    return [
        dict(
            zip(("lon", "lat"), position_at(100 * start[0], 100 * start[1])),
            node=node_ids[start],
            neighbour=node_ids[end],
            length_m=rng.choice([0.0, 100.0, rng.uniform(100, 900)]),
        )
        for start, end in edges
    ]


@pytest.mark.parametrize(
    "tile_m, max_edges", [(150.0, 1000), (50_000.0, 1000), (50_000.0, 25)]
)
def test_connected_components_are_independent_of_partitioning(spark, tile_m, max_edges):
    edges = make_random_graph(7)
    labels = {edge[end]: edge[end] for edge in edges for end in ("node", "neighbour")}
    for _ in labels:
        for edge in edges:
            min_label = min(labels[edge["node"]], labels[edge["neighbour"]])
            labels[edge["node"]] = labels[edge["neighbour"]] = min_label
    components_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), tile_m, max_edges
    )
    assert sorted(components_df.collect()) == sorted(labels.items())


@pytest.mark.parametrize(
    "tile_m, max_edges", [(700.0, 1000), (50_000.0, 1000), (50_000.0, 70)]
)
def test_shortest_paths_are_independent_of_partitioning(spark, tile_m, max_edges):
    edges = make_random_graph(8)
    sources = [edges[index]["node"] for index in (0, 100, -170)]
    weighted_edges = [
        (edge["node"], edge["neighbour"], edge["length_m"]) for edge in edges
    ]
    expected = brute_force.shortest_distances(weighted_edges, sources)
    assert None in expected.values()
    sources_df = spark.createDataFrame([(node,) for node in sources * 2], "node long")
    distances_df = distances_to_sources(
        spark.createDataFrame(edges, EDGE_SCHEMA), sources_df, tile_m, max_edges
    )
    assert_same_rows(
        distances_df, [{"node": node, "distance_m": m} for node, m in expected.items()]
    )


@pytest.mark.parametrize("reach_m, per_spot", [(120.0, 500), (400.0, 12)])
def test_matching_equals_brute_force_greedy_result(spark, reach_m, per_spot):
    rng = random.Random(9)
    positions = [random_position(rng, rng.choice(TOWN_CENTRES)) for _ in range(240)] + [
        [0.0, 0.0]
    ] * 120
    participants = [
        {"id": f"s{rng.random()}", "lon": lon, "lat": lat, "amount": rng.randint(-9, 9)}
        for lon, lat in positions
    ]
    matches_df = match_nearest_first(
        spark.createDataFrame(participants, PARTICIPANT_SCHEMA), reach_m, per_spot
    )
    assert_same_rows(matches_df, brute_force.greedy_moves(participants, reach_m))


def test_colocated_participants_are_matched_exactly(spark, tiny_slices):
    rng = random.Random(10)
    # One co-located group is isolated; the other two are only 0.2 mm apart.
    positions = (
        [position_at(0)] * 150
        + [position_at(50), position_at(50.0002)] * 45
        + [position_at(10 * n) for n in range(1, 5)]
    )
    amounts = [*range(-9, 10), 400, -300]
    participants = [
        {
            "id": f"s{rng.random()}",
            "lon": lon,
            "lat": lat,
            "amount": rng.choice(amounts),
        }
        for lon, lat in positions
    ]
    matches_df = match_nearest_first(
        spark.createDataFrame(participants, PARTICIPANT_SCHEMA), 100.0, per_spot=15
    )
    assert_same_rows(matches_df, brute_force.greedy_moves(participants, 100.0))


def test_distance_bands_limit_total_and_per_task_pairs_in_dense_city(
    spark, monkeypatch
):
    rng, pair_counts = random.Random(11), []
    positions = [
        position_at(rng.uniform(0, 5000), rng.uniform(0, 5000)) for _ in range(1200)
    ]
    participants = [
        {"id": f"s{index}", "lon": lon, "lat": lat, "amount": rng.randint(-9, 9)}
        for index, (lon, lat) in enumerate(positions)
    ]

    def pairs_within_spy(*args):
        pairs_df = pairs_within(*args)
        pair_counts.extend(
            row["count"] for row in pairs_df.groupBy("tile").count().collect()
        )
        return pairs_df

    monkeypatch.setattr("kerbside.operators.matching.pairs_within", pairs_within_spy)
    matches_df = match_nearest_first(
        spark.createDataFrame(participants, PARTICIPANT_SCHEMA), 2000.0, per_spot=600
    )
    assert_same_rows(matches_df, brute_force.greedy_moves(participants, 2000.0))
    assert max(pair_counts) < sum(pair_counts) / 3 and sum(pair_counts) < 10 * len(
        participants
    )


def test_large_colocated_group_is_matched_without_enumerating_pairs(spark):
    row_id = F.col("id")
    participants_df = spark.range(60_000).select(
        F.format_string("%05d", row_id).alias("id"),
        *[F.lit(0.0).alias(axis) for axis in ("lon", "lat")],
        F.when(row_id < 20_000, 6).otherwise(-3).cast("long").alias("amount"),
    )
    matches_df = match_nearest_first(participants_df, 2000.0).select(
        "id", "other_id", "amount"
    )
    expected = [(f"{n // 2:05}", f"{20_000 + n:05}", 3) for n in range(40_000)]
    assert sorted(matches_df.collect()) == expected


def test_graph_operators_handle_empty_input(spark):
    edges_df = spark.createDataFrame([], EDGE_SCHEMA)
    assert connected_components(edges_df).isEmpty()
    assert distances_to_sources(edges_df, edges_df).isEmpty()
    assert match_nearest_first(
        spark.createDataFrame([], PARTICIPANT_SCHEMA), 100.0
    ).isEmpty()
