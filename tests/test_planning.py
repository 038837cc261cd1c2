"""Check rebalancing, site selection and demand estimates against brute-force and known results."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby

import pytest

from kerbside.planning.capacity import select_new_sites, compute_unmet_demand
from kerbside.planning.driving import RoadNetwork, compute_drive_times
from kerbside.planning.rebalancing import compute_opening_stock
from kerbside.planning.routes import FleetConfig, plan_van_routes
from kerbside.plans import network
from kerbside.plans.definitions import load_sql_definition
from tests import brute_force
from tests.awkward_tables import TOWN_CENTRES, random_position
from tests.compare import assert_same_rows, read_table, collect_records, run_sql, utc
from tests.geometry import (
    position_at,
    line_length_m,
    metres,
    make_open_stations,
    make_road_segments,
    lon_lat,
)


def query_shared_entities(name: str, data_dir: str) -> list[dict]:
    return run_sql(
        f"WITH {load_sql_definition(f'shared/{name}')} FROM {name}", data_dir
    )


def compute_expected_moves(data_dir: str) -> list[dict]:
    participants = [
        row
        | {"amount": row["free_bikes"] - (row["free_bikes"] + row["empty_slots"]) // 2}
        for row in query_shared_entities("reporting_stations", data_dir)
        if row["status"] == "OPEN"
        and all(
            row[n] is not None and row[n] >= 0 for n in ("free_bikes", "empty_slots")
        )
    ]
    return brute_force.greedy_moves(participants, 2000)


def validate_tours_and_sum_pickups(stops: list[dict], capacity: int) -> Counter:
    """Assert that each tour is feasible and return net pickups per station across all tours."""
    net_pickups = Counter()
    stops = sorted(stops, key=lambda stop: (stop["van_id"], stop["stop_no"]))
    for _, tour in groupby(stops, key=lambda stop: stop["van_id"]):
        tour = list(tour)
        load_deltas = [
            stop["bikes"] * (1 if stop["action"] == "collect" else -1) for stop in tour
        ]
        loads = list(accumulate(load_deltas))
        arrivals = [stop["arrive_seconds"] for stop in tour]
        assert [stop["stop_no"] for stop in tour] == list(range(1, len(tour) + 1))
        assert [stop["load_after"] for stop in tour] == loads
        assert (
            0 not in load_deltas
            and 0 <= min(loads)
            and max(loads) <= capacity
            and loads[-1] == 0
        )
        assert arrivals == sorted(set(arrivals))
        for stop, delta in zip(tour, load_deltas):
            net_pickups[stop["id"]] += delta
    return net_pickups


@pytest.mark.parametrize(
    "direct, detour, via, hindered_m",
    [(0, 0, [1], 0), (2, 0, [2, 3], 0), (2, 1, [1], 600)],
)
def test_van_avoids_congested_road_when_detour_is_faster(
    spark, direct, detour, via, hindered_m
):
    stations_df = make_open_stations(
        spark, {"full": (position_at(0), 10, 0), "bare": (position_at(600), 0, 10)}
    )
    segments = {
        1: ([position_at(0), position_at(600)], direct),
        2: ([position_at(0), position_at(0, 400), position_at(300, 400)], detour),
        3: ([position_at(600), position_at(600, 400), position_at(300, 400)], detour),
    }
    _, arrival = collect_records(
        plan_van_routes(stations_df, make_road_segments(spark, segments)).orderBy(
            "stop_no"
        )
    )
    assert (arrival["id"], arrival["bikes"], arrival["via"]) == ("bare", 5, via)
    assert arrival["hindered_m"] == pytest.approx(hindered_m, abs=0.1)


def test_all_moves_complete_with_small_vans_and_dense_districts(spark):
    stations = {f"full{n}": (position_at(40 * n), 30, 0) for n in range(12)}
    stations |= {f"bare{n}": (position_at(0, 0), 0, 30) for n in range(12)}
    fleet = FleetConfig(capacity=4, collecting_seconds=900)
    tours_df = plan_van_routes(
        make_open_stations(spark, stations),
        make_road_segments(spark, {}),
        fleet,
        moves_per_district=5,
    )
    stops = collect_records(tours_df)
    assert validate_tours_and_sum_pickups(stops, 4) == {
        name: 15 if "full" in name else -15 for name in stations
    }
    assert len({stop["van_id"] for stop in stops}) > 3


def test_route_includes_all_segments_of_long_congested_road(spark):
    stations_df = make_open_stations(
        spark, {"full": (position_at(0), 10, 0), "bare": (position_at(1900), 0, 10)}
    )
    segments = {
        n + 1: ([position_at(100 * n), position_at(100 * n + 100)], 2)
        for n in range(19)
    }
    tour_df = plan_van_routes(
        stations_df, make_road_segments(spark, segments), district_m=300
    )
    _, arrival = collect_records(tour_df.orderBy("stop_no"))
    assert (arrival["via"], arrival["no_road"]) == (list(segments), False)
    assert arrival["hindered_m"] == pytest.approx(1900, abs=0.1)


def test_town_tours_are_independent_of_distant_city(spark):
    def make_station_pairs(prefix: str, count: int, east_m: float) -> dict:
        positions = [
            position_at(east_m + 20 * (n % 16), 2000 + 20 * (n // 16))
            for n in range(count)
        ]
        full_stations = {
            f"{prefix} full {n}": (position, 2, 0)
            for n, position in enumerate(positions)
        }
        return full_stations | {
            f"{prefix} bare {n}": (position, 0, 2)
            for n, position in enumerate(positions)
        }

    def plan_town_tours(stations: dict) -> list[dict]:
        empty_roads_df = make_road_segments(spark, {})
        tours_df = plan_van_routes(
            make_open_stations(spark, stations), empty_roads_df, moves_per_district=25
        )
        return collect_records(tours_df.filter("id LIKE 'town%'"))

    baseline = plan_town_tours(make_station_pairs("town", 10, 0))
    assert len({stop["van_id"] for stop in baseline}) == 1
    assert all(stop["no_road"] == (stop["leg_m"] > 0) for stop in baseline)
    assert_same_rows(
        plan_town_tours(
            make_station_pairs("town", 10, 0)
            | make_station_pairs("city", 45, 1_900_000)
        ),
        baseline,
    )


def test_drive_times_match_brute_force_fastest_paths(spark, any_dir):
    rules = {
        row["idtramo"]: row["direction"] for row in read_table(any_dir, "road_rules")
    }
    segments = [
        row
        for row in query_shared_entities("map_traffic", any_dir)
        if row["idtramo"] != 0
    ]
    expected = brute_force.drive_times(
        query_shared_entities("map_stations", any_dir), segments, rules
    )
    result = collect_records(network.station_drive_times(spark, any_dir))
    assert_same_rows(result, expected, tolerance=1e-4)
    segment_congested_m = {
        s["idtramo"]: line_length_m(s["line"]) * (s["estado"] >= 1) for s in segments
    }
    assert any(row["via"] for row in result)
    route_congested_m = [
        sum(map(segment_congested_m.get, row["via"])) for row in result
    ]
    assert [row["hindered_m"] for row in result] == pytest.approx(route_congested_m)


def test_one_way_street_forces_detour_beyond_initial_search_radius(spark):
    positions = {
        "west": position_at(0),
        "east": position_at(900),
        "island": position_at(0, -1500),
        "field": position_at(-1500),
    }
    segments = {
        1: ([position_at(0), position_at(900)], 0),
        2: ([position_at(900), position_at(900, 20_000)], 0),
        3: ([position_at(0, 20_000), position_at(900, 20_000)], 1),
        4: ([position_at(0, 20_000), position_at(0)], 0),
        5: ([position_at(0, -1500), position_at(50, -1500)], 0),
    }
    rules_df = spark.createDataFrame(
        [(1, "forward"), (3, "backward")], ["idtramo", "direction"]
    )
    stations_df = make_open_stations(
        spark, {name: (position, 1, 1) for name, position in positions.items()}
    )
    result = compute_drive_times(
        stations_df, RoadNetwork(make_road_segments(spark, segments), rules_df)
    ).collect()
    routes = {
        (row.from_id, row.to_id): (round(row.drive_s), row.via, row.no_road)
        for row in result
    }
    assert routes["west", "east"] == (100, [1], False)
    assert routes["east", "west"] == (4744, [2, 3, 4], False)
    assert routes["west", "island"] == routes["west", "field"] == (750, [], True)


def test_road_distances_match_shortest_paths_to_junctions_near_stocked_stations(
    spark, any_dir
):
    segments = [
        row
        for row in query_shared_entities("map_traffic", any_dir)
        if row["idtramo"] != 0
    ]
    stations = query_shared_entities("map_stations", any_dir)
    stocked_positions = [
        lon_lat(row) for row in stations if (row["free_bikes"] or 0) > 0
    ]
    edges = [
        (tuple(s["line"][0]), tuple(s["line"][-1]), line_length_m(s["line"]))
        for s in segments
    ]
    sources = {
        end
        for edge in edges
        for end in edge[:2]
        if any(metres(end, s) <= 100 for s in stocked_positions)
    }
    distances = brute_force.shortest_distances(edges, sources)
    expected = [
        {
            "idtramo": segment["idtramo"],
            "start_m": distances[start],
            "end_m": distances[end],
        }
        for segment, (start, end, _) in zip(segments, edges)
    ]
    assert any(row["start_m"] for row in expected)
    assert_same_rows(
        network.road_distance_to_station(spark, any_dir), expected, tolerance=1e-6
    )


@pytest.mark.parametrize("count", [1, 10, 200])
def test_site_selection_handles_ties_and_colocated_racks(spark, count):
    rng = random.Random(count)
    positions = [random_position(rng, rng.choice(TOWN_CENTRES)) for _ in range(140)] + [
        [0.001, 0.0]
    ] * 70
    racks = [
        {
            "id": f"P{rng.random()}",
            "lon": lon,
            "lat": lat,
            "plazas": rng.choice([0, 2, 2, 6]),
        }
        for lon, lat in positions
    ]
    racks_df = spark.createDataFrame(
        racks, "id string, lon double, lat double, plazas long"
    )
    sites_df = select_new_sites(
        racks_df.filter(racks_df.id == racks[0]["id"]), racks_df, count
    )
    assert_same_rows(sites_df, brute_force.greedy_sites(racks[:1], racks, count, 300))


def test_site_selection_matches_greedy_result_across_many_towns(spark):
    rng = random.Random(4)
    positions = [
        position_at(7000 * rng.randrange(60) + rng.uniform(0, 900)) for _ in range(400)
    ]
    racks = [
        {"id": f"P{index}", "lon": lon, "lat": lat, "plazas": rng.randint(1, 4)}
        for index, (lon, lat) in enumerate(positions)
    ]
    racks_df = spark.createDataFrame(
        racks, "id string, lon double, lat double, plazas long"
    )
    expected = brute_force.greedy_sites([], racks, 4, 300)
    assert_same_rows(select_new_sites(racks_df.limit(0), racks_df, 4), expected)


def test_opening_stock_minimises_historical_shortfall(spark):
    daily_counts = {
        "home": [(18, 2, 16), (15, 0, 17), (20, 9, 20)],
        "office": [(3, 19, 2), (6, 20, 5)],
    }
    rows = [
        (
            utc("2020-09-01") + timedelta(days=day, hours=hour),
            name,
            bikes,
            20 - bikes,
            "OPEN",
            hour,
        )
        for name, station_counts in daily_counts.items()
        for day, counts in enumerate(station_counts)
        for hour, bikes in enumerate(counts)
    ]
    history_df = spark.createDataFrame(
        rows, "ts id free_bikes empty_slots status seq".split()
    )
    recommended = {
        row.id: row.opening_bikes
        for row in compute_opening_stock(history_df, min_hours=3).collect()
    }

    def compute_shortfall(name: str, stock: int) -> int:
        daily_levels = [
            [stock + bikes - counts[0] for bikes in counts]
            for counts in daily_counts[name]
        ]
        return sum(
            max(-min(levels), 0) + max(max(levels) - 20, 0) for levels in daily_levels
        )

    assert recommended["office"] < 10 < recommended["home"]
    for name, stock in recommended.items():
        assert compute_shortfall(name, stock) == min(
            compute_shortfall(name, candidate) for candidate in range(21)
        )


def test_unmet_demand_estimate_matches_simulated_lost_rentals(spark):
    rng = random.Random(3)
    stations = []
    counters = []
    lost_rentals = Counter()
    for day in range(28):
        demand_factor = 2.0 if day % 4 == 0 else 0.7
        for name, opening_stock in {"short": 6 + 4 * (day % 7), "ample": 200}.items():
            bikes = opening_stock
            for poll in range(96):
                ts = utc("2020-09-01 06:00:00") + timedelta(days=day, minutes=5 * poll)
                if poll and rng.random() < 0.25 * demand_factor:
                    lost_rentals[name] += bikes == 0
                    bikes = max(bikes - 1, 0)
                stations.append(
                    (len(stations), ts, name, bikes, 210 - bikes, "OPEN", 0.0, 0.0)
                )
                counters.append(
                    (
                        len(counters),
                        ts,
                        "near",
                        int(100 * demand_factor),
                        position_at(50),
                    )
                )
    estimates_df = compute_unmet_demand(
        spark.createDataFrame(
            stations,
            "seq ts id free_bikes empty_slots status longitude latitude".split(),
        ),
        spark.createDataFrame(
            counters, "seq ts punto_medida intensidad location".split()
        ),
    )
    estimates = {row["id"]: row for row in collect_records(estimates_df)}
    assert estimates["short"]["lost_rentals"] == pytest.approx(
        lost_rentals["short"], rel=0.12
    )
    assert estimates["short"]["extra_bikes"] == pytest.approx(
        lost_rentals["short"] / 28, abs=2
    )
    assert estimates["short"]["lost_returns"] == estimates["ample"]["lost_rentals"] == 0
