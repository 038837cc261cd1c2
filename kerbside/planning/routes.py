"""Congestion-aware van routing for the planned bike moves.

Spark partitions the moves into districts of bounded size and gives each the road subgraph it needs.
A task then builds the district's tours greedily, choosing the feasible stop that is fastest to reach.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geodesy import cartesian_m
from kerbside.operators.spatial import LOCATION_COLUMNS, assign_districts, tile
from kerbside.planning.driving import DrivingRoute, RoadMap, RoadNetwork, Speeds
from kerbside.planning.rebalancing import plan_moves
from kerbside.session import materialize, portable

TOUR_COLUMNS = {
    "van_id": "string",
    "stop_no": "int",
    "id": "string",
    "action": "string",
    "bikes": "long",
    "load_after": "long",
    "arrive_seconds": "double",
    "leg_m": "double",
    "hindered_m": "double",
    "via": "array<long>",
    "no_road": "boolean",
}


@dataclass(frozen=True)
class FleetConfig:
    """Van capacity, collection time limit, service times and driving speeds."""

    capacity: int = 20
    collecting_seconds: float = 2 * 3600
    seconds_per_stop: float = 120
    seconds_per_bike: float = 20
    speeds: Speeds = Speeds(free=8.0, hindered=1.0, off_road=3.0)


def plan_van_routes(
    stations: DataFrame,
    segments: DataFrame,
    fleet: FleetConfig = FleetConfig(),
    district_m: float = 4000.0,
    moves_per_district: int = 250,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Plan van routes from the current stations, road segments and one-way rules.

    Every planned move is completed, and every van starts and ends empty. Returns one row per van
    stop, with the bikes collected or delivered and the inbound leg, whose segments are listed in
    `via`. If no road route exists, the leg is a straight line and is flagged `no_road`.
    """
    stations = materialize(
        stations.select("id", "status", "free_bikes", "empty_slots", *LOCATION_COLUMNS)
    )
    network = RoadNetwork(segments, rules, fleet.speeds)
    moves = plan_moves_with_pickup_location(stations).withColumn(
        "tile", tile("lon", "lat", district_m)
    )
    moves = assign_districts(moves, ["lon", "from_id", "to_id"], moves_per_district)
    stops = materialize(with_routing_columns(aggregate_stops(moves, stations), network))
    return network.solve(
        stops, partial(_build_tours, fleet), TOUR_COLUMNS, radius_m=2 * district_m
    )


def plan_moves_with_pickup_location(stations: DataFrame) -> DataFrame:
    """Plan moves and add the coordinates of each move's pickup station."""
    return plan_moves(stations).join(
        stations.select(F.col("id").alias("from_id"), *LOCATION_COLUMNS), "from_id"
    )


def aggregate_stops(moves: DataFrame, stations: DataFrame) -> DataFrame:
    """Sum `surplus` by `district` and station. Moves are never split, so districts net to zero."""
    endpoints = F.stack(F.lit(2), "from_id", "bikes", "to_id", -F.col("bikes")).alias(
        "id", "bikes"
    )
    stops = moves.select("district", endpoints).groupBy("district", "id")
    return stops.agg(F.sum("bikes").alias("surplus")).join(
        stations.select("id", *LOCATION_COLUMNS), "id"
    )


def with_routing_columns(locations: DataFrame, network: RoadNetwork) -> DataFrame:
    """Add junction access for road routing and a Cartesian `position` for straight-line legs."""
    return network.with_access(locations).withColumn(
        "position", F.array(*cartesian_m("lon", "lat"))
    )


@portable
def tour(
    start: Any,
    stops: Mapping[str, Any],
    surplus: dict[str, int],
    roads: RoadMap,
    fleet: FleetConfig,
) -> Iterator[tuple]:
    """Yield the stops of one van that leaves `start` empty, updating `surplus` in place."""
    stop, load, elapsed_s = start, 0, 0.0
    for stop_no in itertools.count(1):
        can_collect = load < fleet.capacity and (
            stop_no == 1 or elapsed_s < fleet.collecting_seconds
        )
        candidates = [
            stops[station_id]
            for station_id, n in surplus.items()
            if (can_collect if n > 0 else n and load)
        ]
        if not candidates:
            return
        stop, leg, no_road = _choose_next_stop(
            stop, candidates, roads, fleet.speeds.off_road
        )
        load_delta = max(min(surplus[stop.id], fleet.capacity - load), -load)
        surplus[stop.id] -= load_delta
        load, elapsed_s = load + load_delta, elapsed_s + leg.seconds
        stop_fields = (
            stop.id,
            "collect" if load_delta > 0 else "deliver",
            abs(load_delta),
            load,
        )
        yield stop_no, *stop_fields, elapsed_s, leg.metres, leg.hindered_m, list(
            leg.via
        ), no_road
        elapsed_s += fleet.seconds_per_stop + fleet.seconds_per_bike * abs(load_delta)


def _build_tours(
    fleet: FleetConfig, district: pd.DataFrame, roads: RoadMap
) -> Iterator[tuple]:
    """Yield tour stops, adding vans until the district has no surplus or deficit left."""
    stops = {stop.id: stop for stop in district.sort_values("id").itertuples()}
    surplus = {station_id: stop.surplus for station_id, stop in stops.items()}
    for van_no in itertools.takewhile(
        lambda _: any(surplus.values()), itertools.count(1)
    ):
        start = stops[max(surplus, key=surplus.get)]
        for stop in tour(start, stops, surplus, roads, fleet):
            yield f"{start.district}/{van_no}", *stop


def _choose_next_stop(
    current: Any, candidates: list, roads: RoadMap, speed: float
) -> tuple[Any, DrivingRoute, bool]:
    """Return `(stop, leg, no_road)` for the fastest stop by road, falling back to the nearest."""
    distances = {
        stop.id: math.dist(current.position, stop.position) for stop in candidates
    }
    candidates = sorted(candidates, key=lambda stop: distances[stop.id])
    if current.junction is not None and distances[candidates[0].id] > 0:
        stop_by_junction = {
            stop.junction: stop
            for stop in reversed(candidates)
            if stop.junction is not None
        }
        for junction, route in roads.drives(current.junction, stop_by_junction):
            stop = stop_by_junction[junction]
            off_road_m = (
                current.access_m + stop.access_m if route.via else distances[stop.id]
            )
            seconds = route.seconds + off_road_m / speed
            metres = route.metres + off_road_m
            return stop, route._replace(seconds=seconds, metres=metres), False
    metres = distances[candidates[0].id]
    return (
        candidates[0],
        DrivingRoute(seconds=metres / speed, metres=metres),
        metres > 0,
    )
