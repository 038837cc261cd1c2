"""Fastest-route search over the monitored roads, using current traffic and one-way rules.

The input is partitioned into small districts, and each task receives the roads within a radius of
its district. If a search hits the boundary of that subgraph before it finishes, it aborts and the
district is retried with twice the radius. This guarantees that no omitted road gives a faster route.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.analytics.roads import build_road_edges
from kerbside.operators.frames import named_struct, union_all
from kerbside.operators.spatial import (
    LOCATION_COLUMNS,
    with_other_prefix,
    assign_districts,
    pairs_within,
    tile,
)
from kerbside.session import materialize, materialize_with_count, portable

_ORIGINS_PER_DISTRICT = 100
_PATH_COLUMNS = {"road_s": "double", "slow_m": "double", "via": "array<long>"}


@dataclass(frozen=True)
class Speeds:
    """Speeds in metres per second on free-flowing roads, congested roads and off the network."""

    free: float = 9.0
    hindered: float = 3.0
    off_road: float = 2.0


class DrivingRoute(NamedTuple):
    """A route between two junctions; `via` lists the IDs of the segments it traverses."""

    seconds: float = 0.0
    hindered_m: float = 0.0
    metres: float = 0.0
    via: tuple[int, ...] = ()


class OutOfMapBoundsError(Exception):
    """Raised when a search needs roads outside its task's subgraph."""


class RoadMap:
    """A task's road subgraph: all edges that start or end at a junction within its radius."""

    def __init__(self, edges: pd.DataFrame):
        self._inside = set(edges["junction"])
        self._leaving = defaultdict(list)
        self._entering = defaultdict(list)
        for edge in edges.drop_duplicates(["node", "neighbour"]).itertuples(
            index=False
        ):
            self._leaving[edge.node].append(edge)
            self._entering[edge.neighbour].append(edge.node)

    def drives(
        self, origin: str, targets: Iterable[str]
    ) -> Iterator[tuple[str, DrivingRoute]]:
        """Yield each reachable target and its route, ordered by time, then congested length."""
        targets, visited, queue = set(targets), set(), [(DrivingRoute(), origin)]
        while queue and targets:
            route, node = heapq.heappop(queue)
            if node in visited:
                continue
            visited.add(node)
            if node in targets:
                targets.remove(node)
                yield node, route
            if node not in self._inside:
                if any(self._may_be_reached(target, origin) for target in targets):
                    raise OutOfMapBoundsError
                return
            for edge in self._leaving[node]:
                extended_route = DrivingRoute(
                    route.seconds + edge.seconds,
                    route.hindered_m + edge.hindered_m,
                    route.metres + edge.length_m,
                    (*route.via, edge.idtramo),
                )
                heapq.heappush(queue, (extended_route, edge.neighbour))

    def _may_be_reached(self, target: str, origin: str) -> bool:
        """Return whether a reverse search from `target` reaches `origin` or leaves the subgraph."""
        seen, stack = {target}, [target]
        while stack:
            if (node := stack.pop()) == origin or node not in self._inside:
                return True
            stack += (unseen := set(self._entering[node]) - seen)
            seen |= unseen
        return False


class RoadNetwork:
    """A directed graph with the current segments as edges and their endpoints as junctions.

    `rules` may restrict a segment's `direction` to `forward` or `backward`.
    """

    def __init__(
        self, segments: DataFrame, rules: DataFrame | None, speeds: Speeds = Speeds()
    ):
        self.speeds = speeds
        links = build_road_edges(segments, "estado")
        if rules is None:
            links = links.withColumn("direction", F.lit("both"))
        else:
            links = links.join(rules.select("idtramo", "direction"), "idtramo", "left")
        links = materialize(links)
        start = named_struct(junction=F.col("node"), lon=F.col("lon"), lat=F.col("lat"))
        end = named_struct(
            junction=F.col("neighbour"), lon=F.col("end_lon"), lat=F.col("end_lat")
        )
        self._junctions = links.select(F.inline(F.array(start, end))).distinct()

        is_congested = F.col("estado") >= 1
        length = F.col("length_m")
        cost = named_struct(
            seconds=length
            / F.when(is_congested, speeds.hindered).otherwise(speeds.free),
            hindered_m=F.when(is_congested, length).otherwise(0.0),
            idtramo=F.col("idtramo"),
            length_m=length,
        )
        directions = F.array(
            F.when(
                ~F.col("direction").eqNullSafe("backward"),
                named_struct(start=start, end=end),
            ),
            F.when(
                ~F.col("direction").eqNullSafe("forward"),
                named_struct(start=end, end=start),
            ),
        )
        edges = links.select(cost.alias("cost"), F.inline(F.array_compact(directions)))
        # Keep only the lowest-cost parallel edge, and emit it once per endpoint.
        endpoint_columns = ["junction", "other_lon", "other_lat"]
        self._edges = materialize(
            edges.groupBy("start", "end")
            .agg(F.min("cost").alias("cost"))
            .select("*", F.inline(F.array("start", "end")).alias(*endpoint_columns))
            .withColumns(
                {"node": F.col("start.junction"), "neighbour": F.col("end.junction")}
            )
            .select("node", "neighbour", "cost.*", *endpoint_columns)
        )

    def with_access(self, locations: DataFrame, within_m: float = 500.0) -> DataFrame:
        """Add the nearest `junction` within `within_m` and its straight-line distance, `access_m`."""
        candidates = pairs_within(
            locations.select(*LOCATION_COLUMNS).distinct(),
            with_other_prefix(self._junctions),
            within_m,
        )
        closest = F.min(
            F.struct("distance_m", "other_lon", "other_lat", "other_junction")
        )
        nearest_junctions = candidates.groupBy(*LOCATION_COLUMNS).agg(
            closest["other_junction"].alias("junction"),
            closest["distance_m"].alias("access_m"),
        )
        return locations.join(nearest_junctions, LOCATION_COLUMNS, "left")

    def solve(
        self,
        df: DataFrame,
        solver: Callable[[pd.DataFrame, RoadMap], Iterable[tuple]],
        columns: dict[str, str],
        radius_m: float,
    ) -> DataFrame:
        """Apply `solver` to each `district` of `df`, which must also have location columns."""

        @portable
        def solve_district(
            district_pdf: pd.DataFrame, edges: pd.DataFrame
        ) -> pd.DataFrame:
            try:
                rows = [(*row, None) for row in solver(district_pdf, RoadMap(edges))]
            except OutOfMapBoundsError:
                rows = [(*[None] * len(columns), district_pdf["district"].iloc[0])]
            return pd.DataFrame(rows, columns=[*columns, "unsolved"])

        schema = ", ".join([*map(" ".join, columns.items()), "unsolved string"])
        is_unsolved = F.col("unsolved").isNotNull()
        solved_dfs = []
        while True:
            anchors = df.groupBy("district").agg(
                F.min(F.struct(*LOCATION_COLUMNS)).alias("anchor")
            )
            anchors = materialize(
                anchors.select(F.col("district").alias("serves"), "anchor.*")
            )
            roads = pairs_within(anchors, self._edges, radius_m).groupBy("serves")
            result = (
                df.groupBy("district")
                .cogroup(roads)
                .applyInPandas(solve_district, schema)
            )
            result, unsolved_count = materialize_with_count(result, is_unsolved)
            solved_dfs.append(result.where(~is_unsolved).drop("unsolved"))
            if not unsolved_count:
                return union_all(solved_dfs)
            unsolved = result.select(F.col("unsolved").alias("district"))
            df = materialize(df.join(unsolved, "district", "left_semi"))
            radius_m = 2 * radius_m


def compute_drive_times(
    stations: DataFrame, network: RoadNetwork, max_distance_m: float = 2000.0
) -> DataFrame:
    """Compute the fastest route from each current station to every other within `max_distance_m`.

    Stations connect to their nearest junction off-road. If there is no junction or path, the whole
    route is off-road and flagged `no_road`. Routes are computed once per junction pair rather than
    per station pair.
    """
    stations = materialize(stations.select("id", *LOCATION_COLUMNS))
    locations = materialize(
        network.with_access(stations.select(*LOCATION_COLUMNS).distinct())
    )
    pairs = materialize(
        pairs_within(locations, with_other_prefix(locations), max_distance_m)
    )
    junction_keys = ["junction", "other_junction"]
    other_location_keys = [f"other_{name}" for name in LOCATION_COLUMNS]
    origins = pairs.dropna(subset=junction_keys).groupBy("junction")
    origins = origins.agg(
        F.collect_set("other_junction").alias("targets"),
        F.min(F.struct(*LOCATION_COLUMNS)).alias("spot"),
    )
    origins = origins.select("*", "spot.*").withColumn(
        "tile", tile("lon", "lat", max_distance_m)
    )
    paths = network.solve(
        assign_districts(origins, LOCATION_COLUMNS, _ORIGINS_PER_DISTRICT).drop(
            "spot", "tile"
        ),
        _iter_paths_from_origins,
        dict.fromkeys(junction_keys, "string") | _PATH_COLUMNS,
        radius_m=3 * max_distance_m,
    )
    locations_differ = (F.col("lon") != F.col("other_lon")) | (
        F.col("lat") != F.col("other_lat")
    )
    has_road_route = locations_differ & F.col("road_s").isNotNull()
    speed = network.speeds.off_road
    total_s = (F.col("access_m") + F.col("other_access_m")) / speed + F.col("road_s")
    return (
        pairs.join(paths, junction_keys, "left")
        .join(stations, LOCATION_COLUMNS)
        .join(with_other_prefix(stations), other_location_keys)
        .where(F.col("id") != F.col("other_id"))
        .select(
            F.col("id").alias("from_id"),
            F.col("other_id").alias("to_id"),
            F.when(has_road_route, total_s)
            .otherwise(F.col("distance_m") / speed)
            .alias("drive_s"),
            F.when(has_road_route, F.col("slow_m")).otherwise(0.0).alias("hindered_m"),
            F.when(has_road_route, F.col("via")).otherwise(F.array()).alias("via"),
            (locations_differ & ~has_road_route).alias("no_road"),
        )
    )


def _iter_paths_from_origins(origins: pd.DataFrame, roads: RoadMap) -> Iterator[tuple]:
    for origin, targets in zip(origins["junction"], origins["targets"]):
        for target, route in roads.drives(origin, targets):
            yield origin, target, route.seconds, route.hindered_m, list(route.via)
