"""Brute-force reference implementations of the library's distributed algorithms."""

import math

from tests.geometry import line_length_m, metres, lon_lat


def of(rows: list[dict], key) -> list[dict]:
    return [row for row in rows if row["key"] == key]


def shortest_distances(edges: list[tuple], sources) -> dict:
    """Run Bellman-Ford on undirected (node, node, length) edges; unreachable nodes map to None."""
    distances = {
        node: 0.0 if node in sources else math.inf
        for edge in edges
        for node in edge[:2]
    }
    improved = True
    while improved:
        improved = False
        for a, b, length in edges:
            for start, end in ((a, b), (b, a)):
                if distances[start] + length < distances[end]:
                    distances[end], improved = distances[start] + length, True
    return {
        node: None if length == math.inf else length
        for node, length in distances.items()
    }


def greedy_moves(stations: list[dict], max_distance_m: float) -> list[dict]:
    pairs = sorted(
        (math.floor(distance * 1000 + 0.5), source["id"], target["id"], distance)
        for source in stations
        for target in stations
        if source["amount"] > 0 > target["amount"]
        and (distance := metres(lon_lat(source), lon_lat(target))) <= max_distance_m
    )
    remaining = {station["id"]: abs(station["amount"]) for station in stations}
    moves = []
    for _, source_id, target_id, distance in pairs:
        if amount := min(remaining[source_id], remaining[target_id]):
            remaining[source_id] -= amount
            remaining[target_id] -= amount
            moves.append(
                {
                    "id": source_id,
                    "other_id": target_id,
                    "amount": amount,
                    "distance_m": distance,
                }
            )
    return moves


def greedy_sites(
    stations: list[dict], racks: list[dict], max_sites: int, radius_m: float
) -> list[dict]:
    def find_nearby(centre, candidates):
        return [
            other
            for other in candidates
            if metres(lon_lat(centre), lon_lat(other)) <= radius_m
        ]

    def count_covered_spaces(rack):
        return sum(other["plazas"] for other in find_nearby(rack, uncovered))

    uncovered = [
        rack for rack in racks if rack["plazas"] > 0 and not find_nearby(rack, stations)
    ]
    sites = []
    while uncovered and len(sites) < max_sites:
        best = min(
            uncovered, key=lambda rack: (-count_covered_spaces(rack), rack["id"])
        )
        covered = find_nearby(best, uncovered)
        site = dict(
            pick=len(sites) + 1, rack_id=best["id"], lon=best["lon"], lat=best["lat"]
        )
        sites.append(
            site
            | {
                "racks_covered": len(covered),
                "spaces_covered": count_covered_spaces(best),
            }
        )
        uncovered = [rack for rack in uncovered if rack not in covered]
    return sites


def drive_times(stations: list[dict], segments: list[dict], rules: dict) -> list[dict]:
    """Every drive within two kilometres, by relaxing all edges until none improves a path."""
    edges = []
    for segment in segments:
        line = segment["line"]
        is_congested = segment["estado"] >= 1
        first = tuple(line[0])
        last = tuple(line[-1])
        length = line_length_m(line)
        for start, end, opposite_direction in (
            (first, last, "backward"),
            (last, first, "forward"),
        ):
            if rules.get(segment["idtramo"]) != opposite_direction:
                edges.append(
                    (
                        start,
                        end,
                        length / (3 if is_congested else 9),
                        length * is_congested,
                    )
                )
    junctions = {junction for edge in edges for junction in edge[:2]}
    nearest_junction = {
        lon_lat(s): min((metres(lon_lat(s), j), j) for j in junctions) for s in stations
    }
    drives = []
    for origin in stations:
        (access_m, source), improved = nearest_junction[lon_lat(origin)], True
        min_costs = {source: (0.0, 0.0)}
        while improved:
            improved = False
            for start, end, seconds, congested_m in (
                edge for edge in edges if edge[0] in min_costs
            ):
                cost = min_costs[start][0] + seconds, min_costs[start][1] + congested_m
                if end not in min_costs or cost < min_costs[end]:
                    min_costs[end], improved = cost, True
        for target in (station for station in stations if station is not origin):
            (egress_m, sink), distance_m = nearest_junction[lon_lat(target)], metres(
                lon_lat(origin), lon_lat(target)
            )
            positions_differ = lon_lat(origin) != lon_lat(target)
            drive = {
                "drive_s": distance_m / 2,
                "hindered_m": 0.0,
                "no_road": positions_differ,
            }
            if (
                positions_differ
                and max(access_m, egress_m) <= 500
                and sink in min_costs
            ):
                seconds = (access_m + egress_m) / 2 + min_costs[sink][0]
                drive = {
                    "drive_s": seconds,
                    "hindered_m": min_costs[sink][1],
                    "no_road": False,
                }
            if distance_m <= 2000:
                drives.append({"from_id": origin["id"], "to_id": target["id"], **drive})
    return drives
