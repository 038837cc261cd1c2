"""Distance helpers and small geospatial DataFrame builders for tests."""

import math
from itertools import pairwise


def metres(a, b) -> float:
    """Return the great-circle distance in metres between two (lon, lat) positions."""
    (lon, lat), (other_lon, other_lat) = (map(math.radians, point) for point in (a, b))
    sin_half_dlat = math.sin((other_lat - lat) / 2)
    sin_half_dlon = math.sin((other_lon - lon) / 2)
    haversine = (
        sin_half_dlat**2 + math.cos(lat) * math.cos(other_lat) * sin_half_dlon**2
    )
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(haversine)))


def line_length_m(line) -> float:
    return sum(metres(start, end) for start, end in pairwise(line))


def lon_lat(row: dict) -> tuple[float, float]:
    return row["lon"], row["lat"]


def position_at(east_m: float, north_m: float = 0.0) -> list[float]:
    """Return the [lon, lat] position at the given offset in metres from (0, 0)."""
    return [east_m / 111_195, north_m / 111_195]


def make_open_stations(spark, stations: dict[str, tuple]):
    """Build a DataFrame of current stations from {id: (position, free bikes, empty slots)}."""
    rows = [
        (station_id, *position, *counts, "OPEN")
        for station_id, (position, *counts) in stations.items()
    ]
    return spark.createDataFrame(
        rows,
        "id string, lon double, lat double, free_bikes long, empty_slots long, status string",
    )


def make_road_segments(spark, segments: dict[int, tuple]):
    """Build a DataFrame of current road segments from {idtramo: (line, state)}."""
    rows = [
        (segment_id, state, line, *line[0])
        for segment_id, (line, state) in segments.items()
    ]
    return spark.createDataFrame(
        rows,
        "idtramo long, estado long, coordinates array<array<double>>, lon double, lat double",
    )
