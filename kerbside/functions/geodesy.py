"""Geodetic calculations: the inverse UTM projection and distances in metres.

The projection is Krüger's series to fourth order on the WGS84 ellipsoid, after C. F. F. Karney,
"Transverse Mercator with an accuracy of a few nanometers", Journal of Geodesy 85 (2011).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = 111_195.0

# WGS84 ellipsoid and UTM grid parameters.
_SEMI_MAJOR_AXIS_M = 6_378_137.0
_FLATTENING = 1 / 298.257223563
_CENTRAL_SCALE = 0.9996
_FALSE_EASTING_M = 500_000.0
_FALSE_NORTHING_M = 10_000_000.0

_N = _FLATTENING / (2 - _FLATTENING)
_GRID_RADIUS_M = (
    _CENTRAL_SCALE * _SEMI_MAJOR_AXIS_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)
_BETA = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_DELTA = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


@dataclass(frozen=True)
class UtmZone:
    """A UTM zone and hemisphere."""

    number: int
    northern: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.number <= 60:
            raise ValueError(f"UTM zones run from 1 to 60, not {self.number}")

    def __str__(self) -> str:
        return f"{self.number} {'north' if self.northern else 'south'}"

    def inverse_steps(self) -> list[Callable[[Column], Column]]:
        """Return the steps that convert a struct (easting, northing) to the array [lon, lat].

        Each step references its input many times, so callers evaluate them one by one instead of
        nesting them. Coordinates outside the UTM grid produce null.
        """
        false_northing = 0.0 if self.northern else _FALSE_NORTHING_M
        central_meridian = 6.0 * self.number - 183

        def normalize(grid: Column) -> Column:
            xi = (grid["northing"] - false_northing) / _GRID_RADIUS_M
            eta = (grid["easting"] - _FALSE_EASTING_M) / _GRID_RADIUS_M
            return F.when(on_utm_grid(grid), F.struct(xi.alias("xi"), eta.alias("eta")))

        def to_sphere(plane: Column) -> Column:
            xi, eta = plane["xi"], plane["eta"]
            terms = [
                (beta, 2.0 * j * xi, 2.0 * j * eta) for j, beta in enumerate(_BETA, 1)
            ]
            return F.struct(
                (xi - sum(beta * F.sin(x) * F.cosh(y) for beta, x, y in terms)).alias(
                    "xi"
                ),
                (eta - sum(beta * F.cos(x) * F.sinh(y) for beta, x, y in terms)).alias(
                    "eta"
                ),
            )

        def to_angles(sphere: Column) -> Column:
            sinh_eta = F.sinh(sphere["eta"])
            cos_xi = F.cos(sphere["xi"])
            axis_distance = F.sqrt(sinh_eta**2 + cos_xi**2)
            return F.struct(
                F.atan2(F.sin(sphere["xi"]), axis_distance).alias("chi"),
                (central_meridian + F.degrees(F.atan2(sinh_eta, cos_xi))).alias("lon"),
            )

        def to_degrees(angles: Column) -> Column:
            chi, lon = angles["chi"], angles["lon"]
            lat = chi + sum(
                delta * F.sin(2.0 * j * chi) for j, delta in enumerate(_DELTA, 1)
            )
            return F.when(
                lon.isNotNull(), F.array(lon - 360 * F.rint(lon / 360), F.degrees(lat))
            )

        return [normalize, to_sphere, to_angles, to_degrees]


def on_utm_grid(grid: Column) -> Column:
    """Check whether a struct (easting, northing) is within UTM bounds, to catch swapped axes."""
    easting = grid["easting"]
    northing = grid["northing"]
    return (
        (easting >= 100_000) & (easting < 1_000_000) & northing.between(0, 10_000_000)
    )


def great_circle_m(
    lon: Column | str,
    lat: Column | str,
    other_lon: Column | str,
    other_lat: Column | str,
) -> Column:
    """Return the haversine distance between two points given in degrees."""
    phi = F.radians(lat)
    other_phi = F.radians(other_lat)
    sin_half_dlat = F.sin((other_phi - phi) / 2)
    sin_half_dlon = F.sin((F.radians(other_lon) - F.radians(lon)) / 2)
    haversine = sin_half_dlat**2 + F.cos(phi) * F.cos(other_phi) * sin_half_dlon**2
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(haversine), F.lit(1.0)))


def line_edges(vertices: Column) -> Column:
    """Return a line's segments as structs of two consecutive vertices (start, end)."""
    edge_count = F.greatest(F.size(vertices) - 1, F.lit(0))
    return F.zip_with(
        F.slice(vertices, 1, edge_count),
        F.slice(vertices, 2, edge_count),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def line_length_m(vertices: Column) -> Column:
    """Return the length of a line of [lon, lat] vertices."""

    def add_edge_length(acc: Column, edge: Column) -> Column:
        start, end = edge["start"], edge["end"]
        return acc + great_circle_m(start[0], start[1], end[0], end[1])

    return F.aggregate(line_edges(vertices), F.lit(0.0), add_edge_length)


def distance_to_edge_m(lon: Column, lat: Column, start: Column, end: Column) -> Column:
    """Return the point-to-segment distance, using a planar projection centred on the point."""
    lon_scale = METRES_PER_DEGREE * F.cos(F.radians(lat))
    x = (start[0] - lon) * lon_scale
    y = (start[1] - lat) * METRES_PER_DEGREE
    dx = (end[0] - start[0]) * lon_scale
    dy = (end[1] - start[1]) * METRES_PER_DEGREE
    projection = F.try_divide(-(x * dx + y * dy), dx * dx + dy * dy)
    fraction = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.hypot(x + fraction * dx, y + fraction * dy)


def cartesian_m(lon: Column | str, lat: Column | str) -> list[Column]:
    """Return Earth-centred x, y and z, which are continuous at the poles and the antimeridian."""
    parallel_radius = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return [
        parallel_radius * F.cos(F.radians(lon)),
        parallel_radius * F.sin(F.radians(lon)),
        EARTH_RADIUS_M * F.sin(F.radians(lat)),
    ]
