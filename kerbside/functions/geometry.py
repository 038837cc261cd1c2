"""Point and line encodings, viewports and map tiles.

A point is the array [lon, lat] and a line is an array of points. Only the text form of a point puts
the latitude first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.conversions import to_double

MERCATOR_LIMIT = 85.0


def point_from_text(text: Column) -> Column:
    """Parse `latitude,longitude` into a point; return null unless the text is two numbers."""
    lat = to_double(F.substring_index(text, ",", 1))
    lon = to_double(F.substr(text, F.instr(text, ",") + 1))
    return F.when(
        text.contains(",") & lat.isNotNull() & lon.isNotNull(), F.array(lon, lat)
    )


def point_from_array(values: Column) -> Column:
    """Validate `[longitude, latitude]`; return null unless the array is two numbers."""
    return F.when(
        (F.size(values) == 2) & (F.get(values, 0) + F.get(values, 1)).isNotNull(),
        values,
    )


def plain_decimal(number: Column) -> Column:
    """Format a coordinate as a string that round-trips exactly, without scientific notation."""
    text = number.cast("string")
    zeros = F.repeat(F.lit("0"), F.substring_index(text, "E-", -1).try_cast("int") - 1)
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    prefix = F.when(number < 0, "-0.").otherwise("0.")
    expanded = F.concat(prefix, zeros, F.rtrim(digits, F.lit("0")))
    return F.when(text.contains("E-"), expanded).otherwise(text)


def point_to_text(lon: Column, lat: Column) -> Column:
    """Format a point as `latitude,longitude`."""
    return F.concat(plain_decimal(lat), F.lit(","), plain_decimal(lon))


def linestring(vertices: Column) -> Column:
    """Build the struct (type, coordinates) used to store a line."""
    return F.struct(F.lit("linestring").alias("type"), vertices.alias("coordinates"))


def geojson(geometry_type: str, coordinates: Column) -> Column:
    """Serialize a point or a line as GeoJSON."""
    return F.to_json(
        F.struct(F.lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
    )


@dataclass(frozen=True)
class Viewport:
    """A map bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def contains(self, lon: Column, lat: Column) -> Column:
        """Check whether a point is inside the viewport."""
        return lon.between(self.west, self.east) & lat.between(self.south, self.north)

    def touches(self, vertices: Column) -> Column:
        """Check if a line's bounding box intersects the viewport, even with no vertex inside."""
        return (
            (F.array_max(vertices)[0] >= self.west)
            & (F.array_min(vertices)[0] <= self.east)
            & F.exists(vertices, lambda vertex: vertex[1] >= self.south)
            & F.exists(vertices, lambda vertex: vertex[1] <= self.north)
        )


def mercator_tile(lon: Column, lat: Column, zoom: int) -> tuple[Column, Column]:
    """Return the x and y of the Web Mercator tile containing a point within `MERCATOR_LIMIT`."""
    tiles_per_axis = 2**zoom
    x = F.least(F.floor((lon + 180) / 360 * tiles_per_axis), F.lit(tiles_per_axis - 1))
    y = F.floor((1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2 * tiles_per_axis)
    return x, y
