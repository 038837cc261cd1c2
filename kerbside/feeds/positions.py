"""Coordinate extraction and reprojection for raw messages, even if other fields are invalid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.feeds.builtin import to_grid_point
from kerbside.feeds.decoding import Field, read_fields
from kerbside.functions.conversions import to_vertices
from kerbside.functions.geodesy import UtmZone, on_utm_grid
from kerbside.operators.frames import named_struct, with_columns_evaluated_once
from kerbside.operators.reprojection import with_reprojected_point


def grid_points(
    messages: DataFrame, zones: Sequence[UtmZone], path: str = "geometry.coordinates"
) -> DataFrame:
    """Return one row per zone and message with a UTM point at `path`, parsing each message once."""
    df = _read_converted_field(
        messages, Field(path, "array<double>", to_grid_point), "grid"
    ).dropna()
    zone_points = []
    for index, zone in enumerate(zones):
        df = with_reprojected_point(df, f"point_{index}", F.col("grid"), zone)
        point = F.col(f"point_{index}")
        zone_points.append(
            named_struct(utm_zone=F.lit(str(zone)), lon=point[0], lat=point[1])
        )
    in_range = on_utm_grid(F.col("grid")).alias("in_range")
    return df.select("seq", "grid", F.inline(F.array(*zone_points))).select(
        "seq", "utm_zone", "grid.easting", "grid.northing", in_range, "lon", "lat"
    )


def line_vertices(
    messages: DataFrame, zone: UtmZone, path: str = "coordinates"
) -> DataFrame:
    """Return one row per vertex in the text at `path`, with cumulative grid distance in metres."""
    lines = _read_converted_field(
        messages, Field(path, "string", to_vertices), "parsed"
    )
    lines = with_columns_evaluated_once(lines, grid=F.col("parsed"))
    vertices_with_distance = F.arrays_zip(
        "grid", _cumulative_distances(F.col("grid")).alias("along_m")
    )
    vertices = (
        lines.select(
            "seq", F.posexplode_outer(vertices_with_distance).alias("pos", "vertex")
        )
        .filter(F.col("pos").isNotNull())
        .select("seq", "pos", "vertex.*")
    )
    point = F.col("point")
    return with_reprojected_point(vertices, "point", F.col("grid"), zone).select(
        "seq", "pos", point[0].alias("lon"), point[1].alias("lat"), "along_m"
    )


def _cumulative_distances(line: Column) -> Column:
    """Compute the prefix sums of a line's segment lengths, doubling the stride on each pass."""

    def segment_length_m(vertex: Column, index: Column) -> Column:
        previous = F.get(line, F.greatest(index - 1, F.lit(0)))
        return F.hypot(
            vertex.easting - previous.easting, vertex.northing - previous.northing
        )

    def add_shifted_sums(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        shifted = F.slice(
            F.concat(F.array_repeat(F.lit(0.0), stride), sums), 1, F.size(sums)
        )
        return F.zip_with(sums, shifted, lambda x, y: x + y)

    passes = F.sequence(
        F.lit(0), F.floor(F.log2(F.greatest(F.array_size(line) - 1, F.lit(1))))
    )
    return F.aggregate(passes, F.transform(line, segment_length_m), add_shifted_sums)


def _read_converted_field(messages: DataFrame, field: Field, name: str) -> DataFrame:
    return read_fields(messages, [field]).select("seq", F.col(field.name).alias(name))
