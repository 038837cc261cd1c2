"""Reproject columns of UTM points and lines to longitude and latitude, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geodesy import UtmZone


def with_reprojected_point(
    df: DataFrame, output_col: str, utm_point: Column, zone: UtmZone
) -> DataFrame:
    """Add the (easting, northing) struct `utm_point` as [lon, lat], or null if out of bounds."""
    df = df.withColumn(output_col, utm_point)
    for step in zone.inverse_steps():
        df = df.withColumn(output_col, step(F.col(output_col)))
    return df


def with_reprojected_line(
    df: DataFrame, output_col: str, vertices: Column, zone: UtmZone
) -> DataFrame:
    """Reproject each vertex in an array as in `with_reprojected_point`, preserving order."""
    for step in zone.inverse_steps():
        vertices = F.transform(vertices, step)
    return df.withColumn(output_col, vertices)
