"""Distance joins implemented as equi-joins on grid cells.

Cells are cubes in earth-centred coordinates, so the poles and the date line need no special case.
Chord distance never exceeds great-circle distance, so no pair within the radius is missed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.geodesy import (
    EARTH_RADIUS_M,
    METRES_PER_DEGREE,
    cartesian_m,
    distance_to_edge_m,
    great_circle_m,
    line_edges,
)
from kerbside.operators.frames import union_all
from kerbside.operators.ranking import rank_all, top_per_group
from kerbside.session import broadcast_if_small, materialize, materialize_with_count

LOCATION_COLUMNS = ["lon", "lat"]
_CELL_COLUMNS = ["_x", "_y", "_z"]
_ROUNDING_MARGIN_M = 0.01


def tile(
    lon: Column | str, lat: Column | str, size_m: float, shift_m: float = 0.0
) -> Column:
    """Return the three non-negative indices of the grid cube that contains a position."""
    origin = EARTH_RADIUS_M + shift_m
    return F.array(
        *[F.floor((axis + origin) / size_m) for axis in cartesian_m(lon, lat)]
    )


def assign_districts(
    df: DataFrame, order_by: Sequence[str], max_rows: int
) -> DataFrame:
    """Materialize rows that have a `tile` and add a `district` key whose groups fit in one task.

    A district holds at most `max_rows` rows of one tile. An oversized tile is split in `order_by`
    order, and the split depends only on that tile's rows.
    """
    df, row_count = materialize_with_count(
        df.withColumn("district", F.array_join("tile", "."))
    )
    if row_count <= max_rows:
        return df
    district_sizes = df.groupBy("district").count()
    oversized, oversized_count = materialize_with_count(
        district_sizes.filter(F.col("count") > max_rows)
    )
    if not oversized_count:
        return df
    ranked = rank_all(
        df.join(oversized, "district", "left_semi"), ["district", *order_by]
    )
    min_ranks = broadcast_if_small(
        ranked.groupBy("district").agg(F.min("place").alias("_first"))
    )
    split_key = F.concat_ws(
        ".", "district", F.floor((F.col("place") - F.col("_first")) / max_rows)
    )
    split_rows = (
        ranked.join(min_ranks, "district")
        .withColumn("district", split_key)
        .select(*df.columns)
    )
    return df.join(oversized, "district", "left_anti").unionByName(split_rows)


def count_tile_halvings(
    df: DataFrame, size_m: float, max_halvings: int, max_per_tile: int
) -> int:
    """Count the halvings, up to `max_halvings`, until no tile exceeds `max_per_tile` locations."""
    tiles = F.array(
        *[
            F.xxhash64(tile("lon", "lat", size_m / 2**n))
            for n in range(max_halvings + 1)
        ]
    )
    location_tiles = (
        df.select(*LOCATION_COLUMNS)
        .distinct()
        .select(F.posexplode(tiles).alias("halvings", "tile"))
    )
    oversized = (
        location_tiles.groupBy("halvings", "tile")
        .count()
        .filter(F.col("count") > max_per_tile)
    )
    return min(
        oversized.agg(F.coalesce(F.max("halvings") + 1, F.lit(0))).first()[0],
        max_halvings,
    )


def with_other_prefix(df: DataFrame) -> DataFrame:
    """Prefix every column with `other_`, as expected for the right side of a distance join."""
    return df.toDF(*[f"other_{name}" for name in df.columns])


def to_millimetres(distance: Column | str = "distance_m") -> Column:
    """Round a distance to whole millimetres, so that floating-point noise never breaks a tie."""
    metres = F.col(distance) if isinstance(distance, str) else distance
    return F.floor(metres * 1000 + 0.5)


def pairs_within(points: DataFrame, others: DataFrame, radius_m: float) -> DataFrame:
    """Join (lon, lat) rows to (other_lon, other_lat) rows within `radius_m`, adding `distance_m`.

    Each row of `others` maps to one cell, and each point probes the eight its radius can intersect.
    If many entities may share a position, callers first deduplicate to one row per location.
    """
    padded_m = radius_m + _ROUNDING_MARGIN_M
    cell_size_m = 2 * padded_m
    for name, axis in zip(_CELL_COLUMNS, cartesian_m("lon", "lat")):
        probe_cells = F.sequence(
            F.floor((axis - padded_m) / cell_size_m),
            F.floor((axis + padded_m) / cell_size_m),
        )
        points = points.withColumn(name, F.explode(probe_cells))
    cell_indices = [
        F.floor(axis / cell_size_m) for axis in cartesian_m("other_lon", "other_lat")
    ]
    return (
        points.join(
            others.withColumns(dict(zip(_CELL_COLUMNS, cell_indices))), _CELL_COLUMNS
        )
        .drop(*_CELL_COLUMNS)
        .withColumn(
            "distance_m", great_circle_m("lon", "lat", "other_lon", "other_lat")
        )
        .filter(F.col("distance_m") <= radius_m)
    )


def join_nearest_within(
    locations: DataFrame, others: DataFrame, k: int, radius_m: float, halvings: int = 0
) -> DataFrame:
    """Join distinct (lon, lat) rows to their `k` nearest neighbours in `others` within `radius_m`.

    Ties are broken by `other_id`. The search starts at `radius_m / 2**halvings` and doubles the
    radius only for locations with fewer than `k` neighbours. In dense areas, this generates few
    pairs beyond those returned.
    """
    result_dfs = []
    for remaining_halvings in range(halvings, -1, -1):
        band_m = radius_m / 2**remaining_halvings
        pairs = pairs_within(locations, others, band_m)
        nearest = top_per_group(
            pairs, LOCATION_COLUMNS, [to_millimetres(), "other_id"], k
        )
        if not remaining_halvings:
            return union_all([*result_dfs, nearest]).drop("place")
        # The boundary of an inner band must not split tied distances.
        nearest = nearest.filter(to_millimetres() < math.floor(1000 * band_m))
        has_k_neighbours = (
            F.max("place").over(Window.partitionBy(*LOCATION_COLUMNS)) == k
        )
        result_dfs.append(
            materialize(
                nearest.withColumn("_done", has_k_neighbours)
                .filter("_done")
                .drop("_done")
            )
        )
        locations = materialize(
            locations.join(result_dfs[-1], LOCATION_COLUMNS, "left_anti")
        )


def join_lines_within(
    locations: DataFrame, lines: DataFrame, radius_m: float
) -> DataFrame:
    """Join distinct (lon, lat) rows to `vertices` polylines within `radius_m`, adding `distance_m`.

    The distance is to the closest point on the line. Each segment is indexed by points sampled at
    short intervals, so its cell count scales with its length rather than its bounding box area.
    """
    step_m = 2 * radius_m
    attributes = [name for name in lines.columns if name != "vertices"]
    start, end = F.col("start"), F.col("end")
    max_length_m = METRES_PER_DEGREE * F.hypot(end[0] - start[0], end[1] - start[1])
    fraction = (F.col("_mark") - 0.5) / F.col("_marks")
    sample_points = (
        lines.select(*attributes, F.inline(line_edges(F.col("vertices"))))
        .withColumn("_marks", F.floor(max_length_m / step_m) + 1)
        .withColumn("_mark", F.explode(F.sequence(F.lit(1), "_marks")))
        .withColumn("other_lon", start[0] + fraction * (end[0] - start[0]))
        .withColumn("other_lat", start[1] + fraction * (end[1] - start[1]))
    )
    # A distance in the local plane is at least 1/sqrt(2) of the true distance, at any latitude.
    candidates = pairs_within(
        locations, sample_points, math.sqrt(2) * radius_m + step_m / 2
    )
    distance = distance_to_edge_m(F.col("lon"), F.col("lat"), start, end)
    return (
        candidates.groupBy(*locations.columns, *attributes)
        .agg(F.min(distance).alias("distance_m"))
        .filter(F.col("distance_m") <= radius_m)
    )
