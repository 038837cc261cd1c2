"""Proximity analysis within walking distance of each station.

Co-located entities, such as those with default coordinates of 0,0, are reduced to one row per
location before any distance join, so the pair count scales with the number of distinct locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.analytics.readings import filter_valid_bike_counts, filter_fault_free
from kerbside.analytics.stations import MAX_GAP, resample_counts
from kerbside.dashboard.layers import STATIONS
from kerbside.functions.clock import HOUR
from kerbside.operators.frames import total
from kerbside.operators.graph import connected_components
from kerbside.operators.latest import latest_per_key, latest_per_interval
from kerbside.operators.ranking import top_per_group
from kerbside.operators.spatial import (
    LOCATION_COLUMNS,
    with_other_prefix,
    count_tile_halvings,
    to_millimetres,
    join_nearest_within,
    pairs_within,
    tile,
)
from kerbside.session import broadcast_if_small, materialize, materialize_with_count

# Above this many stations in range, the nearest-neighbour search starts with a smaller radius.
_DENSITY_THRESHOLD = 250


def nearest_with_bikes(
    stations: DataFrame, k: int = 3, radius_m: float = 1000.0
) -> DataFrame:
    """Find each current station's `k` nearest neighbours that are open and have bikes."""
    stations, station_count = materialize_with_count(
        stations.select("id", "status", "free_bikes", *LOCATION_COLUMNS)
    )
    stocked = stations.filter((F.col("status") == "OPEN") & (F.col("free_bikes") > 0))
    sort_keys = [to_millimetres(), "other_id"]
    # Ties are broken by id and a station excludes only itself, so k + 1 per location is enough.
    candidates = top_per_group(stocked, LOCATION_COLUMNS, ["id"], k + 1)
    halvings = (
        count_tile_halvings(stocked, 2 * radius_m, 10, _DENSITY_THRESHOLD)
        if station_count > _DENSITY_THRESHOLD
        else 0
    )
    locations = stations.select(*LOCATION_COLUMNS).distinct()
    nearest = join_nearest_within(
        locations, with_other_prefix(candidates), k + 1, radius_m, halvings
    )
    neighbours = stations.join(nearest, LOCATION_COLUMNS).filter(
        F.col("id") != F.col("other_id")
    )
    return top_per_group(neighbours, ["id"], sort_keys, k).select(
        "id", "place", "other_id", "distance_m", "other_free_bikes"
    )


def parking_nearby(
    stations: DataFrame, racks: DataFrame, radius_m: float = 300.0
) -> DataFrame:
    """Count the current racks and spaces near each current station and find the closest rack."""
    rack_locations = racks.groupBy(*LOCATION_COLUMNS).agg(
        F.count("*").alias("racks"),
        F.sum("plazas").alias("spaces"),
        F.min("id").alias("id"),
    )
    stations = materialize(stations.select("id", *LOCATION_COLUMNS))
    nearby_racks = (
        pairs_within(
            stations.select(*LOCATION_COLUMNS).distinct(),
            with_other_prefix(rack_locations),
            radius_m,
        )
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.sum("other_racks").alias("racks"),
            F.sum("other_spaces").alias("spaces"),
            F.min(F.struct(to_millimetres(), "other_id", "distance_m")).alias(
                "nearest"
            ),
        )
    )
    return stations.join(nearby_racks, LOCATION_COLUMNS, "left").select(
        "id",
        F.coalesce("racks", F.lit(0)).alias("racks"),
        F.coalesce("spaces", F.lit(0)).alias("spaces"),
        F.col("nearest.other_id").alias("nearest_rack"),
        F.col("nearest.distance_m").alias("nearest_m"),
    )


def walk_clusters(stations: DataFrame, radius_m: float = 400.0) -> DataFrame:
    """Cluster current stations into connected components, linking those within `radius_m`.

    All stations in a 3D grid cell of side `radius_m / 2` are within range of each other. Using
    cells as graph nodes keeps the node degree low regardless of station density.
    """
    cell_id = F.array_join(tile("lon", "lat", radius_m / 2), ".").alias("node")
    stations = materialize(
        stations.select("id", "free_bikes", *LOCATION_COLUMNS, cell_id)
    )
    locations = stations.groupBy(*LOCATION_COLUMNS, "node").agg(
        F.count("*").alias("stations")
    )
    adjacency = pairs_within(locations, with_other_prefix(locations), radius_m).groupBy(
        *LOCATION_COLUMNS, "node"
    )
    adjacency = materialize(
        adjacency.agg(
            (F.sum("other_stations") - 1).alias("neighbours"),
            F.collect_set("other_node").alias("cubes"),
        )
    )
    edges = adjacency.withColumn("neighbour", F.explode("cubes")).filter(
        "node <= neighbour"
    )
    components = connected_components(edges.dropDuplicates(["node", "neighbour"]))
    members = stations.join(
        adjacency.join(components, "node").drop("node"), LOCATION_COLUMNS
    )
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        total("free_bikes").alias("cluster_free_bikes"),
    )
    return members.join(clusters, "component").select(
        "id", "cluster_id", "cluster_size", "cluster_free_bikes", "neighbours"
    )


def correlations(
    history: DataFrame, radius_m: float = 500.0, min_hours: int = 12
) -> DataFrame:
    """Compute the Pearson correlation of hourly free bikes for each pair of nearby stations."""
    readings = filter_valid_bike_counts(history)
    stations = materialize(
        STATIONS.located(latest_per_key(readings, "id")).select("id", *LOCATION_COLUMNS)
    )
    pairs = (
        pairs_within(stations, with_other_prefix(stations), radius_m)
        .filter(F.col("id") < F.col("other_id"))
        .select(
            F.col("id").alias("id_a"), F.col("other_id").alias("id_b"), "distance_m"
        )
    )
    series = materialize(
        latest_per_interval(readings, "id", HOUR, "hour", ["free_bikes"]).drop("ts")
    )
    # On a constant series `corr` raises, or returns noise once partial aggregates are merged.
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.when(
        has_variance, F.covar_pop("a", "b") / (F.stddev_pop("a") * F.stddev_pop("b"))
    )
    return (
        pairs.join(series.toDF("id_a", "hour", "a"), "id_a")
        .join(series.toDF("id_b", "hour", "b"), ["id_b", "hour"])
        .groupBy("id_a", "id_b", "distance_m")
        .agg(F.count("*").alias("shared_hours"), pearson.alias("correlation"))
        .filter(F.col("shared_hours") >= min_hours)
    )


def shortages(history: DataFrame, radius_m: float = 400.0) -> DataFrame:
    """Count the ticks at which each station was empty, and those with no bikes nearby either.

    An empty station matters less if a nearby one has bikes, so `stranded_ticks` is the measure of
    actual service failures.
    """
    readings = filter_fault_free(history)
    stations = materialize(
        STATIONS.located(latest_per_key(readings, "id")).select("id", *LOCATION_COLUMNS)
    )
    locations = stations.select(*LOCATION_COLUMNS).distinct()
    series = resample_counts(readings, carry=MAX_GAP).join(
        broadcast_if_small(stations), "id"
    )
    is_empty = (F.col("free_bikes") == 0).alias("is_empty")
    series = materialize(series.select("id", *LOCATION_COLUMNS, "tick", is_empty))
    empty_ticks = series.filter("is_empty")
    stocked_ticks = with_other_prefix(series.filter("not is_empty")).withColumnRenamed(
        "other_tick", "tick"
    )
    covered_ticks = (
        empty_ticks.select(*LOCATION_COLUMNS, "tick")
        .distinct()
        .join(
            pairs_within(locations, with_other_prefix(locations), radius_m),
            LOCATION_COLUMNS,
        )
        .join(stocked_ticks, ["other_lon", "other_lat", "tick"], "left_semi")
        .select(*LOCATION_COLUMNS, "tick")
    )
    stranded_counts = (
        empty_ticks.join(covered_ticks, [*LOCATION_COLUMNS, "tick"], "left_anti")
        .groupBy("id")
        .count()
    )
    return (
        series.groupBy("id")
        .agg(F.count("*").alias("ticks"), F.count_if("is_empty").alias("empty_ticks"))
        .join(stranded_counts.toDF("id", "stranded_ticks"), "id", "left")
        .fillna(0, "stranded_ticks")
        .withColumn("stranded_share", F.col("stranded_ticks") / F.col("ticks"))
    )
