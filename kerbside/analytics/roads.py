"""Road network analytics: congestion, congested corridors and nearby stations and counters."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.analytics.readings import (
    filter_known_segments,
    filter_known_states,
    filter_valid_flows,
)
from kerbside.dashboard.layers import COUNTERS, TRAFFIC
from kerbside.functions.clock import HOUR, floor_time
from kerbside.functions.geodesy import line_length_m
from kerbside.operators.as_of import as_of_join
from kerbside.operators.frames import named_struct, total
from kerbside.operators.graph import connected_components, distances_to_sources
from kerbside.operators.latest import latest_per_key, latest_n_per_group
from kerbside.operators.spatial import (
    LOCATION_COLUMNS,
    with_other_prefix,
    join_lines_within,
    to_millimetres,
    pairs_within,
)
from kerbside.session import broadcast_if_small, materialize


def congested_length(traffic: DataFrame) -> DataFrame:
    """Compute the hourly count and length of all reporting segments and of congested ones."""
    readings = filter_known_states(traffic).select(
        "idtramo", "ts", "seq", "estado", "location.coordinates"
    )
    is_congested = F.col("estado") >= 1
    return (
        latest_n_per_group(
            readings.withColumn("hour_start", floor_time("ts", HOUR)),
            ["idtramo", "hour_start"],
        )
        .withColumn("length_m", line_length_m(F.col("coordinates")))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("segments"),
            F.count_if(is_congested).alias("hindered_segments"),
            F.sum("length_m").alias("total_m"),
            total(F.when(is_congested, F.col("length_m"))).alias("hindered_m"),
        )
        .withColumn("hindered_share", F.try_divide("hindered_m", "total_m"))
    )


def find_congested_corridors(segments: DataFrame) -> DataFrame:
    """Group currently congested `segments` into corridors connected by shared endpoints."""
    edges = materialize(build_road_edges(segments.filter(F.col("estado") >= 1)))
    members = edges.join(connected_components(edges), "node")
    corridors = members.groupBy("component").agg(
        F.min("idtramo").alias("corridor_id"),
        F.count("*").alias("corridor_segments"),
        F.sum("length_m").alias("corridor_m"),
    )
    return members.join(corridors, "component").select(
        "idtramo", "corridor_id", "corridor_segments", "length_m", "corridor_m"
    )


def distance_to_bikes(
    segments: DataFrame, stations: DataFrame, service_radius_m: float = 100.0
) -> DataFrame:
    """Compute the road distance from each current segment's ends to a junction near free bikes."""
    edges = materialize(build_road_edges(segments))
    endpoints = F.array(
        named_struct(node=F.col("node"), lon=F.col("lon"), lat=F.col("lat")),
        named_struct(
            node=F.col("neighbour"), lon=F.col("end_lon"), lat=F.col("end_lat")
        ),
    )
    junctions = edges.select(F.inline(endpoints)).distinct()
    bike_locations = (
        stations.filter(F.col("free_bikes") > 0).select(*LOCATION_COLUMNS).distinct()
    )
    source_nodes = pairs_within(
        junctions, with_other_prefix(bike_locations), service_radius_m
    )
    distances = distances_to_sources(edges, source_nodes)
    return (
        edges.join(distances.toDF("node", "start_m"), "node")
        .join(distances.toDF("neighbour", "end_m"), "neighbour")
        .select("idtramo", "start_m", "end_m")
    )


def nearest_segment(
    counters: DataFrame, segments: DataFrame, radius_m: float = 100.0
) -> DataFrame:
    """Match each current counter to the nearest current segment within `radius_m`, if any."""
    lines = filter_known_segments(segments).select(
        "idtramo", "estado", F.col("coordinates").alias("vertices")
    )
    counters = materialize(
        counters.select("punto_medida", "intensidad", *LOCATION_COLUMNS)
    )
    nearest = (
        join_lines_within(
            counters.select(*LOCATION_COLUMNS).distinct(), lines, radius_m
        )
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.min(F.struct(to_millimetres(), "idtramo", "estado", "distance_m")).alias(
                "road"
            )
        )
    )
    return counters.join(nearest, LOCATION_COLUMNS, "left").select(
        "punto_medida", "intensidad", "road.idtramo", "road.estado", "road.distance_m"
    )


def flow_by_traffic_state(
    counters: DataFrame,
    traffic: DataFrame,
    radius_m: float = 250.0,
    tolerance: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Compute the mean flow per counter, nearby segment and state (`free`, `hindered`, `unknown`).

    Readings are pre-aggregated by timestamp so that duplicates do not fan out in the join.
    """
    traffic = filter_known_segments(traffic)
    vertex = F.col("vertex")
    vertices = (
        latest_per_key(traffic, "idtramo")
        .select("idtramo", F.explode(TRAFFIC.vertices()).alias("vertex"))
        .select("idtramo", vertex[0].alias("other_lon"), vertex[1].alias("other_lat"))
    )
    counter_locations = COUNTERS.located(
        latest_per_key(counters, "punto_medida")
    ).select("punto_medida", *LOCATION_COLUMNS)
    nearby_vertices = pairs_within(counter_locations, vertices, radius_m)
    pairs = broadcast_if_small(
        nearby_vertices.select("punto_medida", "idtramo").distinct()
    )
    flow_totals = (
        filter_valid_flows(counters)
        .groupBy("punto_medida", "ts")
        .agg(
            F.count("*").alias("count"),
            F.sum(F.col("intensidad").cast("double")).alias("flow"),
        )
    )
    states = traffic.select("idtramo", "ts", "seq", "estado")
    state = F.when(F.col("estado") == 0, "free").when(F.col("estado") >= 1, "hindered")
    return (
        as_of_join(
            flow_totals.join(pairs, "punto_medida"),
            states,
            "idtramo",
            "estado",
            tolerance,
        )
        .groupBy("punto_medida", "idtramo", state.otherwise("unknown").alias("state"))
        .agg(
            F.sum("count").alias("readings"),
            (F.sum("flow") / F.sum("count")).alias("mean_flow"),
        )
    )


def build_road_edges(segments: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert known segments to graph edges between their first and last vertices."""
    line = F.col("coordinates")
    first = F.element_at(line, 1)
    last = F.element_at(line, -1)
    return filter_known_segments(segments).select(
        "idtramo",
        _junction_key(first).alias("node"),
        _junction_key(last).alias("neighbour"),
        line_length_m(line).alias("length_m"),
        *LOCATION_COLUMNS,
        last[0].alias("end_lon"),
        last[1].alias("end_lat"),
        *extra_cols,
    )


def _junction_key(vertex: Column) -> Column:
    """Build a join key from a vertex's exact coordinates. Adding zero normalises -0.0 to 0.0."""
    return F.concat_ws(",", vertex[0] + 0.0, vertex[1] + 0.0)
