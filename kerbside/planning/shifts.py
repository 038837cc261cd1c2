"""Scheduling of planned moves across on-duty vans within their remaining shift time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import as_utc, seconds_between
from kerbside.operators.frames import union_all
from kerbside.operators.ranking import rank_all, top_per_group
from kerbside.operators.spatial import (
    LOCATION_COLUMNS,
    with_other_prefix,
    join_nearest_within,
)
from kerbside.planning.driving import RoadMap, RoadNetwork
from kerbside.planning.routes import (
    TOUR_COLUMNS,
    FleetConfig,
    plan_moves_with_pickup_location,
    with_routing_columns,
    aggregate_stops,
    tour,
)
from kerbside.session import broadcast_if_small, materialize, portable

# A van stops collecting this long before its shift ends, to deliver its load and return to the depot.
WIND_DOWN = timedelta(minutes=30)
DEPOT_RADIUS_M = 30_000.0


def plan_shifts(
    stations: DataFrame,
    network: RoadNetwork,
    vans: DataFrame,
    depots: DataFrame,
    as_of: datetime,
    fleet: FleetConfig = FleetConfig(),
) -> DataFrame:
    """Plan each on-duty van's stops from its depot; unserved work is returned with a null `van_id`.

    Moves are assigned to the nearest depot, then split among its vans in angular sectors weighted
    by capacity and remaining time. The stops and unserved rows together cover the whole plan.
    """
    stations = materialize(
        stations.select("id", "status", "free_bikes", "empty_slots", *LOCATION_COLUMNS)
    )
    on_duty_vans = materialize(_get_on_duty_vans(vans, depots, as_of))
    moves = materialize(plan_moves_with_pickup_location(stations))
    # Cap moves per van at the number of stops that fit in a day; the excess is reported as unserved.
    max_moves = int(timedelta(days=1).total_seconds() / fleet.seconds_per_stop)
    largest_first = [F.desc("bikes"), "from_id", "to_id"]
    assigned_moves = top_per_group(
        _assign_moves_to_vans(moves, on_duty_vans),
        ["district"],
        largest_first,
        max_moves,
    )
    solver_input = materialize(
        with_routing_columns(
            union_all([aggregate_stops(assigned_moves, stations), on_duty_vans]),
            network,
        )
    )
    tours = network.solve(
        solver_input, partial(_build_shift_stops, fleet), TOUR_COLUMNS, radius_m=8000.0
    )

    surplus_delta = F.when(F.col("action") == "collect", -F.col("bikes")).otherwise(
        F.col("bikes")
    )
    planned_stops = aggregate_stops(
        moves.withColumn("district", F.lit("all")), stations
    )
    remaining = union_all(
        [planned_stops, tours.select("id", surplus_delta.alias("surplus"))]
    ).groupBy("id")
    remaining = remaining.agg(F.sum("surplus").alias("left")).where(F.col("left") != 0)
    action = F.when(F.col("left") > 0, "collect").otherwise("deliver").alias("action")
    unserved = remaining.select("id", action, F.abs("left").alias("bikes"))
    return union_all(
        [tours.withColumn("van_id", F.col("van_id").cast("long")), unserved]
    )


def _get_on_duty_vans(vans: DataFrame, depots: DataFrame, as_of: datetime) -> DataFrame:
    """Return usable vans, one district each, with depot location and remaining collection time."""
    now = F.lit(as_utc(as_of))
    remaining_s = seconds_between(now, "shift_end") - WIND_DOWN.total_seconds()
    vans = vans.where(
        (F.col("capacity") > 0) & (F.col("shift_start") <= now) & (remaining_s > 0)
    )
    depots = depots.select("depot_id", "longitude", "latitude").toDF(
        "depot_id", *LOCATION_COLUMNS
    )
    return vans.join(depots, "depot_id").select(
        F.col("van_id").cast("string").alias("district"),
        *["depot_id", "capacity", *LOCATION_COLUMNS],
        remaining_s.alias("remaining_s"),
    )


def _assign_moves_to_vans(moves: DataFrame, vans: DataFrame) -> DataFrame:
    """Assign each move in range of a depot to the `district` of the van covering its sector."""
    depots = with_other_prefix(
        vans.select(F.col("depot_id").alias("id"), *LOCATION_COLUMNS).distinct()
    )
    nearest_depots = join_nearest_within(
        moves.select(*LOCATION_COLUMNS).distinct(), depots, 1, DEPOT_RADIUS_M
    )
    depot_moves = moves.join(nearest_depots.drop("distance_m"), LOCATION_COLUMNS)
    depot_moves = depot_moves.withColumnRenamed("other_id", "depot_id")
    delta_lon = F.pmod(F.col("lon") - F.col("other_lon") + 180, F.lit(360)) - 180
    bearing = F.atan2(delta_lon, F.col("lat") - F.col("other_lat"))
    ranked_moves = rank_all(depot_moves, ["depot_id", bearing, "from_id", "to_id"])
    rank_ranges = ranked_moves.groupBy("depot_id").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )

    weight = F.col("capacity") * F.col("remaining_s")
    depot_window = Window.partitionBy("depot_id")
    cumulative_share = F.sum(weight).over(depot_window.orderBy("district")) / F.sum(
        weight
    ).over(depot_window)
    sectors = vans.select(
        "depot_id",
        F.struct(cumulative_share.alias("up_to"), "district").alias("sector"),
    )
    sectors = sectors.groupBy("depot_id").agg(
        F.sort_array(F.collect_list("sector")).alias("vans")
    )
    rank_fraction = (F.col("place") - F.col("first") + 0.5) / F.col("size")
    van_district = F.filter("vans", lambda sector: sector["up_to"] >= rank_fraction)[0][
        "district"
    ]
    depot_lookup = broadcast_if_small(rank_ranges.join(sectors, "depot_id"))
    return ranked_moves.join(depot_lookup, "depot_id").withColumn(
        "district", van_district
    )


@portable
def _build_shift_stops(
    fleet: FleetConfig, work: pd.DataFrame, roads: RoadMap
) -> Iterator[tuple]:
    """Build one van's stops. The single row of `work` with a null `id` is the van at its depot."""
    stops = {stop.id: stop for stop in work.sort_values("id").itertuples()}
    van = stops.pop(None)
    van_config = replace(
        fleet, capacity=int(van.capacity), collecting_seconds=van.remaining_s
    )
    surplus = {station_id: int(stop.surplus) for station_id, stop in stops.items()}
    return (
        (van.district, *stop) for stop in tour(van, stops, surplus, roads, van_config)
    )
