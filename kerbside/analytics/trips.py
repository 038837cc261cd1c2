"""Origin-destination flows and station count reconciliation from the operator's trip records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.analytics.stations import MAX_GAP, count_steps, step_totals
from kerbside.functions.clock import HOUR, floor_time, seconds_between, utc_hour
from kerbside.functions.geodesy import great_circle_m
from kerbside.operators.frames import named_struct, total
from kerbside.operators.latest import latest_per_key
from kerbside.operators.quantiles import observed_quantile, with_cumulative_counts
from kerbside.session import broadcast_if_small

_ROUTE_KEYS = ["start_id", "end_id"]


def origin_destination(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute trip count, share, net flow, median duration, peak hour and distance per route.

    Only completed trips with a positive duration are included. They are pre-aggregated into a
    histogram, so the cost of a busy route depends only on its number of distinct durations.
    """
    valid_trips = (
        _deduplicate_trips(trips)
        .dropna(subset=_ROUTE_KEYS)
        .filter("ended_at > started_at")
    )
    duration = seconds_between("started_at", "ended_at").alias("seconds")
    hours = range(24)
    histogram = (
        valid_trips.withColumn("hour", utc_hour("started_at"))
        .groupBy(*_ROUTE_KEYS, duration)
        .agg(
            F.count("*").alias("count"),
            F.array(*[F.count_if(F.col("hour") == hour) for hour in hours]).alias(
                "by_hour"
            ),
        )
    )
    upper_median = F.min(F.when(F.col("up_to") * 2 > F.col("size"), F.col("seconds")))
    routes = (
        with_cumulative_counts(histogram, _ROUTE_KEYS, "seconds")
        .groupBy(*_ROUTE_KEYS)
        .agg(
            F.sum("count").alias("trip_count"),
            ((observed_quantile("seconds", 50) + upper_median) / 2).alias(
                "median_seconds"
            ),
            F.array(*[F.sum(F.col("by_hour")[hour]) for hour in hours]).alias(
                "by_hour"
            ),
        )
    )
    locations = latest_per_key(
        stations.select("id", "ts", "seq", "longitude", "latitude"), "id"
    )
    locations = broadcast_if_small(locations.select("id", "longitude", "latitude"))
    for prefix in ("start", "end"):
        endpoint_locations = locations.toDF(
            f"{prefix}_id", f"{prefix}_lon", f"{prefix}_lat"
        )
        routes = routes.join(endpoint_locations, f"{prefix}_id", "left")
    trip_count = F.col("trip_count")
    reverse_count = (
        F.sum(trip_count).over(
            Window.partitionBy(F.least(*_ROUTE_KEYS), F.greatest(*_ROUTE_KEYS))
        )
        - trip_count
    )
    has_coordinates = F.col("start_lon").isNotNull() & F.col("end_lon").isNotNull()
    distance = great_circle_m("start_lon", "start_lat", "end_lon", "end_lat")
    return routes.select(
        *_ROUTE_KEYS,
        trip_count,
        (trip_count / F.sum(trip_count).over(Window.partitionBy("start_id"))).alias(
            "share"
        ),
        F.when(F.expr("start_id != end_id"), trip_count - reverse_count)
        .otherwise(0)
        .alias("net_trips"),
        "median_seconds",
        (F.array_position("by_hour", F.array_max("by_hour")) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.when(has_coordinates, distance).alias("distance_m"),
    )


def reconcile_counts(
    stations: DataFrame, trips: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Reconcile bike count changes with recorded rentals and returns per station and hour.

    Any change not explained by a step's trip events is reported as `bikes_added` or
    `bikes_removed`. Events outside all steps are `unobserved_events`. Observations and events are
    sorted together per station and period, which avoids a range join and spreads a busy station
    across many tasks.
    """
    steps = count_steps(stations, max_gap, _to_trip_events(trips))
    rentals = F.col("rentals")
    returns = F.col("returns")
    is_observed = F.col("previous_ts").isNotNull()
    residual = F.col("change") + rentals - returns
    return steps.groupBy("id", floor_time("ts", HOUR).alias("hour_start")).agg(
        *step_totals(),
        total(F.when(is_observed, rentals)).alias("rentals"),
        total(F.when(is_observed, returns)).alias("returns"),
        total(F.when(~is_observed, rentals + returns)).alias("unobserved_events"),
        total(F.greatest(residual, F.lit(0))).alias("bikes_added"),
        total(F.greatest(-residual, F.lit(0))).alias("bikes_removed"),
    )


def _deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Drop duplicate trips, assuming that repeated records of a trip have identical values."""
    return trips.select("trip_id", "started_at", "ended_at", *_ROUTE_KEYS).distinct()


def _to_trip_events(trips: DataFrame) -> DataFrame:
    """Explode trips into rental and return events, dropping those with a null station or time."""
    events = F.array(
        named_struct(
            id=F.col("start_id"), ts=F.col("started_at"), is_rental=F.lit(True)
        ),
        named_struct(id=F.col("end_id"), ts=F.col("ended_at"), is_rental=F.lit(False)),
    )
    return _deduplicate_trips(trips).select(F.inline(events)).dropna()
