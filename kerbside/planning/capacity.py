"""Capacity planning: dock shortages, unmet demand and gaps in station coverage."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.analytics.readings import (
    working_docks,
    filter_in_service,
    filter_valid_flows,
    filter_fault_free,
)
from kerbside.analytics.stations import MAX_GAP
from kerbside.dashboard.layers import COUNTERS, STATIONS
from kerbside.functions.clock import (
    HOUR,
    POLL_INTERVAL,
    floor_time,
    seconds_between,
    utc_date,
    utc_hour,
)
from kerbside.functions.geodesy import METRES_PER_DEGREE, great_circle_m
from kerbside.operators.frames import total
from kerbside.operators.latest import latest_per_key, latest_per_interval
from kerbside.operators.ranking import rank_all, top_per_group
from kerbside.operators.spatial import (
    LOCATION_COLUMNS,
    with_other_prefix,
    to_millimetres,
    pairs_within,
    tile,
)
from kerbside.session import broadcast_if_small, materialize

# Weight, in hours, of a station's overall rate when smoothing its rate for one hour of day.
_PRIOR_HOURS = 0.5
# Counter activity is clamped to this range to limit the effect of dropouts and spikes.
_ACTIVITY_RANGE = (0.25, 4.0)


def rank_by_dock_shortage(history: DataFrame) -> DataFrame:
    """Rank all stations by how often they were full, counting one sample per poll interval."""
    full_samples = F.col("full_samples")
    station_stats = (
        _sample_per_poll_interval(filter_in_service(history))
        .groupBy("id", utc_date("ts").alias("obs_date"))
        .agg(
            F.max_by(working_docks(), "ts").alias("docks"),
            F.count("*").alias("samples"),
            F.count_if(F.col("empty_slots") == 0).alias("full_samples"),
        )
        .groupBy("id")
        .agg(
            F.max_by("docks", "obs_date").alias("docks"),
            F.sum("samples").alias("samples"),
            F.sum(full_samples).alias("full_samples"),
            F.count_if(full_samples > 0).alias("full_days"),
        )
        .withColumn("full_share", full_samples / F.col("samples"))
    )
    ranked = rank_all(
        station_stats, [F.desc("full_samples"), F.desc("full_days"), "id"]
    )
    return ranked.select("id", "place", *station_stats.columns[1:])


def select_new_sites(
    stations: DataFrame, racks: DataFrame, max_sites: int = 10, radius_m: float = 300.0
) -> DataFrame:
    """Greedily select sites that cover the most parking not covered by a station or earlier site.

    All locations are scored once. Each iteration then runs one aggregation over the nearby pairs of
    the viable candidates and collects a single row.
    """
    locations = (
        racks.filter(F.col("plazas") > 0)
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("racks"),
            F.sum("plazas").alias("spaces"),
        )
    )
    locations = materialize(locations)
    served = pairs_within(
        locations,
        with_other_prefix(stations.select(*LOCATION_COLUMNS).distinct()),
        radius_m,
    )
    unserved = materialize(locations.join(served.select("id"), "id", "left_anti"))
    pairs = pairs_within(unserved, with_other_prefix(unserved), radius_m)
    pairs = materialize(
        pairs_within(
            _prune_candidate_sites(pairs, max_sites, radius_m),
            with_other_prefix(unserved),
            radius_m,
        )
    )
    both_uncovered = ~_is_covered("lon", "lat", radius_m) & ~_is_covered(
        "other_lon", "other_lat", radius_m
    )
    site_tables, site_coords = [], []
    for site_number in range(1, max_sites + 1):
        best_site = (
            pairs.withColumn("sites", F.lit(site_coords).cast("array<array<double>>"))
            .filter(both_uncovered)
            .groupBy(F.col("id").alias("rack_id"), *LOCATION_COLUMNS)
            .agg(
                F.sum("other_racks").alias("racks_covered"),
                F.sum("other_spaces").alias("spaces_covered"),
            )
            .orderBy(F.desc("spaces_covered"), "rack_id")
            .limit(1)
        )
        site_tables.append(
            best_site.select(F.lit(site_number).alias("pick"), "*").toArrow()
        )
        if not site_tables[-1]:
            break
        site_coords.append(
            [site_tables[-1][axis][0].as_py() for axis in LOCATION_COLUMNS]
        )
    return racks.sparkSession.createDataFrame(pa.concat_tables(site_tables))


def _prune_candidate_sites(
    pairs: DataFrame, max_sites: int, radius_m: float
) -> DataFrame:
    """Keep the locations whose initial score is high enough to be among the `max_sites` selected.

    Scores never increase, and each selection lowers them in at most eight tiles. Before the last
    selection, one of the top `8 * max_sites - 7` tiles is therefore unaffected, so no location with
    a lower score can be selected.
    """
    scores = materialize(
        pairs.groupBy("id", *LOCATION_COLUMNS).agg(F.sum("other_spaces").alias("score"))
    )
    required_tiles = 8 * max_sites - 7
    score_threshold = (
        scores.groupBy(tile("lon", "lat", 5 * radius_m))
        .agg(F.max("score").alias("best"))
        .orderBy(F.desc("best"))
        .limit(required_tiles)
        .agg(F.when(F.count("*") == required_tiles, F.min("best")).otherwise(0))
    )
    return scores.filter(F.col("score") >= score_threshold.scalar())


def _is_covered(lon: str, lat: str, radius_m: float) -> Column:
    """Check whether any of `sites` is within `radius_m`; a latitude prefilter rules out most."""

    def is_within_radius(site: Column) -> Column:
        in_latitude_band = (
            F.abs(site[1] - F.col(lat)) <= 2 * radius_m / METRES_PER_DEGREE
        )
        return in_latitude_band & (
            great_circle_m(site[0], site[1], lon, lat) <= radius_m
        )

    return F.exists("sites", is_within_radius)


def compute_unmet_demand(
    history: DataFrame, counters: DataFrame, radius_m: float = 1000.0
) -> DataFrame:
    """Estimate the rentals each station lost while empty and the returns it lost while full.

    Demand is unobserved whenever it cannot be served. Its rate is therefore estimated, per station
    and hour of day, from the time the station was available, and applied to the remaining time. All
    time is weighted by activity at the nearest bike counter, so an outage on a quiet day counts for
    less. `extra_bikes` and `extra_docks` are the average daily losses.
    """
    readings = filter_fault_free(history)
    sum_columns = [
        "covered_seconds",
        "empty_seconds",
        "full_seconds",
        "bikes_taken",
        "bikes_returned",
    ]
    activity = F.coalesce("activity", F.lit(1.0))

    def sum_weighted_hours(seconds_col: str) -> Column:
        return F.sum(F.col(seconds_col) * activity) / 3600

    hourly_stats = (
        _aggregate_hourly_service(readings)
        .join(
            broadcast_if_small(_find_nearest_counters(readings, counters, radius_m)),
            "id",
            "left",
        )
        .join(
            _compute_counter_activity(counters), ["punto_medida", "hour_start"], "left"
        )
        .groupBy("id", utc_hour("hour_start"))
        .agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            F.count("*").alias("days"),
            sum_weighted_hours("covered_seconds").alias("exposure"),
            sum_weighted_hours("empty_seconds").alias("without_bikes"),
            sum_weighted_hours("full_seconds").alias("without_docks"),
        )
        .withColumn(
            "lost_rentals", _expected_lost_trips("bikes_taken", "without_bikes")
        )
        .withColumn(
            "lost_returns", _expected_lost_trips("bikes_returned", "without_docks")
        )
    )
    return hourly_stats.groupBy("id").agg(
        (F.sum("covered_seconds") / 3600).alias("observed_hours"),
        (F.sum("empty_seconds") / 3600).alias("empty_hours"),
        (F.sum("full_seconds") / 3600).alias("full_hours"),
        F.sum("bikes_taken").alias("rentals"),
        F.sum("bikes_returned").alias("returns"),
        F.sum("lost_rentals").alias("lost_rentals"),
        F.sum("lost_returns").alias("lost_returns"),
        F.rint(F.sum(F.try_divide("lost_rentals", "days")))
        .cast("long")
        .alias("extra_bikes"),
        F.rint(F.sum(F.try_divide("lost_returns", "days")))
        .cast("long")
        .alias("extra_docks"),
    )


def _sample_per_poll_interval(history: DataFrame) -> DataFrame:
    """Keep the latest row per station and poll interval, so bursts and duplicates add no weight."""
    return latest_per_interval(
        history, "id", POLL_INTERVAL, "polled_at", ["free_bikes", "empty_slots"]
    )


def _aggregate_hourly_service(history: DataFrame) -> DataFrame:
    """Sum observed time and trips per station and hour, excluding sample gaps above `MAX_GAP`."""
    window = Window.partitionBy("id").orderBy("ts")
    bikes = F.col("free_bikes")
    seconds = F.col("seconds")
    change = F.col("change")
    delta_columns = {
        "seconds": seconds_between("ts", F.lead("ts").over(window)),
        "change": F.lead(bikes).over(window) - bikes,
    }
    return (
        _sample_per_poll_interval(history)
        .withColumns(delta_columns)
        .filter(seconds <= MAX_GAP.total_seconds())
        .groupBy("id", floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            F.sum(seconds).alias("covered_seconds"),
            total(F.when(bikes == 0, seconds)).alias("empty_seconds"),
            total(F.when(F.col("empty_slots") == 0, seconds)).alias("full_seconds"),
            F.sum(F.greatest(-change, F.lit(0))).alias("bikes_taken"),
            F.sum(F.greatest(change, F.lit(0))).alias("bikes_returned"),
        )
    )


def _expected_lost_trips(trips_col: str, outage_hours_col: str) -> Column:
    """Estimate trips lost during outages; an hour of day with no availability uses the prior rate."""
    station_window = Window.partitionBy("id")
    available_hours = F.greatest(
        F.col("exposure") - F.col(outage_hours_col), F.lit(0.0)
    )
    prior_rate = F.sum(trips_col).over(station_window) / (
        F.sum(available_hours).over(station_window) + _PRIOR_HOURS
    )
    return (
        F.col(outage_hours_col)
        * (F.col(trips_col) + _PRIOR_HOURS * prior_rate)
        / (available_hours + _PRIOR_HOURS)
    )


def _find_nearest_counters(
    history: DataFrame, counters: DataFrame, radius_m: float
) -> DataFrame:
    stations = materialize(
        STATIONS.located(latest_per_key(history, "id")).select("id", *LOCATION_COLUMNS)
    )
    sensors = COUNTERS.located(latest_per_key(counters, "punto_medida"))
    sensors = sensors.groupBy(*LOCATION_COLUMNS).agg(F.min("punto_medida").alias("id"))
    pairs = pairs_within(
        stations.select(*LOCATION_COLUMNS).distinct(),
        with_other_prefix(sensors),
        radius_m,
    )
    nearest = top_per_group(pairs, LOCATION_COLUMNS, [to_millimetres(), "other_id"], 1)
    return stations.join(nearest, LOCATION_COLUMNS).select(
        "id", F.col("other_id").alias("punto_medida")
    )


def _compute_counter_activity(counters: DataFrame) -> DataFrame:
    """Return each counter's hourly flow relative to its mean flow for that hour of day."""
    mean_flow = F.avg("flow").over(
        Window.partitionBy("punto_medida", utc_hour("hour_start"))
    )
    min_activity, max_activity = map(F.lit, _ACTIVITY_RANGE)
    activity = F.least(
        F.greatest((F.col("flow") + 1) / (mean_flow + 1), min_activity), max_activity
    )
    return (
        filter_valid_flows(counters)
        .groupBy("punto_medida", floor_time("ts", HOUR).alias("hour_start"))
        .agg(F.avg("intensidad").alias("flow"))
        .select("punto_medida", "hour_start", activity.alias("activity"))
    )
