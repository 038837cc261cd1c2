"""Plans that report on the full history of stations, counters, roads and feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import (
    counters,
    feed_health,
    neighbours,
    register,
    roads,
    stations,
    trips,
)
from kerbside.dashboard.board import DEFAULT_SPAN, LEGACY_BOARD, GAUGE_SPAN
from kerbside.dashboard.layers import ALL_LAYERS, COUNTERS, MAP_SPAN, STATIONS, TRAFFIC
from kerbside.functions.clock import utc_date
from kerbside.operators.frames import union_with_label
from kerbside.plans.defaults import REPORT_TIME
from kerbside.sources.catalog import Catalog
from kerbside.sources.warehouse import Warehouse


def station_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the episodes in which a station had no bikes, no free docks or neither available.

    A reporting gap of more than 15 minutes also ends an episode.
    """
    return stations.outage_episodes(Catalog(spark, data_dir)[STATIONS.table])


def station_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each station was empty or full per day.

    This measures duration, not message count: a row is valid until the next, for up to 15 minutes.
    """
    daily = stations.availability(Catalog(spark, data_dir)[STATIONS.table])
    return daily.select(
        "id", utc_date("period_start").alias("obs_date"), *daily.columns[2:]
    )


def station_hourly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike rentals and returns per station and hour.

    These are lower bounds, since a rental and a return between two polls cancel out.
    """
    return stations.hourly_flows(Catalog(spark, data_dir)[STATIONS.table])


def trip_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each station's hourly bike count changes against recorded trips.

    This reveals rentals missed by polling, and bikes added or removed without a trip.
    """
    catalog = Catalog(spark, data_dir)
    return trips.reconcile_counts(catalog["station_status"], catalog["trips"])


def trip_origin_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by origin and destination, with durations and directional imbalance."""
    catalog = Catalog(spark, data_dir)
    return trips.origin_destination(catalog["trips"], catalog["station_status"])


def station_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's typical bike count by weekday and hour.

    The mean and three exact percentiles tell dispatchers when a station tends to need a visit.
    """
    return stations.weekly_profile(Catalog(spark, data_dir)[STATIONS.table])


def station_attribute_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the history of station names, addresses, locations and card terminals."""
    versions = register.attribute_history(Catalog(spark, data_dir)[STATIONS.table])
    return Warehouse(spark, root).save("station_register", versions)


def station_regular_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample station observations to five-minute intervals, filling short gaps.

    Counts are forward-filled for up to 30 minutes and never interpolated.
    """
    return stations.resample_counts(Catalog(spark, data_dir)[STATIONS.table])


def network_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bikes, docks and empty and full stations per refresh, deduplicated by station."""
    return stations.network_availability(Catalog(spark, data_dir)[STATIONS.table])


def neighbourhood_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often no bike was available at or within walking distance of each station."""
    return neighbours.shortages(Catalog(spark, data_dir)[STATIONS.table])


def neighbour_station_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the occupancy correlation between nearby stations.

    Returns one row per pair within 500 metres with at least 12 overlapping hours. A negative
    correlation indicates that a short transfer would benefit both stations.
    """
    return neighbours.correlations(Catalog(spark, data_dir)[STATIONS.table])


def counter_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's daily mean flow and peak hour, compared with the previous day."""
    return counters.daily_peaks(Catalog(spark, data_dir)[COUNTERS.table])


def counter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that are outliers for their counter and hour.

    An outlier is more than six median absolute deviations from the median, a measure that is robust
    to the spikes themselves.
    """
    return counters.detect_anomalies(Catalog(spark, data_dir)[COUNTERS.table])


def counter_stuck_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of an hour or more in which a counter was stuck on one value."""
    return counters.find_stuck_episodes(Catalog(spark, data_dir)[COUNTERS.table])


def congested_length_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the congested length of the road network per hour."""
    return roads.congested_length(Catalog(spark, data_dir)[TRAFFIC.table])


def bike_flow_by_traffic_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bike flow at each counter when nearby roads are free-flowing and congested.

    Returns one row per counter, segment within 250 metres and traffic state. A state is valid for
    30 minutes and is `unknown` after that.
    """
    catalog = Catalog(spark, data_dir)
    return roads.flow_by_traffic_state(catalog[COUNTERS.table], catalog[TRAFFIC.table])


def trailing_range_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report each table's data coverage in each of the dashboard's trailing windows.

    Empty windows are reported with zero counts, which helps diagnose blank panels.
    """
    catalog = Catalog(spark, data_dir)
    layers = (*ALL_LAYERS, LEGACY_BOARD.map_layers[0])
    keyed_tables = {layer.table: (catalog[layer.table], layer.key) for layer in layers}
    spans = (GAUGE_SPAN, DEFAULT_SPAN, LEGACY_BOARD.span, MAP_SPAN)
    return feed_health.range_coverage(keyed_tables, as_of, spans)


def approx_reporting_entities(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct entities per feed by day, month and overall, from stored daily sketches."""
    catalog = Catalog(spark, data_dir)
    sketches = {
        layer.name: feed_health.daily_sketches(catalog[layer.table], layer.key)
        for layer in ALL_LAYERS
    }
    stored_sketches = Warehouse(spark, root).save(
        "entity_sketches", union_with_label(sketches, "layer")
    )
    return feed_health.entities_per_period(stored_sketches, "layer")


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay between event time and ingestion time, per feed and day."""
    catalog = Catalog(spark, data_dir)
    event_time_layers = (STATIONS, TRAFFIC, COUNTERS)
    return union_with_label(
        {
            layer.name: feed_health.ingestion_delays(catalog[layer.table])
            for layer in event_time_layers
        },
        "layer",
    )


def approx_flooding_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that are hot keys in a day's feed and therefore skew the dashboard totals.

    A hot key accounts for roughly 5% or more of the day's rows.
    """
    return feed_health.find_hot_keys(
        Catalog(spark, data_dir)[STATIONS.table], STATIONS.key
    )
