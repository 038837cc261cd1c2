"""Plans that read tables as streams and return the written output.

Each plan processes the available data and stops, or keeps running if `every` sets a trigger
interval.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.dashboard.layers import (
    ALL_LAYERS,
    COUNTERS,
    STATIONS,
    TRAFFIC,
    VISIBLE_LAYERS,
)
from kerbside.operators.frames import union_with_label
from kerbside.sources.catalog import Catalog
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming import dashboard, delivery, monitors, panels, publishing, state
from kerbside.streaming.runner import await_results


def stream_gauge_totals(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Compute both gauge totals and their colour bands per five-minute window.

    Late rows update the window that contains their timestamp.
    """
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse(spark, root)
    stations = warehouse.follow(catalog, STATIONS.table, "gauge_totals")
    return panels.start_gauge_totals(stations, warehouse, every).result()


def stream_trailing_averages(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Compute seven-minute trailing averages of empty slots and free bikes at each refresh."""
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse(spark, root)
    stations = warehouse.follow(catalog, STATIONS.table, "trailing_averages")
    return panels.start_trailing_averages(stations, warehouse, every).result()


def stream_top_stations(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Compute both top-five station rankings at each refresh."""
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse(spark, root)
    stations = warehouse.follow(catalog, STATIONS.table, "top_stations")
    return panels.start_top_stations(stations, warehouse, every).result()


def stream_latest_state(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the latest record for each station, road segment, counter and rack.

    Out-of-order records are counted but do not overwrite newer state.
    """
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse(spark, root)
    streams = {
        layer: warehouse.follow(catalog, layer.table, "latest_state")
        for layer in ALL_LAYERS
    }
    return state.start_latest_state(streams, warehouse, every).result()


def stream_dashboard(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Build the full dashboard from all table versions, as of the latest station record.

    Map features include geometry, tooltip and colour. Refreshes do not rescan history.
    """
    patterns = {layer.name: f"{layer.table}*" for layer in VISIBLE_LAYERS}
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse(spark, root)
    return dashboard.start_dashboard(catalog, warehouse, patterns, every).result()


def station_state_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert new messages into the station state built from the stored history.

    The latest record per station is kept, so the merge is idempotent and order-independent.
    """
    catalog = Catalog(spark, data_dir)
    history = catalog[STATIONS.table]
    messages = catalog.stream("station_messages")
    return state.start_station_state(
        history, messages, Warehouse(spark, root), every
    ).result()


def stream_distinct_messages(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Deduplicate redelivered station messages.

    Messages with identical payloads are duplicates, regardless of how far apart they arrive.
    """
    deduped = publishing.deduplicate_payloads(
        Catalog(spark, data_dir).stream("station_messages")
    )
    relay = publishing.start_relay(
        deduped, Warehouse(spark, root), "distinct_stations", every
    )
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    return relay.result().select("payload", payload_bytes, "seq", "received_at")


def stream_empty_station_alerts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Emit an alert when a station runs out of bikes and another when it has bikes again.

    Late rows are merged into the station's history in time order and may add or retract alerts.
    """
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse(spark, root)
    stations = warehouse.follow(catalog, STATIONS.table, "empty_alerts")
    return monitors.start_empty_alerts(stations, warehouse, every).result()


def stream_silent_stations(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Detect when stations stop and resume reporting.

    Returns one row per gap longer than three poll intervals; `back_at` is null for ongoing gaps.
    """
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse(spark, root)
    stations = warehouse.follow(catalog, STATIONS.table, "station_silences")
    return monitors.start_silence_monitor(stations, warehouse, every).result()


def stream_congestion_sessions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Group each road segment's congestion readings into sessions.

    A session ends after more than 20 minutes without a congestion reading. A late row may merge
    two sessions.
    """
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse(spark, root)
    traffic = warehouse.follow(catalog, TRAFFIC.table, "congestion_sessions")
    return monitors.start_congestion_sessions(traffic, warehouse, every).result()


def stream_fan_out(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Stamp counter readings once, fan them out to a table and a log, and read both sinks back."""
    warehouse = Warehouse(spark, root)
    name = "stamped_counters"
    readings = warehouse.follow(
        Catalog(spark, data_dir), COUNTERS.table, f"fan-out-{name}"
    )
    sink_records = delivery.start_fan_out(readings, warehouse, name, every).result()
    return COUNTERS.located(sink_records).select(
        "sink",
        "seq",
        "stamp",
        "modified",
        "punto_medida",
        "intensidad",
        "angulo",
        "lon",
        "lat",
    )


def append_with_write_audit(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Copy the four tables in micro-batches and reconcile each copy with its write audit."""
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse(spark, root)
    jobs = {}
    for layer in ALL_LAYERS:
        records = warehouse.follow(catalog, layer.table, f"append-{layer.table}")
        jobs[layer.table] = delivery.start_audited_append(
            records, warehouse, layer.table, every
        )
    return union_with_label(await_results(spark, jobs), "table_name")
