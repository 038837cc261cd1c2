"""Plans for the map and its layers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.dashboard import layers, maps
from kerbside.dashboard.board import LEGACY_BOARD
from kerbside.dashboard.layers import (
    COUNTERS,
    PARKING,
    STATIONS,
    TRAFFIC,
    Layer,
    layer_features,
)
from kerbside.functions.clock import DAY
from kerbside.functions.geometry import Viewport
from kerbside.functions.styling import TRAFFIC_COLOURS, band
from kerbside.operators.frames import union_with_label
from kerbside.plans.defaults import CITY_VIEW, REPORT_TIME
from kerbside.sources.catalog import Catalog


def latest_station_status(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the latest observation for each station."""
    return _latest_layer_features(spark, data_dir, STATIONS, as_of).select(
        "id", "seq", "ts", "name", "empty_slots", "free_bikes", "lon", "lat"
    )


def latest_traffic_status(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the latest traffic state and colour for each road segment."""
    colour = band(F.col("estado"), TRAFFIC_COLOURS).alias("colour")
    return _latest_layer_features(spark, data_dir, TRAFFIC, as_of).select(
        "idtramo",
        "seq",
        "ts",
        "modified",
        "denominacion",
        "estado",
        colour,
        "coordinates",
    )


def latest_bike_intensity(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the latest bike flow for each counter."""
    return _latest_layer_features(spark, data_dir, COUNTERS, as_of).select(
        "punto_medida", "seq", "ts", "modified", "intensidad", "lon", "lat"
    )


def latest_parking(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the latest record for each bike rack."""
    racks = _latest_layer_features(spark, data_dir, PARKING, as_of)
    return racks.select("id", "seq", "ts", "plazas", "lon", "lat")


def map_raw_layers(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return all station and traffic observations from the last nine minutes, with tooltips."""
    catalog = Catalog(spark, data_dir)
    lookback = LEGACY_BOARD.span
    features = layer_features(
        catalog, (STATIONS, TRAFFIC), as_of, span=lookback, latest_only=False
    )
    layer_dfs = {
        layer.name: df.select("seq", "ts", *layer.tooltip, "coordinates")
        for layer, df in features.items()
    }
    label = F.coalesce("name", "denominacion").alias("label")
    detail_cols = ["empty_slots", "free_bikes", "estado", "modified", "coordinates"]
    return union_with_label(layer_dfs, "layer").select(
        "layer", "seq", "ts", label, *detail_cols
    )


def map_overlay(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    visible: Sequence[Layer] = layers.VISIBLE_LAYERS,
) -> DataFrame:
    """Union the `visible` layers into one feature set with GeoJSON geometry."""
    return maps.overlay(layer_features(Catalog(spark, data_dir), visible, as_of))


def map_colour_scale(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Scale each station's bike count and each counter's flow to its layer's colour ramp."""
    return maps.colour_scale(
        layer_features(Catalog(spark, data_dir), (STATIONS, COUNTERS), as_of)
    )


def map_viewport(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    viewport: Viewport | None = CITY_VIEW,
) -> DataFrame:
    """Filter all four layers to the viewport's bounding box."""
    catalog = Catalog(spark, data_dir)
    return maps.readings(
        layer_features(catalog, layers.ALL_LAYERS, as_of, viewport=viewport)
    )


def map_time_lapse(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return hourly snapshots of the station map for the last day.

    If a station stops reporting, its last record is forward-filled and flagged `is_stale` after
    seven minutes.
    """
    return maps.time_lapse(Catalog(spark, data_dir)[STATIONS.table], as_of - DAY, as_of)


def map_grid_heat(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Aggregate current station availability by map tile at several zoom levels."""
    return maps.grid_heat(_latest_layer_features(spark, data_dir, STATIONS, as_of))


def _latest_layer_features(
    spark: SparkSession, data_dir: str, layer: Layer, as_of: datetime
) -> DataFrame:
    return layer.features(Catalog(spark, data_dir)[layer.table], as_of)
