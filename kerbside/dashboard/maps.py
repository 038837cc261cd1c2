"""Map datasets built from layer features: overlays, colour scales, time-lapse frames and tiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.dashboard.layers import ALL_LAYERS, MAP_SPAN, Layer
from kerbside.dashboard.panels import AVERAGE_RANGE
from kerbside.functions.clock import HOUR, Span, as_utc, micros, shift
from kerbside.functions.geometry import MERCATOR_LIMIT, mercator_tile
from kerbside.functions.styling import min_max_scale
from kerbside.operators.frames import between, named_struct, union_with_label, total
from kerbside.operators.latest import latest_per_key, latest_n_per_group
from kerbside.session import materialize
from kerbside.sources.documents import parse_point

Features = Mapping[Layer, DataFrame]


def readings(features: Features) -> DataFrame:
    """Union the features of several layers into (layer, entity, seq, ts, metric) rows."""
    return union_with_label(
        {layer.name: layer.readings(df) for layer, df in features.items()}, "layer"
    )


def overlay(features: Features) -> DataFrame:
    """Union the given layers into one feature set with GeoJSON geometry and rendering order."""
    layer_order = [layer.name for layer in ALL_LAYERS]
    layer_dfs = {
        layer.name: layer.readings(
            df,
            F.lit(layer_order.index(layer.name) + 1).alias("layer_order"),
            F.lit(layer.geometry_type).alias("geometry_type"),
            F.size("coordinates").alias("vertices"),
            "geometry",
            "lon",
            "lat",
        )
        for layer, df in features.items()
    }
    geometry_cols = ["geometry_type", "geometry", "vertices", "lon", "lat"]
    return union_with_label(layer_dfs, "layer").select(
        "layer", "entity", "layer_order", "ts", "metric", *geometry_cols
    )


def colour_scale(features: Features) -> DataFrame:
    """Compute each entity's `shade` by min-max scaling its metric within its layer."""
    metrics_df = materialize(readings(features).select("layer", "entity", "metric"))
    bounds_df = metrics_df.groupBy("layer").agg(
        F.min("metric").alias("lo"), F.max("metric").alias("hi")
    )
    shade = min_max_scale(F.col("metric"), F.col("lo"), F.col("hi"))
    return metrics_df.join(F.broadcast(bounds_df), "layer").withColumn("shade", shade)


def time_lapse(
    stations: DataFrame,
    start: datetime,
    end: datetime,
    step: timedelta = HOUR,
    span: Span = MAP_SPAN,
) -> DataFrame:
    """Return a snapshot of the station layer at each frame from `start` to `end`.

    History up to the first frame is reduced to the latest row per station, and later history to the
    latest row per station and frame. Each row is then forward-filled until the station's next update.
    """
    start = as_utc(start)
    frame_times = [start + i * step for i in range((as_utc(end) - start) // step + 1)]
    valid_df = stations.filter(F.col("id").isNotNull())
    elapsed = F.unix_micros("ts") - F.unix_micros(F.lit(start))
    initial_df = latest_per_key(
        between(valid_df, min(map(span.start, frame_times)), start), "id"
    )
    updates_df = between(valid_df, start, frame_times[-1]).filter(elapsed > 0)
    updates_df = latest_n_per_group(
        updates_df.withColumn("frame", F.ceil(elapsed / micros(step))), ["id", "frame"]
    )
    next_update_frame = F.lead("frame", 1, len(frame_times)).over(
        Window.partitionBy("id").orderBy("frame")
    )
    frame_bounds = F.array(
        *[
            named_struct(frame_at=F.lit(ts), since=F.lit(span.start(ts)))
            for ts in frame_times
        ]
    )
    return (
        updates_df.unionByName(initial_df.withColumn("frame", F.lit(0)))
        .withColumn("frames", next_update_frame - F.col("frame"))
        .select(
            "*", F.inline(F.slice(frame_bounds, F.col("frame") + 1, F.col("frames")))
        )
        .filter(F.col("ts") >= F.col("since"))
        .withColumn("is_stale", F.col("ts") < shift("frame_at", -AVERAGE_RANGE))
        .select("frame_at", "id", "ts", "free_bikes", "empty_slots", "is_stale")
    )


def grid_heat(stations: DataFrame, zooms: Sequence[int] = range(10, 17)) -> DataFrame:
    """Aggregate station availability by zoom level and Web Mercator tile, using `lon` and `lat`."""
    max_zoom = max(zooms)
    x, y = mercator_tile(F.col("lon"), F.col("lat"), max_zoom)
    tiles = [
        named_struct(
            zoom=F.lit(zoom),
            tile_x=F.shiftright("x", max_zoom - zoom),
            tile_y=F.shiftright("y", max_zoom - zoom),
        )
        for zoom in zooms
    ]
    return (
        stations.filter(F.abs("lat") <= MERCATOR_LIMIT)
        .withColumns({"x": x, "y": y})
        .select("*", F.inline(F.array(*tiles)))
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.count("*").alias("stations"),
            total("free_bikes").alias("free_bikes"),
            total("empty_slots").alias("empty_slots"),
            F.count_if(F.col("free_bikes") == 0).alias("empty_stations"),
        )
    )


def distinct_positions(df: DataFrame, key: str) -> DataFrame:
    """Return each entity's distinct positions, parsed from `location` in either point encoding.

    Rows are pre-aggregated by entity and raw location, so each location is parsed once per entity.
    """
    location_stats = (
        df.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("entity"), "location")
        .agg(
            F.min("seq").alias("first_seq"),
            F.count("*").alias("observations"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    point = parse_point(location_stats, "location")
    return (
        location_stats.groupBy("entity", point[0].alias("lon"), point[1].alias("lat"))
        .agg(
            F.min(F.when(point.isNotNull(), F.col("first_seq"))).alias("first_seq"),
            F.sum("observations").alias("observations"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .filter(F.col("first_seq").isNotNull())
        .select(
            "first_seq", "entity", "lon", "lat", "observations", "first_ts", "last_ts"
        )
    )
