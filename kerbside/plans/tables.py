"""Plans that profile, convert, export and union tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.dashboard import layers
from kerbside.dashboard.maps import distinct_positions
from kerbside.feeds.builtin import CITY_ZONE, FEED_TOPICS
from kerbside.feeds.decoding import Field
from kerbside.feeds.positions import grid_points, line_vertices
from kerbside.feeds.profiling import field_quality, infer_fields
from kerbside.functions.conversions import to_double, to_instant, to_long
from kerbside.functions.geodesy import UtmZone
from kerbside.operators.frames import union_with_label
from kerbside.session import ensure_parallelism
from kerbside.sources.catalog import Catalog
from kerbside.sources.documents import with_store_encodings, write_documents
from kerbside.sources.warehouse import Warehouse

# Fields that each feed sends as strings and that are cast during ingestion.
_CONVERTED_FIELDS = {
    "counters": (
        Field("intensidad", convert=to_long),
        Field("xcoord", convert=to_double),
        Field("ycoord", convert=to_double),
        Field("modified", convert=to_instant),
    ),
    "traffic": (
        Field("idtramo", convert=to_long),
        Field("estado", convert=to_long),
        Field("modified", convert=to_instant),
    ),
    "parking": (Field("properties.plazas", convert=to_long),),
}


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema from its payloads, reporting schema drift and type conflicts.

    Returns one row per feed and dotted field path. `conflicts` counts values whose type differs
    from `usual_type`, and `column_type` is a common type that fits all values.
    """
    return infer_fields(
        union_with_label(_read_feed_messages(spark, data_dir), "feed"), "feed"
    )


def feed_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null, blank, convertible and invalid values for each converted field.

    Helps identify the field responsible for an increase in quarantined messages. Malformed
    payloads are excluded.
    """
    messages = _read_feed_messages(spark, data_dir)
    counts = {
        feed: field_quality(messages[feed], f) for feed, f in _CONVERTED_FIELDS.items()
    }
    return union_with_label(counts, "feed")


def reproject_points(
    spark: SparkSession,
    data_dir: str,
    zones: Sequence[UtmZone] = (CITY_ZONE, UtmZone(19, northern=False)),
) -> DataFrame:
    """Reproject parking coordinates to longitude and latitude using each UTM zone in `zones`.

    Returns one row per message and zone. Rows with out-of-range coordinates are kept, with null
    longitude and latitude.
    """
    return grid_points(
        ensure_parallelism(Catalog(spark, data_dir)["parking_messages"]), zones
    )


def reproject_lines(
    spark: SparkSession, data_dir: str, zone: UtmZone = CITY_ZONE
) -> DataFrame:
    """Reproject road vertices to longitude and latitude, with their distance along the line.

    Returns one row per message and vertex. `along_m` is measured in UTM coordinates.
    """
    return line_vertices(
        ensure_parallelism(Catalog(spark, data_dir)["traffic_messages"]), zone
    )


def normalize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct positions reported by each station, counter and rack.

    An entity with multiple rows has either moved or temporarily reported an incorrect position.
    """
    catalog = Catalog(spark, data_dir)
    positions = {
        layer.name: distinct_positions(catalog[layer.table], layer.key)
        for layer in (layers.STATIONS, layers.COUNTERS, layers.PARKING)
    }
    return union_with_label(positions, "layer")


def export_point_encodings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export counters and racks as JSON documents partitioned by layer, and read them back.

    Each document encodes its position as both a `latitude,longitude` string and a
    [longitude, latitude] array. Timestamps use a fixed UTC+1 offset.
    """
    catalog = Catalog(spark, data_dir)
    encoded = {
        layer.name: with_store_encodings(
            layer.readings(ensure_parallelism(catalog[layer.table]), "location")
        )
        for layer in (layers.COUNTERS, layers.PARKING)
    }
    export_df = union_with_label(encoded, "layer").select(
        "layer", "seq", "entity", "ts_text", "point_text", "point_array"
    )
    path = Warehouse(spark, root).output("point_documents").path
    write_documents(export_df, path, folder_by=["layer"], compress=False)
    return spark.read.schema(export_df.schema).json(path).select(*export_df.columns)


def station_family_union(
    spark: SparkSession, data_dir: str, pattern: str = "station_status*"
) -> DataFrame:
    """Union all tables matching `pattern`, across the legacy and current station schemas.

    Rows are not filtered or deduplicated; `table_name` identifies each row's source table.
    """
    return Catalog(spark, data_dir).family(pattern)


def _read_feed_messages(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    catalog = Catalog(spark, data_dir)
    return {
        feed.name: ensure_parallelism(catalog[topic])
        for feed, topic in FEED_TOPICS.items()
    }
