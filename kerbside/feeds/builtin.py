"""Built-in city feeds: bike-share stations, bike counters, bike parking and road traffic."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.feeds.decoding import (
    Feed,
    Field,
    ingest_time,
    read_fields,
    select_validation_result,
)
from kerbside.functions.conversions import (
    blank_to_zero,
    to_double,
    to_instant,
    to_long,
    to_vertices,
)
from kerbside.functions.geodesy import UtmZone, on_utm_grid
from kerbside.functions.geometry import linestring, point_to_text
from kerbside.operators.frames import named_struct
from kerbside.operators.reprojection import (
    with_reprojected_line,
    with_reprojected_point,
)

CITY_ZONE = UtmZone(30)


def count_or_blank(text: Column) -> Column:
    """Parse an integer from a sensor that encodes 0 as an empty string."""
    return to_long(blank_to_zero(text))


def to_grid_point(numbers: Column) -> Column:
    """Convert an array's first two elements to an (easting, northing) struct, or null if either is missing."""
    easting = F.get(numbers, 0)
    northing = F.get(numbers, 1)
    utm_point = named_struct(easting=easting, northing=northing)
    return F.when(easting.isNotNull() & northing.isNotNull(), utm_point)


STATION_FIELDS = (
    Field("id", "string"),
    Field("name", "string"),
    Field("timestamp", "string", to_instant),
    Field("empty_slots", "long"),
    Field("free_bikes", "long"),
    Field("latitude", "double", nullable=False),
    Field("longitude", "double", nullable=False),
    Field("extra.uid", "long"),
    Field("extra.address", "string"),
    Field("extra.banking", "boolean"),
    Field("extra.bonus", "boolean"),
    Field("extra.status", "string"),
)
COUNTER_FIELDS = (
    Field("punto_medida"),
    Field("modified", "string", to_instant),
    Field("intensidad", convert=count_or_blank, nullable=False),
    Field("angulo"),
    Field("xcoord", nullable=False),
    Field("ycoord", nullable=False),
)
PARKING_FIELDS = (
    Field("properties.id"),
    Field("properties.plazas", convert=to_long, nullable=False),
    Field("properties.tipo"),
    Field("geometry.coordinates", "array<double>", to_grid_point, nullable=False),
)
TRAFFIC_FIELDS = (
    Field("idtramo", convert=count_or_blank, nullable=False),
    Field("denominacion"),
    Field("modified", "string", to_instant),
    Field("estado", convert=count_or_blank, nullable=False),
    Field("coordinates", "string", to_vertices, nullable=False),
)


def decode_stations(messages: DataFrame, source_time: bool = False) -> DataFrame:
    """Decode station messages.

    By default, `ts` is the ingestion time and `modified` is the source's event time. With
    `source_time`, `ts` is the event time instead.
    """
    lon = F.col("longitude")
    lat = F.col("latitude")
    event_time = F.col("timestamp")
    time_cols = (
        [event_time.alias("ts")]
        if source_time
        else [ingest_time(), event_time.alias("modified")]
    )
    passthrough_cols = [
        field.name for field in STATION_FIELDS if field.name != "timestamp"
    ]
    return select_validation_result(
        read_fields(messages, STATION_FIELDS),
        [*time_cols, *passthrough_cols, point_to_text(lon, lat).alias("location")],
        valid=(F.abs(lat) <= 90) & (F.abs(lon) <= 180),
    )


def decode_counters(messages: DataFrame, zone: UtmZone = CITY_ZONE) -> DataFrame:
    """Decode counter messages. This feed swaps the axes: `ycoord` is easting and `xcoord` is northing."""
    utm_point = named_struct(
        easting=to_double(F.col("ycoord")), northing=to_double(F.col("xcoord"))
    )
    return select_validation_result(
        with_reprojected_point(
            read_fields(messages, COUNTER_FIELDS), "location", utm_point, zone
        ),
        [ingest_time(), *[field.name for field in COUNTER_FIELDS], "location"],
        valid=F.col("location").isNotNull(),
    )


def decode_parking(messages: DataFrame, zone: UtmZone = CITY_ZONE) -> DataFrame:
    """Decode parking messages, flattening each GeoJSON feature into a row."""
    return select_validation_result(
        with_reprojected_point(
            read_fields(messages, PARKING_FIELDS),
            "location",
            F.col("coordinates"),
            zone,
        ),
        [ingest_time(), "id", "plazas", "tipo", "location"],
        valid=F.col("location").isNotNull(),
    )


def decode_traffic(messages: DataFrame, zone: UtmZone = CITY_ZONE) -> DataFrame:
    """Decode traffic messages into road segments, each with a LineString of at least two vertices."""
    vertices = F.col("coordinates")
    location = linestring(F.col("line")).alias("location")
    return select_validation_result(
        with_reprojected_line(
            read_fields(messages, TRAFFIC_FIELDS), "line", vertices, zone
        ),
        [ingest_time(), "modified", "idtramo", "denominacion", "estado", location],
        valid=(F.size(vertices) >= 2) & F.forall(vertices, on_utm_grid),
    )


# Regex (pattern, replacement) pairs that repair known formatting errors in the source data.
_QUOTED_NUMBER = (
    r'("(?:free_bikes|empty_slots|uid|latitude|longitude)": *)"(-?[0-9.]+)"',
    "$1$2",
)
_DECIMAL_COMMA = (r'("[xy]coord": *"[0-9]{6,7}),([0-9]+")', "$1.$2")
_QUOTED_POINT = (r'("coordinates": *\[)"([0-9.]+)", *"([0-9.]+)"', "$1$2,$3")
_NORTHING_FIRST = (
    r'("coordinates": *\[)([0-9]{7}\b[0-9.]*), *([0-9]{6}\b[0-9.]*)',
    "$1$3,$2",
)

STATIONS = Feed(
    "stations",
    "station_status",
    decode_stations,
    key="id",
    metric="free_bikes",
    mends=(_QUOTED_NUMBER,),
)
STATIONS_SOURCE_TIME = replace(
    STATIONS,
    name="stations_source_time",
    table="station_status_v1",
    decode=partial(decode_stations, source_time=True),
)
COUNTERS = Feed(
    "counters",
    "counter_readings",
    decode_counters,
    key="punto_medida",
    metric="intensidad",
    mends=(_DECIMAL_COMMA,),
)
PARKING = Feed(
    "parking",
    "parking_status",
    decode_parking,
    key="id",
    metric="plazas",
    mends=(_QUOTED_POINT, _NORTHING_FIRST),
)
TRAFFIC = Feed(
    "traffic", "traffic_status", decode_traffic, key="idtramo", metric="estado"
)

# Source topic for each of the four feeds.
FEED_TOPICS = {
    STATIONS: "station_messages",
    COUNTERS: "counter_messages",
    PARKING: "parking_messages",
    TRAFFIC: "traffic_messages",
}
