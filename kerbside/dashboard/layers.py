"""Map layer definitions and feature queries for the four entity types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import HOUR, Span, as_utc
from kerbside.functions.geometry import Viewport, geojson
from kerbside.functions.styling import TRAFFIC_COLOURS, Stops, band, min_max_scale
from kerbside.operators.frames import filter_trailing_window
from kerbside.operators.latest import latest_per_key, latest_n_per_group
from kerbside.session import run_concurrently
from kerbside.sources.catalog import Catalog

Tables = Catalog | Mapping[str, DataFrame]

MAP_SPAN = Span(months=7)


@dataclass(frozen=True)
class Layer:
    """A map layer: its source table, entity `key`, styling `metric` and tooltip columns.

    `position` is a SQL expression for the point or line coordinates. `label` is the display name
    column and defaults to the key. A layer without `colours` is shaded by its metric.
    """

    name: str
    table: str
    key: str
    metric: str
    tooltip: tuple[str, ...]
    position: str = "location"
    geometry_type: str = "Point"
    label: str | None = None
    colours: Stops | None = None

    def vertices(self) -> Column:
        """Return an array column of [lon, lat] vertices, with a single element for a point."""
        position = F.expr(self.position)
        return F.array(position) if self.geometry_type == "Point" else position

    def located(self, df: DataFrame) -> DataFrame:
        """Add `coordinates`, GeoJSON `geometry`, and the first vertex as `lon` and `lat`."""
        first_vertex = F.get(self.vertices(), 0)
        return df.withColumns(
            {
                "lon": F.get(first_vertex, 0),
                "lat": F.get(first_vertex, 1),
                "coordinates": self.vertices(),
                "geometry": geojson(self.geometry_type, F.expr(self.position)),
            }
        )

    def styled(self, df: DataFrame) -> DataFrame:
        """Add `label` and populate either `colour` or `shade` (the metric min-max scaled over `df`)."""
        metric = F.col(self.metric)
        colour = F.lit(None).cast("string")
        shade = F.lit(None).cast("double")
        if self.colours:
            colour = band(metric, self.colours)
        else:
            bounds = df.agg(F.array(F.min(metric), F.max(metric))).scalar()
            shade = min_max_scale(metric, bounds[0], bounds[1])
        label = F.col(self.label or self.key)
        return df.withColumns({"label": label, "colour": colour, "shade": shade})

    def readings(self, df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select the common layer schema (entity, seq, ts, metric) plus `extra_cols`."""
        entity = F.col(self.key).cast("string").alias("entity")
        return df.select(
            entity, "seq", "ts", F.col(self.metric).alias("metric"), *extra_cols
        )

    def features(
        self,
        df: DataFrame,
        as_of: datetime,
        span: Span = MAP_SPAN,
        viewport: Viewport | None = None,
        latest_only: bool = True,
    ) -> DataFrame:
        """Return the rows to render, with geometry: the latest per entity if `latest_only`, else all.

        The time range and viewport filters apply first, so an entity that has left the viewport
        is shown at its last position inside it.
        """
        df = filter_trailing_window(df, as_of, span)
        if viewport is not None:
            position = F.expr(self.position)
            if self.geometry_type == "Point":
                df = df.filter(viewport.contains(position[0], position[1]))
            else:
                df = df.filter(viewport.touches(position))
        if not latest_only:
            return self.located(df)
        if as_utc(as_of) - span.start(as_of) > HOUR:
            return self.located(latest_per_key(df, self.key))
        return self.located(
            latest_n_per_group(df.filter(F.col(self.key).isNotNull()), [self.key])
        )


STATIONS = Layer(
    "stations",
    "station_status",
    key="id",
    metric="free_bikes",
    tooltip=("name", "empty_slots", "free_bikes"),
    position="array(longitude, latitude)",
    label="name",
)
TRAFFIC = Layer(
    "traffic",
    "traffic_status",
    key="idtramo",
    metric="estado",
    tooltip=("denominacion", "estado", "modified"),
    position="location.coordinates",
    geometry_type="LineString",
    label="denominacion",
    colours=TRAFFIC_COLOURS,
)
COUNTERS = Layer(
    "counters",
    "counter_readings",
    key="punto_medida",
    metric="intensidad",
    tooltip=("intensidad", "modified"),
)
PARKING = Layer(
    "parking", "parking_status", key="id", metric="plazas", tooltip=("plazas",)
)

# Listed in rendering order. Parking is hidden by default.
ALL_LAYERS = (STATIONS, TRAFFIC, COUNTERS, PARKING)
VISIBLE_LAYERS = (STATIONS, TRAFFIC, COUNTERS)


def layer_features(
    tables: Tables, layers: Iterable[Layer], as_of: datetime, **options
) -> dict[Layer, DataFrame]:
    """Call `Layer.features` for each layer, running their initial scans concurrently."""
    sources = {layer: tables[layer.table] for layer in layers}
    if not sources:
        return {}
    spark = next(iter(sources.values())).sparkSession
    tasks = [
        partial(layer.features, df, as_of, **options) for layer, df in sources.items()
    ]
    return dict(zip(sources, run_concurrently(spark, tasks)))
