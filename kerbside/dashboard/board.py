"""Dashboard definitions and point-in-time evaluation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.dashboard import layers
from kerbside.dashboard.layers import Layer, Tables, layer_features
from kerbside.dashboard.panels import (
    AVERAGE_RANGE,
    GAUGE_RANGE,
    METRICS,
    averages,
    gauges,
    top_names,
)
from kerbside.functions.clock import MINUTE, Span
from kerbside.functions.geometry import Viewport
from kerbside.operators.frames import between, union_with_label
from kerbside.session import materialize, run_concurrently

GAUGE_SPAN = Span(minutes=GAUGE_RANGE // MINUTE)
DEFAULT_SPAN = Span(minutes=AVERAGE_RANGE // MINUTE)

_PANEL_NAME_TEMPLATES = ("{}_total", "{}_avg", "top_{}")
# Panel name to metric, for every panel except the map.
_PANEL_METRICS = {
    template.format(metric): metric
    for metric in METRICS
    for template in _PANEL_NAME_TEMPLATES
}

# DataFrames keyed by panel name. Each has `item` and `amount`, plus panel-specific columns.
Panels = dict[str, DataFrame]


@dataclass(frozen=True)
class Dashboard:
    """Two gauges, two averages, two top-N rankings and a map that share a default time range.

    `panel_spans` overrides the time range per panel; the `map` key applies to all map layers.
    """

    span: Span = DEFAULT_SPAN
    panel_spans: Mapping[str, Span] = field(default_factory=dict)
    station_table: str = layers.STATIONS.table
    map_layers: tuple[Layer, ...] = layers.VISIBLE_LAYERS
    latest_only: bool = True

    def __post_init__(self) -> None:
        if unknown_panels := set(self.panel_spans) - {*_PANEL_METRICS, "map"}:
            raise ValueError(f"no such panels: {sorted(unknown_panels)}")

    def evaluate(
        self,
        tables: Tables,
        as_of: datetime | None = None,
        where: Column | str | None = None,
        viewport: Viewport | None = None,
    ) -> Panels:
        """Evaluate every panel at `as_of`, which defaults to the current time.

        The `where` filter is applied first, to each table that has the columns it references.
        """
        as_of = as_of or datetime.now(timezone.utc)
        table_names = {self.station_table, *(layer.table for layer in self.map_layers)}
        tables = _filter_tables({name: tables[name] for name in table_names}, where)
        tasks = [
            partial(self._figures, tables[self.station_table], as_of),
            partial(self._map, tables, as_of, viewport),
        ]
        station_panels, map_panels = run_concurrently(
            tables[self.station_table].sparkSession, tasks
        )
        return station_panels | map_panels

    def figures_from(self, as_of: datetime) -> datetime:
        """Return the earliest start time across all panels except the map."""
        return min(
            self.panel_spans.get(panel, self.span).start(as_of)
            for panel in _PANEL_METRICS
        )

    def _figures(self, stations: DataFrame, as_of: datetime) -> Panels:
        """Build the six station panels in one scan, aggregating by name over each panel's time range."""
        agg_exprs = []
        for panel, metric in _PANEL_METRICS.items():
            in_range = F.col("ts") >= self.panel_spans.get(panel, self.span).start(
                as_of
            )
            value = F.when(in_range, F.col(metric))
            agg_exprs += [
                F.sum(value).alias(panel),
                F.count(value).alias(f"{panel}_count"),
            ]
        recent_df = between(stations, self.figures_from(as_of), as_of)
        sums_by_name = materialize(recent_df.groupBy("name").agg(*agg_exprs))

        def select_sums(panel: str) -> DataFrame:
            panel_df = sums_by_name.select("name", panel, f"{panel}_count")
            return panel_df.toDF("name", _PANEL_METRICS[panel], "observations")

        panels, overall_item = {}, F.lit("all")
        for metric in METRICS:
            gauge, average, ranking = (
                template.format(metric) for template in _PANEL_NAME_TEMPLATES
            )
            panels[gauge] = _to_panel(
                gauges(select_sums(gauge), [metric]), overall_item, "total"
            )
            panels[average] = _to_panel(
                averages(select_sums(average), [metric]), overall_item, "mean_value"
            )
            panels[ranking] = _to_panel(
                top_names(select_sums(ranking), metric), "name", metric
            )
        return panels

    def _map(
        self, tables: Tables, as_of: datetime, viewport: Viewport | None
    ) -> Panels:
        features = layer_features(
            tables,
            self.map_layers,
            as_of,
            span=self.panel_spans.get("map", self.span),
            viewport=viewport,
            latest_only=self.latest_only,
        )
        panels = {}
        for layer, df in features.items():
            df = df.select(
                layer.key, "seq", "ts", *layer.tooltip, "geometry", "coordinates"
            )
            item_col = layer.key if self.latest_only else "seq"
            panels[f"map_{layer.name}"] = _to_panel(
                layer.styled(df), item_col, layer.metric
            )
        return panels


CITY_BOARD = Dashboard(
    panel_spans={
        "empty_slots_total": GAUGE_SPAN,
        "free_bikes_total": GAUGE_SPAN,
        "map": layers.MAP_SPAN,
    }
)
STATION_BOARD = replace(CITY_BOARD, map_layers=(layers.STATIONS,))

# The legacy dashboard uses one time range and station event time, and maps every observation.
LEGACY_BOARD = Dashboard(
    span=Span(minutes=9),
    station_table="station_status_v1",
    map_layers=(replace(layers.STATIONS, table="station_status_v1"), layers.TRAFFIC),
    latest_only=False,
)


def flatten(panels: Panels, *extra_cols: str) -> DataFrame:
    """Union all panels into (panel, item, amount) plus `extra_cols`, which some panels may lack."""
    return union_with_label(panels, "panel").select(
        "panel", "item", "amount", *extra_cols
    )


def _to_panel(df: DataFrame, item_col: Column | str, amount_col: str) -> DataFrame:
    item_col = F.col(item_col) if isinstance(item_col, str) else item_col
    return df.withColumns(
        {"item": item_col.cast("string"), "amount": F.col(amount_col).cast("double")}
    )


def _filter_tables(
    tables: dict[str, DataFrame], where: Column | str | None
) -> dict[str, DataFrame]:
    if where is None:
        return tables
    filtered = {}
    for name, df in tables.items():
        try:
            filtered[name] = df.filter(where)
        except AnalysisException as error:
            if not error.getCondition().startswith("UNRESOLVED_COLUMN"):
                raise
    if not filtered:
        raise ValueError(
            f"no table of the dashboard has the columns of the filter {where}"
        )
    return tables | filtered
