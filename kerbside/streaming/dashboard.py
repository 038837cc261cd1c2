"""A dashboard that refreshes incrementally from stored state, without rescanning history.

The as-of time is the latest timestamp in the station table and never decreases, so future refreshes
need only a few rows: each entity's latest row up to the as-of time, the last few minutes of station
rows, and rows timestamped after the as-of time. Each refresh unions its batch with these rows,
prunes the result and stores it alongside the panels.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.dashboard.board import CITY_BOARD, Dashboard, Panels
from kerbside.dashboard.layers import STATIONS, Layer
from kerbside.dashboard.panels import METRICS
from kerbside.operators.frames import union_with_label, union_all
from kerbside.operators.ranking import top_per_group
from kerbside.session import materialize
from kerbside.sources.catalog import Catalog
from kerbside.sources.folders import Folder
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.runner import Job, start_foreach_batch

REFRESH_INTERVAL = timedelta(seconds=180)

_PANEL_COLUMNS = {
    "panel": "string",
    "item": "string",
    "as_of": "timestamp",
    "amount": "double",
    "band": "string",
    "ts": "timestamp",
    "coordinates": "array<array<double>>",
    "label": "string",
    "empty_slots": "bigint",
    "modified": "timestamp",
    "colour": "string",
    "shade": "double",
}
_EPOCH = datetime.fromtimestamp(0, timezone.utc)


class LiveDashboard:
    """Stores dashboard refreshes. Each is published atomically and partitioned by panel."""

    def __init__(self, warehouse: Warehouse, dashboard: Dashboard = CITY_BOARD):
        if not dashboard.latest_only:
            raise ValueError("a live map shows each entity's newest row only")
        self.spark = warehouse.spark
        self.board = dashboard
        self.folder = Folder(self.spark, f"{warehouse.root}/state/dashboard")

    def read(self, panel: str | None = None) -> DataFrame:
        """Read the latest refresh, optionally filtered to one panel."""
        if not (versions := self.folder.names()):
            raise FileNotFoundError(
                f"the dashboard in {self.folder.path} has not refreshed yet"
            )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _PANEL_COLUMNS.items())
        df = self.spark.read.schema(schema).parquet(
            f"{self.folder.path}/{versions[-1]}/panels"
        )
        df = df.select(*_PANEL_COLUMNS)
        return df if panel is None else df.filter(F.col("panel") == panel)

    def refresh(self, batch_df: DataFrame, batch_id: str) -> None:
        """Add a batch and evaluate all panels at the same as-of time. Batch IDs must increase."""
        self.folder.write_once(batch_id, lambda path: self._write(batch_df, path))

    def _write(self, df: DataFrame, path: str) -> None:
        spark = df.sparkSession
        if versions := self.folder.names():
            state_df = spark.read.parquet(f"{self.folder.path}/{versions[-1]}/rows")
            df = union_all([df, state_df])
        stations_df = df.filter(F.col("table_name") == self.board.station_table)
        (micros,) = stations_df.agg(F.unix_micros(F.max("ts"))).first()
        as_of = _EPOCH + timedelta(microseconds=micros or 0)
        as_of_col = F.lit(None if micros is None else as_of).cast("timestamp")

        is_effective = F.coalesce(F.col("ts") <= as_of_col, F.lit(False))
        in_metrics_window = (F.col("layer") == STATIONS.name) & (
            F.col("ts") >= self.board.figures_from(as_of)
        )
        order_by = [F.desc("ts"), F.desc("seq"), "table_name"]
        eligible_df = df.filter(is_effective & F.col("entity").isNotNull())
        latest_df = materialize(
            top_per_group(eligible_df, ["layer", "entity"], order_by, 1).drop("place")
        )
        state_df = union_all(
            [
                latest_df.filter(~in_metrics_window),
                df.filter(in_metrics_window | ~is_effective),
            ]
        )
        state_df.hint("rebalance").write.parquet(f"{path}/rows")

        metrics_df = (
            spark.read.schema(state_df.schema)
            .parquet(f"{path}/rows")
            .filter(in_metrics_window & is_effective)
        )
        panels_df = union_with_label(
            self._panels(metrics_df, latest_df, as_of), "panel"
        ).withColumn("as_of", as_of_col)
        columns = [
            (F.col(name) if name in panels_df.columns else F.lit(None))
            .cast(dtype)
            .alias(name)
            for name, dtype in _PANEL_COLUMNS.items()
        ]
        panels_df.select(*columns).write.partitionBy("panel").parquet(f"{path}/panels")

    def _panels(
        self, metrics_df: DataFrame, latest_df: DataFrame, as_of: datetime
    ) -> Panels:
        tables, layers = {"counted": metrics_df}, []
        for layer in self.board.map_layers:
            position = "vertices[0]" if layer.geometry_type == "Point" else "vertices"
            layers.append(replace(layer, table=layer.name, position=position))
            tables[layer.name] = latest_df.filter(F.col("layer") == layer.name)
        dashboard = replace(
            self.board, station_table="counted", map_layers=tuple(layers)
        )
        panels = dashboard.evaluate(tables, as_of)
        # Top-N panels report their sums in `amount`; metric columns are reserved for map tooltips.
        return {
            name: df.drop(*METRICS) if name.startswith("top_") else df
            for name, df in panels.items()
        }


def start_dashboard(
    catalog: Catalog,
    warehouse: Warehouse,
    patterns: Mapping[str, str] | None = None,
    trigger_interval: timedelta | None = REFRESH_INTERVAL,
    dashboard: Dashboard = CITY_BOARD,
) -> Job:
    """Start refreshing a `LiveDashboard`. `patterns` selects the tables to union for each layer.

    Patterns are resolved at startup and must keep matching the same tables. Ties on `ts` and `seq`
    are broken by ascending table name.
    """
    streams = []
    for layer in dict.fromkeys([STATIONS, *dashboard.map_layers]):
        pattern = (patterns or {}).get(layer.name, layer.table)
        if not (names := catalog.names(pattern)):
            raise FileNotFoundError(
                f"no table in {catalog.root.path} matches {pattern!r}"
            )
        table_streams = {
            name: warehouse.follow(catalog, name, "dashboard") for name in names
        }
        streams.append(
            _select_layer_observations(
                layer, union_with_label(table_streams, "table_name")
            )
        )
    live = LiveDashboard(warehouse, dashboard)
    checkpoint = warehouse.checkpoint("dashboard")
    return Job(
        start_foreach_batch(
            union_all(streams), checkpoint, live.refresh, trigger_interval
        ),
        live.read,
    )


def _select_layer_observations(layer: Layer, df: DataFrame) -> DataFrame:
    return df.filter(F.col("ts").isNotNull()).select(
        F.lit(layer.name).alias("layer"),
        F.col(layer.key).cast("string").alias("entity"),
        layer.vertices().alias("vertices"),
        *["table_name", "seq", "ts", layer.key, *layer.tooltip],
    )
