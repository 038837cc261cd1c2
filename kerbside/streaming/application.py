"""End-to-end station pipeline, from snapshots to dashboard panels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from kerbside.dashboard.board import STATION_BOARD, Dashboard, Panels
from kerbside.feeds.builtin import STATIONS
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.ingest import start_ingest
from kerbside.streaming.publishing import start_snapshot_split


def refresh_from_snapshots(
    snapshots: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    dashboard: Dashboard = STATION_BOARD,
) -> Panels:
    """Split new snapshots into messages, ingest them and evaluate the dashboard.

    Both streams resume from warehouse checkpoints, so a scheduler can call this once per poll.
    """
    start_snapshot_split(snapshots, warehouse, STATIONS.name).query.awaitTermination()
    subscription = warehouse.topic(STATIONS.name).subscribe()
    stations = start_ingest(
        STATIONS, subscription, warehouse, log_records=False
    ).result()
    return dashboard.evaluate({STATIONS.table: stations}, as_of)
