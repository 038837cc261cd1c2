"""Plans for the dashboard and its availability panels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.dashboard import board, panels
from kerbside.dashboard.board import DEFAULT_SPAN, GAUGE_SPAN, flatten
from kerbside.operators.frames import filter_trailing_window
from kerbside.plans.defaults import OPEN_WITH_TERMINAL, REPORT_TIME
from kerbside.sources.catalog import Catalog


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Evaluate all seven panels at `as_of`, each over its own trailing window.

    The gauges cover five minutes, the averages and rankings seven minutes, and the map seven
    months. Returns one row per panel and item; only gauges have a `band`.
    """
    return flatten(board.CITY_BOARD.evaluate(Catalog(spark, data_dir), as_of), "band")


def dashboard_first_edition(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Evaluate the legacy dashboard, which uses a nine-minute window and maps every observation."""
    return flatten(board.LEGACY_BOARD.evaluate(Catalog(spark, data_dir), as_of))


def dashboard_filtered(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    where: str | None = OPEN_WITH_TERMINAL,
) -> DataFrame:
    """Evaluate the station panels and station layer with a dashboard-wide filter.

    The filter is applied first, so the map shows each station's latest matching row. Without a
    filter, all rows are included.
    """
    return flatten(board.STATION_BOARD.evaluate(Catalog(spark, data_dir), as_of, where))


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the gauges and averages at every refresh over the full history."""
    return panels.replay_refreshes(_read_stations(spark, data_dir))


def availability_gauges(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return total empty slots and free bikes over the last five minutes, with colour bands.

    Rows are not deduplicated, so a station that reported twice is counted twice.
    """
    return panels.gauges(
        filter_trailing_window(_read_stations(spark, data_dir), as_of, GAUGE_SPAN)
    )


def availability_averages(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return mean empty slots and free bikes per observation over the last seven minutes.

    The dashboard shows `fraction` as a percentage. It is the mean divided by 100, not a share of
    dock capacity.
    """
    return panels.averages(
        filter_trailing_window(_read_stations(spark, data_dir), as_of, DEFAULT_SPAN)
    )


def top_stations_free_bikes(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the top five station names by free bikes over the last seven minutes."""
    recent = filter_trailing_window(
        _read_stations(spark, data_dir), as_of, DEFAULT_SPAN
    )
    return panels.top_names(recent, "free_bikes")


def top_stations_empty_slots(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the top five station names by empty slots over the last seven minutes."""
    recent = filter_trailing_window(
        _read_stations(spark, data_dir), as_of, DEFAULT_SPAN
    )
    return panels.top_names(recent, "empty_slots")


def station_name_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum free bikes and empty slots by station name over the full history."""
    return panels.name_totals(_read_stations(spark, data_dir))


def _read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir)["station_status"]
