"""Streaming dashboard metrics, aggregated per refresh window.

Windows cover [start, end) and end on a refresh boundary. By default, arbitrarily late rows are
included, at the cost of one state row per window. Set `lateness` to apply a watermark instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.dashboard.panels import AVERAGE_RANGE, GAUGE_RANGE, METRICS, TOP_COUNT
from kerbside.functions.clock import POLL_INTERVAL, floor_time, shift
from kerbside.functions.styling import GAUGE_BANDS, band
from kerbside.operators.frames import total
from kerbside.operators.ranking import top_per_group
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.runner import Job, start_foreach_batch
from kerbside.streaming.state import start_upserts


def refresh_windows(duration: timedelta) -> Column:
    """Return sliding windows of `duration` over `ts`, offset to end on refresh boundaries."""
    duration, slide, offset = (
        f"{d.total_seconds()} seconds"
        for d in (duration, POLL_INTERVAL, -duration % POLL_INTERVAL)
    )
    return F.window("ts", duration, slide, offset)


def aggregate_window_metrics(
    stream: DataFrame,
    duration: timedelta,
    metrics: list[Column],
    lateness: timedelta | None = None,
) -> DataFrame:
    """Aggregate a stream per refresh window into `window_end`, `observations` and `metrics`."""
    if lateness is not None:
        stream = stream.withWatermark("ts", f"{lateness.total_seconds()} seconds")
    grouped = stream.groupBy(refresh_windows(duration))
    aggregated = grouped.agg(F.count("*").alias("observations"), *metrics)
    return aggregated.select(
        F.col("window.end").alias("window_end"), *aggregated.columns[1:]
    )


def start_gauge_totals(
    stations: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    lateness: timedelta | None = None,
) -> Job:
    """Maintain the totals and colour bands of both gauges."""
    totals = [total(metric).alias(f"{metric}_total") for metric in METRICS]
    gauges = aggregate_window_metrics(
        stations, GAUGE_RANGE, totals, lateness
    ).withColumns(
        {
            f"{name}_band": band(F.col(f"{name}_total"), GAUGE_BANDS[name])
            for name in METRICS
        }
    )
    return start_upserts(
        gauges, warehouse, "gauge_totals", ["window_end"], trigger_interval
    )


def start_trailing_averages(
    stations: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    lateness: timedelta | None = None,
) -> Job:
    """Maintain trailing averages of empty slots and free bikes per observation."""
    avg_exprs = [F.avg(metric).alias(f"{metric}_avg") for metric in METRICS]
    averages = aggregate_window_metrics(stations, AVERAGE_RANGE, avg_exprs, lateness)
    return start_upserts(
        averages, warehouse, "trailing_averages", ["window_end"], trigger_interval
    )


def start_top_stations(
    stations: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    top_n: int = TOP_COUNT,
) -> Job:
    """Maintain the `top_n` station names by total for each window and metric.

    A late row can change any window's ranking, so exact streaming state would be as large as the
    history. Rows are stored in a date-partitioned table instead, and each batch re-ranks only the
    windows it affects.
    """
    readings = stations.filter(F.col("name").isNotNull()).select("ts", "name", *METRICS)
    history = warehouse.table("top_stations_input", readings.schema)
    rankings = warehouse.state("top_stations", ["window_end", "metric", "place"])
    window_end = refresh_windows(AVERAGE_RANGE)["end"].alias("window_end")

    def update_rankings(batch_df: DataFrame, batch_id: str) -> None:
        history.append(batch_df, batch_id)
        parts = history.parts(batch_id)
        dates = {
            part.day + timedelta(days=offset) for part in parts for offset in (-1, 0, 1)
        }
        appended_df = history.read(parts)
        lookback_ts = appended_df.agg(
            shift(floor_time(F.min("ts"), POLL_INTERVAL), -AVERAGE_RANGE)
        ).scalar()
        totals = (
            history.read_days(dates)
            .filter(F.col("ts") >= lookback_ts)
            .select(window_end, "name", *METRICS)
            .join(appended_df.select(window_end).distinct(), "window_end", "left_semi")
            .groupBy("window_end", "name")
            .agg(*[total(metric).alias(metric) for metric in METRICS])
            .unpivot(["window_end", "name"], list(METRICS), "metric", "total")
        )
        top_df = top_per_group(
            totals, ["window_end", "metric"], [F.desc("total"), "name"], top_n
        )
        rankings.merge(top_df.select(*rankings.key, "name", "total"), batch_id)

    query = start_foreach_batch(
        readings,
        warehouse.checkpoint("top_stations"),
        update_rankings,
        trigger_interval,
    )
    return Job(query, rankings.read)
