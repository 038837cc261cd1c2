"""Alerts, congestion sessions and reporting gaps that stay correct with arbitrarily late data.

A watermark would drop late rows, and without one Spark's state store would hold the full history.
These jobs instead keep their state in their result tables, partitioned by each result's end date.
A batch recomputes each entity's results from that entity's earliest row in the batch and writes
only the changes, leaving earlier partitions untouched.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.analytics.readings import filter_valid_bike_counts, filter_known_segments
from kerbside.analytics.stations import filter_alerts, get_empty_state_markers
from kerbside.functions.clock import POLL_INTERVAL, seconds_between, shift, utc_date
from kerbside.operators.frames import union_all
from kerbside.operators.sessions import merge_sessions, build_partial_sessions
from kerbside.session import materialize, materialize_with_metric
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.runner import Job, start_foreach_batch

CONGESTION_GAP = timedelta(minutes=20)
SILENCE_THRESHOLD = 3 * POLL_INTERVAL

_ALERT_STATE_SCHEMA = (
    "id string, ts timestamp, seq bigint, free_bikes bigint, alert string, empty_seconds double, "
    "state_since timestamp, until timestamp"
)
_SESSION_SCHEMA = (
    "idtramo bigint, started_at timestamp, ended_at timestamp, observations bigint, "
    "max_estado bigint"
)
_REPORTING_INTERVAL_SCHEMA = (
    "station struct<id: string>, started_at timestamp, ended_at timestamp, back_at timestamp, "
    "silent_seconds double"
)


def start_empty_alerts(
    stations: DataFrame, warehouse: Warehouse, trigger_interval: timedelta | None = None
) -> Job:
    """Maintain a table of alerts for stations becoming empty and being refilled.

    Each batch rereads raw readings only for the dates it contains. For all other dates, it uses
    the stored state markers instead.
    """
    readings = filter_valid_bike_counts(stations).select(
        "id", "ts", "seq", "free_bikes"
    )
    history = warehouse.table("empty_alerts_input", readings.schema)
    markers = warehouse.stretches(
        "empty_alerts", _ALERT_STATE_SCHEMA, readings.columns, "until"
    )

    def update_markers(batch_df: DataFrame, batch_id: str) -> None:
        history.append(batch_df, batch_id)
        if not (parts := history.parts(batch_id)):
            return
        dates = {part.day for part in parts}
        needs_recompute = F.col("ts") >= F.col("since")
        earliest_df = materialize(
            _earliest_time_per_key(history.read(parts), "id", "ts")
        )
        affected_df = materialize(
            _select_affected_rows(
                markers.reopen(min(dates)), earliest_df, "id", "until"
            )
        )
        replay_dfs = [
            affected_df.filter(~needs_recompute),
            affected_df.filter(needs_recompute & ~utc_date("ts").isin(*dates)).select(
                *readings.columns
            ),
            history.read_days(dates)
            .join(earliest_df, "id")
            .filter(needs_recompute)
            .select(*readings.columns),
        ]
        markers.merge(
            get_empty_state_markers(union_all(replay_dfs)),
            batch_id,
            deletes=affected_df,
        )

    query = start_foreach_batch(
        readings, warehouse.checkpoint("empty_alerts"), update_markers, trigger_interval
    )
    return Job(query, lambda: filter_alerts(markers.read()))


def start_congestion_sessions(
    traffic: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    gap: timedelta = CONGESTION_GAP,
) -> Job:
    """Maintain a table of congestion sessions per road segment."""
    congested_df = filter_known_segments(traffic).filter(F.col("estado") >= 1)
    readings = congested_df.select(
        "idtramo",
        "ts",
        F.lit(1).alias("observations"),
        F.col("estado").alias("max_estado"),
    )
    aggs = {"observations": F.sum, "max_estado": F.max}
    key_cols = ["idtramo", "started_at"]
    sessions = warehouse.stretches(
        "congestion_sessions", _SESSION_SCHEMA, key_cols, "ended_at"
    )

    def update_sessions(batch_df: DataFrame, batch_id: str) -> None:
        lookback_ts = shift("started_at", -gap)
        partial_df, min_date = _materialize_with_min_date(
            build_partial_sessions(batch_df, "idtramo", gap, aggs), lookback_ts
        )
        if min_date:
            earliest_df = _earliest_time_per_key(partial_df, "idtramo", lookback_ts)
            affected_df = _select_affected_rows(
                sessions.reopen(min_date), earliest_df, "idtramo", "ended_at"
            )
            combined_df = partial_df.unionByName(
                affected_df.select(*partial_df.columns)
            )
            sessions.merge(
                merge_sessions(combined_df, "idtramo", gap, aggs),
                batch_id,
                deletes=affected_df,
            )

    query = start_foreach_batch(
        readings,
        warehouse.checkpoint("congestion_sessions"),
        update_sessions,
        trigger_interval,
    )
    return Job(query, sessions.read)


def start_silence_monitor(
    stations: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    max_gap: timedelta = SILENCE_THRESHOLD,
) -> Job:
    """Maintain a table of each station's reporting intervals and the gap following each one.

    An ongoing gap is measured up to the latest event time seen across all rows.
    """
    key_cols = ["station", "started_at"]
    intervals = warehouse.stretches(
        "station_silences", _REPORTING_INTERVAL_SCHEMA, key_cols, "back_at"
    )
    # Rows with a null id also advance event time, so they are tracked as one extra station.
    heartbeats = stations.select(F.struct("id").alias("station"), "ts")
    next_start = F.lead("started_at").over(
        Window.partitionBy("station").orderBy("started_at")
    )

    def update_intervals(batch_df: DataFrame, batch_id: str) -> None:
        partial_df, min_date = _materialize_with_min_date(
            build_partial_sessions(batch_df, "station", max_gap, {}), "started_at"
        )
        if not min_date:
            return
        earliest_df = _earliest_time_per_key(partial_df, "station", "started_at")
        affected_df = _select_affected_rows(
            intervals.reopen(min_date), earliest_df, "station", "back_at", "left"
        )
        combined_df = partial_df.unionByName(affected_df.select(*partial_df.columns))
        gap_end = F.coalesce("back_at", combined_df.agg(F.max("ended_at")).scalar())
        merged_df = (
            merge_sessions(combined_df, "station", max_gap, {})
            .withColumn("back_at", next_start)
            .withColumn("silent_seconds", seconds_between("ended_at", gap_end))
        )
        intervals.merge(merged_df, batch_id, deletes=affected_df)

    def read_reporting_gaps() -> DataFrame:
        intervals_df = intervals.read().withColumns(
            {"id": F.col("station.id"), "last_seen": F.col("ended_at")}
        )
        is_gap = F.col("id").isNotNull() & (
            F.col("silent_seconds") > max_gap.total_seconds()
        )
        return intervals_df.filter(is_gap).select(
            "id", "last_seen", "back_at", "silent_seconds"
        )

    query = start_foreach_batch(
        heartbeats,
        warehouse.checkpoint("station_silences"),
        update_intervals,
        trigger_interval,
    )
    return Job(query, read_reporting_gaps)


def _materialize_with_min_date(
    partial_df: DataFrame, time_col: Column | str
) -> tuple[DataFrame, date | None]:
    """Return the materialized partial sessions and their earliest affected date (None if empty)."""
    return materialize_with_metric(partial_df, F.min(utc_date(time_col)))


def _earliest_time_per_key(
    df: DataFrame, key_col: str, time_col: Column | str
) -> DataFrame:
    """Return the earliest affected timestamp for each key in a batch, as column `since`."""
    return df.groupBy(key_col).agg(F.min(time_col).alias("since"))


def _select_affected_rows(
    stored_df: DataFrame,
    earliest_df: DataFrame,
    join_key: str,
    end_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each key's `since` to its stored rows, keeping those that are open or end at or after it."""
    return stored_df.join(earliest_df, join_key, how).filter(
        F.col(end_col).isNull() | (F.col(end_col) >= F.col("since"))
    )
