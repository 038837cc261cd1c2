"""Sessionization: group each entity's rows into sessions in which no gap exceeds a limit.

Sessions are intervals, which can be merged in any order. Stored sessions can therefore be updated
incrementally with new or late-arriving rows, without reprocessing their source rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import floor_time, shift

# Maps each column name to the aggregate that merges its values, such as `F.sum` or `F.max`.
Measures = Mapping[str, Callable[[str], Column]]


def build_partial_sessions(
    df: DataFrame, key: str, max_gap: timedelta, measures: Measures
) -> DataFrame:
    """Aggregate rows into one partial session per key and time bucket of length `max_gap`.

    A key's rows in one bucket always belong to the same session. The aggregation runs on the map
    side, so a hot key is reduced to no more rows than any other.
    """
    return (
        df.groupBy(key, floor_time("ts", max_gap).alias("_interval"))
        .agg(*_session_aggregates("ts", "ts", measures))
        .drop("_interval")
    )


def merge_sessions(
    partial_sessions: DataFrame, key: str, max_gap: timedelta, measures: Measures
) -> DataFrame:
    """Merge a key's intervals (started_at, ended_at) that overlap or are at most `max_gap` apart."""
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "_opens", F.col("started_at") > shift(max_previous_end, max_gap)
        )
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(*_session_aggregates("started_at", "ended_at", measures))
        .drop("_session")
    )


def _session_aggregates(
    start_col: str, end_col: str, measures: Measures
) -> list[Column]:
    bounds = [F.min(start_col).alias("started_at"), F.max(end_col).alias("ended_at")]
    return bounds + [agg_func(name).alias(name) for name, agg_func in measures.items()]
