"""Aggregations over station rows for the availability panels.

As on the live dashboard, every input row is included: duplicates, successive polls, closed
stations and negative counts. To count each station once, deduplicate with `latest_per_key` first.
Input may also be pre-aggregated, if an `observations` column holds the number of values in each sum.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kerbside.functions.clock import (
    POLL_INTERVAL,
    ceil_time,
    floor_time,
    shift,
    time_steps,
)
from kerbside.functions.styling import GAUGE_BANDS, band, min_max_scale
from kerbside.operators.frames import named_struct, total
from kerbside.operators.ranking import top_n

METRICS = ("empty_slots", "free_bikes")
GAUGE_RANGE = timedelta(minutes=5)
AVERAGE_RANGE = timedelta(minutes=7)
TOP_COUNT = 5


def gauges(stations: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Return the sum, observation count and gauge colour band for each metric."""
    metric_structs = [
        named_struct(
            metric=F.lit(metric),
            total=total(metric),
            observations=_observation_count(stations, metric),
            band=band(total(metric), GAUGE_BANDS[metric]),
        )
        for metric in metrics
    ]
    return stations.agg(F.array(*metric_structs).alias("rows")).select(
        F.inline_outer("rows")
    )


def averages(stations: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Return each metric's mean per observation, and that mean as a fraction of a fixed 0-100 range."""

    def mean(metric: str) -> Column:
        return F.try_divide(
            F.sum(F.col(metric).cast("double")), _observation_count(stations, metric)
        )

    metric_structs = [
        named_struct(
            metric=F.lit(metric),
            observations=_observation_count(stations, metric),
            mean_value=mean(metric),
            fraction=min_max_scale(mean(metric), 0, 100),
        )
        for metric in metrics
    ]
    return stations.agg(F.array(*metric_structs).alias("rows")).select(
        F.inline_outer("rows")
    )


def top_names(stations: DataFrame, metric: str, count: int = TOP_COUNT) -> DataFrame:
    """Return the top station names by total `metric`. Stations that share a name are grouped together."""
    totals_df = _group_by_name(stations).agg(total(metric).alias(metric))
    return top_n(totals_df, [F.desc(metric), "name"], count).select(
        "place", "name", metric
    )


def name_totals(stations: DataFrame) -> DataFrame:
    """Return the row count, distinct station count and metric totals for each station name."""
    return _group_by_name(stations).agg(
        F.count("*").alias("observations"),
        F.count_distinct("id").alias("stations"),
        total("free_bikes").alias("free_bikes"),
        total("empty_slots").alias("empty_slots"),
    )


def replay_refreshes(stations: DataFrame) -> DataFrame:
    """Recompute the gauges and averages for every refresh that had rows in its time range.

    Rows that contribute to the same refreshes are pre-aggregated, so only partial sums are exploded.
    """
    partial_sums = stations.groupBy(
        ceil_time("ts", POLL_INTERVAL).alias("first_tick"),
        floor_time(shift("ts", GAUGE_RANGE), POLL_INTERVAL).alias("last_gauge_tick"),
        floor_time(shift("ts", AVERAGE_RANGE), POLL_INTERVAL).alias("last_tick"),
    ).agg(
        F.count("*").alias("observations"),
        *[F.sum(metric).alias(metric) for metric in METRICS],
        *[F.count(metric).alias(f"{metric}_count") for metric in METRICS],
    )
    in_gauge_range = F.col("tick") <= F.col("last_gauge_tick")
    return (
        partial_sums.withColumn(
            "tick", F.explode(time_steps("first_tick", "last_tick", POLL_INTERVAL))
        )
        .groupBy("tick")
        .agg(
            F.sum("observations").alias("observations"),
            *[
                total(F.when(in_gauge_range, F.col(m))).alias(f"{m}_total")
                for m in METRICS
            ],
            *[
                F.try_divide(F.sum(m), F.sum(f"{m}_count")).alias(f"{m}_avg")
                for m in METRICS
            ],
        )
    )


def _group_by_name(stations: DataFrame) -> GroupedData:
    return stations.filter(F.col("name").isNotNull()).groupBy("name")


def _observation_count(stations: DataFrame, metric: str) -> Column:
    return (
        total("observations") if "observations" in stations.columns else F.count(metric)
    )
