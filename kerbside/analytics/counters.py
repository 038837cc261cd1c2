"""Daily peaks and anomaly detection for bike counters."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.analytics.readings import filter_valid_flows
from kerbside.functions.clock import HOUR, shift, utc_date, utc_hour
from kerbside.operators.quantiles import with_median
from kerbside.operators.timeline import Timeline
from kerbside.session import broadcast_if_small


def daily_peaks(counters: DataFrame) -> DataFrame:
    """Compute the mean hourly flow, peak hour and previous day's mean per counter and date."""
    previous_day_window = (
        Window.partitionBy("punto_medida")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-1, -1)
    )
    return (
        filter_valid_flows(counters)
        .groupBy("punto_medida", "ts")
        .agg(F.max_by("intensidad", "seq").alias("intensidad"))
        .groupBy(
            "punto_medida",
            utc_date("ts").alias("obs_date"),
            utc_hour("ts").alias("hour"),
        )
        .agg(F.avg("intensidad").alias("flow"))
        .groupBy("punto_medida", "obs_date")
        .agg(
            F.count("*").cast("int").alias("hours_seen"),
            F.avg("flow").alias("mean_flow"),
            F.max_by("hour", F.struct("flow", -F.col("hour"))).alias("peak_hour"),
            F.max("flow").alias("peak_flow"),
        )
        .withColumn(
            "previous_mean_flow", F.first("mean_flow").over(previous_day_window)
        )
    )


def detect_anomalies(
    counters: DataFrame, threshold: float = 6.0, min_readings: int = 10
) -> DataFrame:
    """Detect outliers per counter and hour of day using the median absolute deviation (MAD).

    The median and MAD are both computed exactly from a histogram. Only the outlier values are
    joined back to the readings.
    """
    group_keys = ["punto_medida", "hour_of_day"]
    readings = counters.filter(F.col("punto_medida").isNotNull()).select(
        "seq", "punto_medida", "ts", "intensidad", utc_hour("ts").alias("hour_of_day")
    )
    residual = F.col("intensidad") - F.col("median_flow")
    histogram = readings.groupBy(*group_keys, "intensidad").count()
    with_medians = with_median(histogram, group_keys, "intensidad", "median_flow")
    outliers = (
        with_median(
            with_medians.withColumn("deviation", F.abs(residual)),
            group_keys,
            "deviation",
            "spread",
        )
        .withColumn("score", residual / F.greatest("spread", F.lit(1.0)))
        .filter((F.col("size") >= min_readings) & (F.abs("score") > threshold))
        .select(*group_keys, "intensidad", "median_flow", "spread", "score")
    )
    return readings.join(
        broadcast_if_small(outliers), [*group_keys, "intensidad"]
    ).select(
        "seq", "punto_medida", "ts", "intensidad", "median_flow", "spread", "score"
    )


def find_stuck_episodes(
    counters: DataFrame, min_duration: timedelta = HOUR, max_gap: timedelta = HOUR
) -> DataFrame:
    """Find periods in which a counter kept reporting the same flow, indicating a stuck sensor.

    These readings look normal individually. Runs of zeros are expected at night and are excluded.
    """
    readings = filter_valid_flows(counters).select(
        "punto_medida", "ts", "seq", "intensidad"
    )
    runs = Timeline(readings, "punto_medida").runs(readings, ["intensidad"], max_gap)
    is_stuck = (F.col("intensidad") > 0) & (
        F.col("ended_at") >= shift("ts", min_duration)
    )
    return runs.filter(is_stuck).select(
        "punto_medida",
        F.col("ts").alias("started_at"),
        "ended_at",
        "intensidad",
        "observations",
    )
