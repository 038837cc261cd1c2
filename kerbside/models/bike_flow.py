"""Day-ahead forecast of the hourly bike flow at every counter.

The forecast is the counter's median by hour of day and day type (weekday or weekend), which is
robust to spikes and dropouts. Counters with little history are smoothed towards the network-wide
daily profile.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.analytics.readings import filter_valid_flows
from kerbside.functions.clock import HOUR, floor_time, utc_hour, utc_weekday
from kerbside.models.backtest import report_errors, split_train_test
from kerbside.sources.folders import Folder

_SLOT_KEYS = ["punto_medida", "hour_of_day", "is_weekend"]


def build_counter_samples(counters: DataFrame) -> DataFrame:
    """Average the valid flow readings per counter and hour as `actual`."""
    return (
        filter_valid_flows(counters)
        .groupBy("punto_medida", floor_time("ts", HOUR).alias("hour_start"))
        .agg(F.avg("intensidad").alias("actual"))
    )


def fit(samples: DataFrame, folder: Folder) -> None:
    """Save per-counter means, slot medians and the network-wide daily profile to a new folder."""
    samples = _with_slot_keys(samples)
    baselines = samples.groupBy("punto_medida").agg(F.avg("actual").alias("baseline"))
    hourly_factors = (
        samples.join(baselines, "punto_medida")
        .groupBy("hour_of_day")
        .agg(F.try_divide(F.sum("actual"), F.sum("baseline")).alias("factor"))
    )
    slot_medians = samples.groupBy(*_SLOT_KEYS).agg(
        F.median("actual").alias("usual"), F.count("*").alias("days")
    )
    for name, df in {
        "levels": baselines,
        "curve": hourly_factors,
        "slots": slot_medians,
    }.items():
        df.write.parquet((folder / name).path)


def predict(samples: DataFrame, folder: Folder) -> DataFrame:
    """Add `baseline` and `predicted` to the (punto_medida, hour_start) rows of known counters."""
    baselines, hourly_factors, slot_medians = (
        samples.sparkSession.read.parquet((folder / name).path)
        for name in ("levels", "curve", "slots")
    )
    network_prior = F.col("baseline") * F.col("factor")
    predicted = (F.col("usual") * F.col("days") + network_prior) / (F.col("days") + 1)
    return (
        _with_slot_keys(samples)
        .join(baselines, "punto_medida")
        .join(F.broadcast(hourly_factors), "hour_of_day", "left")
        .join(slot_medians, _SLOT_KEYS, "left")
        .fillna({"factor": 1.0, "usual": 0.0, "days": 0})
        .select(*samples.columns, "baseline", predicted.alias("predicted"))
    )


def forecast_flow(counters: DataFrame, cutoff: datetime, folder: Folder) -> DataFrame:
    """Train on the hours before `cutoff` and forecast all later hours in one batch."""
    train_df, test_df = split_train_test(build_counter_samples(counters), cutoff)
    fit(train_df, folder)
    return report_errors(
        predict(test_df, folder), folder, "actual", "predicted", F.col("baseline")
    )


def _with_slot_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "hour_of_day": utc_hour("hour_start"),
            "is_weekend": utc_weekday("hour_start") > 5,
        }
    )
