"""Next-hour congestion prediction for road segments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.analytics.readings import filter_known_states
from kerbside.functions.clock import HOUR, utc_weekday
from kerbside.models.backtest import report_errors, split_train_test
from kerbside.models.hourly import HourlyModel, smoothed_mean, with_previous_hour
from kerbside.operators.latest import latest_per_interval
from kerbside.sources.folders import Folder


def build_segment_samples(traffic: DataFrame) -> DataFrame:
    """Return each segment's end-of-hour congestion flag (`hindered`) and its one-hour lag."""
    states = latest_per_interval(
        filter_known_states(traffic), "idtramo", HOUR, "hour_start", ["estado"]
    )
    hourly_df = states.select(
        "idtramo", "hour_start", (F.col("estado") >= 1).alias("hindered")
    )
    return with_previous_hour(hourly_df, "idtramo", "hindered", "was_hindered")


def _congestion_features() -> list[Column]:
    overall_rate = smoothed_mean("label", "entity", 0.5)
    return [
        F.col("was_hindered"),
        F.log(overall_rate / (1 - overall_rate)),
        smoothed_mean("label", "slot", overall_rate),
        utc_weekday("hour_start") > 5,
        *[F.col("hour_of_day") == hour for hour in range(24)],
    ]


CONGESTION_MODEL = HourlyModel(
    "idtramo", ("label",), _congestion_features, is_probability=True
)


def predict_hindrance(
    traffic: DataFrame, cutoff: datetime, folder: Folder
) -> DataFrame:
    """Train on the hours before `cutoff` and predict each later hour's congestion probability."""
    train_df, test_df = split_train_test(build_segment_samples(traffic), cutoff)
    train_df = train_df.withColumn("label", F.col("hindered").cast("double"))
    CONGESTION_MODEL.fit(train_df, folder)
    predictions = CONGESTION_MODEL.predict(test_df, folder).select(
        "idtramo",
        "hour_start",
        "was_hindered",
        "hindered",
        F.col("estimate").alias("probability"),
    )
    base_rate = train_df.agg(F.avg("label")).scalar()
    return report_errors(predictions, folder, "hindered", "probability", base_rate)
