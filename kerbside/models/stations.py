"""Next-hour station models: free bike count and stockout probability."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.analytics.readings import FAULTY_COUNT, filter_valid_bike_counts
from kerbside.functions.clock import HOUR, as_utc, floor_time
from kerbside.models.backtest import report_errors, split_train_test
from kerbside.models.hourly import HourlyModel, smoothed_mean, with_previous_hour
from kerbside.operators.frames import between
from kerbside.operators.latest import latest_n_per_group, recency_key
from kerbside.sources.folders import Folder


def build_station_samples(stations: DataFrame) -> DataFrame:
    """Return each station's hourly last (`actual`), `lowest` and lagged (`previous`) bike count."""
    hourly_df = (
        filter_valid_bike_counts(stations)
        .withColumn("recency", recency_key())
        .groupBy("id", floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            F.max_by("free_bikes", "recency").alias("actual"),
            F.min("free_bikes").alias("lowest"),
        )
    )
    return with_previous_hour(hourly_df, "id", "actual", "previous")


def _imputed_previous_count() -> Column:
    """Return the previous count, imputing fault codes with the station's hour-of-day mean."""
    slot_mean = smoothed_mean(
        "previous", "slot", smoothed_mean("previous", "entity", F.col("previous"))
    )
    return F.when(F.col("previous") == FAULTY_COUNT, slot_mean).otherwise(
        F.col("previous")
    )


def _mean_change(measure: str) -> Column:
    return smoothed_mean(measure, "slot", 0.0) - smoothed_mean("previous", "slot", 0.0)


def _change_features() -> list[Column]:
    previous_count = _imputed_previous_count()
    return [
        _mean_change("actual"),
        smoothed_mean("actual", "slot", previous_count) - previous_count,
        smoothed_mean("actual", "entity", previous_count) - previous_count,
    ]


def _stockout_features() -> list[Column]:
    previous_count = _imputed_previous_count()
    expected_min = F.greatest(previous_count + _mean_change("lowest"), F.lit(0.0))
    overall_rate = smoothed_mean("label", "entity", 0.0)
    return [
        F.log1p(previous_count),
        F.log1p(expected_min),
        F.log1p(
            F.greatest(smoothed_mean("lowest", "slot", previous_count), F.lit(0.0))
        ),
        smoothed_mean("label", "slot", overall_rate),
        overall_rate,
    ]


FREE_BIKES_MODEL = HourlyModel(
    "id",
    ("previous", "actual"),
    _change_features,
    is_probability=False,
    offset=_imputed_previous_count,
)
STOCKOUT_MODEL = HourlyModel(
    "id", ("previous", "lowest", "label"), _stockout_features, is_probability=True
)


def fit_free_bikes_model(samples: DataFrame, folder: Folder) -> None:
    """Train and save the next-hour bike count model on `build_station_samples` rows."""
    FREE_BIKES_MODEL.fit(
        _drop_faulty_counts(samples).withColumn("label", F.col("actual")), folder
    )


def fit_stockout_model(samples: DataFrame, folder: Folder) -> None:
    """Train and save the stockout model on `build_station_samples` rows that start with bikes."""
    in_stock_df = _drop_faulty_counts(samples).filter(F.col("previous") > 0)
    STOCKOUT_MODEL.fit(
        in_stock_df.withColumn("label", (F.col("lowest") == 0).cast("double")), folder
    )


def forecast_bikes(stations: DataFrame, cutoff: datetime, folder: Folder) -> DataFrame:
    """Train on the hours before `cutoff` and forecast each later hour one step ahead."""
    train_df, test_df = split_train_test(build_station_samples(stations), cutoff)
    fit_free_bikes_model(train_df, folder)
    forecasts = _with_predicted_bikes(test_df, folder)
    forecasts = forecasts.select("id", "hour_start", "previous", "actual", "predicted")
    return report_errors(
        forecasts, folder, "actual", "predicted", baseline=F.col("previous")
    )


def predict_running_out(
    stations: DataFrame, cutoff: datetime, folder: Folder
) -> DataFrame:
    """Train on the hours before `cutoff` and predict stockout probability of non-empty stations."""
    samples = build_station_samples(stations).filter(F.col("previous") > 0)
    train_df, test_df = split_train_test(
        samples.withColumn("ran_empty", F.col("lowest") == 0), cutoff
    )
    fit_stockout_model(train_df, folder)
    predictions = STOCKOUT_MODEL.predict(test_df, folder).select(
        "id",
        "hour_start",
        "previous",
        "ran_empty",
        F.col("estimate").alias("probability"),
    )
    base_rate = train_df.agg(F.avg(F.col("ran_empty").cast("double"))).scalar()
    return report_errors(predictions, folder, "ran_empty", "probability", base_rate)


def forecast_availability(
    stations: DataFrame,
    hour: datetime,
    bikes_model_folder: Folder,
    stockout_model_folder: Folder,
) -> DataFrame:
    """Use the saved models to predict bike counts and stockouts for the hour starting at `hour`.

    Only the preceding hour is read. `probability` is null for stations that are already empty.
    """
    previous_hour_df = between(stations, hour - HOUR, hour).filter(
        F.col("ts") < as_utc(hour)
    )
    samples = latest_n_per_group(
        filter_valid_bike_counts(previous_hour_df), ["id"]
    ).select(
        "id",
        F.lit(as_utc(hour)).alias("hour_start"),
        F.col("free_bikes").alias("previous"),
    )
    predictions = STOCKOUT_MODEL.predict(
        _with_predicted_bikes(samples, bikes_model_folder), stockout_model_folder
    )
    probability = F.when(F.col("previous") > 0, F.col("estimate"))
    return predictions.withColumn("probability", probability).drop("estimate")


def _with_predicted_bikes(samples: DataFrame, folder: Folder) -> DataFrame:
    predicted = F.greatest("estimate", F.lit(0.0))
    return (
        FREE_BIKES_MODEL.predict(samples, folder)
        .withColumn("predicted", predicted)
        .drop("estimate")
    )


def _drop_faulty_counts(samples: DataFrame) -> DataFrame:
    return samples.filter(
        (F.col("previous") != FAULTY_COUNT) & (F.col("actual") != FAULTY_COUNT)
    )
