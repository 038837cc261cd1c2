"""Plans that train and save a model, then return its predictions for held-out hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.clock import as_utc
from kerbside.models import bike_flow, congestion, stations, usage
from kerbside.models.backtest import split_train_test
from kerbside.plans.defaults import REPORT_TIME, TRAINING_CUTOFF
from kerbside.session import run_concurrently
from kerbside.sources.catalog import Catalog
from kerbside.sources.warehouse import Warehouse


def station_usage_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster stations into four groups by their daily occupancy profile."""
    model_dir = Warehouse(spark, root).output("usage_clusters")
    return usage.usage_clusters(Catalog(spark, data_dir)["station_status"], model_dir)


def forecast_free_bikes(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Forecast each station's free bikes one hour ahead.

    Returns one row per station and hour from `cutoff` onwards, with actual values. The baseline is
    a persistence (no-change) forecast.
    """
    model_dir = Warehouse(spark, root).output("free_bikes_model")
    return stations.forecast_bikes(
        Catalog(spark, data_dir)["station_status"], cutoff, model_dir
    )


def predict_station_empty(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the probability that a non-empty station runs out of bikes within the next hour.

    Returns one row per non-empty station and hour from `cutoff` onwards, with actual outcomes.
    """
    model_dir = Warehouse(spark, root).output("running_out_model")
    return stations.predict_running_out(
        Catalog(spark, data_dir)["station_status"], cutoff, model_dir
    )


def station_outlook(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Forecast each station's bike count and stockout risk in the current hour, for dispatch."""
    history = Catalog(spark, data_dir)["station_status"]
    warehouse = Warehouse(spark, root)
    hour = as_utc(as_of).replace(minute=0, second=0, microsecond=0)
    train_df, _ = split_train_test(stations.build_station_samples(history), hour)
    bikes_model_dir = warehouse.output("free_bikes_model")
    stockout_model_dir = warehouse.output("running_out_model")
    training_jobs = [
        lambda: stations.fit_free_bikes_model(train_df, bikes_model_dir),
        lambda: stations.fit_stockout_model(train_df, stockout_model_dir),
    ]
    run_concurrently(spark, training_jobs)
    return stations.forecast_availability(
        history, hour, bikes_model_dir, stockout_model_dir
    )


def predict_congestion(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the probability that each road segment is congested one hour ahead.

    Returns one row per segment and hour from `cutoff` onwards, with actual outcomes.
    """
    model_dir = Warehouse(spark, root).output("congestion_model")
    return congestion.predict_hindrance(
        Catalog(spark, data_dir)["traffic_status"], cutoff, model_dir
    )


def forecast_bike_flow(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Forecast the next day's hourly bike flow at every counter.

    Only readings before `cutoff` are used. The baseline is the per-counter mean.
    """
    model_dir = Warehouse(spark, root).output("bike_flow_model")
    return bike_flow.forecast_flow(
        Catalog(spark, data_dir)["counter_readings"], cutoff, model_dir
    )
