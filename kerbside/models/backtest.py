"""Time-based train/test splitting and model evaluation against a baseline."""

from __future__ import annotations

from datetime import datetime
from logging import getLogger

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kerbside.functions.clock import HOUR, as_utc
from kerbside.session import materialize
from kerbside.sources.folders import Folder

log = getLogger(__name__)


def split_train_test(
    samples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split hourly samples into train (complete by `cutoff`) and test (starting at or after it)."""
    samples = materialize(samples)
    cutoff = as_utc(cutoff)
    hour_start = F.col("hour_start")
    return samples.filter(hour_start <= cutoff - HOUR), samples.filter(
        hour_start >= cutoff
    )


def report_errors(
    predictions: DataFrame,
    folder: Folder,
    label_col: str,
    prediction_col: str,
    baseline: Column,
) -> DataFrame:
    """Log model and baseline RMSE and MAE, save them with the model, and return the predictions."""
    predictions = materialize(predictions)
    label = F.col(label_col).cast("double")
    residuals = predictions.select(
        (F.col(prediction_col) - label).alias("model"),
        (baseline - label).alias("baseline"),
    )
    metrics = residuals.agg(
        F.count("*").alias("cases"),
        *[
            F.sqrt(F.avg(F.pow(name, 2))).alias(f"{name}_rmse")
            for name in residuals.columns
        ],
        *[F.avg(F.abs(name)).alias(f"{name}_mae") for name in residuals.columns],
    )
    observation = Observation()
    metrics = metrics.observe(
        observation, *[F.first(name).alias(name) for name in metrics.columns]
    )
    metrics.write.json((folder / "errors").path)
    log.info("errors of the model in %s: %s", folder.path, observation.get)
    return predictions
