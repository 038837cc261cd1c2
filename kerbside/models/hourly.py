"""Shared structure of the next-hour models: per-entity statistics and one global regression.

A sample is one entity in one clock hour. An entity's statistics are sums over its training samples,
both per hour of day (slot) and overall. They grow with the network, so they are stored in a table
and joined in rather than held as model weights.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import HOUR, shift, utc_hour
from kerbside.operators.frames import total
from kerbside.session import materialize
from kerbside.sources.folders import Folder

_MIN_REG_PARAM = 1e-3
_SCOPES = ("slot", "entity")


def with_previous_hour(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add each key's previous-hour `value_col` as `output_col`, dropping rows that have none."""
    window = Window.partitionBy(key).orderBy("hour_start")
    is_consecutive = F.lag("hour_start").over(window) == shift("hour_start", -HOUR)
    previous_value = F.when(is_consecutive, F.lag(value_col).over(window))
    return df.withColumn(output_col, previous_value).filter(
        F.col(output_col).isNotNull()
    )


def smoothed_mean(measure: str, scope: str, prior: Column | float) -> Column:
    """Return a measure's `slot` or `entity` mean, with `prior` as one pseudo-observation."""
    return (F.col(f"{scope}_{measure}") + prior) / (F.col(f"{scope}_cases") + 1)


@dataclass(frozen=True)
class HourlyModel:
    """Predicts the `label` column from `features`, which may use entity statistics of `measures`.

    For a continuous label, the model fits only the residual relative to `offset`.
    """

    key: str
    measures: Sequence[str]
    features: Callable[[], Sequence[Column]]
    is_probability: bool
    offset: Callable[[], Column] = field(default=lambda: F.lit(0.0))

    def fit(self, samples: DataFrame, folder: Folder) -> None:
        """Train on `samples` and save the model to a new folder."""
        samples = samples.withColumn("cases", F.lit(1.0))
        sums = [F.sum(F.col(name).cast("double")).alias(name) for name in self._summed]
        slot_map = F.map_from_entries(
            F.collect_list(F.struct("hour_of_day", F.struct(*self._summed)))
        )
        observation = Observation()
        entity_stats = (
            samples.groupBy(self.key, utc_hour("hour_start").alias("hour_of_day"))
            .agg(*sums)
            .groupBy(self.key)
            .agg(F.struct(*sums).alias("entity"), slot_map.alias("slots"))
            .observe(observation, total("entity.cases").alias("cases"))
        )
        entity_stats.write.parquet((folder / "habits").path)
        # Use leave-one-out statistics to avoid target leakage: at inference time, a sample's own
        # outcome is never part of them.
        leave_one_out_df = self._with_habits(samples, folder).withColumns(
            {
                name: F.col(name) - F.col(measure)
                for name, measure in self._habit_columns.items()
            }
        )
        label = F.col("label").cast("double") - self.offset()
        train_df = leave_one_out_df.select(
            self._vector(self.features()), label.alias("label")
        )
        train_df = materialize(train_df.union(self._prior(samples)))
        self._estimator(observation.get["cases"]).fit(train_df).save(
            (folder / "weights").path
        )

    def predict(self, samples: DataFrame, folder: Folder) -> DataFrame:
        """Add the saved model's `estimate` to each sample. Statistics of unseen entities are 0."""
        model_cls = (
            LogisticRegressionModel if self.is_probability else LinearRegressionModel
        )
        model = model_cls.load((folder / "weights").path)
        features_df = self._with_habits(samples, folder).select(
            "*", self._vector(self.features())
        )
        probability = vector_to_array(F.col("probability"))[1]
        estimate = (
            probability if self.is_probability else F.col("prediction") + self.offset()
        )
        return model.transform(features_df).select(
            *samples.columns, estimate.alias("estimate")
        )

    @property
    def _summed(self) -> list[str]:
        return ["cases", *self.measures]

    @property
    def _habit_columns(self) -> dict[str, str]:
        return {f"{scope}_{m}": m for scope in _SCOPES for m in self._summed}

    def _with_habits(self, samples: DataFrame, folder: Folder) -> DataFrame:
        entity_stats = samples.sparkSession.read.parquet((folder / "habits").path)
        sums = {
            f"{scope}_{name}": F.coalesce(f"{scope}.{name}", F.lit(0.0))
            for scope in _SCOPES
            for name in self._summed
        }
        return (
            samples.withColumn("hour_of_day", utc_hour("hour_start"))
            .join(entity_stats, self.key, "left")
            .withColumn("slot", F.try_element_at("slots", "hour_of_day"))
            .withColumns(sums)
        )

    def _estimator(self, num_samples: float) -> LogisticRegression | LinearRegression:
        """Build the estimator, with stronger regularization for fewer samples per feature."""
        reg_param = max(len(self.features()) / (num_samples + 1), _MIN_REG_PARAM)
        if self.is_probability:
            return LogisticRegression(regParam=reg_param, maxIter=30, tol=1e-4)
        return LinearRegression(regParam=reg_param, solver="normal")

    def _prior(self, samples: DataFrame) -> DataFrame:
        """Return two zero-vector samples with opposite labels, so data of any size can be fit."""
        label = F.col("id") if self.is_probability else 2 * F.col("id") - 1
        zero_vector = self._vector([F.lit(0)] * len(self.features()))
        return samples.sparkSession.range(0, 2, numPartitions=1).select(
            zero_vector, label.cast("double")
        )

    @staticmethod
    def _vector(features: Sequence[Column]) -> Column:
        return array_to_vector(F.array(*[f.cast("double") for f in features])).alias(
            "features"
        )
