"""Persist a trained model's arrays as a small Parquet table on any storage Spark can write to."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from kerbside.llm.arrays import rows_as_lists


def save_arrays(spark: SparkSession, path: str, **arrays: np.ndarray) -> None:
    """Write a single row with one list column per array to `path`, which must not exist yet."""
    table = pa.table(
        {name: rows_as_lists(values[None, :]) for name, values in arrays.items()}
    )
    spark.createDataFrame(table).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`."""
    table = spark.read.parquet(path).limit(1).toArrow()
    return {name: table[name][0].values.to_numpy() for name in table.column_names}
