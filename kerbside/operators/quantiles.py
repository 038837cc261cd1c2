"""Exact quantiles from histograms.

A histogram has one row per group and distinct value, with its `count`. Pre-aggregating reduces a
skewed group to its distinct values on the map side, and the windows here spill to disk if needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add `up_to`, the count at or below each row's value, and `size`, the group's total count."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return histogram.withColumns(
        {
            "up_to": F.sum("count").over(running_window),
            "size": F.sum("count").over(group_window),
        }
    )


def observed_quantile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value whose cumulative count reaches `percent` of its group."""
    return F.min(
        F.when(F.col("up_to") * 100 >= F.col("size") * percent, F.col(value_col))
    )


def with_median(
    histogram: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's `size` and its median as `output_col`; even sizes average the middle two."""
    group_window = Window.partitionBy(*keys)
    lower = observed_quantile(value_col, 50).over(group_window)
    upper = F.min(F.when(F.col("up_to") * 2 > F.col("size"), F.col(value_col))).over(
        group_window
    )
    cumulative_counts = with_cumulative_counts(histogram, keys, value_col)
    return cumulative_counts.withColumn(output_col, lower / 2 + upper / 2).drop("up_to")
