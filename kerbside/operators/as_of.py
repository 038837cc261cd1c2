"""As-of (point-in-time) join: look up an entity's latest value at a given timestamp."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import floor_time, shift
from kerbside.operators.latest import latest_values

_LOOKBACKS_PER_PERIOD = 8


def as_of_join(
    probe_df: DataFrame,
    history_df: DataFrame,
    key: str,
    value_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Add to each probe row its key's latest `value_col` from at most `lookback` earlier.

    Both sides are unioned and sorted, so matching is a linear scan rather than a pairwise join.
    Rows are partitioned by key and a short time period; history rows near the end of a period are
    replicated into the next one.
    """
    period = _LOOKBACKS_PER_PERIOD * lookback
    period_starts = F.array(
        floor_time("ts", period), floor_time(shift("ts", lookback), period)
    )
    binned_history = latest_values(
        history_df, [key, F.col("ts").alias("_instant")], [value_col]
    ).select(
        key,
        "ts",
        F.struct("ts", value_col).alias("_known"),
        F.explode(F.array_distinct(period_starts)).alias("_period"),
    )
    binned_probes = probe_df.withColumn("_period", floor_time("ts", period))
    running_window = (
        Window.partitionBy(key, "_period")
        .orderBy("ts", "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_within_lookback = F.col("_known.ts") >= shift("ts", -lookback)
    return (
        binned_probes.unionByName(binned_history, allowMissingColumns=True)
        .withColumn("_is_probe", F.col("_known").isNull())
        .withColumn("_known", F.last("_known", ignorenulls=True).over(running_window))
        .filter("_is_probe")
        .select(
            *probe_df.columns,
            F.when(is_within_lookback, F.col("_known")[value_col]).alias(value_col),
        )
    )
