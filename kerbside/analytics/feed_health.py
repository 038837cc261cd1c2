"""Feed health metrics: coverage, reporting entities, ingestion delay and hot keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import Span, seconds_between, utc_date
from kerbside.operators.frames import (
    between,
    named_struct,
    union_with_label,
    total,
    union_all,
)

# 2^14 registers give a standard error of 0.8 percent in at most 16 KB.
_SKETCH_BITS = 14
# Quantiles have a relative rank error of at most 1/2000.
_QUANTILE_ACCURACY = 2_000
# Frequency estimates have an error of at most 3.5/4000 of the daily row count.
_MAX_TRACKED_KEYS = 4_000


def range_coverage(
    tables: Mapping[str, tuple[DataFrame, str]], as_of: datetime, spans: Sequence[Span]
) -> DataFrame:
    """Count the rows and distinct entities per table for each span ending at `as_of`.

    `tables` maps each table name to its DataFrame and key column. Each table is scanned once: rows
    are counted in the shortest range that contains them, then rolled up into the longer ranges.
    """
    starts = sorted((span.start(as_of) for span in spans), reverse=True)
    bucket_start = F.coalesce(
        *[F.when(F.col("ts") >= start, start) for start in starts]
    ).alias("since")
    ts_bounds = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    counts_by_table = {
        name: between(df, starts[-1], as_of)
        .groupBy(F.col(key).alias("entity"), bucket_start)
        .agg(F.count("*").alias("rows"), *ts_bounds)
        .withColumn("entity", F.col("entity").cast("string"))
        for name, (df, key) in tables.items()
    }
    counts = union_with_label(counts_by_table, "table_name")
    # Add one placeholder row per table so that empty tables report zero counts.
    placeholders = counts.sparkSession.range(1).select(
        F.explode(F.lit(list(tables))).alias("table_name")
    )
    ranges = [
        named_struct(span=F.lit(str(s)), range_start=F.lit(s.start(as_of)))
        for s in spans
    ]

    def value_if_in_range(col_name: str) -> Column:
        return F.when(F.col("since") >= F.col("range_start"), F.col(col_name))

    return (
        union_all([counts, placeholders])
        .select("*", F.inline(F.array(*ranges)))
        .groupBy("table_name", "span", "range_start")
        .agg(
            total(value_if_in_range("rows")).alias("row_count"),
            F.count_distinct(value_if_in_range("entity")).alias("entities"),
            F.min(value_if_in_range("first_ts")).alias("first_ts"),
            F.max(value_if_in_range("last_ts")).alias("last_ts"),
        )
    )


def daily_sketches(df: DataFrame, key: str) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of reporting entities per date."""
    # Keys are hashed first because the sketch would ignore an empty string.
    sketch = F.hll_sketch_agg(F.xxhash64(key), _SKETCH_BITS)
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(utc_date("ts").alias("obs_date"))
        .agg(F.count("*").alias("observations"), sketch.alias("sketch"))
    )


def entities_per_period(sketches: DataFrame, *group_keys: str) -> DataFrame:
    """Estimate distinct entities per day, per month and overall by merging daily sketches."""
    day = F.col("obs_date").cast("string")
    periods = F.array(day, F.substring_index(day, "-", 2), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy(*group_keys, "period")
        .agg(
            F.sum("observations").alias("observations"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("entities"),
        )
    )


def ingestion_delays(
    df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute daily statistics of the delay from event time to ingestion time, in seconds."""
    delay = seconds_between("modified", "ts")
    quantiles = F.percentile_approx(
        delay, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        df.filter(F.col("modified").isNotNull())
        .groupBy(utc_date("ts").alias("obs_date"))
        .agg(
            F.count("*").alias("observations"),
            F.count_if(delay < 0).alias("ahead_rows"),
            F.max(delay).alias("max_delay"),
            quantiles.alias("quantiles"),
        )
        .withColumns(
            {f"p{p}_delay": F.col("quantiles")[i] for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def find_hot_keys(df: DataFrame, key: str, min_share: float = 0.05) -> DataFrame:
    """Find keys with roughly `min_share` or more of a day's rows, using a frequent-items sketch.

    The threshold is 10% below `min_share`, so sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    top_keys = F.call_function(
        "approx_top_k",
        F.col(key),
        F.lit(math.ceil(1 / threshold) + 1),
        F.lit(_MAX_TRACKED_KEYS),
    )
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(utc_date("ts").alias("obs_date"))
        .agg(F.count("*").alias("day_rows"), top_keys.alias("leaders"))
        .select(
            "obs_date", "day_rows", F.inline("leaders").alias(key, "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("day_rows"))
        .select("obs_date", key, "day_rows", "estimated_rows")
    )
