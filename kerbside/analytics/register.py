"""SCD Type 2 history of each station's name, address, location and card terminal."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import utc_date
from kerbside.operators.latest import recency_key
from kerbside.operators.timeline import Timeline
from kerbside.session import broadcast_if_small, materialize

TRACKED_ATTRIBUTES = ("name", "address", "banking", "latitude", "longitude")


def attribute_history(stations: DataFrame) -> DataFrame:
    """Return one row per version of a station's tracked attributes, treating null as unchanged."""
    candidates = materialize(
        _get_version_candidates(stations.filter(F.col("id").isNotNull()))
    )
    timeline = Timeline(candidates, "id")
    with_offsets = timeline.with_running_total(candidates, "rows_before", "weight")
    with_offsets = with_offsets.withColumn(
        "rows_before", F.col("rows_before") - F.col("weight")
    )
    is_new_version = F.col("rows_before") == 0
    for name in TRACKED_ATTRIBUTES:
        is_new_version |= F.col(name).isNotNull() & ~F.col(name).eqNullSafe(
            F.col(f"previous_{name}")
        )
    filled_cols = [
        F.coalesce(name, f"previous_{name}").alias(name) for name in TRACKED_ATTRIBUTES
    ]
    versions = timeline.with_previous(with_offsets, *TRACKED_ATTRIBUTES).filter(
        is_new_version
    )
    versions = materialize(
        versions.select("id", "ts", "seq", "rows_before", *filled_cols)
    )
    versions = timeline.with_row_number(versions, "version_no")
    end_offset = F.coalesce("next_rows_before", "all_rows")
    return (
        timeline.with_next(versions, "ts", "rows_before")
        .join(candidates.groupBy("id").agg(F.sum("weight").alias("all_rows")), "id")
        .select(
            "id",
            F.col("version_no").cast("int"),
            F.col("ts").alias("valid_from"),
            F.col("next_ts").alias("valid_to"),
            *TRACKED_ATTRIBUTES,
            (end_offset - F.col("rows_before")).alias("observations"),
        )
    )


def _get_version_candidates(stations: DataFrame) -> DataFrame:
    """Return rows that may start a version, with the number of rows each represents as `weight`.

    On most days a station's attributes do not change, so the day is collapsed to its first row.
    Only days with changes need a row-level sort.
    """
    readings = stations.select(
        "id", utc_date("ts").alias("day"), "ts", "seq", *TRACKED_ATTRIBUTES
    )
    first_row = F.min(F.struct("ts", "seq", *TRACKED_ATTRIBUTES))
    unchanged_checks = [
        F.min(name).eqNullSafe(first_row[name])
        & F.max(name).eqNullSafe(first_row[name])
        for name in TRACKED_ATTRIBUTES
    ]
    days = materialize(
        readings.groupBy("id", "day", *TRACKED_ATTRIBUTES)
        .agg(
            F.min("ts").alias("ts"),
            F.min_by("seq", recency_key()).alias("seq"),
            F.count("*").alias("weight"),
        )
        .groupBy("id", "day")
        .agg(
            first_row.alias("first"),
            F.sum("weight").alias("weight"),
            reduce(operator.and_, unchanged_checks).alias("is_steady"),
        )
    )
    changed_days = broadcast_if_small(days.filter("not is_steady").select("id", "day"))
    changed_day_rows = readings.join(changed_days, ["id", "day"]).withColumn(
        "weight", F.lit(1)
    )
    return (
        days.filter("is_steady")
        .select("id", "day", "first.*", "weight")
        .unionByName(changed_day_rows)
    )
