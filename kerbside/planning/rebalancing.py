"""Station rebalancing: surpluses and deficits, bike transfers and opening stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.analytics.readings import (
    working_docks,
    filter_in_service,
    filter_fault_free,
)
from kerbside.functions.clock import utc_date, utc_hour
from kerbside.operators.latest import recency_key
from kerbside.operators.matching import match_nearest_first


def compute_station_needs(stations: DataFrame) -> DataFrame:
    """Return current in-service stations with their `surplus` over half capacity and `need`."""
    bikes = F.col("free_bikes")
    capacity = F.col("docks")
    need = F.when(5 * bikes > 4 * capacity, "collect").when(
        5 * bikes < capacity, "deliver"
    )
    return (
        filter_in_service(stations)
        .withColumn("docks", working_docks())
        .withColumn("target_bikes", F.shiftright("docks", 1))
        .withColumns(
            {"surplus": bikes - F.col("target_bikes"), "need": need.otherwise("none")}
        )
    )


def plan_moves(stations: DataFrame, max_distance_m: float = 2000.0) -> DataFrame:
    """Plan transfers that bring current stations towards half capacity, nearest pairs first."""
    imbalances = compute_station_needs(stations).withColumnRenamed("surplus", "amount")
    return match_nearest_first(imbalances, max_distance_m).toDF(
        "from_id", "to_id", "bikes", "distance_m"
    )


def compute_opening_stock(history: DataFrame, min_hours: int = 12) -> DataFrame:
    """Compute each station's optimal start-of-day stock, which is not always half its capacity.

    Each past day gives a lower bound (the largest drop from the opening count) and an upper bound
    (capacity minus the largest rise). The median of all bounds minimises the total number of bikes
    by which they are violated. Days observed in fewer than `min_hours` distinct hours are excluded.
    """
    observed_hours = F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)")))
    daily_stats = (
        filter_fault_free(history)
        .withColumn("hour", utc_hour("ts"))
        .groupBy("id", utc_date("ts").alias("obs_date"))
        .agg(
            observed_hours.alias("hours"),
            F.min_by("free_bikes", recency_key()).alias("opening"),
            F.min("free_bikes").alias("lowest"),
            F.max("free_bikes").alias("highest"),
            F.max(working_docks()).alias("docks"),
        )
        .filter(F.col("hours") >= min_hours)
        .withColumn(
            "docks", F.max_by("docks", "obs_date").over(Window.partitionBy("id"))
        )
    )
    max_drop = F.col("opening") - F.col("lowest")
    max_rise = F.col("highest") - F.col("opening")
    optimal_stock = F.least(F.greatest(F.floor(F.median("limit")), F.lit(0)), "docks")
    return (
        daily_stats.withColumn(
            "limit", F.explode(F.array(max_drop, F.col("docks") - max_rise))
        )
        .groupBy("id", "docks")
        .agg(
            F.count_distinct("obs_date").alias("days"),
            F.avg("opening").alias("mean_opening"),
            F.avg(max_drop).alias("mean_fall"),
            F.avg(max_rise).alias("mean_rise"),
            optimal_stock.alias("opening_bikes"),
        )
    )
