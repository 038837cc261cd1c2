"""Data quality filters for analytics. The tables store feed values without validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel value that a station reports when its count is unknown.
FAULTY_COUNT = 255


def filter_valid_bike_counts(stations: DataFrame) -> DataFrame:
    """Keep station rows with a non-null id and a non-negative bike count."""
    return stations.filter(F.col("id").isNotNull() & (F.col("free_bikes") >= 0))


def filter_valid_dock_counts(stations: DataFrame) -> DataFrame:
    """Keep station rows with a non-null id and non-negative bike and free dock counts."""
    return filter_valid_bike_counts(stations).filter(F.col("empty_slots") >= 0)


def working_docks() -> Column:
    """Return a station's number of working docks, occupied or free."""
    return F.col("free_bikes") + F.col("empty_slots")


def filter_in_service(stations: DataFrame) -> DataFrame:
    """Keep rows with valid counts where the station is open and has working docks."""
    return filter_valid_dock_counts(stations).filter(
        (F.col("status") == "OPEN") & (working_docks() > 0)
    )


def filter_fault_free(stations: DataFrame) -> DataFrame:
    """Keep in-service station rows where neither count is the fault code."""
    return filter_in_service(stations).filter(
        F.greatest("free_bikes", "empty_slots") != FAULTY_COUNT
    )


def filter_known_segments(traffic: DataFrame) -> DataFrame:
    """Keep traffic rows with a known segment id. All roads reported without an id share id 0."""
    return traffic.filter(F.col("idtramo") != 0)


def filter_known_states(traffic: DataFrame) -> DataFrame:
    """Keep traffic rows with both a known segment id and a known state."""
    return filter_known_segments(traffic).filter(F.col("estado") >= 0)


def filter_valid_flows(counters: DataFrame) -> DataFrame:
    """Keep counter rows with a non-null id and a non-negative flow."""
    return counters.filter(
        F.col("punto_medida").isNotNull() & (F.col("intensidad") >= 0)
    )
