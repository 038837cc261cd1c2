"""Colour thresholds and value scaling for the dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Stops = Sequence[tuple[float, str]]

# The lower bound and colour of each gauge band and traffic state.
GAUGE_BANDS: dict[str, Stops] = {
    "empty_slots": ((0, "red"), (1000, "yellow"), (2000, "green")),
    "free_bikes": ((0, "green"), (2000, "yellow"), (6000, "red")),
}
TRAFFIC_COLOURS: Stops = ((0, "#40d01f"), (1, "#FF0000"))


def band(value: Column, stops: Stops) -> Column:
    """Return the label of the highest threshold at or below `value`, or null if there is none."""
    descending_stops = sorted(stops, reverse=True)
    return F.coalesce(
        *[F.when(value >= threshold, label) for threshold, label in descending_stops]
    )


def min_max_scale(value: Column, low: Column | float, high: Column | float) -> Column:
    """Scale `value` from [`low`, `high`] to [0, 1] without clamping; 0 if the bounds are equal."""
    scaled = F.try_divide(value.cast("double") - low, F.lit(high).cast("double") - low)
    return F.when(value.isNotNull(), F.coalesce(scaled, F.lit(0.0)))
