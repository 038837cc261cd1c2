"""Station time series analytics: outages, availability and flows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.analytics.readings import (
    filter_valid_bike_counts,
    filter_valid_dock_counts,
    filter_fault_free,
)
from kerbside.functions import clock
from kerbside.functions.clock import DAY, HOUR, POLL_INTERVAL, utc_date
from kerbside.operators.frames import total, union_all
from kerbside.operators.latest import latest_per_interval, latest_values
from kerbside.operators.quantiles import observed_quantile, with_cumulative_counts
from kerbside.operators.timeline import Timeline
from kerbside.session import materialize

# How long an observation remains valid when no newer one follows.
MAX_GAP = 3 * POLL_INTERVAL
# Steps are computed in periods of this many max gaps, which bounds the task size for hot keys.
PERIOD_GAPS = 48

_MICROSECOND = timedelta(microseconds=1)
_COUNT_COLUMNS = ("free_bikes", "empty_slots")
_EVENT_COUNT_COLUMNS = ("rentals", "returns")
_READING_COLUMNS = ("id", "ts", "seq", "free_bikes")
_ALERT_COLUMN_TYPES = {
    "alert": "string",
    "empty_seconds": "double",
    "state_since": "timestamp",
}


def empty_alerts(stations: DataFrame) -> DataFrame:
    """Return `ran_empty` and `refilled` alerts, including how long the station was empty."""
    return filter_alerts(
        get_empty_state_markers(
            filter_valid_bike_counts(stations).select(*_READING_COLUMNS)
        )
    )


def filter_alerts(markers: DataFrame) -> DataFrame:
    """Keep the state markers that raise an alert."""
    alerts = markers.filter(F.col("alert").isNotNull())
    return alerts.select("seq", "id", "ts", "alert", "free_bikes", "empty_seconds")


def get_empty_state_markers(readings: DataFrame) -> DataFrame:
    """Compact readings to state markers: `alert` rows and each station's first row of each day.

    A marker's state applies from `state_since` to `until`, which covers the omitted readings. A
    station's first input row may be an existing marker that summarises all of its earlier history.
    """
    for name, data_type in _ALERT_COLUMN_TYPES.items():
        if name not in readings.columns:
            readings = readings.withColumn(name, F.lit(None).cast(data_type))
    timeline = Timeline(readings, "id")
    is_empty = F.col("free_bikes") == 0
    was_empty = F.col("previous_free_bikes").eqNullSafe(0)
    is_new = F.col("state_since").isNull()
    state_changed = is_empty != was_empty
    state_start = F.when(state_changed | F.col("previous_ts").isNull(), F.col("ts"))
    alert = F.when(state_changed, F.when(is_empty, "ran_empty").otherwise("refilled"))
    markers = (
        timeline.with_previous(
            readings.select(*_READING_COLUMNS, *_ALERT_COLUMN_TYPES), "free_bikes", "ts"
        )
        .filter(state_changed | ~utc_date("ts").eqNullSafe(utc_date("previous_ts")))
        .withColumn("alert", F.when(is_new, alert).otherwise(F.col("alert")))
        .withColumn("began", F.coalesce("state_since", state_start))
    )
    if timeline.is_cut:
        markers = materialize(markers)
    empty_duration = F.when(
        F.col("alert") == "refilled", clock.seconds_between("previous_began", "ts")
    )
    return timeline.with_next(timeline.with_previous(markers, "began"), "ts").select(
        *_READING_COLUMNS,
        "alert",
        F.coalesce("empty_seconds", empty_duration).alias("empty_seconds"),
        F.coalesce("began", "previous_began").alias("state_since"),
        F.col("next_ts").alias("until"),
    )


def outage_episodes(stations: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Find contiguous periods in which a station was `empty`, `full` or `out_of_service`."""
    no_bikes = F.col("free_bikes") == 0
    no_docks = F.col("empty_slots") == 0
    state = (
        F.when(no_bikes & no_docks, "out_of_service")
        .when(no_bikes, "empty")
        .when(no_docks, "full")
    )
    readings = filter_valid_dock_counts(stations).select(
        "id", "ts", "seq", state.alias("state")
    )
    runs = Timeline(readings, "id").runs(readings, ["state"], max_gap)
    return runs.filter(F.col("state").isNotNull()).select(
        F.col("seq").alias("first_seq"),
        "id",
        "state",
        F.col("ts").alias("started_at"),
        "ended_at",
        "observations",
    )


def availability(
    stations: DataFrame, period: timedelta = DAY, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Compute covered, empty and full seconds and mean free bikes per station and `period_start`.

    Each reading is valid until the station's next one, up to `max_gap`. Time weighting avoids a
    bias towards stations that report frequently.
    """
    readings = filter_valid_dock_counts(stations).select(
        "id", "ts", "seq", *_COUNT_COLUMNS
    )
    valid_until = F.least("next_ts", clock.shift("ts", max_gap))
    periods = clock.time_steps(clock.floor_time("ts", period), "until", period)
    start = F.greatest("ts", "period_start")
    end = clock.shift("period_start", period)
    # Integer microseconds sum exactly, so the covered time never exceeds the period length.
    duration_us = F.col("held")
    bikes = F.col("free_bikes").cast("double")
    return (
        Timeline(readings, "id")
        .with_next(readings, "ts")
        .withColumn("until", valid_until)
        .withColumn("period_start", F.explode(periods))
        .withColumn("held", F.unix_micros(F.least("until", end)) - F.unix_micros(start))
        .filter(duration_us > 0)
        .groupBy("id", "period_start")
        .agg(
            (F.sum(duration_us) / 1e6).alias("covered_seconds"),
            (total(F.when(bikes == 0, duration_us)) / 1e6).alias("empty_seconds"),
            (total(F.when(F.col("empty_slots") == 0, duration_us)) / 1e6).alias(
                "full_seconds"
            ),
            (F.sum(duration_us * bikes) / F.sum(duration_us)).alias("mean_free_bikes"),
        )
    )


def count_steps(
    stations: DataFrame, max_gap: timedelta = MAX_GAP, events: DataFrame | None = None
) -> DataFrame:
    """Compute the `change` in bikes for each step between observations at `previous_ts` and `ts`.

    Rows are deduplicated to the latest per station and timestamp, and gaps above `max_gap` are
    excluded. Since no step is longer than that, each station and period is processed independently,
    with rows near a boundary replicated into the adjacent period.

    Given `events` with non-null `id`, `ts` and `is_rental`, each step also counts its `rentals` and
    `returns`. An event outside all steps gets its own row, with null `previous_ts` and `change`.
    """
    period = PERIOD_GAPS * max_gap
    row_period = clock.floor_time("ts", period)
    lookback_period, lookahead_period = (
        clock.floor_time(clock.shift("ts", offset), period)
        for offset in (-max_gap, max_gap)
    )
    window = Window.partitionBy("id", "period").orderBy("ts")
    df = latest_values(filter_valid_bike_counts(stations), ["id", "ts"], ["free_bikes"])
    output_filter = F.col("ts") <= clock.shift("previous_ts", max_gap)
    count_cols = ()
    if events is None:
        df = _explode_by_period(df, row_period, lookahead_period).withColumn(
            "previous_ts", F.lag("ts").over(window)
        )
    else:
        # An event with the same timestamp as an observation belongs to the step that ends there.
        window = window.orderBy("ts", F.asc_nulls_last("is_rental"))
        df = _aggregate_step_events(
            _explode_by_period(
                union_all([df, events]), lookback_period, lookahead_period
            ),
            window,
            max_gap,
        )
        output_filter = output_filter | F.col("is_rental").isNotNull()
        count_cols = _EVENT_COUNT_COLUMNS
    return (
        df.withColumn("change", F.col("free_bikes") - F.lag("free_bikes").over(window))
        .filter((F.col("period") == row_period) & output_filter)
        .select("id", "previous_ts", "ts", "change", *count_cols)
    )


def _explode_by_period(df: DataFrame, *period_cols: Column) -> DataFrame:
    """Emit each row once per distinct `period` and repartition by station and period."""
    periods = F.explode(F.array_distinct(F.array(*period_cols)))
    return df.withColumn("period", periods).repartition("id", "period")


def _aggregate_step_events(
    df: DataFrame, window: WindowSpec, max_gap: timedelta
) -> DataFrame:
    """Add `previous_ts` to observations and replace the events within each step with their counts.

    Counts are computed as differences of running totals, which avoids grouping by step.
    """
    is_event = F.col("is_rental").isNotNull()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_cols = {
        "previous_ts": F.expr("lag(observed_at) IGNORE NULLS").over(window),
        "next_ts": F.expr("lead(observed_at) IGNORE NULLS").over(window),
        "rentals": F.count_if(F.col("is_rental")).over(cumulative_window),
        "returns": F.count_if(~F.col("is_rental")).over(cumulative_window),
    }
    is_within_step = is_event & (
        F.col("next_ts") <= clock.shift("previous_ts", max_gap)
    )
    deltas = {
        name: F.col(name) - F.lag(name, default=0).over(window)
        for name in _EVENT_COUNT_COLUMNS
    }
    return (
        df.withColumn("observed_at", F.when(~is_event, F.col("ts")))
        .withColumns(window_cols)
        .filter(~is_within_step.eqNullSafe(True))
        .withColumn("previous_ts", F.when(~is_event, F.col("previous_ts")))
        .withColumns(deltas)
    )


def step_totals() -> list[Column]:
    """Return aggregate expressions over `count_steps`: steps, bikes taken and bikes returned."""
    change = F.col("change")
    return [
        F.count(change).alias("step_count"),
        total(F.greatest(-change, F.lit(0))).alias("bikes_taken"),
        total(F.greatest(change, F.lit(0))).alias("bikes_returned"),
    ]


def hourly_flows(stations: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Infer bikes taken and returned per station and hour from changes between observations."""
    return (
        count_steps(stations, max_gap)
        .groupBy("id", clock.floor_time("ts", HOUR).alias("hour_start"))
        .agg(*step_totals(), F.sum("change").alias("net_change"))
    )


def weekly_profile(stations: DataFrame) -> DataFrame:
    """Summarise free bikes per station, weekday and hour, using one sample per poll interval."""
    group_keys = ["id", "weekday", "hour_of_day"]
    samples = latest_per_interval(
        filter_valid_bike_counts(stations),
        "id",
        POLL_INTERVAL,
        "polled_at",
        ["free_bikes"],
    )
    histogram = samples.groupBy(
        "id",
        clock.utc_weekday("ts").alias("weekday"),
        clock.utc_hour("ts").alias("hour_of_day"),
        "free_bikes",
    ).count()
    total_bikes = F.sum(F.col("free_bikes").cast("double") * F.col("count"))
    return (
        with_cumulative_counts(histogram, group_keys, "free_bikes")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("samples"),
            (total_bikes / F.sum("count")).alias("mean_bikes"),
            observed_quantile("free_bikes", 10).alias("p10_bikes"),
            observed_quantile("free_bikes", 50).alias("median_bikes"),
            observed_quantile("free_bikes", 90).alias("p90_bikes"),
        )
    )


def resample_counts(
    stations: DataFrame,
    interval: timedelta = POLL_INTERVAL,
    carry: timedelta = 6 * POLL_INTERVAL,
) -> DataFrame:
    """Resample each station's counts to a fixed interval, forward-filling for at most `carry`.

    Rows are first deduplicated to one per station and tick, so the number of ticks bounds the
    size of each window partition.
    """
    first_tick = clock.ceil_time("ts", interval).alias("first_tick")
    replaced_at = F.lead("first_tick").over(
        Window.partitionBy("id").orderBy("first_tick")
    )
    valid_until = F.least(
        clock.shift("ts", carry), clock.shift(replaced_at, -_MICROSECOND)
    )
    return (
        latest_values(
            filter_valid_dock_counts(stations), ["id", first_tick], _COUNT_COLUMNS
        )
        .withColumn("until", valid_until)
        .withColumn(
            "tick", F.explode(clock.time_steps("first_tick", "until", interval))
        )
        .select(
            "id",
            "tick",
            F.col("ts").alias("observed_at"),
            "free_bikes",
            "empty_slots",
            (F.col("tick") >= clock.shift("ts", interval)).alias("is_carried"),
        )
    )


def network_availability(stations: DataFrame) -> DataFrame:
    """Compute network totals per tick. Unlike the dashboard gauges, count each station once."""
    return (
        resample_counts(filter_fault_free(stations), carry=MAX_GAP)
        .groupBy("tick")
        .agg(
            F.count("*").alias("stations"),
            F.sum("free_bikes").alias("free_bikes"),
            F.sum("empty_slots").alias("empty_slots"),
            F.count_if(F.col("free_bikes") == 0).alias("empty_stations"),
            F.count_if(F.col("empty_slots") == 0).alias("full_stations"),
        )
    )
