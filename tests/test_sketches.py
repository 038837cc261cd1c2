"""Check that approximate reports match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from kerbside.analytics import feed_health
from kerbside.dashboard.layers import ALL_LAYERS
from kerbside.plans import history
from tests.compare import read_table, collect_records, utc


def test_daily_monthly_and_overall_distinct_counts_are_within_tolerance(spark, any_dir):
    keys_by_period = defaultdict(list)
    for layer in ALL_LAYERS:
        for row in read_table(any_dir, layer.table):
            if row[layer.key] is not None:
                for period in (f"{row['ts']:%Y-%m-%d}", f"{row['ts']:%Y-%m}", "all"):
                    keys_by_period[layer.name, period].append(row[layer.key])
    result = collect_records(history.approx_reporting_entities(spark, any_dir))
    assert sorted((row["layer"], row["period"]) for row in result) == sorted(
        keys_by_period
    )
    for row in result:
        keys = keys_by_period[row["layer"], row["period"]]
        assert row["observations"] == len(keys)
        assert abs(row["entities"] - len(set(keys))) <= max(2, 0.05 * len(set(keys)))


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, any_dir):
    delays = defaultdict(list)
    for layer in ALL_LAYERS:
        for row in read_table(any_dir, layer.table):
            if row.get("modified") is not None:
                delay = (row["ts"] - row["modified"]).total_seconds()
                delays[layer.name, row["ts"].date()].append(delay)
    result = collect_records(history.approx_feed_delay(spark, any_dir))
    assert sorted((row["layer"], row["obs_date"]) for row in result) == sorted(delays)
    for row in result:
        sorted_delays = sorted(delays[row["layer"], row["obs_date"]])
        assert (row["observations"], row["max_delay"]) == (
            len(sorted_delays),
            sorted_delays[-1],
        )
        assert row["ahead_rows"] == sum(delay < 0 for delay in sorted_delays)
        for percentile in (50, 90, 99):
            low, high = (
                math.ceil(len(sorted_delays) * (percentile + offset) / 100)
                for offset in (-0.5, 0.5)
            )
            assert (
                sorted_delays[low - 1]
                <= row[f"p{percentile}_delay"]
                <= sorted_delays[high - 1]
            )


def test_hot_station_keys_are_detected_with_counts_within_tolerance(spark, any_dir):
    daily_counts = defaultdict(Counter)
    for row in read_table(any_dir, "station_status"):
        if row["id"] is not None:
            daily_counts[row["ts"].date()][row["id"]] += 1
    result = collect_records(history.approx_flooding_stations(spark, any_dir))
    for row in result:
        counts = daily_counts[row["obs_date"]]
        assert (
            row["day_rows"] == counts.total()
            and counts[row["id"]] >= 0.04 * counts.total()
        )
        assert abs(row["estimated_rows"] - counts[row["id"]]) <= 0.005 * counts.total()
    hot_keys = {
        (day, key)
        for day, counts in daily_counts.items()
        for key in counts
        if counts[key] >= 0.05 * counts.total()
    }
    assert hot_keys and hot_keys <= {(row["obs_date"], row["id"]) for row in result}


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    row_id = F.col("id")
    key = F.when(row_id % 20 == 0, -1).when(row_id % 26 == 1, -2).otherwise(row_id)
    df = spark.range(400_000).select(
        key.alias("key"), F.lit(utc("2020-09-30")).alias("ts")
    )
    (hot_key,) = collect_records(feed_health.find_hot_keys(df, "key"))
    assert hot_key["key"] == -1 and abs(hot_key["estimated_rows"] - 20_000) <= 2_000
    exact_count = df.distinct().count()
    estimates_df = feed_health.entities_per_period(
        feed_health.daily_sketches(df, "key")
    )
    assert all(
        abs(row["entities"] - exact_count) <= 0.05 * exact_count
        for row in collect_records(estimates_df)
    )
