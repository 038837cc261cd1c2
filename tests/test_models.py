"""Check that models outperform their baselines on held-out hours without future data leakage."""

import json
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.models import bike_flow, congestion, stations, usage
from kerbside.plans import forecasts
from kerbside.plans.defaults import TRAINING_CUTOFF
from kerbside.sources.catalog import Catalog
from tests.compare import assert_same_rows, read_table, collect_records, utc

HOUR = timedelta(hours=1)


def group_values_by_hour(
    data_dir, table: str, key_col: str, value_col: str
) -> dict[tuple, list]:
    """Group valid values by entity and clock hour, in chronological order."""
    grouped = defaultdict(list)
    for row in sorted(
        read_table(data_dir, table), key=lambda row: (row["ts"], row["seq"])
    ):
        if (
            row[key_col] not in (None, 0)
            and row[value_col] is not None
            and row[value_col] >= 0
        ):
            grouped[
                row[key_col], row["ts"].replace(minute=0, second=0, microsecond=0)
            ].append(row[value_col])
    return dict(grouped)


def iter_consecutive_hours(hourly_values: dict):
    """Yield (entity, hour, previous hour's last value, values) where the previous hour has data."""
    for (entity, hour), values in hourly_values.items():
        if (entity, hour - HOUR) in hourly_values:
            yield entity, hour, hourly_values[entity, hour - HOUR][-1], values


def split_train_test(samples: list[dict]) -> tuple[list[dict], list[dict]]:
    train = [sample for sample in samples if sample["hour_start"] < TRAINING_CUTOFF]
    return train, [
        sample for sample in samples if sample["hour_start"] >= TRAINING_CUTOFF
    ]


def columns(rows: list[dict], *names: str):
    return [np.array([row[name] for row in rows], dtype=float) for name in names]


def assert_beats_the_base_rate(
    result: list[dict], samples: list[dict], label_col: str
) -> None:
    train, test = split_train_test(samples)
    assert_same_rows(result, test)
    probabilities, labels = columns(result, "probability", label_col)
    base_rate = columns(train, label_col)[0].mean()
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert ((probabilities - labels) ** 2).mean() <= 0.9 * (
        (base_rate - labels) ** 2
    ).mean()


def test_bike_forecast_beats_persistence_baseline_and_reports_rmse(
    spark, data_dir, tmp_path
):
    hourly_values = group_values_by_hour(data_dir, "station_status", "id", "free_bikes")
    samples = [
        {"id": station, "hour_start": hour, "previous": previous, "actual": values[-1]}
        for station, hour, previous, values in iter_consecutive_hours(hourly_values)
    ]
    result = collect_records(
        forecasts.forecast_free_bikes(spark, data_dir, str(tmp_path))
    )
    assert_same_rows(result, split_train_test(samples)[1])
    predicted, previous, actual = columns(result, "predicted", "previous", "actual")
    model_rmse, baseline_rmse = (
        np.sqrt(((forecast - actual) ** 2).mean()) for forecast in (predicted, previous)
    )
    assert predicted.min() >= 0 and model_rmse < baseline_rmse
    (report,) = [
        json.loads(file.read_text()) for file in tmp_path.glob("**/errors/*.json")
    ]
    assert (report["model_rmse"], report["baseline_rmse"]) == pytest.approx(
        (model_rmse, baseline_rmse)
    )


def test_empty_station_prediction_beats_base_rate(spark, data_dir):
    hourly_values = group_values_by_hour(data_dir, "station_status", "id", "free_bikes")
    samples = [
        {
            "id": station,
            "hour_start": hour,
            "previous": previous,
            "ran_empty": 0 in values,
        }
        for station, hour, previous, values in iter_consecutive_hours(hourly_values)
        if previous > 0
    ]
    result = collect_records(forecasts.predict_station_empty(spark, data_dir))
    assert_beats_the_base_rate(result, samples, "ran_empty")


def test_congestion_prediction_beats_base_rate(spark, data_dir):
    hourly_values = group_values_by_hour(
        data_dir, "traffic_status", "idtramo", "estado"
    )
    samples = [
        {
            "idtramo": segment_id,
            "hour_start": hour,
            "was_hindered": previous >= 1,
            "hindered": values[-1] >= 1,
        }
        for segment_id, hour, previous, values in iter_consecutive_hours(hourly_values)
    ]
    result = collect_records(forecasts.predict_congestion(spark, data_dir))
    assert_beats_the_base_rate(result, samples, "hindered")


def test_flow_forecast_beats_counter_mean_baseline(spark, data_dir):
    hourly_values = group_values_by_hour(
        data_dir, "counter_readings", "punto_medida", "intensidad"
    )
    train, test = split_train_test(
        [
            {"punto_medida": c, "hour_start": h, "actual": np.mean(v)}
            for (c, h), v in hourly_values.items()
        ]
    )
    train_values = defaultdict(list)
    for sample in train:
        train_values[sample["punto_medida"]].append(sample["actual"])
    eval_samples = [sample for sample in test if sample["punto_medida"] in train_values]
    result = collect_records(forecasts.forecast_bike_flow(spark, data_dir))
    assert_same_rows(
        result,
        [
            s | {"baseline": np.mean(train_values[s["punto_medida"]])}
            for s in eval_samples
        ],
    )
    predicted, baseline, actual = columns(result, "predicted", "baseline", "actual")
    assert predicted.min() >= 0
    assert np.abs(predicted - actual).mean() <= 0.8 * np.abs(baseline - actual).mean()


MODELS = [
    (stations.forecast_bikes, "station_status", "id", "free_bikes", "predicted"),
    (stations.predict_running_out, "station_status", "id", "free_bikes", "probability"),
    (
        congestion.predict_hindrance,
        "traffic_status",
        "idtramo",
        "estado",
        "probability",
    ),
    (
        bike_flow.forecast_flow,
        "counter_readings",
        "punto_medida",
        "intensidad",
        "predicted",
    ),
]


@pytest.mark.parametrize("model, table, key, value, output", MODELS)
def test_predictions_do_not_leak_future_data(
    spark, small_data_dir, warehouse, model, table, key, value, output
):
    source_df = Catalog(spark, small_data_dir)[table]
    is_day_ahead = model is bike_flow.forecast_flow
    perturbed_from = TRAINING_CUTOFF + (0 if is_day_ahead else 6) * HOUR
    perturbed_value = F.when(
        F.col("ts") >= perturbed_from, (F.col(value) == 0).cast("long")
    )
    results = []
    for history_df in (
        source_df,
        source_df.withColumn(value, F.coalesce(perturbed_value, value)),
    ):
        predictions_df = model(
            history_df.filter(source_df[value] >= 0),
            TRAINING_CUTOFF,
            warehouse.output("model"),
        )
        if not is_day_ahead:
            predictions_df = predictions_df.filter(
                F.col("hour_start") <= perturbed_from
            )
        results.append(
            collect_records(predictions_df.select(key, "hour_start", output))
        )
    assert results[0]
    assert_same_rows(*results)


@pytest.mark.parametrize("model, table, key, value, output", MODELS[:3])
def test_cold_start_entities_get_predictions(
    spark, awkward_dir, warehouse, model, table, key, value, output
):
    source_df = Catalog(spark, awkward_dir)[table]
    (predictions,) = columns(
        collect_records(model(source_df, utc("2019-01-01"), warehouse.output("model"))),
        output,
    )
    assert (
        len(predictions) and np.isfinite(predictions).all() and predictions.min() >= 0
    )


def test_station_outlook_matches_backtest_for_same_hour(spark, small_data_dir):
    hour = TRAINING_CUTOFF + 7 * HOUR
    outlook = collect_records(
        forecasts.station_outlook(spark, small_data_dir, as_of=hour + HOUR / 3)
    )
    hourly_values = group_values_by_hour(
        small_data_dir, "station_status", "id", "free_bikes"
    )
    previous_bikes = {
        station: values[-1]
        for (station, ts), values in hourly_values.items()
        if ts == hour - HOUR
    }
    assert {row["id"]: row["previous"] for row in outlook} == previous_bikes
    assert all(
        (row["probability"] is None) == (row["previous"] == 0) for row in outlook
    )
    backtests = {
        "predicted": forecasts.forecast_free_bikes,
        "probability": forecasts.predict_station_empty,
    }
    for output_col, plan in backtests.items():
        backtest_df = plan(spark, small_data_dir, cutoff=hour).filter(
            F.col("hour_start") == hour
        )
        expected = {
            row["id"]: row
            for row in collect_records(
                backtest_df.select("id", "hour_start", output_col)
            )
        }
        assert expected
        assert_same_rows(
            [row for row in outlook if row["id"] in expected], list(expected.values())
        )


def find_min_clustering_cost(profiles: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(300):
        centroids = profiles[rng.choice(len(profiles), 4, replace=False)]
        for _ in range(15):
            squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [profiles[labels == n].mean(axis=0) for n in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_usage_clusters_are_compact_saved_and_deterministic(spark, data_dir, warehouse):
    fill_ratios = defaultdict(lambda: defaultdict(list))
    for row in read_table(data_dir, "station_status"):
        counts = (row["free_bikes"], row["empty_slots"])
        if (
            row["id"] is not None
            and None not in counts
            and min(counts) >= 0
            and sum(counts)
        ):
            fill_ratios[row["id"]][row["ts"].hour].append(counts[0] / sum(counts))
    station_ids = sorted(
        station for station in fill_ratios if len(fill_ratios[station]) == 24
    )
    profiles = np.array(
        [
            [np.mean(fill_ratios[station][hour]) for hour in range(24)]
            for station in station_ids
        ]
    )
    history_df = Catalog(spark, data_dir)["station_status"]
    output_dir = warehouse.output("types")
    result = collect_records(usage.usage_clusters(history_df, output_dir).orderBy("id"))
    mean_fill, labels, distance = columns(result, "mean_fill", "cluster_no", "distance")
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    saved = collect_records(spark.read.parquet(output_dir.path).orderBy("cluster_no"))
    assert [row["id"] for row in result] == station_ids
    assert mean_fill == pytest.approx(profiles.mean(axis=1))
    assert np.array([row["mean_profile"] for row in saved]) == pytest.approx(centroids)
    assigned_centroids = centroids[labels.astype(int)]
    assert distance == pytest.approx(
        np.linalg.norm(profiles - assigned_centroids, axis=1), abs=1e-8
    )
    assert (distance**2).sum() <= 1.25 * find_min_clustering_cost(profiles)
    rerun_df = usage.usage_clusters(
        history_df.repartition(7), warehouse.output("again")
    )
    assert_same_rows(rerun_df, result)


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_cluster_count_is_capped_by_distinct_profile_count(spark, warehouse, distinct):
    rows = [
        (
            f"{profile_id}-{copy}",
            utc("2020-09-30") + hour * HOUR,
            profile_id**2,
            30 - profile_id**2,
        )
        for profile_id in range(distinct)
        for copy in range(40 if profile_id == 0 else 1)
        for hour in range(24)
    ]
    rows.append(("lacks hours", utc("2020-09-30"), 1, 1))
    schema = "id string, ts timestamp, free_bikes long, empty_slots long"
    history_df = spark.createDataFrame(rows, schema)
    result = collect_records(
        usage.usage_clusters(history_df, warehouse.output("types"))
    )
    assert {row["cluster_no"] for row in result} == set(range(min(distinct, 4)))
    assert len({(row["id"][0], row["cluster_no"]) for row in result}) == distinct
