"""Test dashboard options and edge cases in the panel logic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from kerbside.dashboard import panels
from kerbside.dashboard.board import CITY_BOARD, STATION_BOARD, flatten
from kerbside.dashboard.layers import PARKING, TRAFFIC
from kerbside.functions.clock import Span
from kerbside.plans import dashboards, history, maps
from kerbside.plans.defaults import REPORT_TIME
from kerbside.sources.catalog import Catalog
from tests.compare import assert_same_rows, collect_records, utc


@pytest.fixture
def stations(spark):
    """Provide a status table for two stations that share a name, each polled twice.

    One station is closed at the report time and the other has a duplicate observation.
    """
    rows = [
        (1, utc("2020-09-30 11:53:00"), "a", "Mercat", "OPEN", 10, 2),
        (2, utc("2020-09-30 11:58:00"), "a", "Mercat", "OPEN", 8, 4),
        (3, utc("2020-09-30 11:58:00"), "a", "Mercat", "OPEN", 8, 4),
        (4, utc("2020-09-30 12:00:00"), "b", "Mercat", "CLOSED", None, 1),
        (5, utc("2020-09-30 12:00:01"), "b", "Mercat", "OPEN", 99, 99),
    ]
    df = spark.createDataFrame(
        rows, "seq ts id name status free_bikes empty_slots".split()
    )
    return {
        "station_status": df.withColumns(
            {"longitude": F.lit(1.0), "latitude": F.lit(2.0)}
        )
    }


def collect_panel_amounts(dashboard, tables, as_of=REPORT_TIME, **options) -> dict:
    rows = flatten(dashboard.evaluate(tables, as_of, **options)).collect()
    return {(row.panel, row.item): row.amount for row in rows}


def test_gauges_sum_top_lists_group_by_name_and_map_groups_by_id(stations):
    assert collect_panel_amounts(STATION_BOARD, stations) == {
        ("free_bikes_total", "all"): 16,
        ("empty_slots_total", "all"): 9,
        ("free_bikes_avg", "all"): 26 / 3,
        ("empty_slots_avg", "all"): 11 / 4,
        ("top_free_bikes", "Mercat"): 26,
        ("top_empty_slots", "Mercat"): 11,
        ("map_stations", "a"): 8,
        ("map_stations", "b"): None,
    }


def test_panel_span_overrides_default_for_that_panel_only(stations):
    spans = {"top_free_bikes": Span(months=1)}
    amounts = collect_panel_amounts(
        replace(STATION_BOARD, span=Span(minutes=1), panel_spans=spans), stations
    )
    assert (
        amounts["top_free_bikes", "Mercat"],
        amounts["top_empty_slots", "Mercat"],
    ) == (26, 1)
    with pytest.raises(ValueError, match="no such panels"):
        replace(STATION_BOARD, panel_spans={"top_trams": Span(1)}).evaluate(stations)


def test_empty_window_returns_zero_totals_and_null_averages(stations):
    assert collect_panel_amounts(STATION_BOARD, stations, utc("2019-01-01")) == {
        ("free_bikes_total", "all"): 0,
        ("empty_slots_total", "all"): 0,
        ("free_bikes_avg", "all"): None,
        ("empty_slots_avg", "all"): None,
    }


@pytest.mark.parametrize(
    "total, bands",
    [
        (-1, [None, None]),
        (999, ["red", "green"]),
        (1000, ["yellow", "green"]),
        (2000, ["green", "yellow"]),
        (6000, ["green", "red"]),
    ],
)
def test_gauge_band_lower_bounds_are_inclusive(spark, total, bands):
    totals_df = spark.range(1).select(
        *[F.lit(total).alias(metric) for metric in panels.METRICS]
    )
    assert [gauge.band for gauge in panels.gauges(totals_df).collect()] == bands


def test_filter_applies_only_to_tables_with_referenced_columns(spark, awkward_dir):
    tables = Catalog(spark, awkward_dir)
    unfiltered = collect_panel_amounts(CITY_BOARD, tables)
    filtered = collect_panel_amounts(CITY_BOARD, tables, where="estado = 9")
    assert {
        amount for (panel, _), amount in filtered.items() if panel == "map_traffic"
    } == {9}
    assert all(
        filtered[key] == amount
        for key, amount in unfiltered.items()
        if key[0] != "map_traffic"
    )
    with pytest.raises(ValueError, match="no table"):
        CITY_BOARD.evaluate(tables, where="misspelt = 1")


def test_returns_all_rows_without_filter_or_viewport(spark, awkward_dir):
    all_rows = collect_records(
        dashboards.dashboard_snapshot(spark, awkward_dir).drop("band")
    )
    station_rows = [
        row for row in all_rows if row["panel"] not in ("map_traffic", "map_counters")
    ]
    assert_same_rows(
        dashboards.dashboard_filtered(spark, awkward_dir, where=None), station_rows
    )
    full_map_df = maps.map_viewport(spark, awkward_dir, viewport=None).filter(
        "layer != 'parking'"
    )
    assert full_map_df.count() == sum(
        row["panel"].startswith("map_") for row in all_rows
    )


def test_overlay_returns_visible_layers_as_geojson(spark, awkward_dir):
    features = collect_records(
        maps.map_overlay(spark, awkward_dir, visible=[PARKING, TRAFFIC])
    )
    expected = {
        (2, str(row["idtramo"])): {
            "type": "LineString",
            "coordinates": row["coordinates"],
        }
        for row in collect_records(maps.latest_traffic_status(spark, awkward_dir))
    }
    for row in collect_records(maps.latest_parking(spark, awkward_dir)):
        expected[4, row["id"]] = {
            "type": "Point",
            "coordinates": [row["lon"], row["lat"]],
        }
    assert {
        (r["layer_order"], r["entity"]): json.loads(r["geometry"]) for r in features
    } == expected


def test_trailing_range_counts_include_empty_ranges(spark, small_data_dir):
    counts = collect_records(
        history.trailing_range_counts(spark, small_data_dir, utc("2001-01-01"))
    )
    assert len(counts) == 20
    assert {(row["row_count"], row["entities"], row["last_ts"]) for row in counts} == {
        (0, 0, None)
    }
