"""Test column functions with fixed and random inputs."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from kerbside.functions import clock
from kerbside.functions.conversions import to_instant
from kerbside.functions.geodesy import UtmZone
from kerbside.functions.geometry import (
    Viewport,
    plain_decimal,
    point_from_array,
    point_from_text,
)
from kerbside.operators.reprojection import with_reprojected_point
from tests.compare import collect_records, utc
from tests.plain_feeds import unproject


def apply_column_function(spark, function, data_type: str, values: list) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in collect_records(df.select(function(df.value).alias("result")))
    ]


def reproject(spark, zone: UtmZone, utm_points: list[tuple]) -> list:
    df = spark.createDataFrame(utm_points, "easting double, northing double")
    return [
        row.point
        for row in with_reprojected_point(df, "point", F.struct("*"), zone).collect()
    ]


def test_reprojects_known_points_in_zone_30(spark):
    known_points = {
        (500000.0, 0.0): [-3.0, 0.0],
        (725000.0, 4372000.0): [-0.3844505, 39.4681906],
        (725500.0, 4372500.0): [-0.3784749, 39.4725604],
        (726000.5, 4373000.25): [-0.3724926, 39.4769319],
    }
    actual = reproject(spark, UtmZone(30), list(known_points))
    assert actual == [pytest.approx(point, abs=1e-7) for point in known_points.values()]


@pytest.mark.parametrize("zone", [UtmZone(1), UtmZone(19, northern=False), UtmZone(60)])
def test_series_expansion_matches_numerical_integration_across_utm_grid(spark, zone):
    rng = random.Random(zone.number)
    utm_points = [(rng.uniform(1e5, 999_999), rng.uniform(0, 1e7)) for _ in range(300)]
    utm_points += [
        (east, north) for east in (1e5, 499_000.0, 999_999.0) for north in (0.0, 1e7)
    ]
    expected = [
        list(unproject(*point, zone.number, zone.northern)) for point in utm_points
    ]
    assert reproject(spark, zone, utm_points) == [
        pytest.approx(point, abs=1e-9) for point in expected
    ]


def test_invalid_utm_coordinates_return_null(spark):
    utm_points = [
        (4372000.0, 725000.0),
        (1e6, 5.0),
        (5e5, -1.0),
        (float("nan"), 5.0),
        (5e5, None),
    ]
    assert reproject(spark, UtmZone(30), utm_points) == [None] * 5
    with pytest.raises(ValueError):
        UtmZone(61)


def test_plain_decimal_round_trips_without_scientific_notation(spark):
    rng = random.Random(0)
    numbers = [0.0, -0.0005, 1e-10, 5e-324, -180.0]
    numbers += [
        rng.uniform(-1.8, 1.8) * 10.0 ** rng.randint(-12, 2) for _ in range(500)
    ]
    strings = apply_column_function(spark, plain_decimal, "double", numbers)
    assert strings[:3] == ["0.0", "-0.0005", "0.0000000001"]
    assert [float(text) for text in strings] == numbers and "E" not in "".join(strings)


def test_point_parsing_requires_exactly_two_numbers(spark):
    strings = [" 39.5 , -0.4 ", "39.5", "39.5,-0.4,7", "None,-0.4", "NaN,1", "", None]
    arrays = [[-0.4, 39.5], [39.5], [1.0, 2.0, 3.0], [None, 1.0], [1.0, None], [], None]
    assert (
        apply_column_function(spark, point_from_text, "string", strings)
        == [[-0.4, 39.5]] + [None] * 6
    )
    assert (
        apply_column_function(spark, point_from_array, "array<double>", arrays)
        == [[-0.4, 39.5]] + [None] * 6
    )


def test_viewport_detects_intersecting_lines(spark):
    lines = [
        [[-5.0, 0.5], [5.0, 0.5]],
        [[1.0, 1.0], [2.0, 2.0]],
        [[-5.0, 1.1], [5.0, 1.1]],
    ]
    touches = Viewport(0, 0, 1, 1).touches
    assert apply_column_function(spark, touches, "array<array<double>>", lines) == [
        True,
        True,
        False,
    ]


def test_span_start_clamps_to_last_day_of_month():
    assert clock.Span(months=7).start(utc("2020-09-30 12:00")) == utc(
        "2020-02-29 12:00"
    )
    assert clock.Span(months=7).start(utc("2021-01-31 00:00")) == utc(
        "2020-06-30 00:00"
    )
    assert clock.Span(minutes=7).start(utc("2020-03-01 00:00")) == utc(
        "2020-02-29 23:53"
    )


def test_clock_functions_use_utc_around_dst_and_before_epoch(spark):
    times = [
        utc("2020-03-08 01:30:00.9"),
        utc("2020-11-01 04:00:00"),
        utc("1969-12-31 23:59:59.5"),
    ]

    def apply_clock_functions(ts):
        parts = [clock.utc_date(ts), clock.utc_hour(ts), clock.utc_weekday(ts)]
        adjusted = [clock.floor_time(ts, clock.SECOND), clock.shift(ts, clock.DAY)]
        return F.struct(*parts, *adjusted, clock.format_at_offset(ts))

    for ts, actual in zip(
        times, apply_column_function(spark, apply_clock_functions, "timestamp", times)
    ):
        formatted = f"{ts + timedelta(hours=1):%Y-%m-%dT%H:%M:%S}.000+01:00"
        adjusted = [ts.replace(microsecond=0), ts + timedelta(days=1)]
        assert list(actual.values()) == [
            ts.date(),
            ts.hour,
            ts.isoweekday(),
            *adjusted,
            formatted,
        ]


def test_parses_basic_and_extended_iso_8601_with_either_decimal_separator(spark):
    expected = {
        "20200930T113420Z": utc("2020-09-30 11:34:20"),
        "20200930T1134-0130": utc("2020-09-30 13:04:00"),
        "20200930T113420,25": utc("2020-09-30 11:34:20.25"),
        "2020-09-30T11:34:20,5Z": utc("2020-09-30 11:34:20.5"),
        "2020-09-30T11:34+01:00": utc("2020-09-30 10:34:00"),
        "2020-09-30T11:34": utc("2020-09-30 11:34:00"),
        "2020-09-30T113420Z": None,
        "20200931T113420Z": None,
        "20200930": None,
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    parsed_rows = collect_records(df.withColumn("time", to_instant(F.col("text"))))
    assert {row["text"]: row["time"] for row in parsed_rows} == expected
