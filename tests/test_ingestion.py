"""Test plans that read raw messages and snapshots against a Python reference implementation."""

import json
import math
from collections import Counter, defaultdict
from contextlib import suppress

import pytest

from kerbside.plans import ingestion, live, tables
from kerbside.plans.defaults import REPORT_TIME, SNAPSHOT_REPORT_TIME
from kerbside.plans.definitions import load_sql_definition
from tests import plain_feeds as plain
from tests.awkward_messages import TOPICS
from tests.compare import (
    assert_same_rows,
    read_table,
    collect_records,
    run_sql,
    write_table,
)

INGESTION_CASES = {
    "stations": (ingestion.ingest_stations, "id", "free_bikes"),
    "counters": (ingestion.ingest_bike_counters, "punto_medida", "intensidad"),
    "parking": (ingestion.ingest_bike_parking, "id", "plazas"),
    "traffic": (ingestion.ingest_traffic_segments, "idtramo", "estado"),
}


def split_feed_messages(data_dir, feed):
    return plain.split_valid_and_rejected(feed, read_table(data_dir, TOPICS[feed]))


def documents(data_dir, feed):
    parsed = (
        (m, plain.parse_json_object(m["payload"]))
        for m in read_table(data_dir, TOPICS[feed])
    )
    return [(message, document) for message, document in parsed if document is not None]


def position(*utm_args):
    try:
        return dict(zip(("lon", "lat"), plain.unproject(*utm_args)))
    except ValueError:
        return {"lon": None, "lat": None}


@pytest.mark.parametrize("feed", INGESTION_CASES)
def test_ingest_stores_exactly_the_valid_messages(spark, any_dir, feed):
    valid_rows, rejected_rows = split_feed_messages(any_dir, feed)
    assert valid_rows and rejected_rows
    assert_same_rows(
        INGESTION_CASES[feed][0](spark, any_dir), valid_rows, tolerance=1e-9
    )


def test_source_time_ingest_preserves_fractional_seconds_and_null_timestamps(
    spark, any_dir
):
    valid_rows, _ = split_feed_messages(any_dir, "stations")
    for row in valid_rows:
        row["ts"] = row.pop("modified")
    assert any(row["ts"] is None for row in valid_rows)
    assert_same_rows(
        ingestion.ingest_stations_source_time(spark, any_dir), valid_rows, tolerance=0
    )


def test_quarantines_invalid_messages_with_first_rejection_reason(spark, any_dir):
    rejected_rows = [
        {"feed": f, **m} for f in TOPICS for m in split_feed_messages(any_dir, f)[1]
    ]
    assert_same_rows(
        ingestion.quarantine_invalid_messages(spark, any_dir), rejected_rows
    )


def test_ingest_all_feeds_accounts_for_every_message(spark, any_dir):
    expected = []
    for feed, (_, key, metric) in INGESTION_CASES.items():
        valid_rows, rejected_rows = split_feed_messages(any_dir, feed)
        summary = {
            "feed": feed,
            "received": len(valid_rows) + len(rejected_rows),
            "stored": len(valid_rows),
            "rejected": len(rejected_rows),
            "entities": len({row[key] for row in valid_rows} - {None}),
            "metric_sum": sum(row[metric] or 0 for row in valid_rows),
            "last_ts": max(row["ts"] for row in valid_rows),
        }
        expected.append(summary)
    assert_same_rows(ingestion.ingest_all_feeds(spark, any_dir), expected)


def test_custom_transform_emits_one_record_per_integer_metric(spark, any_dir):
    expected = []
    for message, document in documents(any_dir, "stations"):
        station_id = document["id"] if type(document.get("id")) is str else None
        base_row = {
            "seq": message["seq"],
            "ts": message["received_at"].replace(microsecond=0),
        }
        for path in ("free_bikes", "empty_slots", "extra.slots"):
            with suppress(KeyError, ValueError):
                amount = plain.make_number_parser(plain.integer)(
                    plain.get_nested_field(document, path)
                )
                metric = path.split(".")[-1]
                expected.append(
                    dict(base_row, metric=metric, station_id=station_id, amount=amount)
                )
    assert_same_rows(ingestion.custom_feed_transform(spark, any_dir), expected)


def test_state_upsert_keeps_latest_row_and_prefers_messages_on_ties(spark, any_dir):
    history = [
        row | {"is_message": False} for row in read_table(any_dir, "station_status")
    ]
    updates = [
        row | {"is_message": True}
        for row in split_feed_messages(any_dir, "stations")[0]
    ]
    existing_ids = {row["id"] for row in history}
    state = {}
    for row in sorted(
        history + updates, key=lambda r: (r["ts"], r["is_message"], r["seq"])
    ):
        outcome = "updated" if row["is_message"] else "kept"
        record = {
            name: row[name]
            for name in "id seq ts name empty_slots free_bikes status".split()
        }
        state[row["id"]] = record | {
            "outcome": outcome if row["id"] in existing_ids else "inserted"
        }
    del state[None]
    assert_same_rows(live.station_state_upsert(spark, any_dir), list(state.values()))


def test_published_messages_match_snapshot_elements(spark, any_dir):
    def normalize_json(text):
        return text and json.dumps(json.loads(text), sort_keys=True)

    published = collect_records(ingestion.snapshot_split_publish(spark, any_dir))
    expected = plain.split(read_table(any_dir, "station_snapshots"))
    actual = [
        (m["snapshot_id"], m["pos"], normalize_json(m["message"])) for m in published
    ]
    assert sorted(actual) == sorted(
        (m["seq"], m["pos"], normalize_json(m["payload"])) for m in expected
    )


def test_backfill_loads_each_valid_element_once(spark, any_dir):
    messages = plain.split(read_table(any_dir, "station_snapshots"))
    valid_rows, _ = plain.split_valid_and_rejected("stations", messages)
    columns = (
        "pos",
        "ts",
        "modified",
        "id",
        "name",
        "empty_slots",
        "free_bikes",
        "lon",
        "lat",
    )
    expected = [
        {
            "snapshot_id": row["seq"],
            "obs_date": row["ts"].date(),
            **{k: row[k] for k in columns},
        }
        for row in valid_rows
    ]
    assert_same_rows(ingestion.snapshot_backfill(spark, any_dir), expected)


def test_snapshots_to_dashboard_matches_reference_sql(spark, any_dir, tmp_path):
    messages = plain.split(read_table(any_dir, "station_snapshots"))
    valid_rows, _ = plain.split_valid_and_rejected("stations", messages)
    # Reuse the filtered dashboard's SQL by adjusting the rows to match its filter and time window.
    time_offset = SNAPSHOT_REPORT_TIME - REPORT_TIME
    rows = [
        row
        | {"seq": seq, "ts": row["ts"] - time_offset, "status": "OPEN", "banking": True}
        for seq, row in enumerate(
            sorted(valid_rows, key=lambda row: (row["seq"], row["pos"]))
        )
    ]
    write_table(tmp_path, "station_status", rows)
    expected = run_sql(load_sql_definition("dashboard_filtered"), tmp_path)
    assert_same_rows(ingestion.snapshots_to_dashboard(spark, any_dir), expected)


def test_schema_inference_counts_scalars_at_any_depth(spark, any_dir):
    type_counts_by_field = defaultdict(Counter)
    parsers = {
        "boolean": plain.boolean,
        "long": plain.make_number_parser(plain.integer),
        "double": plain.make_number_parser(plain.decimal),
        "timestamp": plain.instant,
        "string": plain.string,
    }

    def visit(feed, path, value):
        if isinstance(value, dict):
            for name, item in value.items():
                visit(feed, (*path, name), item)
        elif isinstance(value, list):
            for item in value:
                visit(feed, path, item)
        elif value is not None:
            data_type = next(
                name for name, parser in parsers.items() if can_convert(parser, value)
            )
            type_counts_by_field[feed, ".".join(path)][data_type] += 1

    for feed in TOPICS:
        for _, document in documents(any_dir, feed):
            visit(feed, (), document)
    expected = []
    for (feed, path), type_counts in type_counts_by_field.items():
        dominant_type = max(sorted(type_counts), key=type_counts.get)
        widened_type = "double" if set(type_counts) == {"long", "double"} else "string"
        counts = {
            "value_count": type_counts.total(),
            "conflicts": type_counts.total() - type_counts[dominant_type],
        }
        types = {
            "usual_type": dominant_type,
            "column_type": dominant_type if len(type_counts) == 1 else widened_type,
        }
        expected.append({"feed": feed, "path": path} | counts | types)
    assert_same_rows(tables.infer_feed_schemas(spark, any_dir), expected)


def can_convert(parser, value) -> bool:
    try:
        parser(value)
    except ValueError:
        return False
    return True


def test_field_quality_assigns_one_outcome_per_value(spark, any_dir):
    fields = {
        "counters": {
            "intensidad": plain.integer,
            "xcoord": plain.decimal,
            "ycoord": plain.decimal,
        },
        "traffic": {
            "idtramo": plain.integer,
            "estado": plain.integer,
            "modified": plain.instant,
        },
        "parking": {"properties.plazas": plain.integer},
    }
    fields["counters"]["modified"] = plain.instant

    def classify_field(document, path, parser):
        try:
            value = plain.get_nested_field(document, path)
        except KeyError:
            return "missing"
        if value is None or value == "":
            return "null" if value is None else "blank"
        return "ok" if can_convert(parser, value) else "bad"

    outcome_counts = Counter(
        (feed, path.split(".")[-1], classify_field(document, path, parser))
        for feed in fields
        for _, document in documents(any_dir, feed)
        for path, parser in fields[feed].items()
    )
    columns = ("feed", "field", "outcome", "messages")
    expected = [
        dict(zip(columns, (*key, count))) for key, count in outcome_counts.items()
    ]
    assert_same_rows(tables.feed_field_quality(spark, any_dir), expected)


def test_points_are_reprojected_in_both_hemispheres(spark, any_dir):
    expected = []
    for message, document in documents(any_dir, "parking"):
        with suppress(KeyError, ValueError):
            east, north = plain.grid_point(
                plain.get_nested_field(document, "geometry.coordinates")
            )
            for name, zone in {"30 north": (30, True), "19 south": (19, False)}.items():
                row = {
                    "seq": message["seq"],
                    "utm_zone": name,
                    "easting": east,
                    "northing": north,
                }
                row |= position(east, north, *zone)
                expected.append(row | {"in_range": row["lon"] is not None})
    assert_same_rows(tables.reproject_points(spark, any_dir), expected, tolerance=1e-9)


def test_lines_are_reprojected_vertex_by_vertex(spark, any_dir):
    expected = []
    for message, document in documents(any_dir, "traffic"):
        with suppress(KeyError, ValueError):
            line, cumulative_distance = plain.vertices(document["coordinates"]), 0.0
            for pos, vertex in enumerate(line):
                cumulative_distance += math.dist(line[max(pos - 1, 0)], vertex)
                row = {
                    "seq": message["seq"],
                    "pos": pos,
                    "along_m": cumulative_distance,
                }
                expected.append(row | position(*vertex))
    assert_same_rows(tables.reproject_lines(spark, any_dir), expected, tolerance=1e-9)
