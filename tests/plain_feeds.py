"""Pure Python, per-message reference implementation of the feed rules for testing the Spark jobs."""

import ast
import cmath
import json
import math
import re
from datetime import datetime, timezone
from functools import cache

import numpy as np

A = 6378137.0
FLATTENING = 1 / 298.257223563
SCALE = 0.9996
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
NODES, WEIGHTS = np.polynomial.legendre.leggauss(24)


@cache
def unproject(easting: float, northing: float, zone: int = 30, northern: bool = True):
    """Convert UTM coordinates to (longitude, latitude).

    Integrates the meridian arc in the complex plane instead of using a series expansion.
    """
    if not (100_000 <= easting < 1_000_000 and 0 <= northing <= 10_000_000):
        raise ValueError("off the grid")

    def meridional_radius(phi):
        return (
            A
            * (1 - ECCENTRICITY_SQUARED)
            / (1 - ECCENTRICITY_SQUARED * np.sin(phi) ** 2) ** 1.5
        )

    def eccentricity_term(phi):
        return math.sqrt(ECCENTRICITY_SQUARED) * cmath.atanh(
            math.sqrt(ECCENTRICITY_SQUARED) * cmath.sin(phi)
        )

    arc = complex(northing - (0 if northern else 1e7), easting - 500_000) / SCALE
    phi = arc / A
    for _ in range(6):
        phi -= (
            phi / 2 * (WEIGHTS * meridional_radius(phi * (NODES + 1) / 2)).sum() - arc
        ) / meridional_radius(phi)
    isometric = cmath.log(cmath.tan(math.pi / 4 + phi / 2)) - eccentricity_term(phi)
    lat = 0.0
    for _ in range(10):
        lat = math.atan(math.sinh(isometric.real + eccentricity_term(lat).real))
    lon = 6 * zone - 183 + math.degrees(isometric.imag)
    return (lon + 180) % 360 - 180, math.degrees(lat)


class RawJsonNumber(str):
    """An unquoted JSON number, preserved as its original text."""


def parse_json_object(payload) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            payload,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def require(condition) -> None:
    if not condition:
        raise ValueError("refused")


def text(value):
    require(isinstance(value, str))
    return str(value)


def string(value):
    require(type(value) is str)
    return value


def boolean(value):
    require(type(value) is bool)
    return value


def integer(value):
    require(
        re.fullmatch(r" *[+-]?[0-9]+ *", text(value)) and -(2**63) <= int(value) < 2**63
    )
    return int(value)


def count(value):
    return 0 if value == "" else integer(value)


def decimal(value):
    require(set(text(value)) <= set("0123456789.eE+- "))
    return float(value)


def make_number_parser(convert):
    def parse(value):
        require(isinstance(value, RawJsonNumber))
        return convert(value)

    return parse


def optional(convert):
    return lambda value: None if value is None else convert(value)


def instant(value):
    require(re.match(r"\d{4}-\d\d-\d\dT\d\d:\d\d|\d{8}T\d{4}", string(value)))
    timestamp = datetime.fromisoformat(value)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def vertices(value):
    try:
        points = ast.literal_eval(f"[{string(value)}]")
    except SyntaxError as error:
        raise ValueError("no list") from error
    if len(points) == 1 and isinstance(points[0], (list, tuple)):
        if all(isinstance(item, (list, tuple)) for item in points[0]):
            points = points[0]
    require(
        points and all(isinstance(v, (list, tuple)) and len(v) >= 2 for v in points)
    )
    require(
        all(
            type(coordinate) in (int, float)
            for vertex in points
            for coordinate in vertex
        )
    )
    return [(float(vertex[0]), float(vertex[1])) for vertex in points]


def grid_point(value):
    require(isinstance(value, list) and len(value) >= 2)
    return tuple(map(make_number_parser(decimal), value[:2]))


def finish_station(row):
    require(abs(row["latitude"]) <= 90 and abs(row["longitude"]) <= 180)
    row |= {"lon": row.pop("longitude"), "lat": row.pop("latitude")}
    row["modified"] = row.pop("timestamp")


def finish_counter(row):
    row["lon"], row["lat"] = unproject(decimal(row["ycoord"]), decimal(row["xcoord"]))


def finish_parking(row):
    row["lon"], row["lat"] = unproject(*row.pop("coordinates"))


def finish_traffic(row):
    require(len(row["coordinates"]) >= 2)
    row["coordinates"] = [list(unproject(*vertex)) for vertex in row["coordinates"]]
    row["geometry_type"] = "linestring"


FEED_RULES = {
    "stations": (
        dict.fromkeys(
            ["empty_slots", "free_bikes", "extra.uid"],
            optional(make_number_parser(integer)),
        )
        | dict.fromkeys(
            ["id", "name", "extra.address", "extra.status"], optional(string)
        )
        | dict.fromkeys(["extra.banking", "extra.bonus"], optional(boolean))
        | {
            "timestamp": optional(instant),
            "latitude": make_number_parser(decimal),
            "longitude": make_number_parser(decimal),
        },
        finish_station,
    ),
    "counters": (
        {
            "modified": optional(instant),
            "intensidad": count,
            "xcoord": text,
            "ycoord": text,
        }
        | dict.fromkeys(["punto_medida", "angulo"], optional(text)),
        finish_counter,
    ),
    "parking": (
        {"geometry.coordinates": grid_point, "properties.plazas": integer}
        | dict.fromkeys(["properties.id", "properties.tipo"], optional(text)),
        finish_parking,
    ),
    "traffic": (
        {
            "modified": optional(instant),
            "denominacion": optional(text),
            "coordinates": vertices,
        }
        | dict.fromkeys(["idtramo", "estado"], count),
        finish_traffic,
    ),
}


def get_nested_field(document, path: str):
    for name in path.split("."):
        if not isinstance(document, dict):
            raise KeyError(path)
        document = document[name]
    return document


def validate_message(feed: str, payload) -> dict | str:
    """Return the parsed row for a valid payload, or the rejection reason for an invalid one."""
    field_parsers, finalize_row = FEED_RULES[feed]
    if (document := parse_json_object(payload)) is None:
        return "malformed"
    try:
        values = {path: get_nested_field(document, path) for path in field_parsers}
        row = {
            path.split(".")[-1]: field_parsers[path](value)
            for path, value in values.items()
        }
        finalize_row(row)
    except KeyError:
        return "missing_key"
    except ValueError:
        return "bad_value"
    return row


def split_valid_and_rejected(
    feed: str, messages: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Return the valid rows to store and the rejected messages to quarantine."""
    valid_rows, rejected_messages = [], []
    for message in messages:
        result = validate_message(feed, message["payload"])
        if isinstance(result, str):
            rejected_messages.append({**message, "reason": result})
        else:
            key_fields = {key: message[key] for key in ("seq", "pos") if key in message}
            ts = message["received_at"].replace(microsecond=0)
            valid_rows.append(key_fields | {"ts": ts} | result)
    return valid_rows, rejected_messages


def split(snapshots: list[dict]) -> list[dict]:
    """Deduplicate snapshots by ID and explode them into one message per station."""
    messages = []
    for snapshot_id, snapshot in {row["snapshot_id"]: row for row in snapshots}.items():
        try:
            require(parse_json_object(snapshot["body"]))
            stations = get_nested_field(
                json.loads(snapshot["body"]), "network.stations"
            )
            require(isinstance(stations, list))
        except (KeyError, ValueError):
            continue
        for pos, station in enumerate(stations):
            payload = "" if station is None else json.dumps(station)
            messages.append(
                dict(
                    seq=snapshot_id,
                    pos=pos,
                    received_at=snapshot["fetched_at"],
                    payload=payload,
                )
            )
    return messages
