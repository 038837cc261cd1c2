"""Small history tables covering ties, nulls, key skew, range boundaries and extreme coordinates.

All data is synthetic.
"""

import random
from datetime import timedelta

from tests.compare import utc

# A city, the antimeridian, the North Pole and the default (0, 0) position.
TOWN_CENTRES = [(-0.44458, 39.43), (179.999, -17.0), (20.0, 89.998), (0.0, 0.0)]
NAMES = ["Plaça", "Plaça", "plaça", "Plaça ", "", "～", "\U0001f6b2", "Mercat", None]
COUNTS = [0, 0, 0, 1, 2, 5, 9, 14, 30, 255, -1, None]


def random_position(
    rng: random.Random, centre: tuple[float, float], max_offset_deg: float = 0.006
) -> list[float]:
    """Return a position near `centre`, on a coarse grid so that positions and distances repeat."""
    lon, lat = (coord + rng.randint(-6, 6) * max_offset_deg / 6 for coord in centre)
    if centre[1] > 89:
        lon = rng.randrange(-180, 180, 45)
    return [round((lon + 180) % 360 - 180, 6) + 0.0, round(min(lat, 90.0), 6)]


def random_timestamp(rng: random.Random):
    """Return a timestamp that often equals a tick, a range boundary or another row's timestamp."""
    anchor, max_offset_minutes = rng.choice(
        [
            ("2020-09-30 12:00:00", 10),
            ("2020-09-30 00:00:00", 40),
            ("2020-02-29 12:00:00", 2),
            *[("2020-09-29 20:00:00", 15 * 60)] * 5,
        ]
    )
    seconds = rng.choice([0, 0, 0, 1, 30, 0.000001, -0.25])
    return utc(anchor) + timedelta(
        minutes=rng.randint(-max_offset_minutes, max_offset_minutes), seconds=seconds
    )


def make_skewed_observations(
    rng: random.Random, count: int, entities: list, make_fields
) -> list[dict]:
    """Generate rows where the first entity has about a third, half of them with one timestamp."""
    rows = []
    for seq in rng.sample(range(-count, 10 * count), count):
        is_hot_key = rng.random() < 1 / 3
        ts = (
            utc("2020-09-30 11:55:00")
            if is_hot_key and rng.random() < 0.5
            else random_timestamp(rng)
        )
        modified = rng.choice([None, ts - timedelta(seconds=rng.uniform(-20, 600))])
        entity = entities[0] if is_hot_key else rng.choice(entities)
        rows.append({"seq": seq, "ts": ts, "modified": modified, **make_fields(entity)})
    return rows


def make_stored_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ids = ["flood", "", "a", "A", "a ", "～", "\U0001f6b2", "1013", "01013", None]
    ids += [f"s{index}" for index in range(30)]
    towns = {entity_id: rng.choice(TOWN_CENTRES) for entity_id in ids}
    base_positions = {
        (kind, entity_id): random_position(rng, towns[entity_id])
        for kind in "scp"
        for entity_id in ids
    }
    lines = {}
    for segment_id in range(1, 60):
        town = rng.choice(
            [TOWN_CENTRES[0], TOWN_CENTRES[0], TOWN_CENTRES[3], (20.0, 88.0)]
        )
        endpoints = [
            line[-1] for line in lines.values() if abs(line[-1][1] - town[1]) < 1
        ]
        start = rng.choice([*endpoints[-3:], random_position(rng, town)])
        lines[segment_id] = [start] + [
            random_position(rng, town) for _ in range(rng.randint(1, 4))
        ]
    lines |= {0: [[0.0, 0.0], [0.001, 0.0]], -5: [[-0.0, 0.0], [0.0, 0.0]]}
    lines[99] = [[-3.0, 39.0], [2.11084, 39.86]]

    def sample_position(kind, entity_id):
        return (
            base_positions[kind, entity_id]
            if rng.random() < 0.95
            else random_position(rng, towns[entity_id])
        )

    def make_station(station_id):
        lon, lat = sample_position("s", station_id)
        return {
            "id": station_id,
            "uid": ids.index(station_id),
            "name": (
                NAMES[ids.index(station_id) % 9]
                if rng.random() < 0.9
                else rng.choice(NAMES)
            ),
            "empty_slots": rng.choice(COUNTS),
            "free_bikes": 4 if station_id == "s0" else rng.choice(COUNTS),
            "latitude": lat,
            "longitude": lon,
            "address": rng.choice(['Carrer "Nou",\n2'] * 20 + [None] * 5 + [""]),
            "banking": rng.choice([True] * 20 + [None] * 5 + [False]),
            "bonus": rng.choice([True, False, None]),
            "status": rng.choice(["OPEN"] * 9 + ["CLOSED", "open", None]),
            "location": rng.choice([f"{lat},{lon}", f" {lat} , {lon:.7f} "]),
        }

    def make_segment(segment_id):
        return {
            "idtramo": segment_id,
            "denominacion": rng.choice(NAMES),
            "estado": rng.choice([0, 0, 1, 1, 2, 9, -1]),
            "location": {"type": "linestring", "coordinates": lines[segment_id]},
        }

    def make_counter(counter_id):
        return {
            "punto_medida": counter_id,
            "intensidad": rng.choice([10, 10, 11, 12, 13, 15, 0, -1, 900]),
            "angulo": rng.choice(["45", "", None]),
            "location": sample_position("c", counter_id),
        }

    def make_rack(rack_id):
        plazas = rng.choice([0, 2, 2, 8])
        tipo = rng.choice(["hoop", "", None])
        return {
            "id": rack_id,
            "plazas": plazas,
            "tipo": tipo,
            "location": sample_position("p", rack_id),
        }

    def drop_modified_column(rows):
        return [
            {key: value for key, value in row.items() if key != "modified"}
            for row in rows
        ]

    legacy_rows = drop_modified_column(
        make_skewed_observations(rng, 300, ids, make_station)
    )
    legacy_rows[0]["ts"], legacy_rows[1]["ts"] = None, utc("1970-01-01 00:00:00")
    tables = {
        "station_status": make_skewed_observations(rng, 3000, ids, make_station),
        "station_status_v1": legacy_rows,
        "traffic_status": make_skewed_observations(
            rng, 2500, list(lines), make_segment
        ),
        "counter_readings": make_skewed_observations(rng, 2000, ids[:20], make_counter),
        "parking_status": drop_modified_column(
            make_skewed_observations(rng, 400, ids, make_rack)
        ),
    }
    # A stuck sensor: constant for exactly 60 minutes, for 59, and across a gap over the limit.
    flow_by_minute = {
        0: 7,
        30: 7,
        45: -1,
        60: 7,
        70: 8,
        129: 8,
        140: 9,
        201: 9,
        210: 0,
        270: 0,
    }
    for minute, flow in flow_by_minute.items():
        ts = utc("2020-09-29 06:00:00") + timedelta(minutes=minute)
        reading = {
            "seq": 10**6 + minute,
            "ts": ts,
            "punto_medida": "frozen",
            "intensidad": flow,
        }
        tables["counter_readings"].append(tables["counter_readings"][0] | reading)
    return tables | make_operator_records(rng, ids, list(lines))


def make_operator_records(
    rng: random.Random, station_ids: list, segment_ids: list[int]
) -> dict[str, list[dict]]:
    trips = []
    for index in range(1500):
        start = random_timestamp(rng)
        stations = [*station_ids[:12], "workshop"]
        duration = timedelta(
            seconds=rng.choice([-60, 0, 0.5, 60, 60, 300, 900, 200_000])
        )
        trip = {
            "trip_id": 3 * index,
            "started_at": start,
            "start_id": rng.choice(stations),
            "ended_at": start + duration if rng.random() < 0.9 else None,
            "end_id": rng.choice(stations),
        }
        trips += [trip] * rng.choice([1, 1, 1, 2])
    directions = ["both", "forward", "backward", "Forward", "", None]
    rules = [
        {"idtramo": n, "direction": rng.choice(directions)}
        for n in [*segment_ids[5:], 1000]
    ]
    depots = [
        {"depot_id": depot_id, "longitude": lon, "latitude": lat}
        for depot_id, (lon, lat) in enumerate(TOWN_CENTRES[:3])
    ]
    # (depot ID, capacity, shift start, shift end), with times in hours relative to noon.
    van_specs = [
        (0, 8, -4, 4),
        (0, 24, 0, 8),
        (1, 12, -7, 1),
        (2, 12, -8, 0),
        (2, 12, 1, 9),
    ]
    van_specs += [(None, 12, -1, 7), (9, 12, -1, 7), (0, 0, -1, 7), (0, None, -1, 7)]
    vans = [
        {"van_id": van_id, "depot_id": depot_id, "capacity": capacity}
        | {
            f"shift_{boundary}": utc("2020-09-30 12:00:00") + timedelta(hours=offset)
            for boundary, offset in zip(("start", "end"), shift_offsets)
        }
        for van_id, (depot_id, capacity, *shift_offsets) in enumerate(van_specs)
    ]
    return {"trips": trips, "road_rules": rules, "depots": depots, "vans": vans}
