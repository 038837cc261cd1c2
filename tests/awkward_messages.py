"""Synthetic test messages: valid payloads and deliberately corrupted variants."""

import copy
import json
from datetime import timedelta

from tests.compare import utc

TOPICS = {
    "stations": "station_messages",
    "counters": "counter_messages",
    "parking": "parking_messages",
    "traffic": "traffic_messages",
}
VALID_DOCUMENTS = {
    "stations": {
        "id": "s1",
        "name": "007_PLAÇA_NOVA",
        "timestamp": "2020-09-30T11:34:20.782000Z",
        "empty_slots": 11,
        "free_bikes": 4,
        "latitude": 39.4512345678912,
        "longitude": -0.0005,
        "extra": {
            "address": 'Plaça "Nova" 1.50',
            "banking": True,
            "bonus": False,
            "slots": 15,
            "status": "OPEN",
            "uid": 7,
        },
    },
    "counters": {
        "modified": "2020-09-30T16:30:00.000+01:00",
        "intensidad": "12",
        "punto_medida": "0101",
        "angulo": "45",
        "ycoord": "725000",
        "xcoord": "4372000",
    },
    "parking": {
        "geometry": {"type": "Point", "coordinates": [725500, 4372500.5]},
        "properties": {"plazas": "8", "tipo": "hoop", "id": "P1"},
    },
    "traffic": {
        "idtramo": "12",
        "denominacion": "CARRER \\ 3",
        "modified": "2020-09-30T18:00:00",
        "estado": "1",
        "coordinates": "[[725000,4372000],[726000.5,4373000.25]]",
    },
}
RAW_JSON_VALUES = """null true 7 -0 1.0 3.70 1e2 95 725000.50 4372000 9223372036854775808 {} [] [[]]
    [725000,4372000,"high"] [725000] [725000,null] ["725000","4372000"] [4372000,725000]
    [100000,0] [1000000,4372000] {"deep":[[{"er":[{"still":{"and":{"on":[1,2.5,null]}}}]]]}"""
STRING_VALUES = [
    *["", " ", "\n", "7", " 7 ", "+7", "-1", "7\n", "3.7", "1.0", "1_000", "٧", "1d"],
    *["NaN", "null"],
    *[
        "725000,5",
        " 725000.5 ",
        "7.25e5",
        "4372000",
        "9223372036854775808",
        "true",
        "2020",
    ],
    *["2020-09-30", "2020-09-30T11:34", "2020-09-30T11:34Z", "2020-03-08T02:30:00"],
    *["2020-09-30T11:34:20.5-03:30", "2020-02-30T10:00:00Z", "2020-09-30T25:00:00Z"],
    *["30/09/2020 18:05", "1969-12-31T23:59:59.999Z", "2020-09-30T11:34:20+0100"],
    *["20200930T113420Z", "2020-09-30T11:34:20,5Z"],
]
POLYLINE_STRINGS = [
    "((725000, 4372000), (726000, 4373000))",
    " [ (725000 , 4372000 , 5) , [726000.,4373000,] , ] ",
    "[725000,4372000],[726000,4373000]",
    "(725000,4372000),\n(7.26e5,+4373000),",
    "[[725000,4372000]]",
    "[[725000,4372000],[726000]]",
    "[[725000,4372000],[4373000,726000],[726000,4373000]]",
    "[[725000,4372000],[726000,4373000]",
    "[[725000,4372000),[726000,4373000]]",
    "[[725000,4372000][726000,4373000]]",
    "[[725000,4372000],,[726000,4373000]]",
    "[[[725000,4372000],[726000,4373000]]]",
    '[["725000","4372000"],[726000,4373000]]',
    "[]",
    str([[725000 + step, 4372000 + step % 7] for step in range(3000)]),
]


def with_raw_value(document: dict, path: tuple, raw_json: str | None) -> str:
    """Serialize the document with the key at `path` set to `raw_json`, or removed if None."""
    modified = parent = copy.deepcopy(document)
    for name in path[:-1]:
        parent = parent[name]
    del parent[path[-1]]
    if raw_json is not None:
        parent[path[-1]] = "@"
    return json.dumps(modified, ensure_ascii=False).replace('"@"', raw_json or "")


def make_payloads(feed: str) -> list[str | None]:
    document = VALID_DOCUMENTS[feed]
    valid = json.dumps(document)
    payloads = [
        valid,
        valid,
        f" \n{valid}\r\n",
        json.dumps(document, indent=2),
        valid.upper(),
        None,
        "",
    ]
    payloads += [
        valid[:-1],
        valid + valid,
        f"{valid},{valid}",
        f"{valid}]",
        f"{valid},0]",
        f"[{valid}]",
    ]
    payloads += [
        valid.replace('"', "'"),
        "<html>503</html>",
        "null",
        "7",
        "{}",
        json.dumps(valid),
    ]
    payloads += [
        valid[:-1] + suffix
        for suffix in (",}", ',"x":NaN}', ',"x":1,"x":2}', ',"x":"\n"}')
    ]
    payloads += [
        valid + suffix
        for suffix in (',"x":1', ',"x":{}', "}", " x", "\f", '{"_seal":0}')
    ]
    payloads += [
        valid[:-1] + suffix
        for suffix in (',"x":"}', ',"_seal":"1"}', ',"_error":"none"}')
    ]
    paths = [(name,) for name in document]
    paths += [
        (k, name) for k, v in document.items() if isinstance(v, dict) for name in v
    ]
    values = [None, *RAW_JSON_VALUES.split(), *map(json.dumps, STRING_VALUES)]
    payloads += [
        with_raw_value(document, path, raw_json)
        for path in paths
        for raw_json in values
    ]
    for *_, name in paths:
        escaped_key = f'"\\u{ord(name[0]):04X}{name[1:]}"'
        payloads.append(valid.replace(f'"{name}"', escaped_key))
        payloads.append(valid.replace(f'"{name}":', f'{escaped_key} : 1.50, "moved":'))
        payloads.append(valid.replace(f'"{name}":', f'"{name}": 1.50, "{name}":'))
    if feed == "traffic":
        payloads += [
            with_raw_value(document, ("coordinates",), json.dumps(line))
            for line in POLYLINE_STRINGS
        ]
    return payloads


def make_messages(feed: str) -> list[dict]:
    start = utc("2020-09-30 23:58:00")
    return [
        {
            "seq": 3 * index,
            "received_at": start + timedelta(seconds=0.7 * index),
            "payload": payload,
        }
        for index, payload in enumerate(make_payloads(feed))
    ]


def snapshots() -> list[dict]:
    valid = json.dumps(VALID_DOCUMENTS["stations"])
    more_bikes = with_raw_value(VALID_DOCUMENTS["stations"], ("free_bikes",), "9")
    float_bikes = with_raw_value(VALID_DOCUMENTS["stations"], ("free_bikes",), "3.0")
    arrays = [
        "[]",
        "null",
        "{}",
        '"[]"',
        f"[{valid}]",
        f"[{valid},\n{valid}, null, {more_bikes}]",
    ]
    arrays.append(
        f'[7, "", true, [1, {{}}], {{}}, {{"id": 5}}, {json.dumps(valid)}, {float_bikes}]'
    )
    arrays += [
        f"[{json.dumps(valid)}]",
        '["\\u007B}", {}]',
        '[{"id": "{"}]',
        '["null", null]',
    ]
    bodies = [f'{{"network": {{"stations": {array}}}}}' for array in arrays]
    single_entry, multi_entry = bodies[4:6]
    bodies += [
        None,
        "",
        " ",
        single_entry[:-1],
        single_entry * 2,
        single_entry.replace("network", "Network"),
    ]
    bodies += [
        f"{multi_entry}\n",
        f"{multi_entry}]",
        single_entry.replace("[", "[NaN, "),
        '{"network": 1}',
    ]
    rows = [
        {
            "snapshot_id": 2**62 - index,
            "fetched_at": utc("2020-10-02 23:55:00.5")
            + timedelta(minutes=5 * (index // 2)),
            "feed_url": f"feeds/{index % 3}",
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]
    return rows + rows[4:9]


def make_raw_tables() -> dict[str, list[dict]]:
    messages_by_topic = {topic: make_messages(feed) for feed, topic in TOPICS.items()}
    return messages_by_topic | {"station_snapshots": snapshots()}
