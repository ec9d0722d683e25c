"""Edge-case test data for every rule. All rows, including the corrupted ones, are synthetic."""

import itertools
import json
import math
import random
from datetime import datetime, timedelta

NOON = datetime(2024, 2, 29, 12)
HUGE_ID = "1" + "0" * 44

_ids = itertools.count(1)


def at(**offset) -> datetime:
    return NOON + timedelta(**offset)


def project(project_id: str, dimensions=None, metrics=None) -> dict:
    entries = metrics and [
        entry and {"field_name": entry[0], "aggregation_type": entry[1]}
        for entry in metrics
    ]
    name = f'Ünit "{project_id}"'
    return {
        "project_id": project_id,
        "project_name": name,
        "dimensions": dimensions,
        "metrics": entries,
    }


def event(project_id=7, date="2024-02-29T11:58:00", /, **fields) -> str:
    return json.dumps({"ProjectId": project_id, "EventDate": date, **fields})


def wrap_in_envelope(*bodies: str) -> str:
    return '{"data":[' + ",".join(bodies) + "]}"


def record(
    payload: str | bytes, arrived_at=NOON, shard_id="shard-00", partition_key="sender"
) -> dict:
    return {
        "record_id": next(_ids),
        "arrived_at": arrived_at,
        "shard_id": shard_id,
        "partition_key": partition_key,
        "file_name": f"raw/{shard_id}",
        "payload": payload if isinstance(payload, bytes) else payload.encode(),
    }


def line(body: str | None, arrived_at=NOON) -> dict:
    return {"line_id": next(_ids), "arrived_at": arrived_at, "body": body}


def make_feed_row(
    arrived_at=NOON,
    project_id="7",
    event_date="2024-02-29T11:58:00",
    place=None,
    pairs=None,
    **extra_columns,
) -> dict:
    return {
        "event_id": next(_ids),
        "arrived_at": arrived_at,
        "project_id": project_id,
        "event_date": event_date,
        "geolocation": place and {"latitude": place[0], "longitude": place[1]},
        "metadata": pairs
        and [pair and {"meta_key": pair[0], "meta_value": pair[1]} for pair in pairs],
        **extra_columns,
    }


def make_stored_row(
    batch_start, bucket_start, value=1.0, count=1, project_id="7", **extra_columns
) -> dict:
    measures = dict.fromkeys(
        ("min_value", "max_value", "avg_value", "sum_value"), value
    )
    keys = {
        "batch_start": batch_start,
        "bucket_start": bucket_start,
        "project_id": project_id,
        "metric": "Latency",
    }
    return {
        "row_id": next(_ids),
        **keys,
        **measures,
        "value_count": count,
        **extra_columns,
    }


def make_address_block(network: str, latitude=None, longitude=None) -> dict:
    return {"network": network, "latitude": latitude, "longitude": longitude}


NUMERIC_TEXTS = [
    "7",
    " 7 ",
    "007",
    "7d",
    "7e0",
    "+7F",
    ".5",
    "5.",
    "-0",
    "0x1p3",
    "0X.8P-1f",
    "\t2e23\n",
    "0.0005",
]
NON_NUMERIC_TEXTS = [
    "",
    " ",
    "NaN",
    "inf",
    "Infinity",
    "1e999",
    "1,000",
    "1_000",
    "0x1F",
    "٧",
    "7\xa0",
    "7 d",
    "e5",
    ".",
]
DATES = [
    "2024-02-29T11:55:00",
    "2024-02-29T11:59:59.999+05:00",
    "2024-03-10T02:30:00",
    "2023-11-05T01:30:00",
    "1969-12-31T23:57:30",
    "1582-10-10T00:01:00",
    "0001-01-01T00:00:00",
    "9999-12-31T23:59:59",
    "2024-02-30T00:00:00",
    "2023-02-29T00:00:00",
    "2024-02-29T24:00:00",
    "2024-02-29T23:59:60",
    "2024-02-29T11:58:1Z",
    "2024-02-29t11:58:00",
    " 2024-02-29T11:58:00",
    "0000-01-01T00:00:00",
    None,
]
COORDINATES = [
    (0.0, 0.0),
    (90.0, 180.0),
    (-90.0, -180.0),
    (-1e-20, -1e-20),
    (45.0, math.nextafter(45.0, 0)),
    (57.64911, 10.40744),
    (90.0001, 0.0),
    (0.0, -180.5),
    (None, 3.0),
    None,
]
ADDRESSES = [
    "9.0.0.0",
    "9.1.1.255",
    "9.1.2.0",
    "9.1.2.7",
    "9.1.2.8",
    "9.1.2.255",
    "9.1.3.0",
    "9.1.64.0",
    "9.3.255.255",
    "9.4.0.0",
    "9.8.0.1",
    "0.0.0.0",
    "255.255.255.255",
    "9.1.2.07",
    "9.1.2.256",
    "9.1.2.7\n",
    "::",
    "::1",
    "fd00::",
    "FD00:0:0:0:0:0:0:1",
    "fd00:1:2:3:4:5:6::",
    "fd00:1:2:3:4:5:6:7::",
    "fd00::8000:0:0:1",
    "fd00::1::2",
    "fd00:::1",
    "fd00::1%eth0",
    "::ffff:9.1.2.7",
    "",
    None,
]

EVENT_BODIES = [
    '{"ProjectId":1,"ProjectId":7,"EventDate":"2024-02-29T11:58:00","Device":{"a":1},"Device":{"b":1,"b":2}}',
    ' {\n"ProjectId" : 7 , "Event\\u0044ate":"2024-02-29T11:58:00", "EventType":"caf\\u00e9 \\ud83d\\ude00\\/"} \n',
    '{"ProjectId":7,"EventDate":"2024-02-29T11:58:00","Latency":1e999,"Value":25000000.0,"Tiny":5E-4,"Zero":-0.0}',
    f'{{"ProjectId":{HUGE_ID},"EventDate":"2024-02-29T11:58:00","Big":{HUGE_ID},"Latency":9223372036854775808}}',
    f'{{"ProjectId":{HUGE_ID}1}}',
    '{"ProjectId":7.0}',
    '{"ProjectId":7e0}',
    '{"ProjectId":"7"}',
    '{"ProjectId":true}',
    '{"ProjectId":-7}',
    '{"projectid":7}',
    "{}",
    event(
        a={"b": {"c": {"d": {"e": {"f": {"g.h": [1, {"x": None}, "é"]}}}}}},
        Empty={},
        **{"": "", "`q`": 1},
    ),
    event(
        Geohash="sent",
        GEOLOCATION_x=1,
        timeSTAMP=2,
        **{"Timestamp\n": 3, "ſize": 4, "geohash": "lower"},
    ),
    event(
        Metadata={
            "n": 3,
            "big": 10**30,
            "flag": True,
            "list": [1, 2],
            "deep": {"x": "08", "y": None},
            "": "e",
        }
    ),
    event(
        8,
        Metadata=5,
        Identity="nobody",
        Geolocation=[1, 2],
        TargetId=[1],
        EventType={"x": 1},
    ),
    event(
        9,
        Device={"Platform": "a"},
        Device_Platform="b",
        Metadata={"a.b": "1", "a_b": "2", "K": "x", "k": "y"},
    ),
    event(9, Ref={}, Deep={"er": {"est": 1}}),
    event(9, Ref="plain", Deep={"er": 2}),
    event(8, Mixed={"inner": {"leaf": 1}}, Hollow=None),
    event(8, Mixed=3, Hollow={"leaf": "x"}),
    event(8, A="x|B=y", Latency=1),
    event(8, A="x", B="y", Latency=2),
    event(8, **{'say "${x}"\\\n': 'a "b"\\\t', '[it\'s] "n"': 1}),
    event(
        8, **{"min(Latency)": "named like an aggregate", "project_id": "own"}, Latency=3
    ),
]
INVALID_EVENT_BODIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    '{"ProjectId":7} trailing',
    '{"ProjectId":7}{"ProjectId":7}',
    "{'ProjectId':7}",
    '{"ProjectId":7,}',
    '{"ProjectId":07}',
    '{"ProjectId":7,"Value":NaN}',
    '{"ProjectId":7,"Note":"raw\ttab"}',
    '\ufeff{"ProjectId":7}',
    '{"ProjectId":7,"Device":{',
]
PAYLOADS = [
    b"",
    b'[{"ProjectId":7,"Note":"\xff"}]',
    wrap_in_envelope(event()).encode("utf-16"),
    wrap_in_envelope(event()) + "]",
    wrap_in_envelope(),
    "[]",
    "null",
    '{"data":null}',
    '{"data":"[{}]"}',
    '{"Data":[{}]}',
    '{"data":[{}],"data":7}',
    '{"data":7,"d\\u0061ta":[' + event() + "]}",
    f'[null,1,"{{}}",[{event()}],{event(Latency=2.5)}]',
    event(),
]


def _generate_event_bodies(count: int, rng: random.Random) -> list[str]:
    values = [
        None,
        1,
        -5,
        2**63 - 1,
        2**63,
        1.5,
        12.0,
        "2",
        "text",
        "",
        True,
        [],
        ["x", 1],
    ]
    bodies = []
    for _ in range(count):
        location = rng.choice([*COORDINATES, ("1", "2"), (1, 2)])
        fields = {
            "Whole": rng.choice([1, 2, 3, 3, 3, 1.5, "2"]),
            "Real": rng.choice([0.25, 0.25, 12, 10**20, 30_000_000, "x"]),
            "Flag": rng.choice([True, False, False, 1]),
            "Serial": rng.choice([2**64, 2**64, 5, 0.5]),
            "Any": rng.choice(values),
            "Latency": rng.choice([4, 40, 400, 4.5, "9", None]),
            "size": rng.choice(["bare", 3]),
            "TargetId": rng.choice(["t", "", 5, "5", None]),
            "Identity": {"UserId": rng.choice([1, "1", 2, 3, None])},
            "Geolocation": location
            and {"Latitude": location[0], "Longitude": location[1]},
            "IPAddress": rng.choice(ADDRESSES),
            "Metadata": {
                "size": rng.choice([*NUMERIC_TEXTS, *NON_NUMERIC_TEXTS, None]),
                "price": rng.choice(NUMERIC_TEXTS),
                "weight": rng.choice(NUMERIC_TEXTS),
            },
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.7
        }
        bodies.append(
            event(
                rng.choice([7, 7, 8]),
                rng.choice([*DATES, *DATES[:2] * 15]),
                **sampled_fields,
            )
        )
    return bodies


def _random_arrival_time(rng: random.Random) -> datetime:
    return at(
        days=rng.randrange(-2, 3),
        minutes=rng.randrange(8),
        milliseconds=rng.randrange(60_000),
    )


def _generate_stream_records(rng: random.Random) -> list[dict]:
    def random_payload():
        return wrap_in_envelope(*_generate_event_bodies(rng.randrange(1, 4), rng))

    bulk_events = [
        event(8, Identity={"UserId": n % 60}, TargetId=n % 7, Latency=n)
        for n in range(150)
    ]
    retry_gaps = [0, 0, 299_999, 300_000, 300_001, 200_000, 200_000, 900_000]
    records = [
        *(record(payload) for payload in PAYLOADS),
        *(record(wrap_in_envelope(body), shard_id="") for body in EVENT_BODIES),
        *(
            record(
                random_payload(),
                _random_arrival_time(rng),
                rng.choice(["a/b", "A/B", "é"]),
            )
            for _ in range(70)
        ),
        record(wrap_in_envelope(*bulk_events), at(hours=12, microseconds=-1)),
        record(wrap_in_envelope(*bulk_events), at(hours=12)),
        *(
            record("[]", at(milliseconds=offset_ms), partition_key="retrier")
            for offset_ms in itertools.accumulate(retry_gaps)
        ),
        *(
            record("[]", at(hours=1, milliseconds=n), "hot", "Ａ\U0001f600"[n % 2])
            for n in range(92)
        ),
    ]
    return records + records[::9]


def _generate_feed_rows(rng: random.Random) -> list[dict]:
    def random_row():
        pairs = [
            ("size", "overridden"),
            ("size", rng.choice([*NUMERIC_TEXTS, *NON_NUMERIC_TEXTS, None])),
            ("price", rng.choice(NUMERIC_TEXTS)),
            ("a.b", "1"),
            ("", "empty key"),
            (None, "1"),
            None,
        ]
        return make_feed_row(
            _random_arrival_time(rng),
            rng.choice(["7", "7", "8", "9", "", None]),
            rng.choice([*DATES, *DATES[:2] * 8]),
            rng.choice([*COORDINATES, (math.nan, 0.0), (1.0, math.inf)]),
            rng.choice(
                [
                    None,
                    [],
                    *([pair for pair in pairs if rng.random() < 0.8] for _ in range(6)),
                ]
            ),
            event_type=rng.choice(["a", "A", "", None]),
            platform=rng.choice(["web", None]),
            user_id=rng.choice([1, 2, 0, None]),
            installation_id=rng.choice(["", "Ａ", "\U0001f600", "i", None]),
            target_id=rng.choice(["t", "", None]),
            ip_address=rng.choice(ADDRESSES),
            latency=rng.choice([0, -3, 2**40, None]),
            event_value=rng.choice([0.5, -2.0, math.nan, math.inf, None]),
        )

    cell_width, cell_height = 360 / 2**15, 180 / 2**15
    date_line_points = [
        (10.0 + n * cell_height, (179.9 + n * cell_width + 180) % 360 - 180)
        for n in range(30)
    ]
    polar_points = [(89.999, 0.001), (89.999, -179.999)]
    chain_ids = rng.sample(range(1000), 41)
    rows = [
        *(random_row() for _ in range(400)),
        *(
            make_feed_row(place=location, installation_id=installation_id)
            for location in date_line_points + polar_points
            for installation_id in "pq"
        ),
        *(
            make_feed_row(
                user_id=100 + n, installation_id=f"chain-{chain_ids[n + offset]}"
            )
            for n in range(40)
            for offset in (0, 1)
        ),
        *(
            make_feed_row(
                project_id="8", place=(1.0, 1.0), user_id=n, target_id=f"t{n}"
            )
            for n in range(1000, 1120)
        ),
    ]
    return rows + rows[::11]


def _generate_stored_rollups(rng: random.Random) -> list[dict]:
    def random_row():
        batch_start = datetime(2024, 2, 27, 10) - timedelta(days=rng.randrange(9))
        return make_stored_row(
            batch_start,
            batch_start
            - timedelta(
                days=rng.choice([0, 0, 0, -1, 1, 30, 31, 30_000]),
                minutes=rng.choice([0, 5]),
            ),
            rng.choice([1.0, 2.5, -0.0, 0.0, math.nan, None]),
            rng.choice([0, 1, 12, 40]),
            rng.choice(["7", "007"]),
            geohash=rng.choice(
                ["s00000", "s00001", "zzzzzz", "S00000", "a00000", "s000", "", None]
            ),
            event_type=rng.choice(["a", None]),
            metric=rng.choice(["Latency", "Latency", "latency"]),
        )

    rows = [random_row() for _ in range(120)]
    return rows + [{**row, "row_id": next(_ids)} for row in rows[::5] * 2]


def _generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    records = _generate_stream_records(rng)
    archive_only_records = [
        record(wrap_in_envelope(body), _random_arrival_time(rng))
        for body in _generate_event_bodies(20, rng)
    ]
    truncated_records = [{**row, "payload": b"[{"} for row in records[41:47:2]]
    malformed_networks = [
        "9.8.0.1/16",
        "9.8.0.0/016",
        "9.08.0.0/16",
        "9.8.0.0/16 ",
        "9.8.0.0/16/16",
    ]
    size_metrics = [
        ("size", name)
        for name in (
            "min",
            "max",
            "avg",
            "sum",
            "count",
            "approx_count_distinct",
            "sum",
        )
    ]
    misconfigured_metrics = [
        None,
        (None, "min"),
        ("", "min"),
        ("price", None),
        ("price", "Sum"),
        ("unsent", "count"),
    ]
    return {
        "projects": [
            project(
                "7",
                ["Metadata_size", None, "Flag", "Flag", "Any", "IPAddress"],
                size_metrics + misconfigured_metrics,
            ),
            project("8"),
            project("007", [], []),
            project(HUGE_ID, ["Big"]),
        ],
        "stream_records": records,
        "archive_records": [
            *records[:60:2],
            *truncated_records,
            *archive_only_records,
            archive_only_records[0],
        ],
        "event_lines": [
            *map(line, [*EVENT_BODIES, EVENT_BODIES[0], *INVALID_EVENT_BODIES]),
            *(
                line(body, _random_arrival_time(rng))
                for body in _generate_event_bodies(150, rng)
            ),
        ],
        "app_events": _generate_feed_rows(rng),
        "stored_rollups": _generate_stored_rollups(rng),
        "ip4_blocks": [
            make_address_block("9.0.0.0/14", 1.0, 1.0),
            make_address_block("9.0.0.0/15", 1.5, 1.5),
            make_address_block("9.1.2.0/24", 57.649, 10.407),
            make_address_block("9.1.2.0/29"),
            make_address_block("9.1.2.7/32", -90.0, 180.0),
            make_address_block("9.1.2.128/25", 91.0, 0.0),
            make_address_block("9.3.255.254/31", math.nan, 0.0),
            make_address_block("0.0.0.0/32", 0.0, 0.0),
            make_address_block("255.255.255.254/31", 5.0, 5.0),
            *(make_address_block(network, 2.0, 2.0) for network in malformed_networks),
        ],
        "ip6_blocks": [
            make_address_block("fd00::/8", 1.0, 1.0),
            make_address_block("FD00:0::/8", 2.0, 2.0),
            make_address_block("fd00::1/128"),
            make_address_block("fd00:0:0:0:8000::/65", 3.0, 3.0),
            make_address_block("::/127", 4.0, 4.0),
            *(
                make_address_block(network, 5.0, 5.0)
                for network in ("fd00::1/64", "fd00::/064", "fd00::/129", "fd00/16")
            ),
        ],
    }


TABLES = _generate_tables()
