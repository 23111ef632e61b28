"""Seeded random fleet data, with low cardinality to produce ties, duplicates and boundary values.

All data is synthetic, including the deliberately malformed payloads.
"""

import math
from datetime import date
from random import Random

from airledger.schemas import DEVICE_FIELDS, LOCATION_FIELDS
from tests.builders import (
    MIDNIGHT_OFFSET_SECONDS,
    make_archive_row,
    timestamp_at,
    make_device,
    location,
    make_message,
    assign_ids,
    make_submission,
)

STATIONS = ["s1", "s2", "s3", "s4", "S1", "é", "𝄞", "\uffff"]
DEVICES = ["hot", "d1", "d2", "d3", "d4", "d5", "D1", "d1 "]
EDGE_CASE_NAMES = ["Roof", "roof", "Roof", "Église", "𝄞", "\uffff", "", None]
WHITESPACE_NAMES = [" Roof\t", "\u00a0Yard\u2003", "Yard", "a  b", "\n", "", None]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    "[]",
    "modem busy",
    '{"deviceId":"d1","loca',
]
EDGE_CASE_TIMESTAMPS = [
    "1969-12-31T23:59:30.000Z",
    "1969-12-31T22:00:00.000Z",
    "1970-01-01",
    "2000-01-01T00:00:05+02:00",
    "2025-11-10T23:59:59.999999",
    "2025-11-31T08:00:00Z",
    "unset",
]
INITIAL_SUBSCRIPTION = {
    "client_id": "c0",
    "device_id": "hot",
    "subscribed_at": timestamp_at(1),
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table."""
    rng = Random(seed)
    messages = _messages(rng)
    submissions = assign_ids(
        (_random_submission(rng) for _ in range(150)), "submission_id"
    )
    return {
        "sensor_messages": messages,
        "archived_readings": _random_archive_rows(rng),
        "direct_readings": submissions + submissions[::9],
        "message_labels": [
            _random_label(rng, row) for row in rng.choices(messages, k=500)
        ],
        "locations": [
            location(name, **_random_station_fields(rng, EDGE_CASE_NAMES))
            for name in STATIONS
        ],
        "devices": [
            _random_device(rng, name) for name in [*DEVICES, "silent", "spare"]
        ],
        "location_changes": assign_ids(
            (_random_station_change(rng) for _ in range(120)), "change_id"
        ),
        "device_changes": assign_ids(
            (_random_device_change(rng) for _ in range(400)), "change_id"
        ),
        "provision_rows": assign_ids(
            (_random_sheet_row(rng) for _ in range(80)), "line_no"
        ),
        "api_requests": assign_ids(
            (_random_api_request(rng) for _ in range(400)), "request_id"
        ),
        "feed_subscriptions": [_random_subscription(rng) for _ in range(40)] * 2
        + [INITIAL_SUBSCRIPTION],
    }


def _random_signals(rng: Random) -> dict:
    baseline = {
        "pm25": rng.randrange(50, 400) / 10,
        "pm10": rng.randrange(100, 900) / 10,
    }
    return baseline | rng.choice(
        [{}] * 6
        + [{"aqi": aqi} for aqi in (0, 76, 100, 101, 126, 150, 151, 500, 501, None)]
        + [{"co2": co2} for co2 in (249.9, 1000, 1199.9, 1200, 1500.25, 2000)]
        + [
            {"temperature": temperature}
            for temperature in (-50, -29.995, -29.9, -0.0, 0.0)
        ]
        + [{"pm25": pm25} for pm25 in (None, math.nan, -1, 1e300)]
    )


def _random_sender(rng: Random) -> dict:
    device_id = rng.choice(["hot"] * 5 + DEVICES + ["stranger", ""])
    default_station = STATIONS[len(device_id) % 3]
    return {
        "device": device_id,
        "station": rng.choice([default_station] * 12 + ["s4", "gone", ""]),
    }


def _messages(rng: Random) -> list[dict]:
    rows, now = [], MIDNIGHT_OFFSET_SECONDS - 4000.0
    for _ in range(1500):
        now += rng.choice([0] * 12 + [0.25] * 6 + [1, 1, 1, 5, 10, 10, 120])
        lag = rng.choice([0] * 10 + [now % 10, now % 60, 60, 120, 170, 86400, -1])
        row = make_message(
            now - lag, arrives=now, **_random_sender(rng), **_random_signals(rng)
        )
        random_value = rng.random()
        if random_value < 0.03:
            row["payload"] = rng.choice(MALFORMED_PAYLOADS)
        elif random_value < 0.06:
            row = make_message(
                rng.choice(EDGE_CASE_TIMESTAMPS), arrives=now, **_random_sender(rng)
            )
        elif random_value < 0.12 and rows:
            row["payload"] = rng.choice(rows[-40:])["payload"]
        else:
            row["payload"] = row["payload"].replace(": NaN", ': "NaN"')
        rows.append(row)
    archive_overlap = [
        make_message(MIDNIGHT_OFFSET_SECONDS - 3600, device_id, arrives=now)
        for device_id in DEVICES
    ]
    return assign_ids(rows + archive_overlap)


def _random_archive_rows(rng: Random) -> list[dict]:
    rows = []
    for device_id in [*DEVICES, "stranger"]:
        signals = {}
        step = 900 if device_id == "hot" else 3600
        for ts in range(
            MIDNIGHT_OFFSET_SECONDS - 5 * 86400, MIDNIGHT_OFFSET_SECONDS + 1, step
        ):
            signals = signals if rng.random() < 0.45 else _random_signals(rng)
            station = rng.choice(
                [STATIONS[len(device_id) % 3]] * 20 + [*STATIONS, "gone", None]
            )
            if rng.random() < (0.2 if device_id == "d5" else 0.85):
                measured_at = ts + rng.choice([0, 0, 0.000250])
                rows.append(
                    make_archive_row(measured_at, device_id, station, **signals)
                )
    for wrong_day_row in rows[::5] + [
        row for row in rows if row["ts"] >= timestamp_at(MIDNIGHT_OFFSET_SECONDS - 3600)
    ]:
        wrong_day_row["utc_day"] = date(2025, 1, 1)
    return rows


def _random_submission(rng: Random) -> dict:
    ts = rng.choice(
        [
            None,
            MIDNIGHT_OFFSET_SECONDS,
            MIDNIGHT_OFFSET_SECONDS + 0.0004,
            MIDNIGHT_OFFSET_SECONDS + 60 * rng.randrange(-60, 200),
        ]
    )
    return make_submission(
        ts, arrives=rng.randrange(9), aqi=rng.randrange(900), **_random_sender(rng)
    )


def _random_label(rng: Random, message: dict) -> dict:
    scenario = rng.choice(
        ["NORMAL"] * 5 + ["CO2_SPIKE", "BROKEN_SENSOR", "normal", None]
    )
    return {"message_id": message["message_id"], "scenario": scenario}


def _random_station_fields(rng: Random, text_choices: list) -> dict:
    return {
        **{name: rng.choice(text_choices) for name in LOCATION_FIELDS},
        "latitude": rng.choice(
            [42 + rng.random() / 30] * 9 + [42.0, 42.0, 91.0, math.nan, None]
        ),
        "longitude": rng.choice([21 + rng.random() / 30] * 4 + [21.0] * 4 + [None]),
    }


def _random_device(rng: Random, device_id: str) -> dict:
    return make_device(
        device_id,
        rng.choice([STATIONS[len(device_id) % 3]] * 6 + ["s4", "gone", None]),
        device_name=rng.choice(EDGE_CASE_NAMES),
        status=rng.choice(["ACTIVE", "ACTIVE", "INACTIVE", None]),
        metrics=rng.choice([["PM25", "AQI", "PM25", None], ["CO2"] * 6, [], None]),
        last_seen_at=rng.choice([None, timestamp_at(0), timestamp_at(10**6)]),
    )


def _random_change(rng: Random, fields: dict) -> dict:
    set_fields = rng.sample([*fields, "STATUS", None], rng.randrange(3))
    return {
        "changed_at": timestamp_at(
            MIDNIGHT_OFFSET_SECONDS + 600 * rng.randrange(-6, 6)
        ),
        "operation": rng.choice(
            ["CREATE"] * 14 + ["UPDATE"] * 24 + ["DELETE", "update"]
        ),
        "set_fields": rng.choice([set_fields] * 9 + [None]),
    }


def _random_station_change(rng: Random) -> dict:
    target = {"location_id": rng.choice([*STATIONS, *(f"new{i}" for i in range(8))])}
    return (
        _random_change(rng, LOCATION_FIELDS)
        | target
        | _random_station_fields(rng, WHITESPACE_NAMES)
    )


def _random_external_id(rng: Random) -> str | None:
    external_ids = [f"x-{name}" for name in DEVICES] + [f"free{i}" for i in range(10)]
    return rng.choice([*external_ids, " free1\u00a0", "X-D2", " ", None])


def _random_device_change(rng: Random) -> dict:
    change = _random_change(rng, DEVICE_FIELDS)
    if rng.random() < 0.4:
        change["set_fields"] = [*(change["set_fields"] or []), "external_id"]
    return change | {
        "device_id": rng.choice(["hot"] * 8 + DEVICES + [f"new{i}" for i in range(20)]),
        "device_name": rng.choice(["Mast"] * 15 + WHITESPACE_NAMES),
        "external_id": _random_external_id(rng),
        "location_id": rng.choice(STATIONS * 3 + ["gone", "", None]),
        "status": rng.choice(
            ["ACTIVE", "INACTIVE", "MAINTENANCE"] * 4 + ["active", None]
        ),
        "metrics": rng.choice(
            [["CO2"], ["AQI", "AQI"], []] * 5 + [None, ["co2"], ["CO2", None]]
        ),
        "installed_at": rng.choice([None, timestamp_at(-5)]),
        "last_seen_at": rng.choice([None, timestamp_at(-3)]),
    }


def _random_sheet_row(rng: Random) -> dict:
    device_fields = {
        "external_id": _random_external_id(rng),
        "device_name": rng.choice(WHITESPACE_NAMES),
    }
    return _random_station_fields(rng, WHITESPACE_NAMES) | device_fields


def _random_api_request(rng: Random) -> dict:
    list_endpoints = [
        "device_readings",
        "location_readings",
        "device_alerts",
        "device_aggregates",
    ]
    lookup_endpoints = ["latest_reading", "device", "external_id", "location"]
    edge_case_days = ["2025-11-31", "2025-11-10 ", "1969-12-31", "2025-11-9", None]
    return {
        "endpoint": rng.choice(list_endpoints * 3 + lookup_endpoints),
        "target_id": rng.choice(
            [*DEVICES, *STATIONS[:4] * 2, "x-d1", "stranger", "", None]
        ),
        "day_text": rng.choice(["2025-11-10", "2025-11-11"] * 6 + edge_case_days),
        "row_limit": rng.choice([None, None, -1, 0, 1, 7, 128, 129, 2**31 - 1]),
    }


def _random_subscription(rng: Random) -> dict:
    start = MIDNIGHT_OFFSET_SECONDS + rng.randrange(-4500, 4000)
    return {
        "client_id": rng.choice(["c1", "c2", "c3"]),
        "device_id": rng.choice(["hot"] * 4 + ["d1", "d2", "silent", None]),
        "subscribed_at": timestamp_at(start),
        "disconnected_at": rng.choice(
            [None, *(timestamp_at(start + duration) for duration in (-5, 0, 300, 2000))]
        ),
    }
