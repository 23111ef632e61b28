"""Tests for message decoding and encoding. All payloads, valid or malformed, are synthetic."""

import json
import math
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from airledger.operators.messages import (
    decode_readings,
    encode_readings,
    prefilter_future_dated,
    get_rejected_messages,
)
from airledger.plans.readings import decode_messages, publish_readings, salvage_messages
from airledger.schemas import MEASURES, MESSAGE, RAW_READING
from airledger.sources.topics import FolderTopic
from tests.builders import (
    BASELINE_SIGNALS,
    NOON,
    make_archive_row,
    make_df,
    make_message,
    assign_ids,
    read_table,
    write_tables,
)
from tests.compare import assert_same_rows, collect_records, values

REQUIRED_JSON_FIELDS = (
    '"deviceId":"d1","locationId":"s1","timestamp":"2025-11-10T12:00:00Z"'
)


def make_messages_df(spark, payloads):
    rows = ({"received_at": NOON, "payload": payload} for payload in payloads)
    return make_df(spark, MESSAGE, assign_ids(rows, start=0))


def decode_payloads(spark, payloads, column):
    """Return each payload's decoded column value in input order, or "dropped" if decoding fails."""
    values_by_id = dict(
        values(decode_readings(make_messages_df(spark, payloads)), "message_id", column)
    )
    return [
        values_by_id.get(message_id, "dropped") for message_id in range(len(payloads))
    ]


def test_payload_must_be_single_json_object(spark):
    valid_payload = f"{{{REQUIRED_JSON_FIELDS}}}"
    malformed = [
        None,
        "",
        "null",
        "7",
        "modem busy",
        valid_payload[:-1],
        valid_payload[:30],
        f"[{valid_payload}]",
    ]
    malformed += [
        valid_payload + " tail",
        valid_payload + valid_payload,
        f"{valid_payload},{valid_payload}",
        valid_payload.replace('"', "'"),
    ]
    malformed += [
        valid_payload + suffix
        for suffix in ("}", "} line noise", ',"x":1', "]", ',{"_seal":"guess"}]')
    ]
    malformed += [
        f'null,"body":{valid_payload}',
        f'{{{REQUIRED_JSON_FIELDS},"pm25":NaN}}',
    ]
    assert decode_payloads(spark, malformed, "device_id") == ["dropped"] * len(
        malformed
    )
    assert set(
        values(get_rejected_messages(make_messages_df(spark, malformed)), "reason")
    ) == {"MALFORMED"}
    assert decode_payloads(
        spark, [valid_payload, f"\n {valid_payload}\r\n"], "device_id"
    ) == ["d1", "d1"]


def test_timestamps_must_be_iso_8601_and_are_truncated_to_milliseconds(spark):
    valid_timestamps = {
        "2025-11-10": datetime(2025, 11, 10, tzinfo=UTC),
        "2025-11-10T12:00:00": NOON,
        "2025-11-10T12:00Z": NOON,
        "2025-11-10T14:00+02:00": NOON,
        "2025-11-10T06:30:00-0530": NOON,
        "2025-11-10T12:00:00,5Z": NOON.replace(microsecond=500000),
        "2025-11-10T23:30:00.123999-02:00": datetime(
            2025, 11, 11, 1, 30, 0, 123000, UTC
        ),
        "1969-12-31T23:59:59.9995Z": datetime(1969, 12, 31, 23, 59, 59, 999000, UTC),
        "2025-11-10T12Z": NOON,
        "20251110T120000Z": NOON,
        "20251110T1400+02": NOON,
    }
    invalid_timestamps = [
        "",
        "now",
        "2025",
        "12:00:00",
        "1762776000000",
        "2025-11-31",
        "2025-1-5",
    ]
    invalid_timestamps += [
        "10/11/2025 14:05",
        " 2025-11-10",
        "2025-11-10\n",
        "2025-11-10T25:00:00Z",
    ]
    payloads = [
        make_message(text, arrives=0)["payload"]
        for text in [*valid_timestamps, *invalid_timestamps]
    ]
    assert decode_payloads(spark, payloads, "ts") == [
        *valid_timestamps.values(),
        *["dropped"] * len(invalid_timestamps),
    ]
    assert decode_payloads(spark, payloads, "utc_day")[6] == date(2025, 11, 11)


def test_ids_are_preserved_and_field_names_are_case_sensitive(spark):
    payloads = [
        make_message(0, device=device_id)["payload"]
        for device_id in (" D1 ", "", 7, True, None)
    ]
    payloads += [
        f"{{{REQUIRED_JSON_FIELDS}}}".replace("deviceId", "DeviceId"),
        f'{{{REQUIRED_JSON_FIELDS},"deviceId":"d2"}}',
    ]
    payloads += [f'{{{REQUIRED_JSON_FIELDS},"previous":{{"deviceId":"d3"}}}}']
    expected = [" D1 ", "", "7", "true", "dropped", "dropped", "d2", "d1"]
    assert decode_payloads(spark, payloads, "device_id") == expected


@pytest.mark.parametrize(
    ("signal", "spellings"),
    [
        (
            "pm25",
            {"2.5": 2.5, "3": 3.0, '"Infinity"': math.inf, '"2.5"': None, "true": None},
        ),
        ("pm25", {'""': None, "null": None, "[1]": None, '{"co2":1}': None}),
        ("aqi", {"34": 34, "-1": -1, "34.0": None, '"34"': None, "2147483648": None}),
        ("pm25", {'12,"pm25":"n/a"': None, '"n/a","pm25":1e1': 10.0, '"+INF"': None}),
        (
            "aqi",
            {'30,"aqi":34.0': None, '34.0,"aqi":30': 30, "1e1": None, "true": None},
        ),
    ],
)
def test_unparseable_signal_is_null_without_affecting_other_signals(
    spark, signal, spellings
):
    payloads = [
        f'{{"{signal}":{text},{REQUIRED_JSON_FIELDS},"co2":420}}' for text in spellings
    ]
    assert decode_payloads(spark, payloads, signal) == list(spellings.values())
    assert set(decode_payloads(spark, payloads, "co2")) == {420}


def test_rejected_message_reports_first_matching_reason(spark):
    payloads = [
        "{}",
        '{"pm25":"n/a"}',
        '{"deviceId":"d1"}',
        make_message("unset", arrives=0, aqi=999)["payload"],
        make_message(0, aqi=None, pm10=601, pm25="NaN")["payload"],
        make_message(0)["payload"],
    ]
    rejected_df = get_rejected_messages(make_messages_df(spark, payloads))
    assert values(rejected_df, "message_id", "reason", "failed_signals", "payload") == [
        (0, "NO_DEVICE", [], payloads[0]),
        (1, "NO_DEVICE", [], payloads[1]),
        (2, "NO_LOCATION", [], payloads[2]),
        (3, "BAD_TIMESTAMP", [], payloads[3]),
        (4, "INVALID_SIGNALS", ["pm25", "pm10", "aqi"], payloads[4]),
    ]


def test_prefilter_skips_only_messages_that_cannot_be_future_dated(spark):
    def make_payload(ts):
        return make_message(ts, arrives=0)["payload"]

    on_time = [
        f"{{{REQUIRED_JSON_FIELDS}}}",
        make_payload(60),
        make_payload(-86400),
        make_payload("2025-11-10T14:00:00+02:00"),
    ]
    future_dated = [
        make_payload(60.001),
        make_payload("2025-11-10T11:00:00-02:00"),
        make_payload("20301110T1200Z"),
    ]
    future_dated += [
        f'{{{REQUIRED_JSON_FIELDS},"{name}":"2030-01-01"}}'
        for name in ("timestamp", r"time\u0073tamp")
    ]
    future_dated += [f'{{"extra":{{{REQUIRED_JSON_FIELDS}}},{make_payload(61)[1:]}']
    candidates_df = prefilter_future_dated(
        make_messages_df(spark, future_dated + on_time), 60
    )
    assert values(decode_readings(candidates_df), "message_id") == list(
        range(len(future_dated))
    )


def test_single_partition_write_produces_multiple_row_groups(spark, tmp_path):
    messages_df = spark.range(0, 100_000, numPartitions=1).selectExpr(
        "id AS message_id",
        "timestamp_seconds(id) AS received_at",
        "'d1' AS message_key",
        "sha2(string(id), 512) AS payload",
    )
    FolderTopic(spark, str(tmp_path)).deliver(messages_df)
    (metadata,) = map(pq.read_metadata, tmp_path.glob("*.parquet"))
    assert metadata.num_rows == 100_000
    assert metadata.num_row_groups >= 3


def test_encoding_omits_null_and_non_finite_values(spark):
    row = make_archive_row(
        0.040999, 'say "hi"\n', None, pm25=math.nan, pm10=-math.inf, co2=None
    )
    (encoded,) = collect_records(encode_readings(make_df(spark, RAW_READING, [row])))
    assert (encoded["message_key"], encoded["ts"]) == (row["device_id"], row["ts"])
    assert "\n" not in encoded["payload"]
    assert json.loads(encoded["payload"]) == {
        "deviceId": row["device_id"],
        "timestamp": "2025-11-10T12:00:00.040Z",
        **{name: BASELINE_SIGNALS[name] for name in ("temperature", "humidity", "aqi")},
    }


@pytest.mark.parametrize("fleet", ["sample_dir", "awkward_dir"])
def test_archived_readings_round_trip_on_each_publish(spark, request, tmp_path, fleet):
    def finite_or_none(value):
        return value if value is not None and math.isfinite(value) else None

    def get_expected_time_fields(ts):
        return {
            "ts": ts.replace(microsecond=ts.microsecond // 1000 * 1000),
            "utc_day": ts.date(),
        }

    data_dir = request.getfixturevalue(fleet)
    expected = [
        row
        | {name: finite_or_none(row[name]) for name in MEASURES}
        | get_expected_time_fields(row["ts"])
        for row in read_table(data_dir, "archived_readings")
        if row["location_id"] is not None
    ]
    publish_readings(spark, data_dir, str(tmp_path))
    publish_readings(spark, data_dir, str(tmp_path))
    replayed_df = decode_messages(spark, str(tmp_path))
    assert_same_rows(replayed_df.drop("message_id"), expected * 2, tolerance=0)
    assert replayed_df.select("message_id").distinct().count() == 2 * len(expected)


def test_salvage_repairs_formatting_without_imputing_measurements(spark, tmp_path):
    valid_payload = make_message(0)["payload"]
    recoverable = [
        f"[{valid_payload}]",
        valid_payload.replace("deviceId", "Device_ID"),
        make_message("1762776000000", arrives=0)["payload"],
        make_message(0, pm25="12", aqi="34")["payload"],
        make_message(0, aqi=33.5)["payload"],
        make_message(0, aqi=None)["payload"],
    ]
    unrecoverable = [
        valid_payload[:-1],
        make_message(0, co2="n/a")["payload"],
        make_message(0, aqi=501)["payload"],
        None,
    ]
    rows = (
        {"received_at": NOON, "payload": payload}
        for payload in [*recoverable, *unrecoverable, valid_payload]
    )
    data_dir = write_tables(tmp_path / "in", sensor_messages=assign_ids(rows))
    salvage_messages(spark, data_dir, str(tmp_path))
    salvaged_df = salvage_messages(spark, data_dir, str(tmp_path))
    assert values(salvaged_df, "message_id", "aqi_derived") == [
        (message_id, message_id == 6) for message_id in range(1, 7)
    ]
    expected_reading = {
        "device_id": "d1",
        "location_id": "s1",
        "ts": NOON,
    } | BASELINE_SIGNALS
    republished_df = decode_messages(spark, str(tmp_path)).select(*expected_reading)
    assert_same_rows(republished_df, [expected_reading] * len(recoverable))
