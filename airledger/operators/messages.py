"""Conversion between JSON wire messages and typed readings."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline,
    isnull,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    to_json,
    when,
)

from airledger.functions.quality import failed_signals, in_range
from airledger.functions.times import duration, format_iso_timestamp, parse_timestamp
from airledger.rules import DEFAULT_RULES, Rules
from airledger.schemas import MEASURES, PAYLOAD, SIGNALS, ddl

# Required fields for a parsed message to be treated as a reading.
IS_READING = "device_id IS NOT NULL AND location_id IS NOT NULL AND ts IS NOT NULL"

# Spark's parser ignores anything after the first JSON value and makes malformed input look like an
# empty object. To detect both, each payload is wrapped in an array whose second element holds this
# unguessable sentinel. The parser reads it there only if the payload is exactly one JSON value.
_SENTINEL = secrets.token_hex(8)

# Parse signals as variants. With a fixed type, a duplicate field would keep its earlier value
# if the last one had the wrong type.
_PARSED_FIELDS = PAYLOAD | dict.fromkeys(SIGNALS, "variant") | {"_seal": "string"}

# SQL templates that cast a variant to a measure or an AQI value. Quoted numbers become null.
_MEASURE_CAST_SQL = """coalesce(
    try_cast(to_json({0}) AS DOUBLE),
    try_cast(regexp_extract(to_json({0}), '^"(NaN|-?Infinity)"$') AS DOUBLE))"""
_AQI_CAST_SQL = "IF(schema_of_variant({0}) = 'BIGINT', try_cast({0} AS INT), NULL)"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's ``payload`` into columns and add a ``well_formed`` flag.

    A missing or wrongly typed field becomes null without affecting the others. Duplicate fields
    take the last value. IDs are kept verbatim.
    """
    elements = from_json(
        concat(lit("["), "payload", lit(f',{{"_seal":"{_SENTINEL}"}}]')),
        f"array<struct<{ddl(_PARSED_FIELDS)}>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    body = expr(f"IF(get(_elements, 1)._seal = '{_SENTINEL}', get(_elements, 0), NULL)")
    fields = struct(
        expr("_body IS NOT NULL AS well_formed"),
        expr("_body.deviceId AS device_id"),
        expr("_body.locationId AS location_id"),
        parse_timestamp(col("_body.timestamp")).alias("ts"),
        *(
            expr(_MEASURE_CAST_SQL.format(f"_body.{name}")).alias(name)
            for name in MEASURES
        ),
        expr(_AQI_CAST_SQL.format("_body.aqi")).alias("aqi"),
    )
    # The generator blocks predicate pushdown, so each payload is parsed once instead of being
    # reparsed for every downstream filter on its fields.
    parsed = messages.withColumn("_elements", elements).withColumn("_body", body)
    return parsed.select("*", inline(array(fields))).drop("_elements", "_body")


def decode_readings(messages: DataFrame) -> DataFrame:
    """Decode messages that have a device, a location and a parseable timestamp into readings."""
    readings = parse_messages(messages).filter(IS_READING)
    return readings.selectExpr(
        "message_id",
        "received_at",
        "device_id",
        "location_id",
        "ts",
        "to_date(ts) AS utc_day",
        *SIGNALS,
    )


def prefilter_future_dated(messages: DataFrame, max_lead_seconds: int) -> DataFrame:
    """Keep raw messages that may be dated more than ``max_lead_seconds`` after their arrival.

    If a payload has no escapes and contains ``timestamp`` exactly once, a regex can safely extract
    its time, and the message is dropped if that is within the limit. All other messages are kept
    because checking them requires full decoding.
    """
    payload = col("payload")
    json_key = '"timestamp"'
    is_unambiguous = ~payload.contains("\\") & (
        regexp_count(payload, lit(json_key)) == 1
    )
    event_ts = regexp_extract(payload, rf'{json_key}\s*:\s*"([^"]*)"', 1).try_cast(
        "timestamp"
    )
    within_limit = is_unambiguous & (
        event_ts <= col("received_at") + duration(max_lead_seconds)
    )
    return messages.filter(~within_limit.eqNullSafe(True))


def get_rejected_messages(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return invalid messages with their raw payload and the first matching rejection reason."""
    reason = (
        when(~col("well_formed"), "MALFORMED")
        .when(isnull("device_id"), "NO_DEVICE")
        .when(isnull("location_id"), "NO_LOCATION")
        .when(isnull("ts"), "BAD_TIMESTAMP")
        .when(in_range(rules), None)
        .otherwise("INVALID_SIGNALS")
    )
    invalid_signals = when(col("reason") == "INVALID_SIGNALS", failed_signals(rules))
    return (
        parse_messages(messages)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .withColumn("failed_signals", invalid_signals.otherwise(array()))
        .select("message_id", "received_at", "reason", "failed_signals", "payload")
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize readings to JSON messages keyed by device, omitting NaN and infinite values."""
    body = struct(
        expr("device_id AS deviceId"),
        expr("location_id AS locationId"),
        expr("timestamp_text AS timestamp"),
        *(
            expr(f"IF(abs({name}) < double('inf'), {name}, NULL) AS {name}")
            for name in MEASURES
        ),
        "aqi",
    )
    return readings.withColumn("timestamp_text", format_iso_timestamp("ts")).select(
        expr("device_id AS message_key"),
        "ts",
        "timestamp_text",
        to_json(body).alias("payload"),
    )
