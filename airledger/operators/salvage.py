"""Recover readings from messages that ingest rejected only because of their formatting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    from_json,
    isnull,
    timestamp_millis,
    when,
)

from airledger.functions.quality import derive_aqi, in_range, round_half_up
from airledger.functions.times import parse_timestamp
from airledger.operators.messages import IS_READING
from airledger.rules import DEFAULT_RULES, Rules
from airledger.schemas import MEASURES


def salvage_readings(
    rejected_messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reparse rejected messages leniently and return the valid readings with their ``reason``.

    Accepts readings wrapped in an array, field names with different casing or underscores, quoted
    numbers, epoch millisecond timestamps and a fractional AQI. A missing AQI is derived from
    particulate matter and flagged as ``aqi_derived``. Measurements are never imputed or clamped.
    """
    array_payload = expr(r"IF(payload RLIKE r'^\s*\[', payload, '[' || payload || ']')")
    records = from_json(
        array_payload, "array<map<string, string>>", {"allowSingleQuotes": "false"}
    )
    raw_timestamp = _extract_field("timestamp")
    epoch_ms = when(raw_timestamp.rlike(r"^\d{13}\z"), raw_timestamp.try_cast("bigint"))
    parsed = rejected_messages.withColumn("fields", explode(records)).select(
        "message_id",
        "reason",
        _extract_field("deviceid").alias("device_id"),
        _extract_field("locationid").alias("location_id"),
        coalesce(parse_timestamp(raw_timestamp), timestamp_millis(epoch_ms)).alias(
            "ts"
        ),
        *(
            _extract_field(name).try_cast("double").alias(name)
            for name in [*MEASURES, "aqi"]
        ),
    )
    return (
        parsed.withColumns(
            {"aqi": coalesce("aqi", derive_aqi()), "aqi_derived": isnull("aqi")}
        )
        .filter(expr(IS_READING) & in_range(rules))
        .withColumn("aqi", round_half_up(col("aqi")))
    )


def _extract_field(name: str) -> Column:
    """Return the string value of the last field matching ``name``, ignoring case and underscores."""
    matches_sql = f"filter(map_entries(fields), field -> lower(replace(field.key, '_')) = '{name}')"
    return expr(f"try_element_at({matches_sql}, -1).value")
