"""Explicit schemas, defined as ordered mappings from column name to Spark SQL type.

Schemas are never inferred from files. Merge them with ``|`` or unpack them into ``select``.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]


def ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers and parsers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def select_fields(schema: Schema, *names: str) -> dict[str, str]:
    """Return a schema containing only the named columns, in the order given."""
    return {name: schema[name] for name in names}


# Readings

MEASURES = dict.fromkeys(("pm25", "pm10", "co2", "temperature", "humidity"), "double")
SIGNALS = MEASURES | {"aqi": "int"}

MESSAGE_ID = {"message_id": "bigint"}
MESSAGE = MESSAGE_ID | {
    "received_at": "timestamp",
    "message_key": "string",
    "payload": "string",
}
PAYLOAD = {
    "deviceId": "string",
    "locationId": "string",
    "timestamp": "string",
} | SIGNALS

READING_HEADER = {
    "device_id": "string",
    "ts": "timestamp",
    "utc_day": "date",
    "location_id": "string",
}
ENRICHMENT = {
    "anomaly_score": "double",
    "alert_level": "string",
    "quality_status": "string",
    "processed_at": "timestamp",
    "processing_latency_ms": "bigint",
}
RAW_READING = READING_HEADER | SIGNALS
READING = RAW_READING | ENRICHMENT
LATEST_READING = select_fields(
    READING, "device_id", "ts", "location_id", *SIGNALS, *ENRICHMENT
)

ALERT_DETAILS = {
    "alert_level": "string",
    "alert_type": "string",
    "message": "string",
    "metric": "string",
    "metric_value": "double",
    "threshold": "double",
    "anomaly_score": "double",
}
ALERT = READING_HEADER | ALERT_DETAILS

SIGNAL_MEANS = {f"avg_{signal}": "double" for signal in SIGNALS}
WINDOW_STATS = {"sample_count": "bigint", **SIGNAL_MEANS, "max_aqi": "int"}
AGGREGATE = {
    "device_id": "string",
    "location_id": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "utc_day": "date",
    **WINDOW_STATS,
}

DAILY_SUMMARY = {
    **select_fields(READING, "device_id", "utc_day"),
    "reading_count": "bigint",
    "valid_count": "bigint",
    **SIGNAL_MEANS,
    "max_aqi": "int",
}

BATCH_METRICS = {
    "batch_id": "bigint",
    "updated_at": "timestamp",
    "records_processed": "bigint",
    "invalid_records": "bigint",
    "alerts_generated": "bigint",
    "avg_latency_ms": "double",
    "max_latency_ms": "bigint",
}

SESSION = {
    "device_id": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "reading_count": "bigint",
    "alert_count": "bigint",
}

# Outgoing feeds

ANNOUNCEMENT = (
    select_fields(READING, "device_id", "ts")
    | {"poll_at": "timestamp"}
    | LATEST_READING
)
NOTICE_HEADER = select_fields(ALERT, "device_id", "ts", "location_id", "alert_level")
NOTICE = NOTICE_HEADER | {"message": "string"}
PAGE = NOTICE_HEADER | {"suppressed_before": "bigint"}
# Per-device cooldown state: the last page sent and the number of notifications suppressed since.
COOLDOWN = {
    "paged_at_ms": "bigint",
    "paged_critical": "boolean",
    "suppressed": "bigint",
}
DELIVERY = {"client_id": "string"} | select_fields(
    READING, "device_id", "ts", "location_id", *SIGNALS, "alert_level", "processed_at"
)
ROUTED_READING = {
    "client_id": "string",
    "origin": "string",
    "source_id": "bigint",
    "polled": "boolean",
    "received_at": "timestamp",
    **select_fields(READING, "device_id", "ts", "location_id", *SIGNALS, "alert_level"),
}
CONFIRMED_ALERT = MESSAGE_ID | select_fields(
    READING, "device_id", "location_id", "ts", "alert_level"
)
UNIQUE_READING = select_fields(READING, "device_id", "location_id", "ts", *SIGNALS)
SEVERITY_CHANGE = {
    "location_id": "string",
    "minute_start": "timestamp",
    "previous_severity": "string",
    "severity": "string",
}

# Registry

AUDIT_TIMES = {"created_at": "timestamp", "updated_at": "timestamp"}
LOCATION_FIELDS = {
    "location_name": "string",
    "description": "string",
    "latitude": "double",
    "longitude": "double",
    "address": "string",
    "city": "string",
    "country": "string",
}
DEVICE_DETAILS = {
    "device_name": "string",
    "external_id": "string",
    "location_id": "string",
    "status": "string",
    "metrics": "array<string>",
    "installed_at": "timestamp",
}
DEVICE_FIELDS = DEVICE_DETAILS | {"last_seen_at": "timestamp"}
LOCATION = {"location_id": "string"} | LOCATION_FIELDS | AUDIT_TIMES
LOCATION_VERSION = {
    "location_id": "string",
    "version_no": "int",
    **LOCATION_FIELDS,
    "valid_from": "timestamp",
    "valid_to": "timestamp",
}
DEVICE = {"device_id": "string"} | DEVICE_FIELDS | AUDIT_TIMES

HEARTBEAT = select_fields(DEVICE, "device_id", "last_seen_at", "updated_at")
SENSOR_METADATA = (
    {"device_id": "string"} | DEVICE_DETAILS | {"location_name": "string"} | HEARTBEAT
)

CHANGE_HEADER = {
    "change_id": "bigint",
    "changed_at": "timestamp",
    "operation": "string",
    "set_fields": "array<string>",
}

# Input table schemas, keyed by table name.

DIRECT_READING = {
    "submission_id": "bigint",
    "received_at": "timestamp",
} | UNIQUE_READING

INPUT_TABLES = {
    "sensor_messages": MESSAGE,
    "clock_fault_messages": MESSAGE,
    "archived_readings": RAW_READING,
    "direct_readings": DIRECT_READING,
    "message_labels": MESSAGE_ID | {"scenario": "string"},
    "locations": LOCATION,
    "devices": DEVICE,
    "location_changes": CHANGE_HEADER | {"location_id": "string"} | LOCATION_FIELDS,
    "device_changes": CHANGE_HEADER | {"device_id": "string"} | DEVICE_FIELDS,
    "provision_rows": {
        "line_no": "bigint",
        **LOCATION_FIELDS,
        "external_id": "string",
        "device_name": "string",
    },
    "api_requests": {
        "request_id": "bigint",
        "endpoint": "string",
        "target_id": "string",
        "day_text": "string",
        "row_limit": "int",
    },
    "feed_subscriptions": {
        "client_id": "string",
        "device_id": "string",
        "subscribed_at": "timestamp",
        "disconnected_at": "timestamp",
    },
}
