"""Storage layouts for the tables and feeds that the jobs maintain."""

from dataclasses import replace

from airledger import schemas
from airledger.schemas import MESSAGE_ID, READING, ddl, select_fields
from airledger.sources.tables import Layout

_BY_DEVICE = ("device_id",)
_DAY = select_fields(READING, "utc_day")

# Rows store their message ID so that key conflicts resolve the same way regardless of write order.
DEVICE_HISTORY = Layout(
    "device_history",
    READING | MESSAGE_ID,
    key=("utc_day", "device_id", "ts"),
    precedence=("message_id",),
    by_day=True,
)
COMPACTED_HISTORY = replace(DEVICE_HISTORY, name="compacted_history")
LOCATION_HISTORY = Layout(
    "location_history",
    READING | MESSAGE_ID,
    key=("utc_day", "location_id", "ts", "device_id"),
    precedence=("message_id",),
    by_day=True,
)
ALERTS = Layout(
    "alerts",
    schemas.ALERT | MESSAGE_ID | select_fields(READING, "processed_at"),
    key=("utc_day", "device_id", "ts"),
    precedence=("message_id",),
    by_day=True,
)
# Each window records the query that wrote it, plus per-query partial aggregates if several did.
_WRITER = {"writer": "string"}
_PARTIAL_AGGREGATES = {
    "shares": f"array<struct<{ddl(_WRITER | schemas.WINDOW_STATS)}>>"
}
AGGREGATES = Layout(
    "aggregates",
    schemas.AGGREGATE | _WRITER | _PARTIAL_AGGREGATES,
    key=("utc_day", "device_id", "window_start", "location_id"),
    by_day=True,
)
LATEST = Layout("latest", schemas.LATEST_READING | MESSAGE_ID, key=_BY_DEVICE)
HEARTBEAT = Layout("heartbeat", schemas.HEARTBEAT, key=_BY_DEVICE)
METRICS = Layout(
    "metrics", schemas.BATCH_METRICS | {"label": "string"}, key=("batch_id",)
)
MINUTE_METRICS = Layout("minute_metrics", schemas.BATCH_METRICS, key=("batch_id",))
# The absorbed flag soft-deletes a row once its session is stored under another start time or day.
SESSIONS = Layout(
    "sessions",
    schemas.SESSION | _DAY | {"absorbed": "boolean"},
    key=("utc_day", "device_id", "started_at"),
    by_day=True,
)

# Quarantined valid readings: future-dated ones excluded from windows, and late ones for expired days.
FUTURE_DATED_READINGS = Layout("premature_readings", READING | MESSAGE_ID)
LATE_READINGS = replace(DEVICE_HISTORY, name="belated_readings")
DAILY_SUMMARIES = Layout(
    "daily_summaries", schemas.DAILY_SUMMARY, key=("utc_day", "device_id"), by_day=True
)

LOCATIONS = Layout("locations", schemas.LOCATION, key=("location_id",))
LOCATION_VERSIONS = Layout(
    "location_versions", schemas.LOCATION_VERSION, key=("location_id", "version_no")
)
DEVICES = Layout("devices", schemas.DEVICE, key=_BY_DEVICE)
SENSOR_METADATA = Layout("sensor_metadata", schemas.SENSOR_METADATA, key=_BY_DEVICE)

# Validation results for every processed change request, and tombstones for deleted entries.
_VERDICT = {"outcome": "string", "run_no": "bigint"}
_RETIRED_AT = {"retired_at": "timestamp"}
LOCATION_VERDICTS = Layout(
    "location_verdicts", schemas.INPUT_TABLES["location_changes"] | _VERDICT
)
DEVICE_VERDICTS = Layout(
    "device_verdicts", schemas.INPUT_TABLES["device_changes"] | _VERDICT
)
RETIRED_LOCATIONS = Layout(
    "retired_locations",
    select_fields(schemas.LOCATION, "location_id", "location_name") | _RETIRED_AT,
)
RETIRED_DEVICES = Layout(
    "retired_devices",
    {"device_id": "string", "external_id": "string", "metadata_removed": "boolean"}
    | _RETIRED_AT,
)

CHANGE_FEED = Layout("change_feed", schemas.ANNOUNCEMENT)
LIVE_ALERTS = Layout("live_alerts", schemas.NOTICE)
SUBSCRIBED_FEED = Layout("subscribed_feed", schemas.DELIVERY)
PAGES = Layout("pages", schemas.PAGE)
SEVERITY_CHANGES = Layout("severity_changes", schemas.SEVERITY_CHANGE)
UNIQUE_READINGS = Layout("unique_readings", schemas.UNIQUE_READING | _DAY, by_day=True)
CONFIRMED_ALERTS = Layout(
    "confirmed_alerts", schemas.CONFIRMED_ALERT | _DAY, by_day=True
)
SUBMISSION_FEED = Layout("submission_feed", schemas.DIRECT_READING | _DAY, by_day=True)
SALVAGED_MESSAGES = Layout("salvaged_messages", MESSAGE_ID)
ROUTED_READINGS = Layout("routed_readings", schemas.ROUTED_READING)

# State persisted between micro-batches. Each feed stores its own copy alongside its checkpoint.
LATEST_SEEN = Layout(
    "newest_heard",
    select_fields(READING, "device_id", "ts", "alert_level") | MESSAGE_ID,
    key=_BY_DEVICE,
)
COOLDOWNS = Layout(
    "cooldowns", select_fields(READING, "device_id") | schemas.COOLDOWN, key=_BY_DEVICE
)
SEEN_ALERTS = Layout("alerts_heard", schemas.CONFIRMED_ALERT | _DAY, by_day=True)


def to_legacy_layout(layout: Layout) -> Layout:
    """Return a readings table's legacy layout, without anomaly scores, alert levels or latencies."""
    columns = [name for name in layout.schema if name in schemas.RAW_READING]
    return replace(layout, schema=select_fields(layout.schema, *columns), precedence=())
