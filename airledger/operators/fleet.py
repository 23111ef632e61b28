"""Fleet views that join the device registry with each device's latest reading.

The registry determines a device's station, which may differ from the station on a reading.
Registries grow with the fleet, so no join here forces a broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from airledger.functions.quality import is_alerting, round_half_up, worst_level
from airledger.functions.text import concat_non_empty
from airledger.operators.aggregates import current_metrics
from airledger.operators.latest import RECENCY_ORDER
from airledger.operators.ordering import with_row_numbers
from airledger.operators.panels import PANEL_LISTS, collect_panel_lists
from airledger.rules import CRITICAL, NORMAL, WARNING

# Map layout: bounding box padding and minimum span in degrees, followed by the margin and
# extent of the drawing area in percent.
MAP_PADDING = 0.01
MAP_MIN_SPAN = 0.001
MAP_MARGIN = 12
MAP_EXTENT = 76

_HAS_COORDINATES = "abs(latitude) < double('inf') AND abs(longitude) < double('inf')"


def join_latest_readings(
    devices: DataFrame, latest: DataFrame, how: str = "left"
) -> DataFrame:
    """Join devices to their latest reading, exposing its station as ``reading_location_id``."""
    readings = latest.withColumnRenamed("location_id", "reading_location_id")
    return devices.join(readings, "device_id", how)


def build_device_status(
    devices: DataFrame, locations: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return each device with its station name, latest reading, severity and latency."""
    location_names = locations.select("location_id", "location_name")
    display_cols = {
        "location_name": coalesce("location_name", lit("Unknown location")),
        "severity": coalesce("alert_level", lit(NORMAL)),
        "latency_ms": coalesce("processing_latency_ms", lit(0)),
    }
    with_location = devices.join(location_names, "location_id", "left")
    return join_latest_readings(with_location, latest).withColumns(display_cols)


def list_sensors_by_station(
    devices: DataFrame, locations: DataFrame, latest: DataFrame
) -> DataFrame:
    """List each registered station's devices, numbered by name, with their latest readings."""
    order = ["location_id", "device_name", "device_id"]
    numbered = with_row_numbers(
        devices.select(*order), order, {"row_no": ["location_id"]}
    )
    stations = locations.select(
        "location_id",
        "location_name",
        concat_non_empty(", ", "city", "country").alias("place"),
    )
    joined = numbered.withColumn("row_no", expr("int(row_no)")).join(
        stations, "location_id"
    )
    return join_latest_readings(joined, latest)


def compute_station_health(
    locations: DataFrame, devices: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return each station with its ``device_count`` and the worst ``severity`` of its devices."""
    per_station = (
        join_latest_readings(devices, latest)
        .groupBy("location_id")
        .agg(
            expr("count(*) AS device_count"),
            expr(f"bool_or(alert_level = '{CRITICAL}') AS critical"),
            expr(f"bool_or(alert_level = '{WARNING}') AS warning"),
        )
    )
    return (
        locations.join(per_station, "location_id", "left")
        .fillna({"device_count": 0})
        .withColumn("severity", worst_level(col("critical"), col("warning")))
        .drop("critical", "warning")
    )


def compute_station_bounds(locations: DataFrame) -> DataFrame:
    """Return the padded bounding box of all stations with finite coordinates as a single row.

    Falls back to the unit box if there are no such stations.
    """
    return locations.filter(_HAS_COORDINATES).selectExpr(
        f"coalesce(min(latitude) - {MAP_PADDING}D, 0) AS min_lat",
        f"coalesce(max(latitude) + {MAP_PADDING}D, 1) AS max_lat",
        f"coalesce(min(longitude) - {MAP_PADDING}D, 0) AS min_lng",
        f"coalesce(max(longitude) + {MAP_PADDING}D, 1) AS max_lng",
    )


def normalize_coordinates(stations: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add the bounds, plus ``x`` and ``y`` as percentage offsets from the map's top left corner."""

    def offset_sql(coordinate: str, axis: str) -> str:
        span = f"greatest(max_{axis} - min_{axis}, {MAP_MIN_SPAN}D)"
        return f"IF({_HAS_COORDINATES}, ({coordinate} - min_{axis}) / {span} * {MAP_EXTENT}, NULL)"

    with_bounds = stations.withColumn("_bounds", _as_scalar_struct(bounds)).select(
        "*", "_bounds.*"
    )
    return with_bounds.drop("_bounds").selectExpr(
        "*",
        f"{MAP_MARGIN} + {offset_sql('longitude', 'lng')} AS x",
        f"{MAP_MARGIN + MAP_EXTENT} - {offset_sql('latitude', 'lat')} AS y",
    )


def compute_fleet_kpis(
    locations: DataFrame, devices: DataFrame, latest: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return a single row with the fleet size, active alert count and latest batch metrics."""
    fleet_counts = join_latest_readings(devices, latest).agg(
        expr("count(*) AS device_count"), count_if(is_alerting()).alias("active_alerts")
    )
    return fleet_counts.withColumn(
        "batch", _as_scalar_struct(current_metrics(metrics))
    ).select(
        locations.selectExpr("count(*)").scalar().alias("location_count"),
        "device_count",
        "active_alerts",
        "batch.batch_id",
        "batch.records_processed",
        "batch.invalid_records",
        "batch.alerts_generated",
        "batch.max_latency_ms",
        round_half_up(col("batch.avg_latency_ms"), "bigint").alias("latency_ms"),
    )


def build_dashboard_cards(
    status: DataFrame, metadata: DataFrame, panels: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Join each device's status with its heartbeat, panel lists and the latest batch metrics."""
    batch_cols = [
        "batch_id",
        "records_processed",
        "invalid_records",
        "alerts_generated",
    ]
    return (
        status.select("device_id", "location_name", "ts", "aqi", "severity")
        .join(metadata.select("device_id", "last_seen_at"), "device_id", "left")
        .join(collect_panel_lists(panels), "device_id", "left")
        .withColumns({name: coalesce(name, array()) for name in PANEL_LISTS})
        .withColumn("batch", _as_scalar_struct(current_metrics(metrics)))
        .select(
            "*",
            *(
                f"batch.{name}"
                for name in [*batch_cols, "avg_latency_ms", "max_latency_ms"]
            ),
        )
        .drop("batch")
    )


def find_registry_mismatches(devices: DataFrame, latest: DataFrame) -> DataFrame:
    """Return one row per mismatch between a device's registration and its latest reading."""
    checks = {
        "UNREGISTERED": "registered IS NULL",
        "SILENT": "ts IS NULL AND status = 'ACTIVE'",
        "MISPLACED": "registered AND ts IS NOT NULL AND NOT location_id <=> reading_location_id",
        "NOT_ACTIVE": "registered AND ts IS NOT NULL AND NOT status <=> 'ACTIVE'",
    }
    findings = array_compact(
        array(*(when(expr(sql), name) for name, sql in checks.items()))
    )
    joined = join_latest_readings(
        devices.withColumn("registered", lit(True)), latest, "full"
    )
    return joined.withColumn("finding", explode(findings)).selectExpr(
        "device_id",
        "finding",
        "status",
        "location_id AS registry_location_id",
        "reading_location_id",
        "ts AS last_ts",
    )


def detect_severity_changes(
    candidates: DataFrame, previous: DataFrame, device_locations: DataFrame
) -> DataFrame:
    """Return the polls at which a station's worst alert level changed from the previous poll.

    ``candidates`` holds each device's latest reading per ``poll_at``, ``previous`` its latest from
    earlier polls, and ``device_locations`` its station. Each device transition increments or
    decrements the station's per-level counts, which avoids re-evaluating all of its devices.
    """
    columns = ["device_id", *RECENCY_ORDER, "alert_level"]
    # Previous readings have a null poll time, so they sort first and initialize the counts.
    readings = candidates.select(*columns, "poll_at").unionByName(
        previous.select(*columns), allowMissingColumns=True
    )
    by_device = Window.partitionBy("device_id").orderBy("poll_at")
    level_changes = (
        readings.withColumn(
            "now", max_by("alert_level", struct(*RECENCY_ORDER)).over(by_device)
        )
        .withColumn("was", lag("now", default=NORMAL).over(by_device))
        .filter("now != was")
    )
    count_deltas = (
        level_changes.join(device_locations, "device_id")
        .groupBy("location_id", "poll_at")
        .agg(
            expr(
                f"count_if(now = '{CRITICAL}') - count_if(was = '{CRITICAL}') AS critical"
            ),
            expr(
                f"count_if(now = '{WARNING}') - count_if(was = '{WARNING}') AS warning"
            ),
        )
    )
    by_station = Window.partitionBy("location_id").orderBy("poll_at")
    severity = worst_level(
        *(F.sum(delta).over(by_station) > 0 for delta in ("critical", "warning"))
    )
    return (
        count_deltas.withColumn("severity", severity)
        .withColumn(
            "previous_severity", lag("severity", default=NORMAL).over(by_station)
        )
        .filter("poll_at IS NOT NULL AND severity != previous_severity")
        .selectExpr(
            "location_id", "poll_at AS minute_start", "previous_severity", "severity"
        )
    )


def _as_scalar_struct(df: DataFrame) -> Column:
    """Convert a DataFrame of at most one row to a struct scalar subquery, null if it is empty."""
    return df.select(struct("*")).scalar()
