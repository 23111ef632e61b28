"""Jobs that prepare the fleet dashboard and the station map."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, to_date

from airledger.functions.times import MINUTE, duration, timestamp_literal, period_number
from airledger.operators import fleet
from airledger.operators.aggregates import (
    compute_batch_metrics,
    rolling_aggregates,
    with_minute_batch_id,
)
from airledger.operators.alerts import (
    alert_records,
    build_live_alerts,
    get_recent_alerts,
)
from airledger.operators.enrichment import enrich_messages
from airledger.operators.feed import change_feed, get_poll_candidates
from airledger.operators.history import device_history
from airledger.operators.latest import latest_per_device
from airledger.operators.panels import build_device_panels
from airledger.plans.defaults import REPORT_DAY, RUN_TIME, SPLIT_TIME
from airledger.registry.store import RegistryStore
from airledger.rules import DEFAULT_WINDOWING
from airledger.schemas import ALERT_DETAILS, SIGNALS
from airledger.session import materialize
from airledger.sources import layouts
from airledger.sources.ingested import ingested
from airledger.sources.workspace import Workspace
from airledger.streaming.ingest import IngestTables, start_ingest
from airledger.streaming.runner import Run, await_all


def device_status_board(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Fill the dashboard's device cards: one per registered device, with its latest reading.

    A device that has never reported shows as normal, and an old alert stays until a newer reading
    replaces it.
    """
    devices, locations, latest = _load_fleet_state(spark, data_dir, warehouse_dir)
    device = ["device_id", "device_name", "status", "location_id", "location_name"]
    reading = ["reading_location_id", "ts", *SIGNALS, "severity", "latency_ms"]
    return fleet.build_device_status(devices, locations, latest).select(
        *device, *reading
    )


def station_map(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the map's pins: each station's position, number of devices and worst level.

    Positions are percentages of a frame around all stations, whose bounds every row carries.
    """
    devices, locations, latest = _load_fleet_state(spark, data_dir, warehouse_dir)
    bounds = fleet.compute_station_bounds(locations)
    pins = fleet.normalize_coordinates(
        fleet.compute_station_health(locations, devices, latest), bounds
    )
    return pins.select(
        "location_id",
        "location_name",
        "device_count",
        "severity",
        "x",
        "y",
        *bounds.columns,
    )


def station_sensors(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Fill the map's station pop-ups: each station's devices by name, with their latest reading."""
    devices, locations, latest = _load_fleet_state(spark, data_dir, warehouse_dir)
    sensor = [
        "location_id",
        "location_name",
        "place",
        "row_no",
        "device_id",
        "device_name",
    ]
    listed = fleet.list_sensors_by_station(devices, locations, latest)
    return listed.select(*sensor, "ts", *SIGNALS, "alert_level")


def fleet_summary(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum the fleet up in one row: its size, its alerting devices and ingest's last batch.

    That is the newest row of the stored metrics or, without a warehouse, the log's last minute.
    """
    if warehouse_dir:
        devices, locations, latest = _load_fleet_state(spark, data_dir, warehouse_dir)
        metrics = ingested(spark, data_dir, warehouse_dir, layouts.METRICS)
        return fleet.compute_fleet_kpis(locations, devices, latest, metrics)
    workspace = Workspace(spark, data_dir)
    latest = materialize(latest_per_device(workspace.valid_readings().drop(*SIGNALS)))
    # The last minute with any reading cannot precede the arrival of a latest reading, so only the
    # tail of the log is parsed a second time.
    tail = workspace.topic.read()
    since = latest.agg(F.max(period_number("processed_at", MINUTE)) * MINUTE).first()[0]
    if since is not None:
        tail = tail.filter(col("received_at") >= timestamp_seconds(lit(since)))
    metrics = compute_batch_metrics(with_minute_batch_id(enrich_messages(tail)))
    locations = workspace.read("locations")
    devices = workspace.read("devices")
    return fleet.compute_fleet_kpis(locations, devices, latest, metrics)


def device_analytics(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = REPORT_DAY,
    depth: int = 60,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Prepare the charts of every device for one day: its newest readings, windows and alerts.

    Up to ``depth`` rows per device and panel, numbered in the order in which they are shown.
    """
    on_day = col("utc_day") == day
    if warehouse_dir:
        shown = (layouts.DEVICE_HISTORY, layouts.AGGREGATES, layouts.ALERTS)
        tables = (ingested(spark, data_dir, warehouse_dir, layout) for layout in shown)
        return build_device_panels(*(rows.filter(on_day) for rows in tables), depth)
    readings = Workspace(spark, data_dir).valid_readings()
    # The day's last windows also hold the first readings of the next day.
    just_after = to_date(col("ts") - duration(DEFAULT_WINDOWING.length_seconds)) == day
    readings = materialize(readings.filter(on_day | just_after))
    return build_device_panels(
        device_history(readings).filter(on_day),
        rolling_aggregates(readings).filter(on_day),
        alert_records(readings).filter(on_day),
        depth,
    )


def recent_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    refreshed_at: datetime = SPLIT_TIME,
    count: int = 5,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Fill the short list of recent alerts that a client shows for each device.

    Notices pushed since ``refreshed_at`` come first, followed by the alerts stored until then.
    A warehouse must also hold the change feed. It has only the last version of each alert, so one
    that has been sent again since then is left out.
    """
    since_refresh = col("processed_at") >= timestamp_literal(refreshed_at)
    if warehouse_dir:
        stored = ingested(spark, data_dir, warehouse_dir, layouts.ALERTS).filter(
            ~since_refresh
        )
        announced = ingested(spark, data_dir, warehouse_dir, layouts.CHANGE_FEED)
    else:
        unused = ("pm25", "pm10", "temperature", "humidity", "processing_latency_ms")
        readings = materialize(
            Workspace(spark, data_dir).valid_readings().drop(*unused)
        )
        stored = alert_records(readings.filter(~since_refresh))
        announced = change_feed(get_poll_candidates(readings))
    listed = get_recent_alerts(
        stored, build_live_alerts(announced.filter(since_refresh)), count
    )
    return listed.select(
        "device_id", "row_no", "origin", "ts", "location_id", *ALERT_DETAILS
    )


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[datetime] = (SPLIT_TIME,),
    days: Sequence[date] = (REPORT_DAY - timedelta(days=1), REPORT_DAY),
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Replay the log through ingest in deliveries, and show the whole dashboard after each.

    New deliveries start at the ``cuts``, and each refresh shows one of the ``days``. It has a row
    per registered device, with its state, its three panels as lists and the newest minute's
    metrics, all from the tables as they are stored at that moment.
    """
    if len(days) != len(cuts) + 1:
        raise ValueError(
            "name one day for each delivery, which is one more than there are cuts"
        )
    workspace = Workspace(spark, data_dir)
    RegistryStore(workspace, timestamp_literal(now)).sync_metadata()
    tables = IngestTables.of(workspace)
    run = Run(workspace.progress_dir("ingest"))
    refreshes = []
    for topic, day in zip(workspace.replay(workspace.topic.read(), cuts), days):
        await_all(*start_ingest(topic, tables, run, metrics_by_minute=True))
        cards = fleet.build_dashboard_cards(
            device_status_board(spark, data_dir, warehouse_dir=workspace.output_dir),
            tables.sensor_metadata.read(),
            device_analytics(
                spark, data_dir, day=day, warehouse_dir=workspace.output_dir
            ),
            tables.metrics.read(),
        )
        refreshes.append(cards.select(lit(len(refreshes) + 1).alias("refresh_no"), "*"))
    return reduce(DataFrame.union, refreshes)


def _load_fleet_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The devices and stations, as changed in the warehouse, and each device's latest reading."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    latest = ingested(spark, data_dir, warehouse_dir, layouts.LATEST)
    return (
        workspace.current(layouts.DEVICES),
        workspace.current(layouts.LOCATIONS),
        latest,
    )
