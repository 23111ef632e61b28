"""Streaming jobs that append to output feeds.

Each job consumes all unprocessed messages, stops, and returns its full feed. Rerunning with the
same output directory appends only new rows.

More messages may still arrive in the log's last poll interval, so polled feeds defer it to the
next run. ``flush`` closes that interval, with or without new messages; use it when the log is idle.
A job without an output directory cannot resume, so it always flushes.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airledger.operators.enrichment import valid_readings
from airledger.operators.history import with_submission_time
from airledger.schemas import CONFIRMED_ALERT, UNIQUE_READING
from airledger.sources import layouts
from airledger.sources.tables import FolderTable
from airledger.sources.workspace import Workspace
from airledger.streaming import feeds
from airledger.streaming.polls import PolledStream
from airledger.streaming.runner import Run, await_all
from airledger.streaming.stateful import start_deduplicated_readings


def stream_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    flush: bool = False,
) -> DataFrame:
    """Publish a change feed for live displays, with at most one reading per device per second.

    A device's latest valid reading in each second of arrival time is emitted only if it is newer
    than all previous ones. Duplicates, corrections and out-of-order readings are never emitted.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    feed = workspace.table(layouts.CHANGE_FEED)
    feeds.run_change_feed(_build_polled_stream(workspace, feed, flush), feed)
    return feed.read()


def stream_live_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    flush: bool = False,
) -> DataFrame:
    """Convert the change feed's warning and critical readings into one-line notifications.

    An alert superseded by a newer reading is stored by ``stream_alerts`` but sends no notification.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    feed = workspace.table(layouts.LIVE_ALERTS)
    feeds.run_live_alerts(_build_polled_stream(workspace, feed, flush), feed)
    return feed.read()


def stream_subscribed_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    flush: bool = False,
) -> DataFrame:
    """Fan out each change feed reading to the clients subscribed to its device at arrival time.

    Emits one row per client and feed event, even if the client's subscriptions overlap.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    feed = workspace.table(layouts.SUBSCRIBED_FEED)
    stream = _build_polled_stream(workspace, feed, flush)
    load_subscriptions = partial(workspace.read, "feed_subscriptions")
    feeds.run_subscribed_feed(stream, load_subscriptions, feed)
    return feed.read()


def route_live_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    flush: bool = False,
) -> DataFrame:
    """Route streamed and directly submitted readings to the clients subscribed to their device.

    A direct submission is emitted on arrival, regardless of age. It is also a candidate in that
    second's poll alongside the valid messages, so it may be emitted again, flagged as ``polled``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    feed = workspace.table(layouts.ROUTED_READINGS)
    feeds.run_routing(
        workspace.reading_stream(),
        with_submission_time(workspace.read_stream("direct_readings")),
        partial(workspace.read, "feed_subscriptions"),
        feed,
        Run(workspace.progress_dir(feed.layout.name)),
        flush or not workspace.is_resumable,
    )
    return feed.read()


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    wait_seconds: int = 60,
    flush: bool = False,
) -> DataFrame:
    """Page at most once per device per cooldown period, unless a warning escalates to critical.

    Emits one row per notification sent, with the number suppressed since the previous one.
    Suppressed alerts do not extend the cooldown.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    feed = workspace.table(layouts.PAGES)
    feeds.run_pages(_build_polled_stream(workspace, feed, flush), feed, wait_seconds)
    return feed.read()


def stream_station_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    flush: bool = False,
) -> DataFrame:
    """Record station severity changes, evaluated once a minute.

    A station starts as normal and takes the highest severity among its registered devices' latest
    readings. Emits one row per station and minute with a change, with the old and new severity.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    feed = workspace.table(layouts.SEVERITY_CHANGES)
    stream = _build_polled_stream(workspace, feed, flush)

    def load_device_locations() -> DataFrame:
        devices = workspace.read("devices").select("device_id", "location_id")
        return devices.join(workspace.read("locations"), "location_id", "left_semi")

    feeds.run_severity_changes(stream, load_device_locations, feed)
    return feed.read()


def stream_confirmed_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    within_seconds: int = 60,
) -> DataFrame:
    """Keep alerts confirmed by another device at the station, filtering out isolated sensor faults.

    Emits one row per alerting message with a confirming alert at most ``within_seconds`` earlier
    or later, regardless of arrival order.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    feed = workspace.table(layouts.CONFIRMED_ALERTS)
    run = Run(workspace.progress_dir(feed.layout.name))
    await_all(
        feeds.start_confirmed_alerts(
            workspace.reading_stream(), feed, run, within_seconds
        )
    )
    return feed.read().select(*CONFIRMED_ALERT)


def stream_unique_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    resend_horizon: str | None = None,
) -> DataFrame:
    """Deduplicate valid readings so consumers receive each one once, even if it is resent.

    Readings are compared by their parsed values, so a correction counts as a distinct reading. A
    ``resend_horizon`` such as ``"1 day"`` limits how long deduplication state is retained.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    feed = workspace.table(layouts.UNIQUE_READINGS)
    run = Run(workspace.progress_dir(feed.layout.name))
    readings = workspace.reading_stream()
    if resend_horizon is None:
        await_all(feeds.start_unique_readings(readings, feed, run))
    else:
        await_all(start_deduplicated_readings(readings, feed, run, resend_horizon))
    return feed.read().select(*UNIQUE_READING)


def _build_polled_stream(
    workspace: Workspace, feed: FolderTable, flush: bool
) -> PolledStream:
    run = Run(workspace.progress_dir(feed.layout.name))
    readings = valid_readings(workspace.reading_stream())
    return PolledStream(readings, run, flush or not workspace.is_resumable)
