"""Outgoing feeds that depend on state from earlier micro-batches.

State is stored in tables next to the checkpoint and joined with each batch. Per-key state
functions would send all readings for a hot device key through one task; here they are reduced
before the shuffle. Each batch reads the state snapshot preceding its own label and writes under
that label, so a replay neither duplicates nor loses records.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.quality import is_alerting
from airledger.functions.times import MINUTE, duration, period_number
from airledger.operators.alerts import confirmed_alerts, build_live_alerts
from airledger.operators.cooldown import apply_cooldown
from airledger.operators.enrichment import valid_readings
from airledger.operators.feed import (
    POLL_SECONDS,
    change_feed,
    route_to_subscribers,
    with_origin,
)
from airledger.operators.fleet import detect_severity_changes
from airledger.operators.history import union_writes, with_utc_day
from airledger.operators.joins import skew_aware_join
from airledger.operators.keyed import conform_schema, last_per_key
from airledger.operators.latest import COMBINED_RECENCY_ORDER
from airledger.schemas import (
    CONFIRMED_ALERT,
    NOTICE_HEADER,
    READING,
    SIGNALS,
    UNIQUE_READING,
)
from airledger.session import cached, run_concurrently
from airledger.sources import layouts
from airledger.sources.tables import FolderTable, collect_distinct_days
from airledger.streaming.polls import PolledStream, PollBatch
from airledger.streaming.runner import MicroBatch, Run, await_all
from airledger.streaming.sinks import deduplicate_against_feed

# Loads a lookup table. Called for every batch to pick up changes.
Lookup = Callable[[], DataFrame]


def run_change_feed(stream: PolledStream, feed: FolderTable) -> None:
    """Emit a device's latest valid reading whenever its event time advances."""

    def write_changes(batch: PollBatch) -> None:
        feed.append(batch.announcements(), batch.label)

    stream.follow(POLL_SECONDS, list(READING), write_changes)


def run_live_alerts(stream: PolledStream, feed: FolderTable) -> None:
    """Emit an alert for each change event at warning or critical level."""

    def write_alerts(batch: PollBatch) -> None:
        feed.append(build_live_alerts(batch.announcements()), batch.label)

    stream.follow(POLL_SECONDS, [*NOTICE_HEADER, "aqi"], write_alerts)


def run_subscribed_feed(
    stream: PolledStream, load_subscriptions: Lookup, feed: FolderTable
) -> None:
    """Route change events to each device's subscribers."""
    _deliver_to_subscribers(stream, load_subscriptions, feed.append)


def run_routing(
    readings: DataFrame,
    submissions: DataFrame,
    load_subscriptions: Lookup,
    feed: FolderTable,
    run: Run,
    flush: bool,
) -> None:
    """Route timestamped submissions immediately, then route polled changes from both streams."""
    writes = union_writes(valid_readings(readings), submissions)
    arrival_columns = {"processed_at": col("received_at")}
    sent_table = run.memory(readings.sparkSession, layouts.SUBMISSION_FEED)

    def route_submissions(batch: MicroBatch) -> None:
        with cached(
            deduplicate_against_feed(
                batch.rows, sent_table, batch.label, ["submission_id"]
            )
        ) as new_df:
            deliveries = route_to_subscribers(
                new_df.withColumns(arrival_columns), load_subscriptions()
            )
            feed.append(with_origin(deliveries, polled=False), batch.label)
            sent_table.append(new_df, batch.label)

    def append_polled(deliveries: DataFrame, label: str) -> None:
        feed.append(with_origin(deliveries, polled=True), label)

    direct_stream = conform_schema(submissions, dict(writes.dtypes))
    await_all(run.branch("direct").start(direct_stream, route_submissions))
    polled_stream = PolledStream(
        writes.withColumns(arrival_columns),
        run.branch("polls"),
        flush,
        COMBINED_RECENCY_ORDER,
    )
    _deliver_to_subscribers(polled_stream, load_subscriptions, append_polled)


def run_pages(stream: PolledStream, feed: FolderTable, cooldown_seconds: int) -> None:
    """Send a device's pages at least ``cooldown_seconds`` apart, unless its severity escalates."""
    spark = stream.readings.sparkSession
    cooldown_table = stream.run.memory(spark, layouts.COOLDOWNS)

    def write_pages(batch: PollBatch) -> None:
        cooldown_state = cooldown_table.read(before=batch.label)
        with (
            cached(
                batch.announcements().filter(is_alerting()).select(*NOTICE_HEADER)
            ) as alerts,
            cached(apply_cooldown(alerts, cooldown_state, cooldown_seconds)) as pages,
        ):
            last_pages = last_per_key(pages, ["device_id"], ["paged_at_ms"])
            run_concurrently(
                spark,
                lambda: feed.append(pages.filter("ts IS NOT NULL"), batch.label),
                lambda: cooldown_table.upsert(last_pages, batch.label),
            )

    stream.follow(POLL_SECONDS, list(NOTICE_HEADER), write_pages)


def run_severity_changes(
    stream: PolledStream, load_locations: Lookup, feed: FolderTable
) -> None:
    """Record changes in each station's severity, evaluated at the end of every minute.

    ``load_locations`` returns the ``location_id`` of each ``device_id``.
    """

    def write_severity_changes(batch: PollBatch) -> None:
        feed.append(
            detect_severity_changes(batch.candidates, batch.heard, load_locations()),
            batch.label,
        )

    stream.follow(MINUTE, [], write_severity_changes)


def start_unique_readings(
    readings: DataFrame, feed: FolderTable, run: Run
) -> StreamingQuery:
    """Append valid readings to the feed, deduplicating with no time limit.

    The feed itself is the deduplication state, and a batch reads only the days that it touches.
    """

    def append_new(batch: MicroBatch) -> None:
        with cached(batch.rows) as df:
            feed.append(
                deduplicate_against_feed(df, feed, batch.label, list(UNIQUE_READING)),
                batch.label,
            )

    return run.start(valid_readings(readings).select(*feed.layout.schema), append_new)


def start_confirmed_alerts(
    readings: DataFrame, feed: FolderTable, run: Run, within_seconds: int
) -> StreamingQuery:
    """Append each alert once, as soon as another device at the same station confirms it.

    All alerts are retained by day, so one that arrives days late can still confirm or be confirmed.
    A batch reads back only alerts from the same locations in the same or adjacent time buckets.
    """
    spark = readings.sparkSession
    seen_alerts = run.memory(spark, layouts.SEEN_ALERTS)
    tolerance = duration(within_seconds)
    lookup_times = explode(array(col("ts") - tolerance, "ts", col("ts") + tolerance))
    period = period_number("ts", within_seconds).alias("period")

    def filter_by_buckets(stored_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        buckets = lookup_df.select("location_id", period).distinct()
        matched_df = skew_aware_join(
            stored_df.select("*", period), buckets, buckets.columns, "left_semi"
        )
        return matched_df.select(*stored_df.columns)

    def write_confirmed_alerts(batch: MicroBatch) -> None:
        with cached(batch.rows) as alerts:
            lookup_df = with_utc_day(
                alerts.select("location_id", lookup_times.alias("ts"))
            )
            days = collect_distinct_days(lookup_df)
            previous_alerts = filter_by_buckets(
                seen_alerts.read(batch.label, days), lookup_df
            )
            already_emitted = filter_by_buckets(feed.read(batch.label, days), lookup_df)
            confirmed = confirmed_alerts(alerts.union(previous_alerts), within_seconds)
            newly_confirmed = confirmed.join(already_emitted, "message_id", "left_anti")
            run_concurrently(
                spark,
                lambda: feed.append(newly_confirmed, batch.label),
                lambda: seen_alerts.append(alerts, batch.label),
            )

    return run.start(
        readings.filter(is_alerting()).select(*CONFIRMED_ALERT, "utc_day"),
        write_confirmed_alerts,
    )


def _deliver_to_subscribers(
    stream: PolledStream,
    load_subscriptions: Lookup,
    append: Callable[[DataFrame, str], None],
) -> None:
    def route_changes(batch: PollBatch) -> None:
        subscriptions = load_subscriptions()
        devices = subscriptions.select("device_id").distinct()
        subscribed_df = skew_aware_join(
            batch.candidates, devices, ["device_id"], "left_semi"
        )
        with cached(change_feed(subscribed_df, batch.heard)) as changes:
            append(route_to_subscribers(changes, subscriptions), batch.label)

    stream.follow(POLL_SECONDS, ["location_id", *SIGNALS], route_changes)
