"""Streaming jobs that incrementally update tables from the message log.

Each job processes new messages, stops, and returns the stored result. Rerunning with the same
output directory resumes from the checkpoint.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from airledger.functions.times import timestamp_literal
from airledger.operators.aggregates import current_metrics
from airledger.operators.sessions import get_current_sessions
from airledger.plans.defaults import RUN_TIME
from airledger.registry.store import RegistryStore
from airledger.rules import Windowing
from airledger.schemas import AGGREGATE, ALERT, LATEST_READING, READING
from airledger.sources import layouts
from airledger.sources.retention import RetainedHistory
from airledger.sources.tables import ConnectorTable, Layout
from airledger.sources.topics import DEFAULT_TOPIC, KafkaTopic, parse_options
from airledger.sources.workspace import Workspace
from airledger.streaming import sinks
from airledger.streaming.ingest import IngestTables, start_ingest
from airledger.streaming.runner import Run, await_all
from airledger.streaming.stateful import start_aggregates, start_minute_metrics

CASSANDRA_CONNECTOR = "org.apache.spark.sql.cassandra"


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    progress_dir: str | None = None,
    metrics_by_minute: bool = False,
) -> DataFrame:
    """Validate and score messages, and update all seven ingest tables.

    The tables hold device history, location history, latest readings, heartbeats, alerts, rolling
    aggregates and metrics per batch or arrival minute. Heartbeats also update the sensor metadata
    if it exists in the output directory. Checkpoints go to ``progress_dir`` if set, otherwise to
    the output directory. Returns the control totals of the stored tables.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    tables = IngestTables.of(workspace)
    run = Run(progress_dir or workspace.progress_dir("ingest"))
    await_all(
        *start_ingest(workspace.topic, tables, run, metrics_by_minute=metrics_by_minute)
    )
    return tables.control_totals()


def live_broker_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    brokers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    kafka_options: Sequence[str] = (),
    keyspace: str | None = None,
    interval: str = "500 milliseconds",
    max_clock_lead_seconds: int | None = 60,
) -> DataFrame:
    """Run the ingest job continuously, measuring latency against wall-clock time.

    With ``brokers``, consumes the Kafka topic from the latest offsets until stopped. Otherwise,
    reads the message log in the input directory and stops once caught up.
    Tables are stored in Cassandra if ``keyspace`` is set, otherwise in the output directory.
    ``kafka_options`` are passed to the connector, e.g. ``maxOffsetsPerTrigger=100000``.

    Readings more than ``max_clock_lead_seconds`` in the future would advance the watermark and
    make subsequent readings late. They are excluded from the rolling windows and recorded in
    ``premature_readings`` in the output directory.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    options = parse_options(kafka_options)
    source = KafkaTopic(spark, brokers, topic, options) if brokers else workspace.topic
    open_table = partial(
        ConnectorTable, spark, CASSANDRA_CONNECTOR, options={"keyspace": keyspace}
    )
    tables = IngestTables.open(open_table) if keyspace else IngestTables.of(workspace)
    tables = replace(tables, premature=workspace.table(layouts.FUTURE_DATED_READINGS))
    run = Run(
        workspace.progress_dir("broker_ingest" if brokers else "ingest"), interval
    )
    windowing = Windowing(max_clock_lead_seconds=max_clock_lead_seconds)
    queries = start_ingest(
        source, tables, run, windowing=windowing, clock=current_timestamp()
    )
    await_all(*queries, until_caught_up=not brokers)
    return tables.control_totals()


def stream_device_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid readings by device and timestamp, regardless of how late they arrive.

    The last version to arrive replaces the entire row. Invalid readings never overwrite stored
    rows.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    table = RetainedHistory(workspace)
    run = Run(workspace.progress_dir(layouts.DEVICE_HISTORY.name))
    await_all(
        run.start(
            workspace.reading_stream(), partial(sinks.store_device_history, table)
        )
    )
    return table.read().select(*READING)


def stream_location_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid readings by their reported station to support station-level queries.

    A correction with a different station adds a row for that station and retains the original.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    history = _ingest_into_table(
        workspace, layouts.LOCATION_HISTORY, sinks.store_location_history
    )
    return history.select(*READING)


def stream_latest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest valid reading for each device.

    Readings are ordered by event time, then arrival, so late data never overwrites a newer reading.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    return _ingest_into_table(workspace, layouts.LATEST, sinks.store_latest).select(
        *LATEST_READING
    )


def stream_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the full alert history, with one row per alerting device and timestamp.

    Unlike live notifications, alerts are never throttled. A later non-alerting correction does not
    remove them.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    return _ingest_into_table(workspace, layouts.ALERTS, sinks.store_alerts).select(
        *ALERT
    )


def stream_device_heartbeat(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Advance each device's ``last_seen_at`` in the sensor metadata to its latest valid reading.

    Only ``last_seen_at`` and ``updated_at`` change. Unknown devices get a row with just those
    fields set. If the metadata table does not exist, it is first built from the registries.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    if not workspace.table(layouts.SENSOR_METADATA).exists():
        RegistryStore(workspace, timestamp_literal(now)).sync_metadata()
    return _ingest_into_table(
        workspace, layouts.SENSOR_METADATA, sinks.store_heartbeats
    )


def stream_device_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_seconds: int = 120,
) -> DataFrame:
    """Sessionize each device's valid readings, allowing gaps of up to ``gap_seconds``.

    Returns one row per session, including open sessions, with its first and last timestamps and
    its reading and alert counts. A late reading can merge two sessions.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    sink = partial(sinks.store_sessions, gap_seconds=gap_seconds)
    return get_current_sessions(_ingest_into_table(workspace, layouts.SESSIONS, sink))


def stream_rolling_aggregates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-device means and peak AQI over one-minute windows sliding every ten seconds.

    Returns one row per device, station and window, including open windows. Duplicates are counted.
    Windows close at the watermark, two minutes behind the latest event time from previous runs.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.table(layouts.AGGREGATES)
    run = Run(workspace.progress_dir(table.layout.name))
    await_all(start_aggregates(workspace.reading_stream(at_once=True), table, run))
    return table.read().select(*AGGREGATE)


def stream_batch_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute latency and counts of readings, invalid readings and alerts per arrival minute.

    Messages that cannot be decoded into readings are excluded. The latest minute is also saved
    separately as ``current_metrics``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.table(layouts.MINUTE_METRICS)
    run = Run(workspace.progress_dir(table.layout.name))
    await_all(start_minute_metrics(workspace.reading_stream(), table, run))
    workspace.save("current_metrics", current_metrics(table.read()))
    return table.read()


def _ingest_into_table(
    workspace: Workspace, layout: Layout, sink: Callable[..., None]
) -> DataFrame:
    """Stream unprocessed messages into a table and return its contents."""
    table = workspace.table(layout)
    run = Run(workspace.progress_dir(layout.name))
    await_all(run.start(workspace.reading_stream(), partial(sink, table)))
    return table.read()
