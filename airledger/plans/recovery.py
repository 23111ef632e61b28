"""Recovery drills that replay the message log in stages to show what state survives a restart."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from airledger.operators.enrichment import enrich_messages
from airledger.operators.messages import prefilter_future_dated
from airledger.plans.defaults import DELIVERY_CUTOFFS, SPLIT_TIME
from airledger.rules import Windowing
from airledger.schemas import AGGREGATE
from airledger.sources import layouts
from airledger.sources.tables import Days
from airledger.sources.topics import FolderTopic
from airledger.sources.workspace import Workspace
from airledger.streaming.ingest import IngestTables, start_fanout
from airledger.streaming.runner import Run, await_all
from airledger.streaming.sinks import store_premature
from airledger.streaming.stateful import start_aggregates

_OUTAGE_MESSAGE = "this table is unavailable for the recovery drill"


class _UnavailableTable:
    """Table stub that simulates a storage outage."""

    def read(self, before: str | None = None, days: Days = None) -> DataFrame:
        raise ConnectionError(_OUTAGE_MESSAGE)

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        raise ConnectionError(_OUTAGE_MESSAGE)


def stream_aggregates_restart(
    spark: SparkSession, data_dir: str, *, stop_at: datetime = SPLIT_TIME
) -> DataFrame:
    """Stop and restart the rolling aggregation query, and return the stored windows.

    Window state and the watermark are restored from the checkpoint, so a late reading in the
    second delivery contributes only to windows still open after the first.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.table(layouts.AGGREGATES)
    run = Run(workspace.progress_dir("aggregates"))
    for topic in workspace.replay(workspace.topic.read(), [stop_at]):
        await_all(start_aggregates(_readings(topic), table, run))
    return table.read().select(*AGGREGATE)


def stream_guarded_aggregates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cuts: Sequence[datetime] = DELIVERY_CUTOFFS,
    max_clock_lead_seconds: int = 60,
) -> DataFrame:
    """Inject clock-skewed messages into the log and aggregate without closing windows early.

    Readings dated too far ahead of their arrival time are quarantined in ``premature_readings``.
    They are excluded from all windows and do not advance the watermark. The queries restart at each
    timestamp in ``cuts``. Returns the stored windows. An interrupted replay is safe to rerun.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    table, future_dated = map(
        workspace.table, (layouts.AGGREGATES, layouts.FUTURE_DATED_READINGS)
    )
    quarantine = partial(
        store_premature, future_dated, max_lead_seconds=max_clock_lead_seconds
    )
    windowing = Windowing(max_clock_lead_seconds=max_clock_lead_seconds)
    run = Run(workspace.progress_dir("guarded_aggregates"))
    messages = workspace.topic.read().union(workspace.read("clock_fault_messages"))
    for topic in workspace.replay(messages, cuts):
        candidates = prefilter_future_dated(
            topic.read_stream(at_once=True), max_clock_lead_seconds
        )
        await_all(
            start_aggregates(
                _readings(topic), table, run.branch("aggregates"), windowing
            ),
            run.branch("premature").start(enrich_messages(candidates), quarantine),
        )
    return table.read().select(*AGGREGATE)


def stream_ingest_restart(
    spark: SparkSession, data_dir: str, *, stop_at: datetime = SPLIT_TIME
) -> DataFrame:
    """Restart ingest, inject a mid-batch failure, and return a per-device summary of the tables.

    The second delivery's batch is written to only some tables before the query fails, and is then
    replayed in full. The final state matches that of an uninterrupted run.
    """
    workspace = Workspace(spark, data_dir)
    tables = IngestTables.open(workspace.table)
    run = Run(workspace.progress_dir("ingest"))
    deliveries = map(_readings, workspace.replay(workspace.topic.read(), [stop_at]))
    await_all(start_fanout(next(deliveries), tables, run))

    readings = next(deliveries)
    degraded = replace(
        tables, location_history=_UnavailableTable(), alerts=_UnavailableTable()
    )
    try:
        await_all(start_fanout(readings, degraded, run))
    except StreamingQueryException as exc:
        if _OUTAGE_MESSAGE not in str(exc):
            raise
    else:
        raise RuntimeError("ingest went on although two of its tables were unavailable")
    await_all(start_fanout(readings, tables, run))
    return _summarise_tables_by_device(tables)


def _readings(topic: FolderTopic) -> DataFrame:
    return enrich_messages(topic.read_stream(at_once=True))


def _summarise_tables_by_device(tables: IngestTables) -> DataFrame:
    tables_to_count = {
        "history_rows": tables.device_history,
        "location_rows": tables.location_history,
        "alert_rows": tables.alerts,
    }
    report = tables.latest.read().join(tables.heartbeat.read(), "device_id", "left")
    for count_column, table in tables_to_count.items():
        counts = table.read().groupBy("device_id").agg(count("*").alias(count_column))
        report = report.join(counts, "device_id", "left")
    total_records = tables.metrics.read().agg(F.sum("records_processed")).scalar()
    return report.fillna(0, list(tables_to_count)).select(
        "device_id",
        *tables_to_count,
        col("ts").alias("latest_ts"),
        col("aqi").alias("latest_aqi"),
        "last_seen_at",
        total_records.alias("total_records"),
    )
