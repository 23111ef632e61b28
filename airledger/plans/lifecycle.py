"""Jobs that migrate legacy tables and expire old daily partitions.

Rerunning a job with the same output directory writes only new data.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from airledger.operators import history
from airledger.operators.enrichment import valid_readings
from airledger.operators.keyed import last_per_key
from airledger.plans.defaults import REPORT_DAY
from airledger.schemas import LATEST_READING, READING
from airledger.session import run_concurrently
from airledger.sources import layouts
from airledger.sources.retention import RetainedHistory
from airledger.sources.tables import FolderTable, Layout, collect_distinct_days
from airledger.sources.workspace import Workspace
from airledger.streaming import sinks
from airledger.streaming.runner import Run, await_all

_READING_KEY = ["device_id", "ts"]


def migrate_history_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evolve the legacy ten-column history schema and upsert the streamed readings.

    Legacy rows are not rewritten, and read as null in the five added columns. Streamed readings
    replace archived ones. Existing rows are updated only by later messages.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    archive = workspace.read("archived_readings")
    table = _migrate_table(workspace, layouts.DEVICE_HISTORY, archive, _READING_KEY)
    streamed = history.device_history(workspace.valid_readings())
    table.upsert(history.filter_newer_than_stored(streamed, table.read()))
    _drop_mispartitioned_versions(table)
    return table.read().select(*READING)


def upgrade_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate both history tables and the latest table, then ingest messages and submissions.

    Writes are applied in arrival order. Submissions preserve existing scores in the history tables
    but replace the entire row in the latest table, where messages never overwrite a newer reading.
    Returns the latest table, with each device's row count, scored row count and AQI sum from both
    history tables.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    archive = history.with_utc_day(workspace.read("archived_readings"))
    migrations = [
        (layouts.DEVICE_HISTORY, archive),
        (layouts.LOCATION_HISTORY, archive.filter("location_id IS NOT NULL")),
        (layouts.LATEST, last_per_key(archive, ["device_id"], ["ts"])),
    ]
    run_concurrently(
        spark,
        *(
            partial(_migrate_table, workspace, layout, df, list(layout.key))
            for layout, df in migrations
        ),
    )

    by_device, by_location, latest = (
        workspace.table(layout) for layout, _ in migrations
    )
    writes = history.union_writes(
        valid_readings(workspace.reading_stream(at_once=True)),
        history.with_submission_time(workspace.read_stream("direct_readings")),
    )
    feed = workspace.table(layouts.SUBMISSION_FEED)
    sink = partial(sinks.store_in_arrival_order, [by_device, by_location], latest, feed)
    await_all(Run(workspace.progress_dir("upgraded_store")).start(writes, sink))

    report = latest.read().select(*LATEST_READING)
    for prefix, table in (("history", by_device), ("location", by_location)):
        totals = (
            table.read()
            .groupBy("device_id")
            .agg(
                count("*").alias(f"{prefix}_rows"),
                count("anomaly_score").alias(f"{prefix}_scored"),
                F.sum("aqi").alias(f"{prefix}_aqi_sum"),
            )
        )
        report = report.join(totals, "device_id", "left").fillna(0, totals.columns[1:])
    return report


def expire_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    closed_before: date = REPORT_DAY - timedelta(days=4),
    keep_from: date = REPORT_DAY,
) -> DataFrame:
    """Roll up old history partitions into daily device summaries and close them to new writes.

    Days before ``closed_before`` are expired first, and late messages for them are quarantined in
    ``belated_readings``. The remaining messages are stored, then days before ``keep_from`` are
    expired. Returns statistics per device and day, which are unaffected by expiry.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.table(layouts.DEVICE_HISTORY)
    if not table.exists():
        archive = history.with_utc_day(workspace.read("archived_readings"))
        _migrate_table(workspace, table.layout, archive, _READING_KEY)
    retained = RetainedHistory(workspace)
    retained.expire(closed_before)
    run = Run(workspace.progress_dir(table.layout.name))
    await_all(
        run.start(
            workspace.reading_stream(), partial(sinks.store_device_history, retained)
        )
    )
    retained.expire(keep_from)
    return retained.figures()


def _migrate_table(
    workspace: Workspace, layout: Layout, rows: DataFrame, key: list[str]
) -> FolderTable:
    """Backfill missing rows once using the legacy schema, then evolve the table's schema."""
    table = workspace.table(layout)
    if not table.manifest().notes.get("has_archive"):
        missing_rows = rows.join(table.read(), key, "left_anti")
        workspace.table(layouts.to_legacy_layout(layout)).append(
            missing_rows, has_archive=True
        )
    table.widen()
    return table


def _drop_mispartitioned_versions(table: FolderTable) -> None:
    """Drop rows in the wrong day partition when a correctly partitioned version exists.

    An upsert cannot replace an archived row with the wrong ``utc_day``, because the new version
    is written to a different partition.
    """
    rows = table.read()
    is_mispartitioned = expr("utc_day != to_date(ts)")
    if candidate_days := collect_distinct_days(rows.filter(is_mispartitioned)):
        drop_keys = rows.filter(~is_mispartitioned).selectExpr(
            *_READING_KEY, "true AS is_misfiled"
        )
        flagged = table.read(days=candidate_days).withColumn(
            "is_misfiled", is_mispartitioned
        )
        if days := collect_distinct_days(
            flagged.join(drop_keys, drop_keys.columns, "left_semi")
        ):
            affected = flagged.filter(col("utc_day").cast("string").isin(days))
            table.replace(
                affected.join(drop_keys, drop_keys.columns, "left_anti"), days=days
            )
