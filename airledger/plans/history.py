"""Jobs that load, merge, compact and export stored readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from airledger.functions.times import HOUR, period_number
from airledger.operators import history
from airledger.operators.aggregates import (
    compute_batch_metrics,
    current_metrics,
    rolling_aggregates,
    with_minute_batch_id,
)
from airledger.operators.alerts import alert_records
from airledger.operators.api import project_to_api_schema
from airledger.operators.enrichment import assess_readings, valid_readings
from airledger.operators.keyed import conform_schema, last_per_key
from airledger.operators.latest import simulate_batch_overwrites, merge_latest
from airledger.rules import INVALID
from airledger.schemas import (
    AGGREGATE,
    ALERT,
    BATCH_METRICS,
    RAW_READING,
    READING,
    SIGNALS,
)
from airledger.session import run_concurrently, materialize, scratch
from airledger.sources import layouts
from airledger.sources.ingested import ingested
from airledger.sources.workspace import Workspace

# Field names repeat in every JSON document, so even the fastest gzip level compresses well.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def direct_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    enrich: bool = False,
) -> DataFrame:
    """Load readings submitted directly to the API, by default without validation or scoring.

    Upserts the last submission per key into both history tables and the latest table. Stored
    submissions are appended to the submission feed, and those already in the feed are skipped.
    With ``enrich``, readings are validated and scored, and invalid ones are not stored.

    Returns the device history, with each key's row count in the location history and a flag for
    the device's latest reading.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    by_device = workspace.table(layouts.DEVICE_HISTORY)
    by_location = workspace.table(layouts.LOCATION_HISTORY)
    latest = workspace.table(layouts.LATEST)
    feed = workspace.table(layouts.SUBMISSION_FEED)

    unprocessed = workspace.read("direct_readings").join(
        feed.read(), "submission_id", "left_anti"
    )
    submissions = history.with_submission_time(unprocessed)
    readings = history.submissions_to_readings(submissions, enrich)
    run_concurrently(
        spark,
        lambda: by_device.upsert(history.device_history(readings, "submission_id")),
        lambda: by_location.upsert(history.location_history(readings, "submission_id")),
        lambda: latest.upsert(last_per_key(readings, ["device_id"], ["submission_id"])),
    )
    feed.append(submissions.distinct())

    join_keys = ["device_id", "ts"]
    row_counts = (
        by_location.read().groupBy(*join_keys).agg(expr("count(*) AS location_rows"))
    )
    return (
        by_device.read()
        .join(row_counts, join_keys, "left")
        .join(
            latest.read().selectExpr(*join_keys, "true AS is_latest"), join_keys, "left"
        )
        .select(*READING, "location_rows", "is_latest")
        .fillna({"location_rows": 0, "is_latest": False})
    )


def upsert_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a restored archive and then the direct submissions into the streamed history.

    Only the location and signal columns are updated, so existing scores are preserved.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.table(layouts.DEVICE_HISTORY)
    if not table.exists():
        table.upsert(history.device_history(workspace.valid_readings()))
    submissions = history.with_submission_time(workspace.read("direct_readings"))
    table.upsert(
        history.merge_archive_and_submissions(
            workspace.read("archived_readings"), submissions
        )
    )
    return table.read().select(*READING)


def backfill_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, score and classify archived readings with the ingest rules, and return all rows.

    Valid rows are upserted into the history and generate alerts where applicable. Invalid rows are
    quarantined in ``invalid_readings``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    assessed = assess_readings(
        history.with_utc_day(workspace.read("archived_readings"))
    )
    valid = conform_schema(valid_readings(assessed), layouts.DEVICE_HISTORY.schema)
    invalid = assessed.filter(col("quality_status") == INVALID)
    run_concurrently(
        spark,
        partial(workspace.table(layouts.DEVICE_HISTORY).upsert, valid),
        partial(workspace.table(layouts.ALERTS).upsert, alert_records(valid)),
        partial(workspace.save, "invalid_readings", invalid),
    )
    return assessed.select(
        *RAW_READING, "quality_status", "anomaly_score", "alert_level"
    )


def compact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land valid readings in hourly batches, then deduplicate and compact them.

    The source batches are retained. Returns daily statistics from before and after compaction.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    landing_dir = workspace.new_folder("history_batches")
    readings = workspace.valid_readings().withColumn(
        "batch", period_number("processed_at", HOUR)
    )
    readings.write.parquet(landing_dir, partitionBy="batch")
    batches = spark.read.schema(readings.schema).parquet(landing_dir)

    compacted = workspace.table(layouts.COMPACTED_HISTORY)
    compacted.replace(compacted.clustered(history.device_history(batches)))

    stats_before = batches.groupBy("utc_day").agg(
        expr("count(DISTINCT batch) AS batches_before"), expr("count(*) AS rows_before")
    )
    stats_after = (
        compacted.read()
        .groupBy("utc_day")
        .agg(
            expr("count(*) AS rows_after"),
            expr("count(DISTINCT device_id) AS device_count"),
            expr("sum(aqi) AS aqi_sum"),
        )
    )
    return stats_before.join(stats_after, "utc_day")


def export_api_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export readings, alerts, aggregates and the latest metrics in the API's JSON schema.

    Writes gzipped JSON Lines files. Returns the exported readings, which cover both the archive
    and the stream.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    with scratch(spark) as persist:
        if warehouse_dir:
            sources = (
                layouts.DEVICE_HISTORY,
                layouts.ALERTS,
                layouts.AGGREGATES,
                layouts.METRICS,
            )
            read_table = partial(ingested, spark, data_dir, warehouse_dir)
            valid, alerts, windows, metrics = map(read_table, sources)
        else:
            readings = persist(workspace.readings())
            valid, metrics = valid_readings(readings), compute_batch_metrics(
                with_minute_batch_id(readings)
            )
            alerts, windows = alert_records(valid), rolling_aggregates(
                valid, by_hour=True
            )
        archive = workspace.read("archived_readings")
        full_history = history.combine_history(archive, valid, stored=True)
        exports = {
            "api_readings": materialize(project_to_api_schema(full_history, READING)),
            "api_alerts": project_to_api_schema(alerts, ALERT),
            "api_aggregates": project_to_api_schema(windows, AGGREGATE),
            "api_metrics": project_to_api_schema(
                current_metrics(metrics), BATCH_METRICS
            ),
        }
        save_json = partial(workspace.save, file_format="json", **_GZIP_OPTIONS)
        run_concurrently(
            spark, *(partial(save_json, *export) for export in exports.items())
        )
    return exports["api_readings"]


def latest_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a latest table whose rows are overwritten unconditionally by each minute's batch.

    Returns one row per device with the latest reading in its last batch, its maximum event time
    across all batches, and whether that reading is older than the maximum.
    """
    readings = with_minute_batch_id(Workspace(spark, data_dir).valid_readings())
    reading_columns = ["ts", "location_id", *SIGNALS, "alert_level"]
    return simulate_batch_overwrites(readings).select(
        "device_id", "batch_id", *reading_columns, "newest_ts", "moved_back"
    )


def merge_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed readings and direct submissions into the latest reading per device.

    The latest event time takes precedence, with ties going to submissions. ``origin`` identifies
    the source, or marks a registered device with no readings from either.
    """
    workspace = Workspace(spark, data_dir)
    submissions = history.with_submission_time(workspace.read("direct_readings"))
    merged = merge_latest(
        workspace.valid_readings(), submissions, workspace.read("devices")
    )
    return merged.select(
        "device_id", "origin", "ts", "location_id", *SIGNALS, "alert_level"
    )


def merge_recent_history(
    spark: SparkSession, data_dir: str, *, depth: int = 60
) -> DataFrame:
    """Return each device's latest ``depth`` readings across the stream and direct submissions.

    A submission replaces a streamed reading with the same timestamp. The retained rows are
    numbered from oldest to newest.
    """
    workspace = Workspace(spark, data_dir)
    submissions = history.with_submission_time(workspace.read("direct_readings"))
    merged = history.merge_history(workspace.valid_readings(), submissions, depth)
    return merged.select("device_id", "ts", "row_no", "origin", "location_id", *SIGNALS)
