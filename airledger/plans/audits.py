"""Jobs that audit ingest and the registries, and repair aggregates affected by late data."""

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import ingest, lateness
from airledger.operators.fleet import find_registry_mismatches
from airledger.operators.keyed import conform_schema
from airledger.registry.lookups import check_readiness
from airledger.registry.metadata import find_orphan_devices
from airledger.schemas import SIGNALS, UNIQUE_READING
from airledger.session import materialize
from airledger.sources import layouts
from airledger.sources.ingested import ingested
from airledger.sources.workspace import Workspace


def reconcile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly message counts by outcome to check for silent data loss during ingest.

    Each message is unparseable, invalid, superseded by a later version, or stored. The four
    counts sum to the number of messages received.
    """
    return ingest.reconcile_message_counts(Workspace(spark, data_dir).topic.read())


def device_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per device and day.

    Reports counts of invalid, duplicate, delayed and future-dated readings, the number of
    stations referenced and the longest reporting gap.
    """
    readings = (
        Workspace(spark, data_dir)
        .readings()
        .drop("anomaly_score", "alert_level", *SIGNALS)
    )
    return ingest.compute_daily_quality(materialize(readings))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per arrival hour.

    Unlike the mean, percentiles are robust to outliers such as a device clock that is years behind.
    """
    return ingest.compute_hourly_latency(Workspace(spark, data_dir).readings())


def active_device_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of reporting devices and stations per hour, day and week.

    Hourly sketches are stored, and daily and weekly counts are rolled up from those alone.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    columns = ["device_id", "location_id", "ts"]
    archived = workspace.read("archived_readings").select(*columns)
    hourly = ingest.compute_hourly_activity(
        workspace.readings().select(*columns).union(archived)
    )
    return ingest.roll_up_activity(workspace.save("hourly_activity", hourly).read())


def audit_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings that would arrive too late for rolling windows with one-minute micro-batches.

    Each row includes the watermark in effect and how many of the reading's windows had closed.
    """
    readings = Workspace(spark, data_dir).valid_readings()
    arrivals = readings.select(
        "message_id", "device_id", "location_id", "ts", "processed_at"
    )
    return lateness.find_late_readings(lateness.with_watermarks(materialize(arrivals)))


def repair_aggregates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute, upsert and return the rolling windows that missed late readings.

    If the output directory has no aggregates table, it is first initialized by simulating a
    streaming run with one-minute micro-batches.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.table(layouts.AGGREGATES)
    valid_readings = materialize(
        workspace.valid_readings().select(*UNIQUE_READING, "processed_at")
    )
    readings = lateness.with_watermarks(valid_readings)
    if not table.exists():
        table.upsert(
            conform_schema(
                lateness.simulate_streaming_aggregates(readings), table.layout.schema
            )
        )
    repaired = materialize(lateness.recompute_incomplete_windows(table, readings))
    table.upsert(conform_schema(repaired, table.layout.schema))
    return repaired


def fleet_registry_audit(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the registry with the latest readings, returning one row per device and mismatch.

    Flags devices that are unregistered, active but not reporting, reporting from another
    station, or reporting while not active.
    """
    latest = ingested(spark, data_dir, warehouse_dir, layouts.LATEST)
    return find_registry_mismatches(Workspace(spark, data_dir).read("devices"), latest)


def orphan_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List devices that reference no existing station and therefore get no sensor metadata."""
    read_table = Workspace(spark, data_dir).read
    return find_orphan_devices(read_table("devices"), read_table("locations"))


def registry_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row showing whether enough stations and fully equipped devices exist to start."""
    read_table = Workspace(spark, data_dir).read
    return check_readiness(read_table("devices"), read_table("locations"))
