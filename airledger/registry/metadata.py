"""The sensor metadata table: one row per device, with its station name and last-seen time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, when

from airledger.schemas import SENSOR_METADATA


def sensor_metadata(devices: DataFrame, locations: DataFrame, now: Column) -> DataFrame:
    """Build metadata for each device whose station exists, with metrics deduplicated and sorted."""
    metrics = expr("array_sort(array_distinct(array_compact(metrics)))")
    enriched = devices.join(
        locations.select("location_id", "location_name"), "location_id"
    )
    return enriched.withColumns({"metrics": metrics, "updated_at": now}).select(
        *SENSOR_METADATA
    )


def find_orphan_devices(devices: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the devices that get no metadata because their station is null or does not exist."""
    orphans = devices.join(locations, "location_id", "left_anti")
    return orphans.select(
        "device_id", "external_id", "device_name", "location_id", "status"
    )


def preserve_latest_heartbeats(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming metadata, keeping the existing ``last_seen_at`` where it is later."""
    last_seen = existing.selectExpr("device_id", "last_seen_at AS heard_at")
    return (
        incoming.join(last_seen, "device_id", "left")
        .withColumn("last_seen_at", greatest("last_seen_at", "heard_at"))
        .select(*SENSOR_METADATA)
    )


def upsert_heartbeats(metadata: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Upsert heartbeats into the metadata, ignoring stale ones. Unknown devices get a stub row."""
    incoming = heartbeats.toDF("device_id", "heard_at", "noted_at")
    is_latest = expr("heard_at >= nvl(last_seen_at, heard_at)")
    timestamps = {
        "last_seen_at": greatest("last_seen_at", "heard_at"),
        "updated_at": when(is_latest, col("noted_at")).otherwise(col("updated_at")),
    }
    return (
        metadata.join(incoming, "device_id", "full")
        .withColumns(timestamps)
        .select(*SENSOR_METADATA)
    )


def drop_pre_retirement_rows(
    df: DataFrame, retired: DataFrame, arrival_column: str
) -> DataFrame:
    """Drop rows of retired devices that arrived at or before their ``retired_at``."""
    retirements = retired.selectExpr("device_id AS retired_id", "retired_at")
    return df.join(
        retirements,
        expr(f"device_id = retired_id AND {arrival_column} <= retired_at"),
        "anti",
    )


def refresh_metadata(
    existing: DataFrame, incoming: DataFrame, changed_ids: DataFrame
) -> DataFrame:
    """Replace each changed device's metadata with its incoming row, or delete it if it has none."""
    refreshed = preserve_latest_heartbeats(
        incoming.join(changed_ids, "device_id", "left_semi"), existing
    )
    return existing.join(changed_ids, "device_id", "left_anti").unionByName(refreshed)


def get_station_name_updates(
    existing: DataFrame, locations: DataFrame, now: Column
) -> DataFrame:
    """Return partial updates for metadata rows whose station has been renamed."""
    return (
        existing.selectExpr("device_id", "location_id", "location_name AS stored_name")
        .join(locations.select("location_id", "location_name"), "location_id")
        .filter("NOT stored_name <=> location_name")
        .select("device_id", "location_name", now.alias("updated_at"))
    )
