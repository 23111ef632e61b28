"""Upsert a provisioning sheet into the registries: stations by name, devices by external id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    left,
    lit,
    sha2,
    when,
)

from airledger.functions.text import is_blank
from airledger.operators.keyed import last_per_key
from airledger.registry import changes
from airledger.registry.devices import ACTIVE, METRICS
from airledger.schemas import LOCATION_FIELDS

_ID_DIGITS = 24


def validate_sheet(sheet: DataFrame) -> DataFrame:
    """Trim all string columns and add a rejection ``reason``, which is null for valid rows."""
    reason = (
        when(is_blank("location_name"), "NO_LOCATION_NAME")
        .when(expr("latitude IS NULL OR longitude IS NULL"), "NO_COORDINATES")
        .when(is_blank("external_id"), "NO_EXTERNAL_ID")
        .when(is_blank("device_name"), "NO_DEVICE_NAME")
    )
    string_columns = [name for name, dtype in sheet.dtypes if dtype == "string"]
    return changes.trim_columns(sheet, string_columns).withColumn("reason", reason)


def build_location_upserts(
    valid_rows: DataFrame, locations: DataFrame, now: Column
) -> DataFrame:
    """Build one registry row per station name from its last valid sheet row.

    ``matched_id`` is the smallest id among the registered stations with that name, if any.
    """
    deduplicated = last_per_key(valid_rows, ["location_name"], ["line_no"]).select(
        *LOCATION_FIELDS
    )
    registered = locations.groupBy("location_name").agg(
        expr("min(location_id) AS matched_id"),
        expr("min_by(created_at, location_id) AS created_at"),
    )
    new_id = _generate_id("location_name", locations, "location_id", now)
    return deduplicated.join(registered, "location_name", "left").withColumns(
        {
            "location_id": coalesce("matched_id", new_id),
            "created_at": coalesce("created_at", now),
            "updated_at": now,
        }
    )


def build_device_upserts(
    valid_rows: DataFrame, stations: DataFrame, devices: DataFrame, now: Column
) -> DataFrame:
    """Build one active device row per external id, at the station on its last valid sheet row.

    Existing devices have ``matched_id`` set and keep their metrics and all timestamps other than
    ``updated_at``.
    """
    deduplicated = last_per_key(valid_rows, ["external_id"], ["line_no"])
    assignments = deduplicated.select(
        "external_id", "device_name", "location_name"
    ).join(stations.select("location_name", "location_id"), "location_name")
    defaults = {"metrics": lit(METRICS), "installed_at": now, "created_at": now}
    registered = devices.selectExpr(
        "external_id", "device_id AS matched_id", "last_seen_at", *defaults
    )
    is_new = isnull("matched_id")
    new_id = _generate_id("external_id", devices, "device_id", now)
    merged_columns = {
        name: when(is_new, value).otherwise(col(name))
        for name, value in defaults.items()
    }
    return (
        assignments.join(registered, "external_id", "left")
        .withColumns(merged_columns | {"status": lit(ACTIVE), "updated_at": now})
        .withColumn("device_id", coalesce("matched_id", new_id))
    )


def merge_registry(
    registry: DataFrame, provisioned: DataFrame, id_column: str
) -> DataFrame:
    """Return the full registry with the provisioned entries upserted by id."""
    upserts = provisioned.select(*registry.columns)
    return registry.join(upserts.select(id_column), id_column, "left_anti").unionByName(
        upserts
    )


def _generate_id(
    natural_key: str, registry: DataFrame, id_column: str, now: Column
) -> Column:
    """Generate a deterministic surrogate key for a new entry.

    The hash includes the existing ids. Hashing only the natural key would collide with an entry
    that was created by an earlier load and has since been renamed.
    """
    ids_checksum = registry.selectExpr(f"bit_xor(xxhash64({id_column}))").scalar()
    digest = sha2(concat_ws("|", lit(id_column), ids_checksum, now, natural_key), 256)
    return left(digest, lit(_ID_DIGITS))
