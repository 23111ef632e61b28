"""Validation and reporting for device registry changes."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    size,
    when,
)

from airledger.functions.text import is_blank
from airledger.operators.keyed import conform_schema
from airledger.registry import changes
from airledger.registry.changes import CREATE, DELETE, sets_field
from airledger.registry.external_ids import enforce_unique_external_ids
from airledger.session import materialize

# Allowed device statuses and supported metrics.
ACTIVE = "ACTIVE"
STATUSES = [ACTIVE, "INACTIVE", "MAINTENANCE"]
METRICS = ["PM25", "PM10", "CO2", "TEMPERATURE", "HUMIDITY", "AQI"]

TEXT_FIELDS = ["device_name", "external_id"]

_LIFETIME = {
    "location_id": "string",
    "opened_at": "timestamp",
    "retired_at": "timestamp",
}


def judge_device_changes(
    requests: DataFrame,
    devices: DataFrame,
    stations: DataFrame,
    only: str | None = None,
    used_ids: DataFrame | None = None,
) -> DataFrame:
    """Trim text fields, fill in defaults for creates, and add each request's ``outcome``.

    A station with an ``opened_at`` or ``retired_at`` is valid only for requests in that interval.
    If ``only`` is set, other operations are ignored. Creates never release an external id and
    deletes never claim one, so create-only and delete-only batches are much cheaper to validate.
    """
    lifetimes = conform_schema(stations, _LIFETIME).withColumn("known", lit(True))
    is_closed = "(changed_at < opened_at OR changed_at >= retired_at) IS TRUE"
    is_create = changes.is_operation(CREATE)
    defaults = {
        "status": coalesce("status", when(is_create, ACTIVE)),
        "metrics": coalesce("metrics", when(is_create, lit(METRICS))),
        "last_seen_at": when(~is_create, col("last_seen_at")),
    }
    checked = (
        changes.trim_columns(changes.filter_by_operation(requests, only), TEXT_FIELDS)
        .withColumns(defaults)
        .join(lifetimes, "location_id", "left")
        .withColumn(
            "fault",
            _validation_error(station_is_unknown=expr(f"known IS NULL OR {is_closed}")),
        )
        .drop("known", "opened_at", "retired_at")
    )
    validated = changes.validate_changes_in_order(
        checked, devices, "device_id", used_ids
    )
    if only == DELETE:
        return validated
    return enforce_unique_external_ids(
        materialize(validated), devices, ids_get_freed=only != CREATE
    )


def build_retirement_report(
    validated: DataFrame, retired: DataFrame, readings: DataFrame
) -> DataFrame:
    """Report each delete's outcome, released external id, metadata removal and readings kept."""
    reading_counts = readings.groupBy("device_id").agg(
        expr("count(*) AS readings_kept")
    )
    removed = (
        changes.filter_applied(validated, DELETE)
        .select("change_id", "device_id")
        .join(retired, "device_id")
        .join(reading_counts, "device_id", "left")
        .select("change_id", "external_id", "metadata_removed", "readings_kept")
    )
    requests = validated.select("change_id", "device_id", "outcome")
    report = requests.join(removed, "change_id", "left")
    return report.fillna({"metadata_removed": False, "readings_kept": 0})


def _validation_error(station_is_unknown: Column) -> Column:
    """Return the first validation error for the fields a request sets, or null if all are valid."""
    is_location_missing = (
        f"location_id IS NULL OR operation = '{CREATE}' AND location_id = ''"
    )
    checks_by_error = {
        changes.MISSING_FIELD: {
            "device_name": is_blank("device_name"),
            "external_id": is_blank("external_id"),
            "location_id": expr(is_location_missing),
            "status": isnull("status"),
            "metrics": isnull("metrics"),
        },
        changes.BAD_VALUE: {
            "status": ~col("status").isin(STATUSES),
            "metrics": size(array_except("metrics", lit(METRICS))) > 0,
        },
        changes.UNKNOWN_LOCATION: {"location_id": station_is_unknown},
    }
    return coalesce(
        *(
            when(
                reduce(
                    or_,
                    (
                        sets_field(field) & is_invalid
                        for field, is_invalid in checks.items()
                    ),
                ),
                error,
            )
            for error, checks in checks_by_error.items()
        )
    )
