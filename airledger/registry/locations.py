"""Validation, reporting and version history for station registry changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from airledger.functions.text import is_blank
from airledger.operators.joins import skew_aware_join
from airledger.operators.ordering import split_into_ranges, with_running_aggregates
from airledger.registry import changes
from airledger.registry.changes import AFTER_ALL, BEFORE_ALL, CREATE, DELETE, UPDATE
from airledger.schemas import LOCATION_FIELDS

TEXT_FIELDS = [name for name, dtype in LOCATION_FIELDS.items() if dtype == "string"]


def judge_location_changes(
    requests: DataFrame, locations: DataFrame, used_ids: DataFrame | None = None
) -> DataFrame:
    """Trim text fields, validate the requests and add their ``outcome``.

    Creates require a name and both coordinates. Updates may set any value, including null.
    """
    is_incomplete = is_blank("location_name") | expr(
        "latitude IS NULL OR longitude IS NULL"
    )
    error = when(changes.is_operation(CREATE) & is_incomplete, changes.MISSING_FIELD)
    checked = changes.trim_columns(requests, TEXT_FIELDS).withColumn("fault", error)
    return changes.validate_changes_in_order(
        checked, locations, "location_id", used_ids
    )


def build_removal_report(
    validated: DataFrame, retired: DataFrame, devices: DataFrame
) -> DataFrame:
    """Report each delete's outcome, with the removed station's name and orphaned device count."""
    device_counts = devices.groupBy("location_id").agg(
        expr("count(*) AS orphaned_devices")
    )
    removed = (
        changes.filter_applied(validated, DELETE)
        .select("change_id", "location_id")
        .join(retired, "location_id")
        .join(device_counts, "location_id", "left")
        .select("change_id", "location_name", "orphaned_devices")
    )
    requests = validated.select("change_id", "location_id", "outcome")
    return requests.join(removed, "change_id", "left").fillna({"orphaned_devices": 0})


def build_location_versions(locations: DataFrame, validated: DataFrame) -> DataFrame:
    """Build each station's SCD Type 2 history, with version numbers and validity intervals.

    Each event closes the version accumulated from the station's preceding events. A final
    sentinel event with a null timestamp emits the current version.
    """
    initial_events = locations.selectExpr(
        "location_id",
        f"{BEFORE_ALL} AS change_id",
        "updated_at AS changed_at",
        f"'{CREATE}' AS operation",
        *LOCATION_FIELDS,
    )
    applied = changes.filter_applied(validated, CREATE, UPDATE, DELETE)
    events = initial_events.unionByName(applied, allowMissingColumns=True)
    sentinels = events.filter(changes.is_operation(CREATE)).selectExpr(
        "location_id", f"{AFTER_ALL} AS change_id"
    )
    partitioned, slice_no = split_into_ranges(
        events.unionByName(sentinels, allowMissingColumns=True),
        ["location_id", "change_id"],
    )
    aggregates = {
        f"last_{name}": (
            F.max,
            when(changes.sets_field(name), struct("change_id", name)),
        )
        for name in LOCATION_FIELDS
    }
    aggregates["opener"] = (F.max, struct("change_id", "changed_at", "operation"))
    aggregates["version_no"] = (F.sum, lit(1))
    closing_events = with_running_aggregates(
        partitioned,
        ["location_id"],
        ["change_id"],
        slice_no,
        aggregates,
        include_current=False,
    )
    return closing_events.filter(f"opener.operation != '{DELETE}'").selectExpr(
        "location_id",
        "int(version_no) AS version_no",
        *(f"last_{name}.{name}" for name in LOCATION_FIELDS),
        "opener.changed_at AS valid_from",
        "changed_at AS valid_to",
    )


def build_version_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Build the upserts that append incoming versions, numbered from 1, to the existing history.

    A station's first incoming version replaces its latest existing one, unless provisioning has
    changed the station in between. In that case the existing version is closed instead.
    """
    first_versions = incoming.filter("version_no = 1").selectExpr(
        "location_id", "valid_from AS resumed_at"
    )
    offsets = (
        existing.groupBy("location_id")
        .agg(expr("max(struct(version_no, valid_from)) AS last"))
        .join(first_versions, "location_id")
        .selectExpr(
            "*", "last.version_no - int(last.valid_from = resumed_at) AS earlier"
        )
    )
    closed = skew_aware_join(existing, offsets, ["location_id"]).filter(
        "version_no = earlier"
    )
    renumbered = skew_aware_join(incoming, offsets, ["location_id"], "left").withColumn(
        "version_no", expr("version_no + zeroifnull(earlier)")
    )
    return renumbered.unionByName(closed.withColumn("valid_to", col("resumed_at")))
