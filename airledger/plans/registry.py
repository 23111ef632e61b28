"""Jobs that apply bulk changes to the station and device registries.

Each job writes the full updated registry to its output directory, along with rejected requests and
their rejection reasons. Rerunning with the same directory applies only new requests but reports on
all of them. ``now`` is the timestamp written to metadata rows and provisioned records.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airledger.functions.times import timestamp_literal
from airledger.plans.defaults import RUN_TIME
from airledger.registry import changes, provisioning
from airledger.registry.changes import APPLIED, CREATE, DELETE, UPDATE
from airledger.registry.devices import build_retirement_report
from airledger.registry.locations import build_removal_report
from airledger.registry.metadata import find_orphan_devices
from airledger.registry.store import RegistryStore
from airledger.schemas import DEVICE, DEVICE_DETAILS, LOCATION_FIELDS
from airledger.session import run_concurrently, materialize
from airledger.sources import layouts
from airledger.sources.workspace import Workspace
from airledger.streaming.runner import Run, await_all
from airledger.streaming.sinks import store_heartbeats_since

_CREATED_AT = f"IF(outcome = '{APPLIED}', changed_at, NULL) AS created_at"


def create_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Apply station create requests.

    Returns each request with its trimmed fields and outcome. An ID can be requested only once, and
    a name and both coordinates are required.
    """
    store = _open(spark, data_dir, output_dir, now)
    store.change_locations(CREATE)
    outcomes = store.location_log.verdicts(CREATE)
    return outcomes.selectExpr(
        "change_id", "outcome", "location_id", *LOCATION_FIELDS, _CREATED_AT
    )


def update_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Apply station update requests, changing only the fields each request specifies.

    Returns the final state and update count of every station. An explicit null clears a field.
    """
    store = _open(spark, data_dir, output_dir, now)
    store.change_locations(UPDATE)
    outcomes = store.location_log.verdicts()
    return changes.with_update_counts(store.locations(), outcomes, "location_id")


def delete_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Apply station delete requests without cascading to devices or readings.

    Returns each request with its outcome and the number of devices it orphans.
    """
    store = _open(spark, data_dir, output_dir, now)
    store.change_locations(DELETE)
    outcomes = store.location_log.verdicts(DELETE)
    return build_removal_report(
        outcomes, store.retired_locations.read(), store.devices()
    )


def replay_location_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Replay all station change requests in order to build an SCD Type 2 history.

    Stores and returns one row per station version, with its validity interval.
    """
    store = _open(spark, data_dir, output_dir, now)
    store.change_locations()
    return store.workspace.table(layouts.LOCATION_VERSIONS).read()


def create_devices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Apply device create requests. Devices are active and fully equipped by default.

    Returns each request with its outcome. Rejection reasons, in order of precedence, are a reused
    ID, a missing field, an invalid value, an unknown station and a duplicate external ID.
    """
    store = _open(spark, data_dir, output_dir, now)
    store.change_devices(CREATE)
    outcomes = store.device_log.verdicts(CREATE)
    return outcomes.selectExpr(
        "change_id", "outcome", "device_id", *DEVICE_DETAILS, _CREATED_AT
    )


def update_devices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Apply each device update or relocation request atomically.

    Returns the final state and accepted update count of every device. An external ID can be reused
    once the device holding it has released it.
    """
    store = _open(spark, data_dir, output_dir, now)
    store.change_devices(UPDATE)
    return changes.with_update_counts(
        store.devices(), store.device_log.verdicts(), "device_id"
    )


def delete_devices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Apply device delete requests, removing metadata but retaining readings.

    Returns each request with its outcome, the released external ID and the number of archived
    readings retained.
    """
    store = _open(spark, data_dir, output_dir, now)
    store.change_devices(DELETE)
    outcomes = store.device_log.verdicts(DELETE)
    retired = store.retired_devices.read()
    return build_retirement_report(
        outcomes, retired, store.workspace.read("archived_readings")
    )


def replay_device_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Replay all device create, update and delete requests in order.

    Returns the remaining devices with their station names. A delete releases the external ID, but
    the device ID can never be reused.
    """
    store = _open(spark, data_dir, output_dir, now)
    store.change_devices()
    names = store.locations().select("location_id", "location_name")
    return (
        store.devices()
        .join(names, "location_id", "left")
        .select(*DEVICE, "location_name")
    )


def provision_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert stations from a provisioning sheet into the registry, matching by name.

    Returns the last sheet row for each station, with its matched or newly assigned ID. Reloading
    the sheet creates no duplicates.
    """
    _, stations = _provision_stations(_open(spark, data_dir, output_dir, now))
    return stations.select(*LOCATION_FIELDS, "matched_id", "location_id")


def provision_devices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert a provisioning sheet's stations, then upsert its devices by external ID.

    Returns the sheet's devices, marked active and assigned to their stations. Existing devices keep
    their ID, equipment and installation time.
    """
    store = _open(spark, data_dir, output_dir, now)
    accepted, stations = _provision_stations(store)
    devices = store.devices()
    upserts = materialize(
        provisioning.build_device_upserts(accepted, stations, devices, store.now)
    )
    store.save_devices(
        provisioning.merge_registry(devices, upserts, "device_id"), touched=upserts
    )
    return upserts.select("device_id", "matched_id", *DEVICE_DETAILS, "location_name")


def sync_sensor_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Sync devices and their station names to the sensor metadata table, and return it.

    Newer stored heartbeats are preserved. Devices without a station are saved to ``orphans``
    instead.
    """
    store = _open(spark, data_dir, output_dir, now)
    orphans = find_orphan_devices(store.devices(), store.locations())
    run_concurrently(
        spark, store.sync_metadata, partial(store.workspace.save, "orphans", orphans)
    )
    return store.metadata()


def maintain_sensor_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Update the sensor metadata from station changes, device changes and readings.

    A device can move only to a station that exists at request time, and keeps the station's last
    known name if it is later deleted. Deleting a device also clears its heartbeat. If it keeps
    sending readings, it gets a heartbeat-only row like any unregistered device.
    """
    store = _open(spark, data_dir, output_dir, now)
    store.change_locations()
    store.change_devices(stations=store.stations_ever())
    workspace = store.workspace
    retired = store.retired_devices.read()
    sink = partial(store_heartbeats_since, retired, workspace.table(layouts.HEARTBEAT))
    await_all(
        Run(workspace.progress_dir("heartbeat")).start(workspace.reading_stream(), sink)
    )
    store.reconcile_metadata()
    return store.metadata().drop("updated_at")


def _open(
    spark: SparkSession, data_dir: str, output_dir: str | None, now: datetime
) -> RegistryStore:
    return RegistryStore(Workspace(spark, data_dir, output_dir), timestamp_literal(now))


def _provision_stations(store: RegistryStore) -> tuple[DataFrame, DataFrame]:
    """Upsert the sheet's stations, and return the accepted rows and the upserted stations."""
    workspace = store.workspace
    existing = store.locations()
    sheet = provisioning.validate_sheet(workspace.read("provision_rows"))
    accepted = sheet.filter("reason IS NULL")
    stations = materialize(
        provisioning.build_location_upserts(accepted, existing, store.now)
    )
    run_concurrently(
        workspace.spark,
        partial(
            store.save_locations,
            provisioning.merge_registry(existing, stations, "location_id"),
        ),
        partial(
            workspace.save,
            "rejected_provision_rows",
            sheet.filter("reason IS NOT NULL"),
        ),
    )
    return accepted, stations
