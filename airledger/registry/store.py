"""Load the current registries and persist changes to them."""

from functools import partial

from pyspark.sql import Column, DataFrame

from airledger.registry import changes, metadata
from airledger.registry.changes import CREATE, DELETE, UPDATE
from airledger.registry.devices import judge_device_changes
from airledger.registry.journal import WriteAheadLog
from airledger.registry.locations import (
    build_version_upserts,
    judge_location_changes,
    build_location_versions,
)
from airledger.schemas import DEVICE_FIELDS, LOCATION_FIELDS
from airledger.session import run_concurrently, materialize
from airledger.sources import layouts
from airledger.sources.tables import Layout
from airledger.sources.workspace import Workspace


class RegistryStore:
    """Storage for a workspace's stations, devices and sensor metadata.

    Each registry is read from its input table until a job writes an updated version to the output
    folder, so jobs that share an output folder see each other's changes. Each change request is
    applied only once, and deleted IDs cannot be reused. Input tables are never modified.
    """

    def __init__(self, workspace: Workspace, now: Column):
        self.workspace, self.now = workspace, now
        table = workspace.table
        self._metadata = table(layouts.SENSOR_METADATA)
        self.retired_locations = table(layouts.RETIRED_LOCATIONS)
        self.retired_devices = table(layouts.RETIRED_DEVICES)
        self.location_log = WriteAheadLog(
            table(layouts.LOCATION_VERDICTS),
            "location_id",
            self._apply_location_verdicts,
        )
        self.device_log = WriteAheadLog(
            table(layouts.DEVICE_VERDICTS), "device_id", self._apply_device_verdicts
        )
        self.location_log.catch_up()
        self.device_log.catch_up()

    def locations(self, before: str | None = None) -> DataFrame:
        """Return the current stations, or the snapshot preceding the write labeled ``before``."""
        return self.workspace.current(layouts.LOCATIONS, before)

    def devices(self, before: str | None = None) -> DataFrame:
        """Return the current devices, or the snapshot preceding the write labeled ``before``."""
        return self.workspace.current(layouts.DEVICES, before)

    def stations_ever(self) -> DataFrame:
        """Return each current or deleted station's latest name, ``opened_at`` and ``retired_at``."""
        creates = changes.filter_applied(self.location_log.verdicts(), CREATE)
        opening_times = creates.selectExpr("location_id", "changed_at AS opened_at")
        current = self.locations().select("location_id", "location_name")
        stations = current.unionByName(
            self.retired_locations.read(), allowMissingColumns=True
        )
        return stations.join(opening_times, "location_id", "left")

    def metadata(self, before: str | None = None) -> DataFrame:
        """Return the stored metadata, or derive it from the registries and heartbeats if absent."""
        if self._metadata.manifest(before).version:
            return self._metadata.read(before)
        return self._implied_metadata(self.devices(before), self.locations())

    def change_locations(self, only: str | None = None) -> None:
        """Process pending station change requests, optionally limited to one operation."""
        validate = partial(judge_location_changes, locations=self.locations())
        self.location_log.process(
            self.workspace.read("location_changes"), only, validate
        )

    def change_devices(
        self, only: str | None = None, stations: DataFrame | None = None
    ) -> None:
        """Process pending device change requests against the given or current stations."""
        stations = self.locations() if stations is None else stations
        validate = partial(
            judge_device_changes, devices=self.devices(), stations=stations, only=only
        )
        self.device_log.process(self.workspace.read("device_changes"), only, validate)

    def sync_metadata(self) -> None:
        """Upsert all device metadata and ingest heartbeats, preserving newer stored heartbeats."""
        derived = self._implied_metadata(self.devices(), self.locations())
        self._metadata.upsert(
            metadata.preserve_latest_heartbeats(derived, self._metadata.read())
        )

    def reconcile_metadata(self) -> None:
        """Rebuild the metadata from its source tables if any of them has changed.

        A device whose station has been deleted keeps its row, with the station's last known name.
        """
        sources = (layouts.LOCATIONS, layouts.DEVICES, layouts.HEARTBEAT)
        versions = (
            self.workspace.table(layout).manifest().version for layout in sources
        )
        label = "_".join(["reconciled", *map(str, versions)])
        if label not in self._metadata.manifest().labels:
            derived = self._implied_metadata(self.devices(), self.stations_ever())
            self._metadata.replace(derived, label)

    def save_locations(self, locations: DataFrame, label: str = "") -> None:
        """Overwrite the station registry and propagate name changes to any stored metadata."""
        table = self.workspace.table(layouts.LOCATIONS)
        table.replace(locations, label)
        if self._metadata.exists():
            renamed = metadata.get_station_name_updates(
                self._metadata.read(), table.read(), self.now
            )
            self._metadata.upsert(renamed, label)

    def save_devices(
        self, devices: DataFrame, touched: DataFrame, label: str = ""
    ) -> None:
        """Overwrite the device registry and refresh or delete metadata for ``touched`` devices."""
        derived = metadata.sensor_metadata(devices, self.locations(), self.now)
        changed_ids = touched.select("device_id").distinct()
        refreshed = metadata.refresh_metadata(
            self.metadata(label), derived, changed_ids
        )
        run_concurrently(
            self.workspace.spark,
            lambda: self.workspace.table(layouts.DEVICES).replace(devices, label),
            lambda: self._metadata.replace(refreshed, label),
        )

    def _implied_metadata(self, devices: DataFrame, stations: DataFrame) -> DataFrame:
        all_heartbeats = self.workspace.table(layouts.HEARTBEAT).read()
        heartbeats = metadata.drop_pre_retirement_rows(
            all_heartbeats, self.retired_devices.read(), "updated_at"
        )
        registry_metadata = metadata.sensor_metadata(devices, stations, self.now)
        return metadata.upsert_heartbeats(registry_metadata, heartbeats)

    def _apply_location_verdicts(
        self, verdicts: DataFrame, only: str | None, label: str
    ) -> None:
        snapshot = self.locations(label)
        change_args = (snapshot, verdicts, "location_id", LOCATION_FIELDS)
        history = self.workspace.table(layouts.LOCATION_VERSIONS)

        def upsert_versions() -> None:
            new_versions = build_location_versions(snapshot, verdicts)
            history.upsert(
                build_version_upserts(new_versions, history.read(before=label)), label
            )

        writes = [
            lambda: self.save_locations(
                changes.apply_validated_changes(*change_args), label
            ),
            lambda: self._keep_rejected("rejected_location_changes", verdicts, label),
        ]
        if only in (None, DELETE):
            retired = changes.get_retired_entries(*change_args)
            writes.append(lambda: self.retired_locations.append(retired, label))
        if only is None or history.exists():
            writes.append(upsert_versions)
        run_concurrently(self.workspace.spark, *writes)

    def _apply_device_verdicts(
        self, verdicts: DataFrame, only: str | None, label: str
    ) -> None:
        change_args = (self.devices(label), verdicts, "device_id", DEVICE_FIELDS)
        applied = changes.filter_applied(verdicts, CREATE, UPDATE, DELETE)
        writes = [
            lambda: self.save_devices(
                materialize(changes.apply_validated_changes(*change_args)),
                applied,
                label,
            ),
            lambda: self._keep_rejected("rejected_device_changes", verdicts, label),
        ]
        if only in (None, DELETE):
            metadata_flags = self.metadata(label).selectExpr(
                "device_id", "true AS metadata_removed"
            )
            retired = changes.get_retired_entries(*change_args).join(
                metadata_flags, "device_id", "left"
            )
            writes.append(lambda: self.retired_devices.append(retired, label))
        run_concurrently(self.workspace.spark, *writes)

    def _keep_rejected(self, table_name: str, verdicts: DataFrame, label: str) -> None:
        table = self.workspace.table(Layout(table_name, dict(verdicts.dtypes)))
        table.append(changes.filter_rejected(verdicts), label)
