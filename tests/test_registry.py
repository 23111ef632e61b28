"""Check that bulk registry changes match a sequential replay and are persisted correctly."""

from itertools import count
from operator import itemgetter
from random import Random

import pytest

from airledger.operators import graph
from airledger.plans import registry
from airledger.plans.defaults import RUN_TIME
from airledger.plans.ingest import stream_device_heartbeat, stream_ingest
from airledger.registry.devices import METRICS, STATUSES
from airledger.schemas import DEVICE, DEVICE_DETAILS, DEVICE_FIELDS, LOCATION_FIELDS
from airledger.sources import layouts
from airledger.sources.workspace import Workspace
from tests.builders import (
    append_rows,
    timestamp_at,
    make_change_log,
    make_device,
    location,
    make_message,
    assign_ids,
    read_table,
    write_tables,
)
from tests.compare import assert_same_rows, collect_records, run_sql, values
from tests.faults import outage


def stripped(row, *names):
    return row | {
        name: row[name].strip() for name in names or row if isinstance(row[name], str)
    }


def replay_sequentially(data_dir, operations, get_station_ids_at=None):
    """Apply changes for the given operations in order; return the devices and rejected change IDs."""
    station_ids = set(values(read_table(data_dir, "locations"), "location_id"))
    initial_devices = read_table(data_dir, "devices")
    devices_by_id = {
        row["device_id"]: row | {"updates_applied": 0} for row in initial_devices
    }
    used_ids, rejected_ids = set(devices_by_id), []

    def is_valid_change(device_id, fields):
        used_external_ids = {
            row["external_id"]
            for other_id, row in devices_by_id.items()
            if other_id != device_id
        }
        checks = {
            "device_name": bool,
            "external_id": lambda value: value and value not in used_external_ids,
            "location_id": station_ids.__contains__,
            "status": STATUSES.__contains__,
            "metrics": lambda value: value is not None and set(value) <= set(METRICS),
        }
        return all(
            check(fields[name]) for name, check in checks.items() if name in fields
        )

    for change in sorted(
        read_table(data_dir, "device_changes"), key=itemgetter("change_id")
    ):
        change = stripped(change, "device_name", "external_id")
        device_id, operation, changed_at = itemgetter(
            "device_id", "operation", "changed_at"
        )(change)
        if operations and operation not in operations:
            continue
        station_ids = (
            get_station_ids_at(changed_at) if get_station_ids_at else station_ids
        )
        if operation == "CREATE" and device_id not in used_ids:
            used_ids.add(device_id)
            new_device = {name: change[name] for name in DEVICE_FIELDS} | {
                "last_seen_at": None
            }
            defaults = {"status": "ACTIVE", "metrics": METRICS}
            new_device |= {
                name: value
                for name, value in defaults.items()
                if new_device[name] is None
            }
            if is_valid_change(device_id, new_device):
                audit_fields = {
                    "created_at": changed_at,
                    "updated_at": changed_at,
                    "updates_applied": 0,
                }
                devices_by_id[device_id] = (
                    {"device_id": device_id} | new_device | audit_fields
                )
                continue
        elif operation == "UPDATE" and device_id in devices_by_id:
            set_fields = change["set_fields"] or []
            updates = {
                name: change[name] for name in DEVICE_FIELDS if name in set_fields
            }
            if is_valid_change(device_id, updates):
                devices_by_id[device_id] |= updates | {"updated_at": changed_at}
                devices_by_id[device_id]["updates_applied"] += 1
                continue
        elif operation == "DELETE" and devices_by_id.pop(device_id, None):
            continue
        rejected_ids.append(change["change_id"])
    return list(devices_by_id.values()), rejected_ids


def assert_replay_matches_reference(spark, data_dir, output_dir):
    expected, rejected_ids = replay_sequentially(data_dir, operations=None)
    expected = [{name: row[name] for name in DEVICE} for row in expected]
    location_names = dict(
        values(read_table(data_dir, "locations"), "location_id", "location_name")
    )
    result_df = registry.replay_device_changes(spark, data_dir, str(output_dir))
    expected_with_names = [
        row | {"location_name": location_names.get(row["location_id"])}
        for row in expected
    ]
    assert_same_rows(result_df, expected_with_names)

    workspace = Workspace(spark, data_dir, str(output_dir))
    table = workspace.table
    assert_same_rows(table(layouts.DEVICES).read(), expected)
    columns = ("device_id", "external_id", "device_name", "status", "location_id")
    expected_metadata = [
        row for row in expected if row["location_id"] in location_names
    ]
    assert values(table(layouts.SENSOR_METADATA).read(), *columns) == values(
        expected_metadata, *columns
    )
    assert (
        values(workspace.saved("rejected_device_changes"), "change_id") == rejected_ids
    )


def make_external_id_change(device_id, external_id, operation="UPDATE"):
    details = {"device_name": "Mast", "location_id": "s1", "external_id": external_id}
    return {"operation": operation, "device_id": device_id} | details


@pytest.mark.parametrize("fleet", ["sample_dir", "awkward_dir"])
def test_updates_match_sequential_replay(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    expected, _ = replay_sequentially(data_dir, ["UPDATE"])
    assert_same_rows(registry.update_devices(spark, data_dir), expected)


@pytest.mark.parametrize("fleet", ["large_sample_dir", "awkward_dir"])
def test_full_change_log_matches_sequential_replay(spark, request, tmp_path, fleet):
    assert_replay_matches_reference(spark, request.getfixturevalue(fleet), tmp_path)


@pytest.mark.usefixtures("many_slices")
def test_external_id_conflicts_match_sequential_replay(spark, tmp_path):
    rng = Random(3)
    changes = [
        make_external_id_change(
            f"d{rng.randrange(25)}",
            f"x-d{rng.randrange(9)}",
            rng.choice(["CREATE"] * 3 + ["UPDATE"] * 8 + ["DELETE"]),
        )
        for _ in range(200)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        locations=[location("s1")],
        devices=[make_device(f"d{i}") for i in range(5)],
        device_changes=make_change_log(changes),
    )
    assert_replay_matches_reference(spark, data_dir, tmp_path / "out")


@pytest.mark.parametrize("first_wants", ["free", "x-keeper"])
def test_chained_external_id_reassignments_depend_on_first_change(
    spark, tmp_path, monkeypatch, first_wants
):
    changes = [
        make_external_id_change("d0", first_wants),
        *(make_external_id_change(f"d{i + 1}", f"x-d{i}") for i in range(999)),
    ]
    data_dir = write_tables(
        tmp_path,
        locations=[location("s1")],
        devices=[make_device("keeper"), *(make_device(f"d{i}") for i in range(1000))],
        device_changes=make_change_log(changes),
    )
    iteration_counter = count()
    monkeypatch.setattr(graph, "count", lambda: iteration_counter)
    devices = collect_records(registry.update_devices(spark, data_dir))
    assert sum(values(devices, "updates_applied")) == (
        len(changes) if first_wants == "free" else 0
    )
    assert_same_rows(devices, replay_sequentially(data_dir, ["UPDATE"])[0])
    assert next(iteration_counter) < 25


@pytest.mark.parametrize("fleet", ["sample_dir", "awkward_dir"])
def test_provisioning_uses_last_row_per_key_and_is_idempotent(
    spark, request, tmp_path, fleet
):
    data_dir = request.getfixturevalue(fleet)
    provision_rows = sorted(
        read_table(data_dir, "provision_rows"), key=itemgetter("line_no")
    )
    valid_rows = [
        row
        for row in map(stripped, provision_rows)
        if row["location_name"] and row["external_id"] and row["device_name"]
        if None not in (row["latitude"], row["longitude"])
    ]
    stations = read_table(data_dir, "locations")
    devices = read_table(data_dir, "devices")
    min_id_by_name = dict(reversed(values(stations, "location_name", "location_id")))
    devices_by_external_id = {row["external_id"]: row for row in devices}

    merged_stations = collect_records(registry.provision_locations(spark, data_dir))
    station_ids = dict(values(merged_stations, "location_name", "location_id"))
    expected_stations = [
        {field: row[field] for field in LOCATION_FIELDS}
        | {"matched_id": min_id_by_name.get(name)}
        | {"location_id": min_id_by_name.get(name, station_ids[name])}
        for name, row in {row["location_name"]: row for row in valid_rows}.items()
    ]
    assert_same_rows(merged_stations, expected_stations)

    def make_expected_sensor(row):
        defaults = {"device_id": None, "metrics": METRICS, "installed_at": RUN_TIME}
        device = devices_by_external_id.get(row["external_id"], defaults)
        return {
            **{
                name: row[name]
                for name in ("device_name", "external_id", "location_name")
            },
            **{name: device[name] for name in ("metrics", "installed_at")},
            "matched_id": device["device_id"],
            "location_id": station_ids[row["location_name"]],
            "status": "ACTIVE",
        }

    sensors_df = registry.provision_devices(spark, data_dir, str(tmp_path))
    latest_rows = {row["external_id"]: row for row in valid_rows}
    assert_same_rows(
        sensors_df.drop("device_id"), map(make_expected_sensor, latest_rows.values())
    )

    rerun_df = registry.provision_devices(
        spark, data_dir, str(tmp_path), now=timestamp_at(999)
    )
    stable_columns = ("device_id", "external_id", "location_id", "installed_at")
    assert values(rerun_df, *stable_columns) == values(sensors_df, *stable_columns)
    table = Workspace(spark, data_dir, str(tmp_path)).table
    location_ids = values(table(layouts.LOCATIONS).read(), "location_id")
    assert len(set(location_ids)) == len(stations) + len(
        station_ids.keys() - min_id_by_name.keys()
    )
    device_ids = values(table(layouts.DEVICES).read(), "device_id")
    assert (
        len(device_ids)
        == len(set(device_ids))
        == len(devices_by_external_id | latest_rows)
    )


def test_new_station_does_not_reuse_id_of_renamed_station(spark, tmp_path):
    row = location("", location_name="Yard") | {
        "external_id": "x1",
        "device_name": "Mast",
    }
    provision_rows = assign_ids([row], "line_no")
    first_df = registry.provision_locations(
        spark, write_tables(tmp_path / "a", provision_rows=provision_rows)
    )
    renamed_station = location(first_df.first().location_id, location_name="Old yard")
    data_dir = write_tables(
        tmp_path / "b", provision_rows=provision_rows, locations=[renamed_station]
    )
    second_df = registry.provision_locations(spark, data_dir)
    assert second_df.first().location_id != renamed_station["location_id"]


def test_jobs_sharing_output_folder_keep_metadata_in_sync(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        locations=[location("s1")],
        devices=[
            make_device("d1"),
            make_device("d2"),
            make_device("lost", station="gone"),
        ],
        sensor_messages=assign_ids([make_message(500)]),
        location_changes=make_change_log(
            [{"operation": "UPDATE", "location_id": "s1", "location_name": " Campus "}]
        ),
        device_changes=make_change_log(
            [
                make_external_id_change("d3", "x-d3", "CREATE"),
                {"operation": "UPDATE", "device_id": "d1", "status": "MAINTENANCE"},
                {"operation": "DELETE", "device_id": "d2"},
            ]
        ),
    )
    output_dir = str(tmp_path / "out")
    metadata_table = Workspace(spark, data_dir, output_dir).table(
        layouts.SENSOR_METADATA
    )
    stream_device_heartbeat(spark, data_dir, output_dir)
    registry.update_locations(spark, data_dir, output_dir)
    assert values(metadata_table.read(), "location_name") == ["Campus", "Campus"]

    columns = ("device_id", "location_name", "status", "last_seen_at")
    expected = [
        ("d1", "Campus", "MAINTENANCE", timestamp_at(500)),
        ("d3", "Campus", "ACTIVE", None),
    ]
    for job in (
        registry.create_devices,
        registry.update_devices,
        registry.delete_devices,
    ):
        job(spark, data_dir, output_dir)
    assert values(metadata_table.read(), *columns) == expected
    assert (
        values(registry.sync_sensor_metadata(spark, data_dir, output_dir), *columns)
        == expected
    )
    assert values(spark.read.parquet(f"{output_dir}/orphans"), "device_id") == ["lost"]


@pytest.mark.parametrize("ingest_first", [False, True])
def test_ingest_heartbeats_update_metadata(spark, tmp_path, ingest_first):
    data_dir = write_tables(
        tmp_path / "in",
        locations=[location("s1")],
        devices=[make_device("d1")],
        sensor_messages=assign_ids([make_message(5), make_message(6, "stranger")]),
    )
    jobs = [registry.sync_sensor_metadata, stream_ingest]
    for job in reversed(jobs) if ingest_first else jobs:
        job(spark, data_dir, str(tmp_path))
    metadata_df = (
        Workspace(spark, data_dir, str(tmp_path)).table(layouts.SENSOR_METADATA).read()
    )
    heartbeats = values(metadata_df, "location_name", "last_seen_at")
    assert heartbeats == [(None, timestamp_at(6)), ("Station s1", timestamp_at(5))]


def test_deleted_device_is_not_recreated_on_retry_or_in_later_batch(spark, tmp_path):
    recreate_change = make_external_id_change("d1", "x-new", "CREATE")
    change_log = make_change_log(
        [{"operation": "DELETE", "device_id": "d1"}, recreate_change, recreate_change]
    )
    data_dir = write_tables(
        tmp_path / "in", locations=[location("s1")], devices=[make_device("d1")]
    )
    append_rows(data_dir, "device_changes", change_log[:2])
    with outage("rejected_device_changes"):
        registry.replay_device_changes(spark, data_dir, str(tmp_path))
    for batch in ([], change_log[2:]):
        append_rows(data_dir, "device_changes", batch)
        assert registry.replay_device_changes(spark, data_dir, str(tmp_path)).isEmpty()
    rejected_df = Workspace(spark, data_dir, str(tmp_path)).saved(
        "rejected_device_changes"
    )
    assert values(rejected_df, "change_id", "outcome") == [
        (2, "DUPLICATE_ID"),
        (3, "DUPLICATE_ID"),
    ]


def test_station_version_history_persists_across_batches(spark, tmp_path):
    def make_change(operation, **fields):
        return {"operation": operation, "location_id": "s1"} | fields

    recreate_change = make_change(
        "CREATE", location_name="Again", latitude=1, longitude=1
    )
    renames = [make_change("UPDATE", location_name=name) for name in (" Yard ", "Roof")]
    change_log = make_change_log([*renames, make_change("DELETE"), recreate_change])
    data_dir = write_tables(tmp_path / "in", locations=[location("s1")])
    for batch in (change_log[:1], change_log[1:3], change_log[3:]):
        append_rows(data_dir, "location_changes", batch)
        versions_df = registry.replay_location_changes(spark, data_dir, str(tmp_path))
    assert values(
        versions_df, "version_no", "location_name", "valid_from", "valid_to"
    ) == [
        (1, "Station s1", timestamp_at(-86400), timestamp_at(1)),
        (2, "Yard", timestamp_at(1), timestamp_at(2)),
        (3, "Roof", timestamp_at(2), timestamp_at(3)),
    ]
    workspace = Workspace(spark, data_dir, str(tmp_path))
    assert workspace.table(layouts.LOCATIONS).read().isEmpty()
    assert values(workspace.saved("rejected_location_changes"), "outcome") == [
        "DUPLICATE_ID"
    ]


@pytest.mark.parametrize("fleet", ["sample_dir", "awkward_dir"])
def test_maintained_metadata_matches_sequential_replay(spark, request, tmp_path, fleet):
    data_dir = request.getfixturevalue(fleet)
    versions = collect_records(run_sql(data_dir, "replay_location_changes"))
    latest_versions = {
        row["location_id"]: row
        for row in sorted(versions, key=itemgetter("version_no"))
    }
    creation_times = {
        row["location_id"]: row["valid_from"]
        for row in versions
        if row["version_no"] == 1
    }
    creation_times |= dict.fromkeys(
        values(read_table(data_dir, "locations"), "location_id"), timestamp_at(-(10**9))
    )

    def get_station_ids_at(as_of):
        deleted_ids = {
            station_id
            for station_id, row in latest_versions.items()
            if row["valid_to"] and row["valid_to"] <= as_of
        }
        return {
            station_id
            for station_id, created_at in creation_times.items()
            if created_at <= as_of
        } - deleted_ids

    devices, rejected_ids = replay_sequentially(data_dir, None, get_station_ids_at)
    deletion_times = {
        row["device_id"]: row["changed_at"]
        for row in read_table(data_dir, "device_changes")
        if row["operation"] == "DELETE" and row["change_id"] not in rejected_ids
    }
    expected = {
        row["device_id"]: {name: row[name] for name in DEVICE_FIELDS}
        | {"location_name": latest_versions[row["location_id"]]["location_name"]}
        | {"metrics": row["metrics"] and sorted(set(row["metrics"]) - {None})}
        for row in devices
        if row["location_id"] in latest_versions
    }
    empty_metadata = dict.fromkeys([*DEVICE_DETAILS, "location_name", "last_seen_at"])
    readings = run_sql(data_dir, "valid_readings")
    for device_id, ts, processed_at in values(
        readings, "device_id", "ts", "processed_at"
    ):
        if device_id not in deletion_times or processed_at > deletion_times[device_id]:
            row = expected.setdefault(device_id, empty_metadata.copy())
            row["last_seen_at"] = max(ts, row["last_seen_at"] or ts)

    result_df = registry.maintain_sensor_metadata(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result_df,
        [{"device_id": device_id} | row for device_id, row in expected.items()],
    )
    files = set(tmp_path.rglob("*.parquet"))
    registry.maintain_sensor_metadata(spark, data_dir, str(tmp_path))
    assert set(tmp_path.rglob("*.parquet")) == files
