"""Test jobs on small synthetic datasets against hand-calculated results."""

import pytest

from airledger.plans.catalogue import JOBS
from airledger.sources import layouts
from airledger.sources.workspace import Workspace
from tests.builders import (
    BROKEN,
    CRIT,
    MIDNIGHT_OFFSET_SECONDS,
    WARN,
    make_archive_row,
    timestamp_at,
    make_change_log,
    make_device,
    location,
    make_message,
    assign_ids,
    make_submission,
    write_tables,
)
from tests.compare import collect_records, values

HOUR = 3600
ID_COLUMNS = {
    "sensor_messages": "message_id",
    "direct_readings": "submission_id",
    "api_requests": "request_id",
}


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "in"), str(tmp_path / "out"))


@pytest.fixture
def run(spark, workspace):
    def run_job(name, *args, **tables):
        for table in tables.keys() & ID_COLUMNS.keys():
            tables[table] = assign_ids(tables[table], ID_COLUMNS[table])
        return collect_records(
            JOBS[name](spark, write_tables(workspace.data_dir, **tables), *args)
        )

    return run_job


def make_api_request(endpoint, target_id, day_text="2025-11-10", row_limit=None):
    return dict(
        endpoint=endpoint, target_id=target_id, day_text=day_text, row_limit=row_limit
    )


def test_latest_by_arrival_flags_timestamp_regression_from_late_batch(run):
    late_messages = [
        make_message(20, arrives=60),
        make_message(10, arrives=61),
        make_message(130, **BROKEN),
    ]
    rows = run(
        "latest_by_arrival",
        sensor_messages=[make_message(50), make_message(50, "d2"), *late_messages],
    )
    assert values(rows, "device_id", "ts", "newest_ts", "moved_back") == [
        ("d1", timestamp_at(20), timestamp_at(50), True),
        ("d2", timestamp_at(50), timestamp_at(50), False),
    ]


def test_merge_prefers_candidate_on_tie_and_ignores_stale_candidate(run):
    rows = run(
        "merge_latest_state",
        sensor_messages=[make_message(10, **WARN), make_message(10, "d2", **WARN)],
        direct_readings=[
            make_submission(None, arrives=10, aqi=1),
            make_submission(9, "d2", aqi=2),
        ],
        devices=[make_device("d2"), make_device("d3")],
    )
    assert values(rows, "device_id", "origin", "ts", "aqi", "alert_level") == [
        ("d1", "CANDIDATE", timestamp_at(10), 1, None),
        ("d2", "HELD", timestamp_at(10), 120, "WARNING"),
        ("d3", "EMPTY", None, None, None),
    ]


def test_recent_history_keeps_latest_sixty_distinct_timestamps(run):
    submissions = [
        make_submission(59, aqi=1),
        make_submission(59, aqi=2),
        make_submission(60, aqi=3),
    ]
    messages = [make_message(ts) for ts in range(60)]
    rows = run(
        "merge_recent_history", sensor_messages=messages, direct_readings=submissions
    )
    history = values(rows, "row_no", "ts", "origin", "aqi")
    assert history[0] == (1, timestamp_at(1), "HELD", 34)
    assert history[58:] == [
        (59, timestamp_at(59), "CANDIDATE", 2),
        (60, timestamp_at(60), "CANDIDATE", 3),
    ]


def test_create_locations_rejects_existing_or_previously_requested_ids(run, workspace):
    requests = [
        location("s1"),
        location("s2", location_name="\u00a0Yard "),
        location("s3", latitude=None),
        location("s3"),
    ]
    change_log = make_change_log(
        {"operation": "CREATE"} | request for request in requests
    )
    tables = {"locations": [location("s1")], "location_changes": change_log}
    rows = run("create_locations", workspace.output_dir, **tables)
    assert values(rows, "change_id", "outcome", "created_at") == [
        (1, "DUPLICATE_ID", None),
        (2, "APPLIED", timestamp_at(2)),
        (3, "MISSING_FIELD", None),
        (4, "DUPLICATE_ID", None),
    ]
    stored = values(
        workspace.table(layouts.LOCATIONS).read(), "location_name", "updated_at"
    )
    assert stored == [("Station s1", timestamp_at(-86400)), ("Yard", timestamp_at(2))]
    assert values(workspace.saved("rejected_location_changes"), "change_id") == [
        1,
        3,
        4,
    ]


def test_location_delete_applies_once_and_does_not_cascade_to_devices(run, workspace):
    change_log = make_change_log(
        {"operation": "DELETE", "location_id": name} for name in ("S1", "s1", "s1")
    )
    rows = run(
        "delete_locations",
        workspace.output_dir,
        locations=[location("s1"), location("s2")],
        devices=[
            make_device("d1"),
            make_device("d2", status="INACTIVE"),
            make_device("d3", "s2"),
        ],
        location_changes=change_log,
    )
    assert values(
        rows, "change_id", "outcome", "location_name", "orphaned_devices"
    ) == [
        (1, "NOT_FOUND", None, 0),
        (2, "APPLIED", "Station s1", 2),
        (3, "NOT_FOUND", None, 0),
    ]
    assert values(workspace.current(layouts.LOCATIONS), "location_id") == ["s2"]
    assert workspace.current(layouts.DEVICES).count() == 3


def test_alerts_are_served_newest_first_with_default_limit_of_twenty(run):
    limits = [None, 1, 0]
    requests = [
        make_api_request("device_alerts", "d1", row_limit=limit) for limit in limits
    ]
    requests += [
        make_api_request("device_alerts", "d1", "2025-11-11"),
        make_api_request("device_readings", "d1"),
    ]
    messages = [
        *(make_message(ts, **WARN) for ts in range(21)),
        make_message(21, **CRIT),
        make_message(22),
    ]
    rows = run("serve_device_alerts", sensor_messages=messages, api_requests=requests)
    first_response = [(1, row_no, timestamp_at(22 - row_no)) for row_no in range(1, 21)]
    assert values(rows, "request_id", "row_no", "ts") == [
        *first_response,
        (2, 1, timestamp_at(21)),
    ]
    latest_alert = (2, "Air quality CRITICAL: AQI 200, CO2 420.0 ppm", 200, 151)
    assert (
        values(rows, "request_id", "message", "metric_value", "threshold")[-1]
        == latest_alert
    )


def test_windows_spanning_midnight_are_served_under_start_day(run):
    messages = [
        make_message(MIDNIGHT_OFFSET_SECONDS + 1, station="s2"),
        make_message(MIDNIGHT_OFFSET_SECONDS - 1, aqi=10),
    ]
    rows = run(
        "serve_device_aggregates",
        sensor_messages=[*messages, make_message(MIDNIGHT_OFFSET_SECONDS + 45, aqi=20)],
        api_requests=[make_api_request("device_aggregates", "d1", row_limit=3)],
    )
    assert values(
        rows, "row_no", "window_start", "location_id", "sample_count", "avg_aqi"
    ) == [
        (1, timestamp_at(MIDNIGHT_OFFSET_SECONDS - 10), "s1", 2, 15),
        (2, timestamp_at(MIDNIGHT_OFFSET_SECONDS - 10), "s2", 1, 34),
        (3, timestamp_at(MIDNIGHT_OFFSET_SECONDS - 20), "s1", 1, 10),
    ]


def test_registry_lookups_require_exact_match(run):
    requests = [
        make_api_request("device", "d1"),
        make_api_request("external_id", "x-d1"),
        make_api_request("location", "s1"),
    ]
    requests += [
        make_api_request("device", "D1"),
        make_api_request("device", "x-d1"),
        make_api_request("location", None),
    ]
    tables = {
        "devices": [make_device("d1", "gone")],
        "locations": [location("s1", location_name=None)],
    }
    rows = run(
        "lookup_registry",
        api_requests=[*requests, make_api_request("latest_reading", "d1")],
        **tables,
    )
    assert values(rows, "request_id", "found", "entity_id", "entity_name") == [
        (1, True, "d1", "Sensor d1"),
        (2, True, "d1", "Sensor d1"),
        (3, True, "s1", None),
        *((request_id, False, None, None) for request_id in (4, 5, 6)),
    ]


def test_station_sensors_lists_registered_devices_sorted_by_name(run):
    rows = run(
        "station_sensors",
        locations=[location("s1", city="", country="Freedonia"), location("empty")],
        devices=[
            make_device("d1"),
            make_device("d2", device_name=None),
            make_device("lost", "gone"),
        ],
        sensor_messages=[make_message(0), make_message(5, station="elsewhere", **WARN)],
    )
    assert values(rows, "row_no", "device_id", "place", "ts", "alert_level") == [
        (1, "d2", "Freedonia", None, None),
        (2, "d1", "Freedonia", timestamp_at(5), "WARNING"),
    ]


def test_reconciliation_assigns_one_outcome_per_message(run):
    malformed = {"received_at": timestamp_at(1), "payload": "line noise"}
    messages = [
        make_message(0),
        malformed,
        make_message(2, **BROKEN),
        make_message(3),
        make_message(0, arrives=HOUR),
    ]
    outcome_columns = [
        f"{outcome}_messages"
        for outcome in ("dropped", "invalid", "superseded", "stored")
    ]
    rows = run("reconcile_ingest", sensor_messages=messages)
    assert values(rows, "hour_start", "received", *outcome_columns) == [
        (timestamp_at(0), 4, 1, 1, 1, 1),
        (timestamp_at(HOUR), 1, 0, 0, 0, 1),
    ]


def test_quality_report_counts_each_fault_type(run):
    delayed = [make_message(0, arrives=120), make_message(0, arrives=120.001)]
    other_faults = [
        make_message(500, arrives=499, station="s2"),
        make_message(HOUR + 500, **BROKEN),
    ]
    rows = run(
        "device_quality_report",
        sensor_messages=[*delayed, *other_faults, make_message(0, "d2")],
    )
    metrics = ("reading", "invalid", "repeat", "delayed", "future", "location")
    assert values(
        rows, "device_id", *(f"{metric}_count" for metric in metrics), "longest_gap_ms"
    ) == [
        ("d1", 4, 1, 1, 1, 1, 2, 3_600_000),
        ("d2", 1, 0, 0, 0, 0, 1, None),
    ]


def test_registry_audit_reports_each_discrepancy(run):
    inactive = {"status": "INACTIVE"}
    devices = [
        make_device("fine"),
        make_device("mute"),
        make_device("off", **inactive),
        make_device("moved", "s2", **inactive),
    ]
    messages = [
        make_message(0, device_id) for device_id in ("fine", "moved", "stranger")
    ]
    rows = run("fleet_registry_audit", devices=devices, sensor_messages=messages)
    assert values(
        rows, "device_id", "finding", "registry_location_id", "reading_location_id"
    ) == [
        ("moved", "MISPLACED", "s2", "s1"),
        ("moved", "NOT_ACTIVE", "s2", "s1"),
        ("mute", "SILENT", "s1", None),
        ("stranger", "UNREGISTERED", None, "s1"),
    ]


@pytest.mark.parametrize(("last_metrics", "incomplete"), [(["CO2"] * 6, 0), (None, 1)])
def test_readiness_requires_three_stations_and_three_devices_with_six_metrics(
    run, last_metrics, incomplete
):
    metric_lists = [["CO2"] * 6, [None] * 6, last_metrics]
    devices = [
        make_device(f"d{i}", metrics=metrics) for i, metrics in enumerate(metric_lists)
    ]
    rows = run("registry_readiness", devices=devices, locations=map(location, "abc"))
    count_columns = ("location_count", "device_count", "incomplete_devices")
    assert values(rows, *count_columns, "ready") == [(3, 3, incomplete, not incomplete)]


def test_alert_episode_ends_at_normal_reading_or_long_gap(run):
    ended_by_normal = [
        make_message(0, **WARN),
        make_message(120, station="s2", co2=2500),
        make_message(130),
    ]
    split_by_gap = [make_message(140, **WARN), make_message(261, **CRIT)]
    rows = run("alert_episodes", sensor_messages=ended_by_normal + split_by_gap)
    columns = (
        "started_at",
        "ended_at",
        "location_id",
        "reading_count",
        "worst_level",
        "peak_co2",
    )
    assert values(rows, *columns) == [
        (timestamp_at(0), timestamp_at(120), "s1", 2, "CRITICAL", 2500),
        (timestamp_at(140), timestamp_at(140), "s1", 1, "WARNING", 420),
        (timestamp_at(261), timestamp_at(261), "s1", 1, "CRITICAL", 420),
    ]


def test_interpolates_three_hour_gap_but_not_four_hour_gap(run):
    pm25_by_ts = {0: 5, 60: 15, 4 * HOUR: 50, 9 * HOUR: 1}
    archive = [make_archive_row(ts, pm25=value) for ts, value in pm25_by_ts.items()]
    rows = run(
        "fill_hourly_gaps",
        archived_readings=[*archive, make_archive_row(6 * HOUR, **BROKEN)],
    )
    assert values(rows, "hour_start", "pm25", "interpolated") == [
        (timestamp_at(0), 10, False),
        (timestamp_at(HOUR), 20, True),
        (timestamp_at(2 * HOUR), 30, True),
        (timestamp_at(3 * HOUR), 40, True),
        (timestamp_at(4 * HOUR), 50, False),
        (timestamp_at(9 * HOUR), 1, False),
    ]


def test_four_equal_readings_form_stuck_run_despite_gaps_and_invalid_rows(run):
    stuck_run = [
        make_archive_row(0),
        make_archive_row(1, aqi=7),
        make_archive_row(3, station="s2"),
        make_archive_row(30 * HOUR),
    ]
    short_run = [make_archive_row(31 * HOUR + ts, pm25=13) for ts in range(3)]
    rows = run(
        "stuck_sensor_runs",
        archived_readings=[*stuck_run, make_archive_row(2, **BROKEN), *short_run],
    )
    columns = ("started_at", "ended_at", "reading_count", "pm25")
    assert values(rows, *columns) == [(timestamp_at(0), timestamp_at(30 * HOUR), 4, 12)]


def test_failed_batch_is_applied_exactly_once_after_restart(run):
    second_batch = [
        make_message(0, station="s2", arrives=MIDNIGHT_OFFSET_SECONDS, **WARN),
        make_message(MIDNIGHT_OFFSET_SECONDS + 1, **CRIT),
    ]
    messages = [make_message(0), make_message(1, "d2", **BROKEN), *second_batch]
    rows = run("stream_ingest_restart", sensor_messages=messages)
    count_columns = ("history_rows", "location_rows", "alert_rows", "total_records")
    assert values(rows, *count_columns) == [(2, 3, 2, 4)]
    assert values(rows, "latest_aqi", "last_seen_at") == [
        (200, timestamp_at(MIDNIGHT_OFFSET_SECONDS + 1))
    ]


def test_device_stays_use_arrival_time_for_implausible_timestamps(run):
    clock_reset = make_message("2000-01-01", arrives=10)
    future_dated = make_message("2031-01-01", "d1", "s2", arrives=30)
    late = make_message(-5 * 86400, arrives=40)
    messages = [
        make_message(0),
        clock_reset,
        make_message(20, station="s2"),
        future_dated,
        late,
    ]
    rows = run(
        "device_stays",
        sensor_messages=messages,
        archived_readings=[make_archive_row(-HOUR)],
    )
    columns = (
        "location_id",
        "started_at",
        "ended_at",
        "reading_count",
        "redated_count",
    )
    assert values(rows, *columns) == [
        ("s1", timestamp_at(-5 * 86400), timestamp_at(10), 4, 1),
        ("s2", timestamp_at(20), timestamp_at(30), 2, 1),
    ]


def test_calibrates_readings_of_fitted_devices_and_leaves_others_unchanged(run):
    paired_readings = [
        make_archive_row(hour * HOUR, device_id, pm25=factor * (hour + 17.7))
        for hour in range(24)
        for device_id, factor in (("high", 2), ("low", 1))
    ]
    rows = run(
        "calibrated_readings",
        archived_readings=[*paired_readings, make_archive_row(0, "alone", "s2", aqi=9)],
    )
    first_hour_rows = [row for row in rows if row["ts"] == timestamp_at(0)]
    assert len(rows) == 49
    assert values(first_hour_rows, "device_id", "pm25", "aqi", "calibrated") == [
        ("alone", 12, 9, False),
        ("high", pytest.approx(17.7), 50, True),
        ("low", pytest.approx(35.4), 100, True),
    ]


def test_missing_hour_is_estimated_by_inverse_distance_weighting_or_left_null(run):
    latitudes = {"s1": 42, "near": 42.01, "far": 41.97}
    archive = [make_archive_row(0), make_archive_row(3 * HOUR)]
    archive += [
        make_archive_row(HOUR, "d2", "near", pm25=10),
        make_archive_row(HOUR, "d3", "far", pm25=50),
    ]
    stations = [
        location(name, latitude=latitude) for name, latitude in latitudes.items()
    ]
    rows = run(
        "estimate_station_outages", archived_readings=archive, locations=stations
    )
    assert values(
        rows, "location_id", "hour_start", "estimated_pm25", "neighbour_count"
    ) == [
        ("s1", timestamp_at(HOUR), pytest.approx(20), 2),
        ("s1", timestamp_at(2 * HOUR), None, 0),
    ]
