"""Tests for the persisted output and idempotency of the history jobs."""

import gzip
import json
from datetime import date
from functools import partial
from inspect import signature

import pytest

from airledger.operators import serving
from airledger.plans import history, lifecycle
from airledger.plans.catalogue import JOBS
from airledger.plans.ingest import stream_batch_metrics, stream_ingest
from airledger.registry.lookups import get_devices_by_location
from airledger.schemas import AGGREGATE, DEVICE, ENRICHMENT, RAW_READING
from airledger.sources import layouts
from airledger.sources.workspace import Workspace
from tests.builders import (
    BROKEN,
    CRIT,
    WARN,
    append_rows,
    make_archive_row,
    timestamp_at,
    make_device,
    make_df,
    make_message,
    assign_ids,
    make_submission,
    write_tables,
)
from tests.compare import assert_same_rows, collect_records, run_sql, values


@pytest.mark.parametrize(
    "name",
    [
        "direct_ingest",
        "migrate_history_schema",
        "upgrade_store",
        "expire_history",
        "upsert_history",
        "compact_history",
        "quarantine_messages",
        "sync_sensor_metadata",
        "create_locations",
        "update_locations",
        "delete_locations",
        "replay_location_changes",
        "create_devices",
        "delete_devices",
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, name):
    JOBS[name](spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        JOBS[name](spark, awkward_dir, str(tmp_path)), run_sql(awkward_dir, name)
    )


def test_submission_overwrites_streamed_reading_and_is_published_once(spark, tmp_path):
    submissions = assign_ids([make_submission(0, aqi=999)], "submission_id") * 2
    data_dir = write_tables(
        tmp_path / "in",
        sensor_messages=assign_ids([make_message(0, **CRIT)]),
        direct_readings=submissions,
    )
    workspace = Workspace(spark, data_dir, str(tmp_path / "out"))
    for job in (stream_ingest, history.direct_ingest, history.direct_ingest):
        job(spark, data_dir, workspace.output_dir)
    append_rows(
        data_dir,
        "sensor_messages",
        assign_ids([make_message(0, arrives=5, **CRIT)], start=2),
    )
    stream_ingest(spark, data_dir, workspace.output_dir)

    for layout in (layouts.DEVICE_HISTORY, layouts.LOCATION_HISTORY, layouts.LATEST):
        assert values(workspace.table(layout).read(), "aqi", "alert_level") == [
            (999, None)
        ]
    assert values(workspace.table(layouts.SUBMISSION_FEED).read(), "submission_id") == [
        1
    ]


def test_enrich_option_validates_and_scores_submissions(spark, tmp_path):
    submissions = [
        make_submission(0, arrives=2, **WARN),
        make_submission(0, **BROKEN),
        make_submission(9, **BROKEN),
    ]
    data_dir = write_tables(
        tmp_path, direct_readings=assign_ids(submissions, "submission_id")
    )
    stored_df = history.direct_ingest(spark, data_dir, enrich=True)
    columns = ("ts", "alert_level", "processing_latency_ms", "is_latest")
    assert values(stored_df, *columns) == [(timestamp_at(0), "WARNING", 2000, True)]


def test_backfill_routes_archive_to_history_alerts_and_invalid_readings(
    spark, tmp_path
):
    rows = [
        make_archive_row(0, station=None),
        make_archive_row(1, **CRIT),
        make_archive_row(2, **BROKEN),
    ]
    data_dir = write_tables(tmp_path / "in", archived_readings=rows)
    workspace = Workspace(spark, data_dir, str(tmp_path))
    for _ in range(2):
        history.backfill_archive(spark, workspace.data_dir, workspace.output_dir)
    assert values(workspace.table(layouts.DEVICE_HISTORY).read(), "ts") == [
        timestamp_at(0),
        timestamp_at(1),
    ]
    assert values(workspace.table(layouts.ALERTS).read(), "ts") == [timestamp_at(1)]
    assert values(workspace.saved("invalid_readings"), "ts") == [timestamp_at(2)]


def test_migration_preserves_backfilled_scores_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        archived_readings=[
            make_archive_row(0, **CRIT),
            make_archive_row(1, **BROKEN),
            make_archive_row(2),
        ],
        sensor_messages=assign_ids([make_message(2, **WARN)]),
    )
    table = Workspace(spark, data_dir, str(tmp_path)).table(layouts.DEVICE_HISTORY)
    history.backfill_archive(spark, data_dir, str(tmp_path))
    lifecycle.migrate_history_schema(spark, data_dir, str(tmp_path))
    folders_before_rerun = table.live_folders()
    migrated_df = lifecycle.migrate_history_schema(spark, data_dir, str(tmp_path))
    expected_levels = [
        (timestamp_at(0), "CRITICAL"),
        (timestamp_at(1), None),
        (timestamp_at(2), "WARNING"),
    ]
    assert values(migrated_df, "ts", "alert_level") == expected_levels
    assert table.live_folders() == folders_before_rerun


@pytest.mark.parametrize("layout", [layouts.LOCATION_HISTORY, layouts.LATEST])
def test_schema_evolution_adds_only_missing_columns_without_rewriting_files(
    spark, tmp_path, layout
):
    open_table = Workspace(spark, "", str(tmp_path)).table
    legacy_table = open_table(layouts.to_legacy_layout(layout))
    evolved_table = open_table(layout)
    legacy_table.append(make_df(spark, RAW_READING, [make_archive_row(0)]))
    original_files = legacy_table.read().inputFiles()
    assert evolved_table.widen() == [*ENRICHMENT, "message_id"]
    assert evolved_table.widen() == []
    assert evolved_table.read().inputFiles() == original_files
    assert values(evolved_table.read(), "aqi", "alert_level") == [(34, None)]


def test_upgraded_store_accepts_interleaved_messages_and_submissions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        archived_readings=[
            make_archive_row(50, station=None, aqi=1),
            make_archive_row(50, "d2", aqi=None),
        ],
        sensor_messages=assign_ids(
            [make_message(10, **WARN), make_message(10, "d2", aqi=2)]
        ),
    )
    run_upgrade = partial(lifecycle.upgrade_store, spark, data_dir, str(tmp_path))
    assert values(run_upgrade(), "ts", "alert_level") == [(timestamp_at(50), None)] * 2

    correction = make_submission(10, arrives=20, aqi=5)
    append_rows(data_dir, "direct_readings", assign_ids([correction], "submission_id"))
    append_rows(
        data_dir,
        "sensor_messages",
        assign_ids([make_message(9, arrives=21, aqi=7)], start=3),
    )
    device_history_columns = ("history_rows", "history_scored", "history_aqi_sum")
    location_history_columns = ("location_rows", "location_scored", "location_aqi_sum")
    assert values(
        run_upgrade(),
        "device_id",
        "ts",
        "alert_level",
        *device_history_columns,
        *location_history_columns
    ) == [
        ("d1", timestamp_at(10), None, 3, 2, 13, 2, 2, 12),
        ("d2", timestamp_at(50), None, 2, 1, 2, 2, 1, 2),
    ]


def test_expired_partitions_are_dropped_and_not_restored_by_ingest(spark, tmp_path):
    week_seconds = 7 * 86400
    data_dir = write_tables(
        tmp_path / "in",
        archived_readings=[
            make_archive_row(-week_seconds, aqi=10),
            make_archive_row(1 - week_seconds, **BROKEN),
            make_archive_row(0),
        ],
        sensor_messages=assign_ids(
            [
                make_message(-week_seconds, arrives=0),
                make_message(0, aqi=20),
                make_message(86400),
            ]
        ),
    )
    daily_stats_df = lifecycle.expire_history(spark, data_dir, str(tmp_path))
    metric_columns = ("reading_count", "valid_count", "late_count", "avg_aqi")
    assert values(daily_stats_df, "utc_day", "expired", *metric_columns) == [
        (date(2025, 11, 3), True, 2, 1, 1, 10),
        (date(2025, 11, 10), True, 1, 1, 0, 20),
        (date(2025, 11, 11), False, 1, 1, 0, 34),
    ]
    stream_ingest(spark, data_dir, str(tmp_path))
    table = Workspace(spark, data_dir, str(tmp_path)).table(layouts.DEVICE_HISTORY)
    assert values(table.read(), "ts") == [timestamp_at(86400)]
    assert {folder[-10:] for folder in table.obsolete_folders()} == {
        "2025-11-03",
        "2025-11-10",
    }


def test_exports_json_with_camel_case_field_names(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        sensor_messages=assign_ids(
            [make_message(0), make_message(60.04, arrives=61, **WARN)]
        ),
        archived_readings=[make_archive_row(-5)],
    )
    exported_df = history.export_api_readings(spark, data_dir, str(tmp_path))

    def read_export(name):
        files = (tmp_path / name).glob("*/*.json.gz")
        contents = (gzip.decompress(file.read_bytes()).decode() for file in files)
        return [json.loads(line) for text in contents for line in text.splitlines()]

    assert_same_rows(read_export("api_readings"), exported_df)
    assert values(
        read_export("api_alerts"), "deviceId", "timestamp", "metricValue"
    ) == [("d1", "2025-11-10T12:01:00.040Z", 120)]
    assert sum(values(read_export("api_aggregates"), "sampleCount")) == 12
    assert set(values(read_export("api_aggregates"), "avgPm25")) == {12}
    assert values(read_export("api_metrics"), "alertsGenerated", "maxLatencyMs") == [
        (1, 960)
    ]


def test_exports_are_compressed(spark, tmp_path):
    messages = assign_ids(make_message(10 * i, **WARN) for i in range(500))
    data_dir = write_tables(tmp_path / "in", sensor_messages=messages)
    history.export_api_readings(spark, data_dir, str(tmp_path))
    for name, expected_count in [
        ("api_readings", 500),
        ("api_alerts", 500),
        ("api_aggregates", 505),
    ]:
        files = list((tmp_path / name).glob("*/part-*"))
        lines = values(spark.read.text([str(file) for file in files]), "value")
        assert len(lines) == expected_count
        assert 5 * sum(file.stat().st_size for file in files) < sum(map(len, lines))


def test_current_metrics_reflect_latest_minute(spark, tmp_path):
    messages = assign_ids(
        [make_message(0), make_message(60), make_message(61, **BROKEN)]
    )
    data_dir = write_tables(tmp_path / "in", sensor_messages=messages)
    workspace = Workspace(spark, data_dir, str(tmp_path))
    stream_batch_metrics(spark, workspace.data_dir, workspace.output_dir)
    metrics_df = workspace.saved("current_metrics")
    assert values(metrics_df, "updated_at", "records_processed", "invalid_records") == [
        (timestamp_at(61), 2, 1)
    ]


@pytest.mark.parametrize("first", [make_message(0), make_message(0, **BROKEN)])
def test_fleet_summary_reports_latest_minute_with_readings(spark, tmp_path, first):
    malformed_message = {
        "received_at": timestamp_at(600),
        "payload": "made-up line noise",
    }
    messages = assign_ids(
        [
            first,
            make_message(120, **BROKEN),
            make_message(179, **BROKEN),
            malformed_message,
        ]
    )
    summary_df = JOBS["fleet_summary"](
        spark, write_tables(tmp_path, sensor_messages=messages)
    )
    assert values(summary_df, "batch_id", "invalid_records") == [
        (timestamp_at(120).timestamp() // 60, 2)
    ]


def test_single_requests_are_served_from_stored_tables(spark, tmp_path):
    messages = [
        make_message(1, "d2"),
        make_message(1, "d1"),
        make_message(2, "d1"),
        make_message(86400, "d1"),
    ]
    data_dir = write_tables(tmp_path / "in", sensor_messages=assign_ids(messages))
    stream_ingest(spark, data_dir, str(tmp_path))
    open_table = Workspace(spark, data_dir, str(tmp_path)).table

    def list_readings(limit):
        history_df = open_table(layouts.LOCATION_HISTORY).read()
        listing = serving.READINGS_BY_LOCATION
        result_df = serving.list_latest_rows(
            history_df, listing, "s1", date(2025, 11, 10), limit
        )
        return [(row["ts"], row["device_id"]) for row in collect_records(result_df)]

    assert list_readings(None) == [
        (timestamp_at(2), "d1"),
        (timestamp_at(1), "d1"),
        (timestamp_at(1), "d2"),
    ]
    assert list_readings(1) == [(timestamp_at(2), "d1")]
    assert list_readings(-1) == []
    latest_df = open_table(layouts.LATEST).read()
    assert values(serving.get_latest_for_device(latest_df, "d1"), "ts") == [
        timestamp_at(86400)
    ]
    assert values(serving.get_latest_for_device(latest_df, "D1"), "ts") == []


@pytest.fixture(scope="module")
def warehouse_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    stream_ingest(spark, awkward_dir, output_dir, metrics_by_minute=True)
    JOBS["stream_change_feed"](spark, awkward_dir, output_dir, flush=True)
    return output_dir


def test_request_materializes_only_required_rows(spark, tmp_path, monkeypatch):
    request = {
        "endpoint": "device_readings",
        "target_id": "d1",
        "day_text": "2025-11-10",
    }
    data_dir = write_tables(
        tmp_path,
        sensor_messages=assign_ids(make_message(ts) for ts in range(3000)),
        api_requests=assign_ids([request], "request_id"),
    )
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df.checkpoint())
        return materialized_dfs[-1]

    monkeypatch.setattr(serving, "materialize", materialize_spy)
    responses_df = JOBS["serve_device_readings"](spark, data_dir)
    assert values(responses_df, "ts") == [timestamp_at(ts) for ts in range(2900, 3000)]
    assert [df.count() for df in materialized_dfs] == [2, 100]


def test_missing_warehouse_table_raises(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="latest"):
        JOBS["station_map"](spark, awkward_dir, warehouse_dir=str(tmp_path))


def test_get_devices_by_location_sorts_by_name(spark):
    rows = [
        make_device("d1", device_name="b"),
        make_device("d2", device_name="B"),
        make_device("d3", "s2"),
    ]
    devices = collect_records(
        get_devices_by_location(make_df(spark, DEVICE, rows), "s1")
    )
    assert [row["device_id"] for row in devices] == ["d2", "d1"]
