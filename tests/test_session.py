"""Test Spark session configuration, the shared folder and the CLI."""

import time
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from airledger import cli
from airledger.plans.catalogue import JOBS
from airledger.session import run_concurrently, configure, get_shared_folder
from airledger.sources import layouts
from airledger.sources.workspace import Workspace
from tests.compare import assert_same_rows, run_sql, values


def test_defaults_do_not_override_explicit_session_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    configure(session)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_codegen_method_limit_is_within_jit_limit(spark):
    assert (
        int(configure(spark.newSession()).conf.get("spark.sql.codegen.hugeMethodLimit"))
        <= 8000
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_outputs_default_to_shared_folder(spark, awkward_dir):
    folder = get_shared_folder(spark).rpartition(":")[2]
    files = JOBS["quarantine_messages"](spark, awkward_dir).inputFiles()
    assert files
    assert all(folder in file for file in files)


def test_newest_folder_returns_last_written_folder(spark, tmp_path):
    workspace = Workspace(spark, "", str(tmp_path))
    with pytest.raises(FileNotFoundError):
        workspace.newest_folder("model")
    for _ in range(5):
        folder = workspace.new_folder("model")
        Path(folder).mkdir(parents=True)
        assert workspace.newest_folder("model") == folder


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def run_slow_action():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_action)
    assert finished


def test_cli_parses_options_using_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(["device_analytics", "in", "--day", "2026-01-02"]).day == date(
        2026, 1, 2
    )
    assert parse(["create_devices", "in", "--now", "2026-01-02T03"]).now == datetime(
        2026, 1, 2, 3
    )
    assert parse(
        ["alert_threshold_sweep", "in", "--aqi-limits", "5", "6"]
    ).aqi_limits == [5, 6]
    assert (
        parse(["live_broker_ingest", "in", "--brokers", "broker:9092"]).brokers
        == "broker:9092"
    )
    assert parse(["enrich_readings", "in", "--wall-clock"]).wall_clock is True


def test_cli_runs_job_and_writes_result(spark, awkward_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    cli.main(
        ["worst_stations", awkward_dir, "--count", "1", "--result-dir", result_dir]
    )
    expected = run_sql(
        awkward_dir, "worst_stations", "SELECT * FROM result WHERE row_no = 1"
    )
    assert_same_rows(spark.read.parquet(result_dir), expected)


def test_cli_compacts_output_folder(spark, awkward_dir, tmp_path, capsys):
    for _ in range(2):
        JOBS["migrate_history_schema"](spark, awkward_dir, str(tmp_path))
    table = Workspace(spark, awkward_dir, str(tmp_path)).table(layouts.DEVICE_HISTORY)
    original_folders = set(table.live_folders())
    cli.main(["compact_tables", str(tmp_path)])
    obsolete_folders = set(capsys.readouterr().out.split())
    live_folders = set(table.live_folders())
    assert (
        obsolete_folders & (original_folders | live_folders)
        == original_folders - live_folders
        != set()
    )
    assert len(live_folders) == len({Path(folder).name for folder in original_folders})
    expected = run_sql(awkward_dir, "migrate_history_schema")
    assert_same_rows(table.read().drop("message_id"), expected)
