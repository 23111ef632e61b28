"""Check the physical plan properties that the library relies on to scale."""

import re
from datetime import date

import pytest

from airledger.operators import serving
from airledger.operators.aggregates import rolling_aggregates
from airledger.operators.history import (
    device_history,
    compact_history_writes,
    union_writes,
    with_submission_time,
)
from airledger.operators.latest import latest_per_device
from airledger.plans.catalogue import JOBS
from airledger.sources import layouts
from airledger.sources.workspace import Workspace
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffles(plan: str) -> list[tuple[str, ...]]:
    """Return the partitioning type and columns of each shuffle, in plan order."""
    matches = re.findall(
        r"^Arguments: (hash|range)partitioning\((.*)", plan, re.MULTILINE
    )
    return [
        (partitioning, *re.findall(r"(\w+)#\d+", columns))
        for partitioning, columns in matches
    ]


def test_enrichment_parses_once_without_shuffle_or_python_udfs(
    spark, large_sample_dir, plan_of
):
    plan = plan_of(Workspace(spark, large_sample_dir).valid_readings())
    assert plan.count("from_json(") == 1
    assert plan.count("RLIKE(") == 1
    assert not re.search("Exchange|Python", plan)


def test_readings_are_aggregated_into_panes_before_window_expansion(
    spark, large_sample_dir, plan_of
):
    plan = plan_of(JOBS["rolling_aggregates"](spark, large_sample_dir))
    operators = re.findall(r"^\(\d+\) (Exchange|Expand)", plan, re.MULTILINE)
    assert operators == ["Exchange", "Exchange", "Expand", "Exchange"]
    assert "REPARTITION" not in plan


def test_panes_are_partitioned_by_hour_before_window_shuffle(
    spark, awkward_dir, plan_of
):
    readings_df = Workspace(spark, awkward_dir).valid_readings()
    windows_df = rolling_aggregates(readings_df, by_hour=True)
    assert extract_shuffles(plan_of(windows_df)) == [
        ("hash", "device_id", "location_id", "hour"),
        ("hash", "device_id", "location_id", "window"),
    ]
    assert_same_rows(windows_df, rolling_aggregates(readings_df))


def test_latest_per_device_applies_partial_limit_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(latest_per_device(Workspace(spark, awkward_dir).valid_readings()))
    assert "row_number(), 1, Partial" in plan


def test_archive_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, plan_of
):
    plan = plan_of(JOBS["station_exposure_24h"](spark, awkward_dir))
    assert "LessThanOrEqual(pm25,500.0)" in plan
    assert "device_id" not in re.search("ReadSchema: .*", plan)[0]


def test_lookup_pushes_day_and_device_filters_below_merge(
    spark, awkward_dir, tmp_path, plan_of
):
    workspace = Workspace(spark, awkward_dir, str(tmp_path))
    table = workspace.table(layouts.DEVICE_HISTORY)
    for _ in range(2):
        table.upsert(device_history(workspace.valid_readings()))
    listing = serving.READINGS_BY_DEVICE
    plan = plan_of(
        serving.list_latest_rows(table.read(), listing, "hot", date(2025, 11, 10))
    )
    assert re.search(r"PartitionFilters: .*utc_day#\d+ = 2025-11-10", plan)
    assert "EqualTo(device_id,hot)" in plan
    assert "TakeOrderedAndProject" in plan

    table.compact()
    assert "Exchange" not in plan_of(table.read())


def test_merge_on_read_uses_single_sort(spark, awkward_dir, tmp_path, plan_of):
    workspace = Workspace(spark, awkward_dir, str(tmp_path))
    table = workspace.table(layouts.DEVICE_HISTORY)
    for _ in range(2):
        table.upsert(device_history(workspace.valid_readings()))
    plan = plan_of(table.read())
    assert extract_shuffles(plan) == [("range", *table.layout.key)]
    assert len(re.findall(r"^\(\d+\) Sort", plan, re.MULTILINE)) == 1


def test_merging_writes_with_stored_rows_uses_single_shuffle(
    spark, awkward_dir, plan_of
):
    workspace = Workspace(spark, awkward_dir)
    readings_df = workspace.valid_readings()
    writes_df = union_writes(
        readings_df, with_submission_time(workspace.read("direct_readings"))
    )
    key = layouts.DEVICE_HISTORY.key
    assert extract_shuffles(
        plan_of(compact_history_writes(writes_df, readings_df, key))
    ) == [("range", *key)]


@pytest.mark.parametrize(
    "name",
    [
        "alert_threshold_sweep",
        "alerts_with_status_asof",
        "detect_sensor_drift",
        "device_status_board",
        "fleet_summary",
        "learned_anomaly_scores",
        "nearest_stations",
        "region_daily_rollup",
        "serve_device_readings",
        "station_map",
    ],
)
def test_jobs_use_equi_joins_without_forced_broadcast(
    spark, awkward_dir, plan_of, name
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(JOBS[name](spark, awkward_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search("Cartesian|NestedLoop|BroadcastExchange", plan)
