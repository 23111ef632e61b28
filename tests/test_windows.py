"""Check non-default window configurations against independently computed counts."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from airledger.analytics.lateness import (
    find_late_readings,
    simulate_streaming_aggregates,
    with_watermarks,
)
from airledger.plans.readings import rolling_aggregates
from airledger.rules import Windowing
from airledger.sources.workspace import Workspace
from tests.builders import (
    MIDNIGHT_OFFSET_SECONDS,
    make_message,
    assign_ids,
    write_tables,
)
from tests.compare import collect_records, run_sql, values


@pytest.mark.parametrize(("length", "step"), [(45, 20), (300, 300)])
def test_reading_is_counted_in_every_containing_window(
    spark, awkward_dir, length, step
):
    expected = Counter()
    for row in collect_records(run_sql(awkward_dir, "stream_device_history")):
        ts = row["ts"].timestamp()
        start = ts // step * step
        while ts < start + length:
            expected[row["device_id"], row["location_id"], start] += 1
            start -= step
    windows_df = rolling_aggregates(
        spark, awkward_dir, length_seconds=length, step_seconds=step
    )
    assert expected == {
        (row["device_id"], row["location_id"], row["window_start"].timestamp()): row[
            "sample_count"
        ]
        for row in collect_records(windows_df)
    }


def test_window_spanning_midnight_is_assigned_to_start_day(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        sensor_messages=assign_ids([make_message(MIDNIGHT_OFFSET_SECONDS + 5)]),
    )
    days = [day.day for day in values(rolling_aggregates(spark, data_dir), "utc_day")]
    assert days == [10] * 5 + [11]


def test_lost_windows_match_samples_dropped_by_watermark(spark, awkward_dir):
    windowing = Windowing(length_seconds=45, step_seconds=20, lateness_seconds=30)
    readings_df = with_watermarks(
        Workspace(spark, awkward_dir).valid_readings(), windowing
    )
    no_watermark_df = readings_df.withColumn("cutoff", lit(None).cast("timestamp"))
    streaming_count, total_count = (
        sum(values(simulate_streaming_aggregates(df, windowing), "sample_count"))
        for df in (readings_df, no_watermark_df)
    )
    assert (
        0
        < total_count - streaming_count
        == sum(values(find_late_readings(readings_df, windowing), "lost_windows"))
    )


@pytest.mark.parametrize("shape", [(60, 0), (10, 60), (60, 10, -1)])
def test_rejects_invalid_window_configuration(shape):
    with pytest.raises(ValueError):
        Windowing(*shape)
