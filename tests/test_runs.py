"""Test detection of runs of identical readings across range partitions."""

from itertools import groupby
from random import Random

import pytest

from airledger.analytics.sensors import find_stuck_runs
from airledger.schemas import RAW_READING
from tests.builders import make_archive_row, make_df
from tests.compare import values


@pytest.mark.parametrize("min_readings", [1, 2, 4])
def test_stuck_runs_are_complete_and_preserve_partition_count(spark, min_readings):
    rng = Random(3)
    readings = [
        make_archive_row(1800 * step, device_id, pm25=rng.choice([1, 1, 2]))
        for device_id, count in [("dense", 300), ("sparse", 60)]
        for step in sorted(rng.sample(range(400), count))
    ]
    consecutive_groups = groupby(readings, lambda row: (row["device_id"], row["pm25"]))
    expected = [
        (run[0]["device_id"], run[0]["ts"], run[-1]["ts"], len(run))
        for run in (list(rows) for _, rows in consecutive_groups)
        if len(run) >= min_readings
    ]
    runs_df = find_stuck_runs(make_df(spark, RAW_READING, readings), min_readings)
    assert (
        values(runs_df, "device_id", "started_at", "ended_at", "reading_count")
        == expected
    )
    assert runs_df.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
