"""Per-sensor time series and fault detection. All functions expect validated readings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lead, lit, struct, when

from airledger.functions.times import HOUR, duration, period_number
from airledger.operators.runs import compute_device_runs
from airledger.schemas import MEASURES

STATION_HOUR_KEYS = ["location_id", "hour"]


def compute_device_hourly_means(
    readings: DataFrame, signals: Iterable[str]
) -> DataFrame:
    """Average each signal by device, station and ``hour`` (hours since the Unix epoch)."""
    return (
        readings.filter("location_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("location_id", period_number("ts", HOUR).alias("hour"), "device_id")
        .agg(*(avg(signal).alias(signal) for signal in signals))
    )


def interpolate_hourly_series(readings: DataFrame, max_gap_hours: int) -> DataFrame:
    """Compute hourly mean PM2.5 per device, linearly interpolating gaps up to ``max_gap_hours``."""
    hourly = readings.groupBy("device_id", period_number("ts", HOUR).alias("hour")).agg(
        expr("avg(pm25) AS pm25")
    )
    window = Window.partitionBy("device_id").orderBy("hour")
    next_row = lead(struct("hour", "pm25")).over(window)
    steps = f"sequence(0, IF(missing <= {max_gap_hours:d}, missing, 0))"
    return (
        hourly.withColumn("next", next_row)
        .withColumn("missing", expr("next.hour - hour - 1"))
        .withColumn("step", explode(expr(steps)))
        .selectExpr(
            "device_id",
            f"timestamp_seconds((hour + step) * {HOUR}) AS hour_start",
            "IF(step = 0, pm25, pm25 + (next.pm25 - pm25) * step / (missing + 1)) AS pm25",
            "step > 0 AS interpolated",
        )
    )


def find_stuck_runs(readings: DataFrame, min_readings: int) -> DataFrame:
    """Find runs of at least ``min_readings`` in which a device repeats all five measures."""
    runs = compute_device_runs(
        readings,
        state=struct(*MEASURES),
        totals={"reading_count": (F.sum, lit(1))},
        keep=col("reading_count") >= min_readings,
        slice_seconds=4 * HOUR,
    )
    return runs.select(
        "device_id", "started_at", "ended_at", "reading_count", "state.*"
    )


def find_station_assignments(
    readings: DataFrame, max_delay_seconds: int, max_lead_seconds: int
) -> DataFrame:
    """Group each device's consecutive readings at the same station into assignment periods.

    If event time lags or leads arrival time by more than the limits, the reading is assumed to
    have clock skew. It uses its arrival time instead and is counted in ``redated_count``.
    """
    delay = expr("processed_at - ts")
    has_clock_skew = ~delay.between(
        -duration(max_lead_seconds), duration(max_delay_seconds)
    )
    corrections = {
        "ts": when(has_clock_skew, col("processed_at")).otherwise(col("ts")),
        "redated": when(has_clock_skew, 1).otherwise(0),
    }
    totals = {
        "reading_count": (F.sum, lit(1)),
        "redated_count": (F.sum, col("redated")),
    }
    runs = compute_device_runs(
        readings.filter("location_id IS NOT NULL").withColumns(corrections),
        state=col("location_id"),
        totals=totals,
        keep=lit(True),
        slice_seconds=HOUR,
    )
    return runs.selectExpr(
        "device_id", "state AS location_id", "started_at", "ended_at", *totals
    )
