"""Detect late readings dropped by the streaming watermark and backfill their sliding windows."""

from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    timestamp_millis,
    to_date,
    unix_seconds,
)

from airledger.functions.times import DAY, MINUTE, period_number
from airledger.operators.aggregates import (
    WINDOW_KEY_COLUMNS,
    aggregate_windows,
    with_minute_batch_id,
    with_windows,
)
from airledger.rules import DEFAULT_WINDOWING, Windowing
from airledger.schemas import AGGREGATE
from airledger.session import materialize
from airledger.sources.tables import Table, collect_distinct_days


def with_watermarks(
    readings: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Add each valid reading's watermark as ``cutoff``, assuming one-minute micro-batches.

    The watermark is the maximum ``ts`` of all earlier batches minus the allowed lateness, and is
    null in the first batch. ``strictest_cutoff`` also includes the reading's own minute, making it
    an upper bound on the watermark under any other batching. Scans ``readings`` twice.
    """
    batched = with_minute_batch_id(readings)
    batches = materialize(
        batched.groupBy("batch_id")
        .agg(expr("max(unix_millis(ts)) AS newest_ms"))
        .withColumn("day", floor(col("batch_id") / (DAY // MINUTE)))
    )
    # Process days in parallel, seeding each with the collected max event time of earlier days.
    daily_max = sorted(batches.groupBy("day").max("newest_ms").collect())
    running_max = accumulate((day_max_ms for _, day_max_ms in daily_max), max)
    entries = ", ".join(
        f"{day}L, {ms}L" for (day, _), ms in zip(daily_max[1:], running_max)
    )
    prior_days_max = expr(f"CAST(map({entries}) AS MAP<BIGINT, BIGINT>)[day]")
    day_window = Window.partitionBy("day").orderBy("batch_id")

    def watermark(frame_end: int) -> Column:
        frame = day_window.rowsBetween(Window.unboundedPreceding, frame_end)
        max_event_ms = greatest(F.max("newest_ms").over(frame), prior_days_max)
        return timestamp_millis(max_event_ms - windowing.lateness_seconds * 1000)

    watermarks = watermark(-1).alias("cutoff"), watermark(0).alias("strictest_cutoff")
    return batched.join(batches.select("batch_id", *watermarks), "batch_id")


def find_late_readings(
    readings: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Return readings with windows ending at or before their ``cutoff``, and count those windows."""
    length = windowing.length_seconds
    step = windowing.step_seconds

    def last_closed_window(ts_col: str) -> Column:
        return floor((unix_seconds(ts_col) - length) / step)

    last_missed_window = least(period_number("ts", step), last_closed_window("cutoff"))
    return (
        readings.filter("cutoff IS NOT NULL")
        .withColumn(
            "lost_windows", (last_missed_window - last_closed_window("ts")).cast("int")
        )
        .filter("lost_windows > 0")
        .select(
            "message_id", "device_id", "location_id", "ts", "cutoff", "lost_windows"
        )
    )


def simulate_streaming_aggregates(
    readings: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Aggregate windows as the streaming job would, excluding late readings from closed windows."""
    on_time = with_windows(readings, windowing).filter(
        "cutoff IS NULL OR window.end > cutoff"
    )
    return aggregate_windows(on_time)


def recompute_incomplete_windows(
    table: Table, readings: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Return corrected aggregates for windows that are undercounted or missing in the table.

    ``live_count`` is the stored count. Only windows that may have dropped a late reading, based on
    its ``strictest_cutoff``, are recomputed, and only their days are read from the table.
    """
    join_keys = ["device_id", "location_id"]
    candidates = materialize(
        with_windows(readings.filter("ts < strictest_cutoff"), windowing)
        .filter("window.end <= strictest_cutoff")
        .select(*join_keys, "window", to_date("window.start").alias("utc_day"))
        .distinct()
    )
    to_period = partial(period_number, seconds=windowing.length_seconds)
    periods = explode(array(to_period("window.start"), to_period("window.end"))).alias(
        "period"
    )
    pruned = readings.withColumn("period", to_period("ts")).join(
        candidates.select(*join_keys, periods), [*join_keys, "period"], "left_semi"
    )
    affected = with_windows(pruned, windowing).join(
        candidates, [*join_keys, "window"], "left_semi"
    )
    stored = table.read(days=collect_distinct_days(candidates))
    return (
        aggregate_windows(affected)
        .join(
            stored.selectExpr(*WINDOW_KEY_COLUMNS, "sample_count AS live_count"),
            WINDOW_KEY_COLUMNS,
            "left",
        )
        .fillna({"live_count": 0})
        .filter("live_count < sample_count")
        .select(*AGGREGATE, "live_count")
    )
