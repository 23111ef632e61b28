"""Per-device sliding window aggregates and ingest batch metrics."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    concat,
    count_if,
    desc,
    expr,
    struct,
    window,
)

from airledger.functions.quality import is_alerting
from airledger.functions.times import (
    HOUR,
    MINUTE,
    duration,
    period_number,
    period_start,
)
from airledger.rules import DEFAULT_WINDOWING, INVALID, Windowing
from airledger.schemas import SIGNAL_MEANS, SIGNALS, WINDOW_STATS

WINDOW_KEY_COLUMNS = ["device_id", "location_id", "window_start"]


def signal_agg_exprs() -> list[Column]:
    """Return aggregate expressions for the unrounded mean of each signal and the maximum AQI."""
    mean_exprs = [expr(f"avg({signal}) AS avg_{signal}") for signal in SIGNALS]
    return [*mean_exprs, expr("max(aqi) AS max_aqi")]


def with_windows(
    readings: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Expand each reading into one row per half-open ``window`` that contains its ``ts``."""
    length = f"{windowing.length_seconds} seconds"
    slide = f"{windowing.step_seconds} seconds"
    return readings.select("*", window("ts", length, slide))


def is_future_dated(max_lead_seconds: int) -> Column:
    """Check whether event time is ahead of processing time by more than the allowed clock skew."""
    return expr("ts - processed_at") > duration(max_lead_seconds)


def aggregate_windows(windowed: DataFrame) -> DataFrame:
    """Aggregate by device, station and window. ``utc_day`` is the window's start date."""
    return _aggregate_by_window(
        windowed, [expr("count(*) AS sample_count"), *signal_agg_exprs()]
    )


def rolling_aggregates(
    readings: DataFrame, windowing: Windowing = DEFAULT_WINDOWING, by_hour: bool = False
) -> DataFrame:
    """Compute the count, means and maximum AQI per non-empty sliding window of a batch DataFrame.

    Readings are pre-aggregated into panes aligned with window boundaries, and only the panes are
    expanded into windows. With ``by_hour``, the input is partitioned by device and hour, so panes
    are combined into windows map-side before the shuffle. This uses far less disk, but the
    different summation order can change the least significant bits of a mean.
    """
    pane_start = period_start(
        "ts", math.gcd(windowing.length_seconds, windowing.step_seconds)
    )
    group_keys = ["device_id", "location_id"]
    if by_hour:
        group_keys.append("hour")
        readings = readings.withColumn("hour", period_number("ts", HOUR)).hint(
            "rebalance", *group_keys
        )
    panes = readings.groupBy(*group_keys, pane_start.alias("ts")).agg(
        expr("count(*) AS samples"),
        expr("max(aqi) AS peak"),
        *(F.sum(signal).alias(signal) for signal in SIGNALS),
    )
    mean_exprs = [f"sum({signal}) / sum(samples) AS avg_{signal}" for signal in SIGNALS]
    agg_exprs = ["sum(samples) AS sample_count", *mean_exprs, "max(peak) AS max_aqi"]
    return _aggregate_by_window(
        with_windows(panes, windowing), [expr(sql) for sql in agg_exprs]
    )


def merge_partial_aggregates(
    windows: DataFrame, stored_windows: DataFrame
) -> DataFrame:
    """Merge window aggregates from one ``writer`` with the partials stored by other writers."""
    own_partial = array(struct("writer", *WINDOW_STATS))
    stored_partials = stored_windows.select(
        *WINDOW_KEY_COLUMNS, coalesce("shares", own_partial).alias("earlier")
    )
    other_partials = expr(
        "filter(coalesce(earlier, array()), share -> NOT share.writer <=> writer)"
    )

    def weighted_sum(term: str) -> Column:
        return expr(
            f"aggregate(shares, 0D, (sum, share) -> sum + share.sample_count * {term})"
        )

    merged_columns = {
        mean: weighted_sum(f"share.{mean}") / weighted_sum("1") for mean in SIGNAL_MEANS
    } | {
        "sample_count": weighted_sum("1").cast("bigint"),
        "max_aqi": array_max("shares.max_aqi"),
        "shares": expr("IF(size(shares) > 1, shares, NULL)"),
    }
    joined = windows.join(stored_partials, WINDOW_KEY_COLUMNS, "left").withColumn(
        "shares", concat(other_partials, own_partial)
    )
    return joined.withColumns(merged_columns).drop("earlier")


def with_minute_batch_id(readings: DataFrame) -> DataFrame:
    """Add ``batch_id``, the processing time in whole minutes since the Unix epoch."""
    return readings.withColumn("batch_id", period_number("processed_at", MINUTE))


def compute_batch_metrics(readings: DataFrame) -> DataFrame:
    """Compute record, reject and alert counts and latency per batch, including invalid readings."""
    return readings.groupBy("batch_id").agg(
        expr("max(processed_at) AS updated_at"),
        expr("count(*) AS records_processed"),
        expr(f"count_if(quality_status = '{INVALID}') AS invalid_records"),
        count_if(is_alerting()).alias("alerts_generated"),
        expr("avg(processing_latency_ms) AS avg_latency_ms"),
        expr("max(processing_latency_ms) AS max_latency_ms"),
    )


def merge_batch_metrics(metrics: DataFrame, stored_metrics: DataFrame) -> DataFrame:
    """Merge each batch's metrics with the stored metrics for the same ``batch_id``."""
    matched_metrics = stored_metrics.join(metrics, "batch_id", "left_semi").select(
        *metrics.columns
    )
    count_columns = ("records_processed", "invalid_records", "alerts_generated")
    mean_latency = "sum(avg_latency_ms * records_processed) / sum(records_processed)"
    return (
        metrics.union(matched_metrics)
        .groupBy("batch_id")
        .agg(
            expr("max(updated_at) AS updated_at"),
            *(F.sum(name).alias(name) for name in count_columns),
            expr(f"{mean_latency} AS avg_latency_ms"),
            expr("max(max_latency_ms) AS max_latency_ms"),
        )
    )


def current_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest batch's metrics, or an empty DataFrame if there are no batches yet."""
    return metrics.orderBy(desc("batch_id")).limit(1)


def _aggregate_by_window(windowed: DataFrame, agg_exprs: list[Column]) -> DataFrame:
    return (
        windowed.groupBy("device_id", "location_id", "window")
        .agg(*agg_exprs)
        .selectExpr(
            "device_id",
            "location_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "to_date(window.start) AS utc_day",
            *WINDOW_STATS,
        )
    )
