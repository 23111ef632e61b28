"""Ingestion health metrics: message reconciliation, data quality, latency and device activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, percentile_approx

from airledger.functions.quality import in_range
from airledger.functions.times import HOUR, MINUTE, period_number, period_start
from airledger.operators.messages import IS_READING, parse_messages
from airledger.rules import DEFAULT_RULES, DEFAULT_WINDOWING, INVALID, Rules, Windowing

# Approximate latency quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# HyperLogLog sketches use 2**14 registers, for a standard error of about 0.8%.
_SKETCH_BITS = 14


def reconcile_message_counts(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down each hour's received messages into dropped, invalid, superseded and stored.

    A single aggregation computes the hourly counts and the arrival hour of each key's latest valid
    version, so messages are parsed once and duplicate keys are combined before the shuffle.
    """
    classified = parse_messages(messages).select(
        "message_id",
        "device_id",
        "ts",
        period_start("received_at", HOUR).alias("hour"),
        expr(IS_READING).alias("decoded"),
        (expr(IS_READING) & in_range(rules)).alias("valid"),
    )
    hour_and_key_stats = classified.groupingSets(
        [["hour"], ["device_id", "ts"]], "hour", "device_id", "ts"
    ).agg(
        expr("count(*) AS received"),
        expr("count_if(decoded) AS decoded"),
        expr("count_if(valid) AS valid"),
        expr("max_by(hour, IF(valid, message_id, NULL)) AS winning_hour"),
    )
    counts = ("received", "decoded", "valid")
    return (
        hour_and_key_stats.groupBy(expr("coalesce(hour, winning_hour) AS hour_start"))
        .agg(
            *(
                expr(f"sum({name}) FILTER (WHERE hour IS NOT NULL) AS {name}")
                for name in counts
            ),
            expr("count_if(hour IS NULL) AS stored_messages"),
        )
        .filter("hour_start IS NOT NULL")
        .selectExpr(
            "hour_start",
            "received",
            "received - decoded AS dropped_messages",
            "decoded - valid AS invalid_messages",
            "valid - stored_messages AS superseded_messages",
            "stored_messages",
        )
    )


def compute_daily_quality(
    readings: DataFrame, windowing: Windowing = DEFAULT_WINDOWING
) -> DataFrame:
    """Compute invalid, duplicate, late and future-dated counts and the longest gap per device-day.

    Readings are pre-aggregated by minute to limit skew: a minute has at most 60,000 distinct
    timestamps and a day 1,440 minutes, regardless of device volume. Scans ``readings`` twice.
    """
    group_keys = ["device_id", "utc_day"]
    count_exprs = {
        "reading_count": "count(*)",
        "invalid_count": f"count_if(quality_status = '{INVALID}')",
        "delayed_count": f"count_if(processing_latency_ms > {windowing.lateness_seconds * 1000})",
        "future_count": "count_if(ts > processed_at)",
    }
    per_minute = readings.groupBy(*group_keys, period_number("ts", MINUTE)).agg(
        *(expr(sql).alias(name) for name, sql in count_exprs.items()),
        expr("sort_array(collect_set(unix_millis(ts))) AS times"),
    )
    minute_stats = per_minute.selectExpr(
        *group_keys,
        *count_exprs,
        "size(times) AS instants",
        "array_min(times) AS first_ms",
        "array_max(times) AS last_ms",
        "array_max(transform(times, (ms, place) -> ms - get(times, place - 1))) AS gap_within",
    )
    previous_ms = lag("last_ms").over(
        Window.partitionBy(*group_keys).orderBy("first_ms")
    )
    daily_stats = (
        minute_stats.withColumn("gap_before", col("first_ms") - previous_ms)
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            expr("sum(reading_count - instants) AS repeat_count"),
            expr("max(greatest(gap_within, gap_before)) AS longest_gap_ms"),
        )
    )
    location_counts = readings.groupBy(*group_keys).agg(
        expr("count(DISTINCT location_id) AS location_count")
    )
    return daily_stats.join(location_counts, group_keys).select(
        *group_keys,
        "reading_count",
        "invalid_count",
        "repeat_count",
        "delayed_count",
        "future_count",
        "location_count",
        "longest_gap_ms",
    )


def compute_hourly_latency(readings: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency and the maximum latency per arrival hour."""
    quantiles = percentile_approx(
        "processing_latency_ms", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY
    )
    return (
        readings.groupBy(period_start("processed_at", HOUR).alias("hour_start"))
        .agg(
            expr("count(*) AS reading_count"),
            quantiles.alias("quantiles"),
            expr("max(processing_latency_ms) AS max_latency_ms"),
        )
        .selectExpr(
            "hour_start",
            "reading_count",
            "quantiles[0] AS p50_ms",
            "quantiles[1] AS p95_ms",
            "quantiles[2] AS p99_ms",
            "max_latency_ms",
        )
    )


def compute_hourly_activity(readings: DataFrame) -> DataFrame:
    """Compute hourly reading counts and HyperLogLog sketches of device and station IDs."""
    # Sketches ignore the empty string, which is a valid ID. The prefix ensures it is counted.
    return readings.groupBy(period_start("ts", HOUR).alias("hour_start")).agg(
        expr("count(*) AS reading_count"),
        expr(f"hll_sketch_agg('#' || device_id, {_SKETCH_BITS}) AS devices"),
        expr(f"hll_sketch_agg('#' || location_id, {_SKETCH_BITS}) AS locations"),
    )


def roll_up_activity(hourly: DataFrame) -> DataFrame:
    """Roll up readings and approximate distinct devices and stations by hour, day and week."""
    periods = ", ".join(
        f"struct('{grain}' AS grain, date_trunc('{grain}', hour_start) AS period_start)"
        for grain in ("HOUR", "DAY", "WEEK")
    )
    return (
        hourly.selectExpr("*", f"inline(array({periods}))")
        .groupBy("grain", "period_start")
        .agg(
            expr("sum(reading_count) AS reading_count"),
            expr("hll_sketch_estimate(hll_union_agg(devices)) AS device_estimate"),
            expr("hll_sketch_estimate(hll_union_agg(locations)) AS location_estimate"),
        )
    )
