"""Alert analytics: episodes, causes, threshold sweeps and point-in-time device status."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct

from airledger.functions.quality import alert_cause, is_alerting
from airledger.functions.times import HOUR, MINUTE, period_number
from airledger.operators.keyed import last_per_key
from airledger.operators.ordering import with_running_aggregates
from airledger.operators.runs import compute_device_runs
from airledger.registry import changes
from airledger.registry.devices import STATUSES
from airledger.rules import CRITICAL, DEFAULT_RULES, WARNING, Rules


def find_alert_episodes(history: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Sessionize each device's alerts into episodes that end at a normal reading or a long gap."""
    runs = compute_device_runs(
        history,
        state=is_alerting(),
        totals={
            "opening": (F.min, struct("ts", "location_id")),
            "reading_count": (F.sum, lit(1)),
            "critical": (F.max, col("alert_level") == CRITICAL),
            "peak_aqi": (F.max, col("aqi")),
            "peak_co2": (F.max, col("co2")),
        },
        keep=col("state"),
        slice_seconds=15 * MINUTE,
        max_gap_seconds=max_gap_seconds,
    )
    return runs.selectExpr(
        "device_id",
        "started_at",
        "ended_at",
        "opening.location_id",
        "reading_count",
        f"IF(critical, '{CRITICAL}', '{WARNING}') AS worst_level",
        "peak_aqi",
        "peak_co2",
    )


def count_alert_causes_by_station(
    alerts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count alerting readings by station, day, alert level and triggering rules."""
    return alerts.groupBy(
        "location_id", "utc_day", "alert_level", alert_cause(rules).alias("cause")
    ).agg(
        expr("count(*) AS alert_count"),
        expr("count(DISTINCT device_id) AS device_count"),
    )


def sweep_thresholds(
    history: DataFrame,
    aqi_limits: Sequence[int],
    co2_limits: Sequence[int],
    score_limits: Sequence[float],
) -> DataFrame:
    """Count alerts for each combination of warning thresholds and compare with the stored levels.

    Only the highest threshold a value reaches matters. Readings are pre-aggregated into those
    buckets, so each combination is evaluated on a few rows per device instead of every reading.
    """

    def threshold_bucket(column: str, limits: Sequence[float]) -> Column:
        cases = (
            f"WHEN {column} >= {limit}D THEN {limit}D" for limit in sorted(limits)[::-1]
        )
        return expr(f"CASE {' '.join(cases)} END AS {column}")

    bucket_counts = history.groupBy(
        "device_id",
        is_alerting().alias("alerted"),
        threshold_bucket("aqi", aqi_limits),
        threshold_bucket("co2", co2_limits),
        threshold_bucket("anomaly_score", score_limits),
    ).agg(expr("count(*) AS readings"))
    # A zero-count placeholder row keeps every combination in the result when history is empty.
    placeholder = history.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "id AS readings"
    )
    combinations = ", ".join(
        f"struct({aqi:d} AS aqi_limit, {co2:d} AS co2_limit, {score}D AS score_limit)"
        for aqi, co2, score in sorted(
            set(product(aqi_limits, co2_limits, score_limits))
        )
    )
    is_alert = (
        "(aqi >= aqi_limit OR co2 >= co2_limit OR anomaly_score >= score_limit) IS TRUE"
    )
    return (
        bucket_counts.unionByName(placeholder, allowMissingColumns=True)
        .selectExpr("*", f"inline(array({combinations}))")
        .withColumn("alerts", expr(is_alert))
        .groupBy("aqi_limit", "co2_limit", "score_limit")
        .agg(
            expr("sum(IF(alerts, readings, 0)) AS alert_count"),
            expr("count(DISTINCT IF(alerts, device_id, NULL)) AS device_count"),
            expr("sum(IF(alerts AND NOT alerted, readings, 0)) AS added"),
            expr("sum(IF(alerted AND NOT alerts, readings, 0)) AS removed"),
        )
    )


def with_device_status_as_of(
    alerts: DataFrame, devices: DataFrame, device_changes: DataFrame
) -> DataFrame:
    """Add ``device_status`` and ``status_since`` from the latest update at or before each alert.

    This as-of join unions alerts with status updates and forward-fills the status per device,
    which avoids joining each alert to all of its device's updates. Scans ``alerts`` twice.
    """
    sets_status = changes.is_operation(changes.UPDATE) & changes.sets_field("status")
    status_updates = device_changes.filter(sets_status & col("status").isin(STATUSES))
    valid_updates = status_updates.join(devices, "device_id", "left_semi")
    deduped = last_per_key(
        valid_updates, ["device_id", "changed_at"], ["change_id"]
    ).selectExpr(
        "device_id", "changed_at AS ts", "struct(changed_at, status) AS setting"
    )
    timeline = with_running_aggregates(
        alerts.unionByName(deduped, allowMissingColumns=True),
        key=["device_id"],
        order=["ts", isnull("setting")],
        slice_no=period_number("ts", HOUR),
        totals={"in_force": (F.max, col("setting"))},
    )
    return (
        timeline.filter("setting IS NULL")
        .join(devices.select("device_id", "status"), "device_id", "left")
        .selectExpr(
            *alerts.columns,
            "coalesce(in_force.status, status) AS device_status",
            "in_force.changed_at AS status_since",
        )
    )
