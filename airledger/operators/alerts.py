"""Stored alert records, live alert notices and cross-device alert confirmation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnull, lit

from airledger.functions.quality import is_alerting
from airledger.functions.times import duration, period_number
from airledger.operators.history import device_history
from airledger.operators.joins import skew_aware_join
from airledger.operators.keyed import top_n_per_key
from airledger.rules import CRITICAL, DEFAULT_RULES, Rules
from airledger.schemas import ALERT, NOTICE

# SQL expressions for alert labels and messages. They cite AQI even if another rule triggered.
_LABELS = {"alert_type": "'AIR_QUALITY'", "metric": "'AQI'"}
_NOTICE_TEXT = "'Air quality ' || alert_level || ': AQI ' || aqi"
_ALERT_TEXT = f"{_NOTICE_TEXT} || ', CO2 ' || co2 || ' ppm'"

LIVE, STORED = "LIVE", "STORED"


def get_alerting_readings(readings: DataFrame) -> DataFrame:
    """Return each reading's latest alerting version. Non-alerting corrections do not retract it."""
    return device_history(readings.filter(is_alerting()))


def alert_records(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one alert per device and timestamp with a warning or critical reading."""
    threshold = (
        f"IF(alert_level = '{CRITICAL}', {rules.critical_aqi}D, {rules.warning_aqi}D)"
    )
    derived_exprs = {
        "message": _ALERT_TEXT,
        "metric_value": "double(aqi)",
        "threshold": threshold,
    }
    return (
        get_alerting_readings(readings)
        .withColumns(
            {name: expr(sql) for name, sql in (_LABELS | derived_exprs).items()}
        )
        .selectExpr(*ALERT, "message_id", "processed_at")
    )


def build_live_alerts(feed_events: DataFrame) -> DataFrame:
    """Build a live notice for each change feed event at warning or critical level."""
    alerting = feed_events.filter(is_alerting())
    return alerting.withColumn("message", expr(_NOTICE_TEXT)).select(*NOTICE)


def get_recent_alerts(
    stored_alerts: DataFrame, notices: DataFrame, limit: int
) -> DataFrame:
    """Return up to ``limit`` rows per device: live notices, then stored alerts, each newest first.

    Notices are aligned to the alert schema, with missing numeric columns defaulting to zero.
    """
    defaults = _LABELS | dict.fromkeys(
        ("metric_value", "threshold", "anomaly_score"), "0D"
    )
    live_alerts = notices.withColumns(
        {name: expr(sql) for name, sql in defaults.items()}
    )
    all_alerts = live_alerts.withColumn("origin", lit(LIVE)).unionByName(
        stored_alerts.select(*live_alerts.columns).withColumn("origin", lit(STORED))
    )
    return top_n_per_key(
        all_alerts, ["device_id"], [col("origin") != LIVE, desc("ts")], limit
    )


def confirmed_alerts(alerts: DataFrame, within_seconds: int) -> DataFrame:
    """Return alerts where another device at the same station alerted within ``within_seconds``.

    To avoid a pairwise self-join, alerts are bucketed into periods of that length. Two devices in
    one period confirm all of its alerts. A single-device period needs only two lookups: the last
    alert from any other device in the previous period, and the first in the next period.
    The alerts are scanned three times, so cache them if they are expensive to compute.
    """
    join_keys = ["location_id", "period"]
    bucketed = alerts.withColumn("period", period_number("ts", within_seconds))
    device_spans = bucketed.groupBy(*join_keys, "device_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    single_device_periods = (
        device_spans.groupBy(*join_keys)
        .agg(count("*").alias("devices"), F.min("device_id").alias("lone_device"))
        .filter("devices = 1")
    )
    adjacent_spans = device_spans.withColumn(
        "step", expr("explode(array(-1, 0, 1))")
    ).withColumn("period", expr("period + step"))
    nearest_peer_alerts = (
        skew_aware_join(adjacent_spans, single_device_periods, join_keys)
        .groupBy(*join_keys, "lone_device")
        .agg(
            expr(
                "max(last_ts) FILTER (WHERE step = 1 AND device_id != lone_device) AS earlier"
            ),
            expr(
                "min(first_ts) FILTER (WHERE step = -1 AND device_id != lone_device) AS later"
            ),
        )
    )
    has_peer_alert = expr("least(ts - earlier, later - ts)") <= duration(within_seconds)
    confirmed = skew_aware_join(
        bucketed, nearest_peer_alerts, join_keys, "left"
    ).filter(isnull("lone_device") | has_peer_alert)
    return confirmed.select(*alerts.columns)
