"""Jobs for alert analysis and threshold tuning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import alerting
from airledger.operators.alerts import get_alerting_readings
from airledger.session import materialize
from airledger.sources import layouts
from airledger.sources.ingested import ingested
from airledger.sources.workspace import Workspace


def alert_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    max_gap_seconds: int = 120,
) -> DataFrame:
    """Group each device's consecutive alerts into episodes, one row per episode.

    A normal reading or a gap longer than ``max_gap_seconds`` ends an episode. Each row has the
    time range, highest alert level and peak values.
    """
    history = ingested(spark, data_dir, warehouse_dir, layouts.DEVICE_HISTORY)
    return alerting.find_alert_episodes(history, max_gap_seconds)


def alert_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by the rules that triggered them, per station, day and level.

    Alert records report the AQI even when CO2 or the anomaly score triggered the alert.
    """
    return alerting.count_alert_causes_by_station(
        get_alerting_readings(Workspace(spark, data_dir).readings())
    )


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    aqi_limits: Sequence[int] = (76, 101, 126),
    co2_limits: Sequence[int] = (1000, 1200, 1500),
    score_limits: Sequence[float] = (2.0, 2.5, 3.0),
) -> DataFrame:
    """Backtest every combination of the given warning thresholds against historical readings.

    Returns one row per combination, with alert and device counts and the alerts gained and lost.
    """
    history = ingested(spark, data_dir, warehouse_dir, layouts.DEVICE_HISTORY)
    return alerting.sweep_thresholds(history, aqi_limits, co2_limits, score_limits)


def alerts_with_status_asof(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Add the device status (active, inactive or maintenance) as of each alert's timestamp.

    Uses the latest status requested at or before the alert, falling back to the registry status.
    """
    read_table = Workspace(spark, data_dir).read
    alerts = ingested(spark, data_dir, warehouse_dir, layouts.ALERTS)
    alert_events = materialize(alerts.select("device_id", "ts", "alert_level"))
    return alerting.with_device_status_as_of(
        alert_events, read_table("devices"), read_table("device_changes")
    )
