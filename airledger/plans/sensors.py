"""Sensor-level jobs: gap filling, stuck value detection, drift, baselines and calibration."""

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import sensors
from airledger.functions.times import DAY
from airledger.models.baselines import compute_sigma_clipped_baselines
from airledger.models.calibration import apply_corrections, fit_corrections
from airledger.models.drift import compute_daily_bias, estimate_drift_rates
from airledger.operators.history import combine_history
from airledger.sources.workspace import Workspace


def fill_hourly_gaps(
    spark: SparkSession, data_dir: str, *, longest_gap_hours: int = 3
) -> DataFrame:
    """Resample each device's PM2.5 to an hourly series, interpolating across short outages.

    Longer outages are not filled. Filled hours are flagged as ``interpolated``.
    """
    return sensors.interpolate_hourly_series(
        Workspace(spark, data_dir).valid_archive(), longest_gap_hours
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, *, min_readings: int = 4
) -> DataFrame:
    """Find stuck sensors: runs of consecutive readings in which all five metrics are unchanged."""
    return sensors.find_stuck_runs(
        Workspace(spark, data_dir).valid_archive(), min_readings
    )


def detect_sensor_drift(
    spark: SparkSession, data_dir: str, *, min_days: int = 3
) -> DataFrame:
    """Estimate the daily change in bias relative to co-located devices, per device and metric.

    Drifting values stay plausible for a long time, so range checks and anomaly scores miss them.
    """
    daily_bias = compute_daily_bias(Workspace(spark, data_dir).valid_archive())
    return estimate_drift_rates(daily_bias, min_days)


def robust_device_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline value and spread per device and metric using sigma clipping.

    Values beyond three standard deviations are removed iteratively until none remain.
    """
    return compute_sigma_clipped_baselines(Workspace(spark, data_dir).valid_archive())


def calibrate_sensors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_pairs: int = 24
) -> DataFrame:
    """Fit and save the gain and intercept that align each PM sensor with co-located sensors.

    Only devices with at least ``min_pairs`` paired hours are fitted. Each fit includes the error
    before and after calibration.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    corrections = fit_corrections(workspace.valid_archive(), min_pairs)
    return workspace.save("corrections", corrections).read()


def calibrated_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_pairs: int = 24
) -> DataFrame:
    """Calibrate the PM sensors and recompute their archived PM2.5 and AQI values.

    All valid readings are returned. Readings from devices without a fit are unchanged and are not
    flagged as ``calibrated``.
    """
    corrections = calibrate_sensors(spark, data_dir, output_dir, min_pairs=min_pairs)
    corrected = apply_corrections(
        Workspace(spark, data_dir).valid_archive(), corrections
    )
    calibration_columns = ["reported_pm25", "pm25", "reported_aqi", "aqi", "calibrated"]
    return corrected.select("device_id", "ts", "location_id", *calibration_columns)


def device_stays(
    spark: SparkSession,
    data_dir: str,
    *,
    max_delay_days: int = 30,
    max_lead_seconds: int = 60
) -> DataFrame:
    """Reconstruct each device's station assignment history from archived and new readings.

    The registry stores only the current station. Messages whose event time lags or leads their
    arrival time by more than the limits use the arrival time instead, and are counted as redated.
    """
    workspace = Workspace(spark, data_dir)
    readings = combine_history(workspace.valid_archive(), workspace.valid_readings())
    return sensors.find_station_assignments(
        readings, max_delay_days * DAY, max_lead_seconds
    )
