"""Jobs that train a model, save it to the output directory, and apply it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.analytics.stations import compute_hourly_means
from airledger.functions.times import timestamp_literal
from airledger.models import anomaly, forecast, profiles, scenarios
from airledger.operators.history import device_history
from airledger.plans.defaults import FORECAST_START, SPLIT_TIME
from airledger.schemas import SIGNALS
from airledger.session import run_concurrently, materialize
from airledger.sources.workspace import Workspace


def learned_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_readings: int = 30,
) -> DataFrame:
    """Score streamed readings against per-device baselines fitted on the archive.

    Devices with fewer than ``min_readings`` archived readings fall back to the fleet-wide model.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    fitted = anomaly.fit_models(workspace.valid_archive(), min_readings)
    models = workspace.save("anomaly_models", fitted).read()
    scored = anomaly.score_readings(device_history(workspace.valid_readings()), models)
    return scored.select(
        "device_id", "ts", "anomaly_score", "model_scope", "learned_score"
    )


def classify_scenarios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_until: datetime = SPLIT_TIME,
) -> DataFrame:
    """Train on labelled messages to classify readings as normal, spike, drift or sensor fault.

    Returns a prediction for every reading received at or after ``train_until``, and saves recall
    for the labelled subset. The model is saved in the newest directory under ``scenario_model``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    readings = materialize(
        workspace.readings().select("message_id", "device_id", "processed_at", *SIGNALS)
    )
    labels = scenarios.get_unanimous_labels(workspace.read("message_labels"))
    is_held_out = col("processed_at") >= timestamp_literal(train_until)
    model = scenarios.train(readings.filter(~is_held_out).join(labels, "message_id"))
    held_out = readings.filter(is_held_out).join(labels, "message_id", "left")
    predictions = scenarios.predict(held_out, model)

    def save_model() -> None:
        if model is not None:
            model.save(workspace.new_folder("scenario_model"))

    recall = scenarios.recall_by_scenario(predictions)
    run_concurrently(
        spark, save_model, lambda: workspace.save("scenario_recall", recall)
    )
    return predictions.select(
        "message_id", "device_id", "actual_scenario", "predicted_scenario"
    )


def forecast_station_pm25(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_until: datetime = FORECAST_START,
) -> DataFrame:
    """Forecast each station's PM2.5 one hour ahead, starting at ``train_until``.

    Saves the forecast error alongside that of a persistence baseline (the previous hour's value).
    """
    workspace = Workspace(spark, data_dir, output_dir)
    pairs = materialize(
        forecast.pair_consecutive_hours(compute_hourly_means(workspace.valid_archive()))
    )
    is_held_out = col("hour_start") >= timestamp_literal(train_until)
    model = workspace.save(
        "forecast_model", forecast.fit_steps(pairs.filter(~is_held_out))
    ).read()
    forecasts = forecast.with_forecasts(pairs.filter(is_held_out), model)
    workspace.save("forecast_errors", forecast.forecast_errors(forecasts))
    return forecasts


def cluster_station_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    groups: int = 4,
) -> DataFrame:
    """Cluster stations by the shape of their daily particulate profile and save the centroids."""
    workspace = Workspace(spark, data_dir, output_dir)
    daily_profiles = materialize(
        profiles.compute_daily_profiles(compute_hourly_means(workspace.valid_archive()))
    )
    clustered = profiles.cluster_profiles(daily_profiles, groups)
    workspace.save(
        "profile_centres", clustered.select("cluster_no", "centre").distinct()
    )
    return clustered.select("location_id", "profile", "cluster_no", "centre_distance")
