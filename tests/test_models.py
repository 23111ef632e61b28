"""Validate fitted models against reference implementations and predictions on held-out data."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from airledger.models import scenarios
from airledger.models.baselines import compute_sigma_clipped_baselines
from airledger.models.profiles import cluster_profiles
from airledger.plans import learning
from airledger.plans.defaults import FORECAST_START, SPLIT_TIME
from airledger.plans.sensors import (
    calibrate_sensors,
    detect_sensor_drift,
    robust_device_baselines,
)
from airledger.schemas import MEASURES, SIGNALS
from airledger.sources.workspace import Workspace
from tests.builders import (
    MIDNIGHT_OFFSET_SECONDS,
    make_archive_row,
    make_message,
    assign_ids,
    read_table,
    write_tables,
)
from tests.compare import assert_same_rows, collect_records, run_sql, values


def load_measures_by_device(data_dir):
    rows_by_device = defaultdict(list)
    for row in collect_records(run_sql(data_dir, "valid_archive")):
        rows_by_device[row["device_id"]].append([row[name] for name in MEASURES])
    return {device_id: np.array(matrix) for device_id, matrix in rows_by_device.items()}


def compute_clipped_stats(series):
    inliers, iterations = series, 0
    while (outliers := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9).any():
        inliers = inliers[~outliers]
        iterations = iterations + 1
    counts = {
        "kept_count": len(inliers),
        "removed_count": len(series) - len(inliers),
        "rounds": iterations,
    }
    return {"centre": float(inliers.mean()), "spread": float(inliers.std())} | counts


@pytest.mark.parametrize("fleet", ["sample_dir", "awkward_dir"])
def test_baselines_match_numpy_sigma_clipping(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    measures_by_device = load_measures_by_device(data_dir)
    assert (
        min(map(len, measures_by_device.values()))
        < 200
        < max(map(len, measures_by_device.values()))
    )
    expected = [
        {"device_id": device_id, "signal_name": name} | compute_clipped_stats(series)
        for device_id, matrix in measures_by_device.items()
        for name, series in zip(MEASURES, matrix.T)
    ]
    archive_df = Workspace(spark, data_dir).valid_archive()
    assert_same_rows(
        compute_sigma_clipped_baselines(archive_df), expected, tolerance=1e-6
    )


def test_sigma_clipping_iterates_until_convergence(spark, tmp_path):
    levels = [500.1] * 30 + [501, 520, 900, 9000, 99999]
    rows = [make_archive_row(ts, co2=level) for ts, level in enumerate(levels)] + [
        make_archive_row(0, "once")
    ]
    baselines_df = robust_device_baselines(
        spark, write_tables(tmp_path, archived_readings=rows)
    )
    columns = ("centre", "spread", "kept_count", "removed_count", "rounds")
    assert values(baselines_df.filter("signal_name = 'co2'"), *columns) == [
        (420, 0, 1, 0, 0),
        pytest.approx((500.1, 0, 30, 4, 4), abs=1e-9),
    ]


@pytest.mark.parametrize("n_days", [100, 101, 365])
def test_detects_drift_without_python_udfs_for_any_series_length(
    spark, tmp_path, capsys, n_days
):
    rows = [
        make_archive_row(86400 * day, "ageing", pm25=day / 4) for day in range(n_days)
    ]
    rows += [make_archive_row(86400 * day, "steady") for day in range(n_days)]
    drift_df = detect_sensor_drift(
        spark, write_tables(tmp_path, archived_readings=rows)
    )
    assert values(drift_df.filter("signal_name = 'pm25'"), "drift_per_day") == [
        -0.25,
        0.25,
    ]
    drift_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_drift_matches_median_pairwise_slope_for_long_series_with_ties(spark, tmp_path):
    days = [day for day in range(700) if day % 7]
    rows = [
        make_archive_row(86400 * day, "ageing", pm25=day // 9 + day * day % 5)
        for day in days
    ]
    rows += [make_archive_row(86400 * day, "steady") for day in days]
    rows += [
        make_archive_row(86400 * day, "visitor", co2=420 + day) for day in days[:4]
    ]
    data_dir = write_tables(tmp_path, archived_readings=rows)
    assert_same_rows(
        detect_sensor_drift(spark, data_dir), run_sql(data_dir, "detect_sensor_drift")
    )


@pytest.mark.parametrize(("gain", "intercept"), [(1, 0), (1, 7.3), (0, 55.5), (0.5, 2)])
def test_calibration_fits_linear_data_with_zero_residual(
    spark, tmp_path, gain, intercept
):
    pm25_by_ts = {3600 * hour: 3.3 + 1.7 * hour for hour in range(24)}
    rows = [make_archive_row(ts, "d1", pm25=x) for ts, x in pm25_by_ts.items()]
    rows += [
        make_archive_row(ts, "d2", pm25=gain * x + intercept)
        for ts, x in pm25_by_ts.items()
    ]
    calibration_df = calibrate_sensors(
        spark, write_tables(tmp_path, archived_readings=rows)
    )
    fitted = values(
        calibration_df.filter("device_id = 'd1'"), "gain", "intercept", "rmse_after"
    )
    assert fitted == [pytest.approx((gain, intercept, 0), abs=1e-6)]


@pytest.mark.parametrize("fleet", ["sample_dir", "awkward_dir"])
def test_learned_scores_are_mahalanobis_distances(spark, request, fleet):
    def fit(matrix):
        return matrix.mean(axis=0), np.linalg.inv(
            np.cov(matrix.T, bias=True) + 0.01 * np.eye(5)
        )

    data_dir = request.getfixturevalue(fleet)
    measures_by_device = load_measures_by_device(data_dir)
    device_models = {
        device_id: fit(matrix)
        for device_id, matrix in measures_by_device.items()
        if len(matrix) >= 30
    }
    fleet_model = fit(np.vstack(list(measures_by_device.values())))

    def score_row(row):
        mean, precision = device_models.get(row["device_id"], fleet_model)
        offset = np.array([row[name] for name in MEASURES]) - mean
        return {name: row[name] for name in ("device_id", "ts", "anomaly_score")} | {
            "model_scope": "DEVICE" if row["device_id"] in device_models else "FLEET",
            "learned_score": float(np.sqrt(offset @ precision @ offset)),
        }

    expected = list(
        map(score_row, collect_records(run_sql(data_dir, "stream_device_history")))
    )
    assert set(values(expected, "model_scope")) == {"DEVICE", "FLEET"}
    assert_same_rows(learning.learned_anomaly_scores(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("fleet", "floor"), [("sample_dir", 0.5), ("large_sample_dir", 0.7)]
)
def test_classifier_meets_minimum_macro_recall_on_held_out_messages(
    spark, request, tmp_path, fleet, floor
):
    data_dir = request.getfixturevalue(fleet)
    predictions = collect_records(
        learning.classify_scenarios(spark, data_dir, str(tmp_path))
    )
    held_out_query = (
        f"SELECT message_id FROM result WHERE processed_at >= '{SPLIT_TIME}'"
    )
    expected_ids = values(
        run_sql(data_dir, "enrich_readings", held_out_query), "message_id"
    )
    assert values(predictions, "message_id") == expected_ids
    assert set(values(predictions, "predicted_scenario")) == set(scenarios.SCENARIOS)

    correct_by_scenario = defaultdict(list)
    for row in predictions:
        correct_by_scenario[row["actual_scenario"]].append(
            row["predicted_scenario"] == row["actual_scenario"]
        )
    recall = {
        scenario: np.mean(correct_by_scenario[scenario])
        for scenario in scenarios.SCENARIOS
    }
    assert np.mean(list(recall.values())) >= floor
    reported_recall = values(
        spark.read.parquet(str(tmp_path / "scenario_recall")), "scenario", "recall"
    )
    assert dict(reported_recall) == pytest.approx(recall)


def test_predictions_are_reproducible_without_held_out_labels(
    spark, sample_dir, tmp_path
):
    output_dir = tmp_path / "out"
    predictions_df = learning.classify_scenarios(spark, sample_dir, str(output_dir))
    original_predictions = dict(
        values(predictions_df, "message_id", "predicted_scenario")
    )
    labels = read_table(sample_dir, "message_labels")
    reordered_dir = write_tables(
        tmp_path / "in",
        sensor_messages=read_table(sample_dir, "sensor_messages")[::-1],
        message_labels=[
            row for row in labels if row["message_id"] not in original_predictions
        ],
    )
    retrained_df = learning.classify_scenarios(spark, reordered_dir)
    assert (
        dict(values(retrained_df, "message_id", "predicted_scenario"))
        == original_predictions
    )

    workspace = Workspace(spark, sample_dir, str(output_dir))
    saved_model = RandomForestClassificationModel.load(
        workspace.newest_folder("scenario_model")
    )
    rescored_df = scenarios.predict(workspace.readings(), saved_model)
    assert (
        dict(values(rescored_df, "message_id", "predicted_scenario")).items()
        >= original_predictions.items()
    )


def test_classifier_learns_separable_classes_and_handles_invalid_signals(
    spark, tmp_path
):
    signals_by_scenario = {
        "NORMAL": {},
        "POLLUTION_SPIKE": {"pm25": 120, "pm10": 200, "aqi": 339},
        "CO2_SPIKE": {"co2": 3000},
        "SENSOR_DRIFT": {"temperature": 45, "humidity": 90},
        "BROKEN_SENSOR": dict.fromkeys(SIGNALS),
    }
    training_cases = list(signals_by_scenario.items()) * 20
    invalid_signals = [{"pm25": "NaN"}, {"co2": "Infinity"}, {"aqi": -(2**31)}]
    messages = [make_message(0, **signals) for _, signals in training_cases]
    messages += [
        make_message(MIDNIGHT_OFFSET_SECONDS, **signals)
        for signals in [*signals_by_scenario.values(), *invalid_signals]
    ]
    labels = assign_ids({"scenario": scenario} for scenario, _ in training_cases)
    data_dir = write_tables(
        tmp_path, sensor_messages=assign_ids(messages), message_labels=labels * 2
    )
    rows = values(
        learning.classify_scenarios(spark, data_dir), "message_id", "predicted_scenario"
    )
    predicted = [scenario for _, scenario in rows]
    assert predicted[: len(signals_by_scenario)] == list(signals_by_scenario)
    assert len(predicted) == len(signals_by_scenario) + len(invalid_signals)
    assert set(predicted) == set(signals_by_scenario)


def test_labels_must_be_unanimous_and_valid(spark):
    label_rows = [
        (1, "NORMAL"),
        (1, "NORMAL"),
        (1, None),
        (2, "NORMAL"),
        (2, "CO2_SPIKE"),
    ]
    label_rows += [(3, "normal"), (4, None), (5, "NORMAL"), (5, "unsure")]
    labels_df = spark.createDataFrame(label_rows, "message_id bigint, scenario string")
    unanimous_df = scenarios.get_unanimous_labels(labels_df)
    assert values(unanimous_df, "message_id", "actual_scenario") == [(1, "NORMAL")]


@pytest.mark.parametrize("fleet", ["sample_dir", "large_sample_dir"])
def test_forecasts_outperform_persistence_baseline(spark, request, tmp_path, fleet):
    data_dir = request.getfixturevalue(fleet)
    forecasts_df = learning.forecast_station_pm25(spark, data_dir, str(tmp_path))
    consecutive_hours_query = f"""
        SELECT location_id, own.hour_start, own.avg_pm25 AS actual_pm25,
            earlier.avg_pm25 AS previous_pm25
        FROM result AS own JOIN result AS earlier USING (location_id)
        WHERE own.hour_start = earlier.hour_start + INTERVAL 1 HOUR
            AND own.hour_start >= '{FORECAST_START}'"""
    expected = run_sql(data_dir, "station_hourly", consecutive_hours_query)
    assert_same_rows(forecasts_df.drop("forecast_pm25"), expected)

    columns = ("actual_pm25", "previous_pm25", "forecast_pm25")
    actual, previous, forecast = np.array(values(forecasts_df, *columns)).T
    errors = (abs(forecast - actual).mean(), abs(previous - actual).mean())
    assert errors[0] <= 0.85 * errors[1]
    report_df = spark.read.parquet(str(tmp_path / "forecast_errors"))
    assert values(report_df, "forecast_error", "persistence_error") == [
        pytest.approx(errors)
    ]


def test_forecasts_capture_daily_seasonality_despite_gaps_and_invalid_rows(
    spark, tmp_path
):
    def compute_pm25(hour):
        return 30 + 15 * np.sin(hour * np.pi / 12)

    rows = [
        make_archive_row(3600 * hour, pm25=compute_pm25(hour))
        for hour in range(-120, 0)
        if hour != -10
    ]
    rows += [
        make_archive_row(-7200, f"broken {pm25}", pm25=pm25)
        for pm25 in (None, np.nan, 501)
    ]
    data_dir = write_tables(tmp_path, archived_readings=rows)
    forecasts_df = learning.forecast_station_pm25(spark, data_dir)
    actual, forecast = zip(*values(forecasts_df, "actual_pm25", "forecast_pm25"))
    assert len(actual) == 36 - 2
    assert forecast == pytest.approx(actual, rel=1e-4)


def test_forecasts_avoid_target_leakage_and_cover_new_stations(
    spark, sample_dir, tmp_path
):
    cutoff_hour = FORECAST_START + timedelta(hours=5)
    modified_rows = read_table(sample_dir, "archived_readings")
    for row in modified_rows:
        if row["ts"] >= cutoff_hour and 0 < (row["pm25"] or 0) < 500:
            row["pm25"] /= 2
    new_station_rows = [
        make_archive_row(3600 * hour, "new", "new", pm25=500) for hour in range(24)
    ]
    data_dir = write_tables(
        tmp_path, archived_readings=modified_rows + new_station_rows
    )

    def filter_to_cutoff(forecasts_df):
        return forecasts_df.filter(forecasts_df.hour_start <= cutoff_hour).drop(
            "actual_pm25"
        )

    modified_df = learning.forecast_station_pm25(spark, data_dir)
    original_df = learning.forecast_station_pm25(spark, sample_dir)
    assert_same_rows(filter_to_cutoff(modified_df), filter_to_cutoff(original_df))
    assert (
        modified_df.filter(
            "location_id = 'new' AND forecast_pm25 BETWEEN 300 AND 500"
        ).count()
        == 23
    )


@pytest.mark.parametrize("fleet", ["sample_dir", "large_sample_dir"])
def test_station_clusters_are_compact_converged_and_reproducible(
    spark, request, tmp_path, fleet
):
    data_dir = request.getfixturevalue(fleet)
    clustered_df = learning.cluster_station_profiles(spark, data_dir, str(tmp_path))
    profiles_query = """
        SELECT location_id, list(level / mean ORDER BY hour) AS profile FROM (
            SELECT location_id, hour(hour_start) AS hour, avg(avg_pm25) AS level,
                avg(level) OVER (PARTITION BY location_id) AS mean
            FROM result GROUP BY 1, 2
        ) GROUP BY 1 HAVING count(*) = 24"""
    expected = run_sql(data_dir, "station_hourly", profiles_query)
    assert_same_rows(clustered_df.select("location_id", "profile"), expected)

    rows = values(clustered_df, "profile", "cluster_no", "centre_distance")
    profiles, cluster_ids, distances = map(np.array, zip(*rows))
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array([profiles[cluster_ids == i].mean(axis=0) for i in range(4)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[range(len(rows)), cluster_ids])
    assert (distances <= centroid_distances.min(axis=1) + 0.01).all()
    assert (distances**2).sum() <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2

    saved_centroids = values(
        spark.read.parquet(str(tmp_path / "profile_centres")), "cluster_no", "centre"
    )
    assert np.array([centroid for _, centroid in saved_centroids]) == pytest.approx(
        centroids
    )
    assert_same_rows(learning.cluster_station_profiles(spark, data_dir), clustered_df)


def test_rare_profiles_form_separate_clusters_in_imbalanced_data(spark):
    profiles = 1 + np.random.default_rng(1).normal(scale=0.02, size=(5015, 24))
    for row_index in range(15):
        profiles[row_index, 7 * (row_index // 5)] += 2.5
    rows = [(f"s{i:04d}", profile) for i, profile in enumerate(profiles.tolist())]
    profiles_df = spark.createDataFrame(
        rows, "location_id string, profile array<double>"
    ).checkpoint()
    original_result, repartitioned_result = (
        values(cluster_profiles(df, 4), "location_id", "cluster_no", "centre_distance")
        for df in (profiles_df, profiles_df.repartition(3))
    )
    _, cluster_ids, distances = map(np.array, zip(*original_result))
    assert sorted(np.bincount(cluster_ids)) == [5, 5, 5, 5000]
    assert (distances**2).sum() <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
    assert [row[1] for row in repartitioned_result] == cluster_ids.tolist()


def test_cluster_count_does_not_exceed_distinct_profiles(spark, tmp_path):
    def make_hourly_rows(station, pm25_fn, hours=24):
        return [
            make_archive_row(3600 * hour, station, station, pm25=pm25_fn(hour))
            for hour in range(hours)
        ]

    rows = (
        make_hourly_rows("flat", lambda _: 7.1)
        + make_hourly_rows("higher", lambda _: 30)
        + make_hourly_rows("rising", float)
    )
    rows += make_hourly_rows("clean", lambda _: 0) + make_hourly_rows(
        "patchy", float, hours=23
    )
    data_dir = write_tables(tmp_path, archived_readings=rows)
    clustered_df = learning.cluster_station_profiles(spark, data_dir)
    cluster_by_station = dict(values(clustered_df, "location_id", "cluster_no"))
    assert cluster_by_station.keys() == {"flat", "higher", "rising"}
    assert (
        cluster_by_station["flat"]
        == cluster_by_station["higher"]
        != cluster_by_station["rising"]
    )
