"""Boundary tests for validation, anomaly scoring, alert classification and AQI derivation."""

import math

from pyspark.sql.functions import col

from airledger.functions.quality import alert_cause, derive_aqi
from airledger.operators.alerts import alert_records
from airledger.operators.enrichment import assess_readings
from airledger.rules import PLAUSIBLE_RANGES, Rules
from airledger.schemas import SIGNALS
from tests.builders import (
    BROKEN,
    BASELINE_SIGNALS,
    CRIT,
    make_df,
    make_message,
    make_readings_df,
)
from tests.compare import collect_records, values


def make_signals_df(spark, overrides):
    return make_df(
        spark, SIGNALS, (BASELINE_SIGNALS | override for override in overrides)
    )


def test_alert_levels_and_anomaly_scores_at_thresholds(spark):
    cases = [
        ({}, 0.0, "NORMAL"),
        ({"aqi": 100}, 0.0, "NORMAL"),
        ({"aqi": 101}, 0.0, "WARNING"),
        ({"aqi": 150}, 0.0, "WARNING"),
        ({"aqi": 151}, 0.0, "CRITICAL"),
        ({"co2": 1199.9}, 0.975, "NORMAL"),
        ({"co2": 1200}, 0.975, "WARNING"),
        ({"co2": 2000}, 1.975, "CRITICAL"),
        ({"temperature": -29.9}, 2.495, "NORMAL"),
        ({"temperature": -29.995}, 2.5, "WARNING"),
        ({name: low for name, (low, _) in PLAUSIBLE_RANGES.items()}, 3.5, "WARNING"),
        (
            {name: high for name, (_, high) in PLAUSIBLE_RANGES.items()},
            13.943,
            "CRITICAL",
        ),
        ({"pm25": None, "temperature": 30}, 0.5, "DATA_QUALITY"),
        ({"co2": 15000, "aqi": 500}, 18.225, "DATA_QUALITY"),
        ({"pm10": math.inf}, math.inf, "DATA_QUALITY"),
        (dict.fromkeys(SIGNALS), None, "DATA_QUALITY"),
    ]
    assessed_rows = collect_records(
        assess_readings(make_signals_df(spark, (override for override, *_ in cases)))
    )
    actual = [(row["anomaly_score"], row["alert_level"]) for row in assessed_rows]
    assert actual == [case[1:] for case in cases]


def test_out_of_range_or_null_signal_is_invalid(spark):
    invalid_overrides = [
        {name: value}
        for name, (low, high) in PLAUSIBLE_RANGES.items()
        for value in (low - 1, high + 1, None)
    ]
    assert set(
        values(
            assess_readings(make_signals_df(spark, invalid_overrides)), "quality_status"
        )
    ) == {"INVALID"}


def test_nan_is_invalid_and_propagates_to_anomaly_score(spark):
    (row,) = collect_records(
        assess_readings(make_signals_df(spark, [{"humidity": math.nan}]))
    )
    assert row["quality_status"] == "INVALID"
    assert math.isnan(row["anomaly_score"])


def test_custom_rules_override_default_thresholds(spark):
    rules = Rules(
        ranges={"aqi": (0, 60)}, baselines={"temperature": (-5, 10)}, warning_score=3
    )
    assessed_rows = collect_records(
        assess_readings(
            make_signals_df(spark, [BROKEN, {"temperature": 25}, {"aqi": 61}]), rules
        )
    )
    assert [row["alert_level"] for row in assessed_rows] == [
        "NORMAL",
        "WARNING",
        "DATA_QUALITY",
    ]


def test_alert_cause_lists_only_rules_matching_alert_level(spark):
    overrides = [
        {"aqi": 120, "co2": 1300, "temperature": -40},
        {"aqi": 120, "co2": 9000},
        {},
    ]
    causes_df = assess_readings(make_signals_df(spark, overrides)).select(
        alert_cause().alias("cause")
    )
    assert [row["cause"] for row in collect_records(causes_df)] == [
        "AQI+CO2+SCORE",
        "CO2",
        None,
    ]


def test_derived_aqi_is_clamped_and_requires_pm25_and_pm10(spark):
    cases = {
        (35.4, 0): 100,
        (0, 19.25): 13,
        (0, 0): 1,
        (-25, -1): 1,
        (math.inf, 1): 500,
    }
    cases |= {(None, 40): None, (12, math.nan): None}
    signals_df = make_signals_df(
        spark, ({"pm25": pm25, "pm10": pm10} for pm25, pm10 in cases)
    )
    aqi_rows = collect_records(signals_df.select(derive_aqi().alias("aqi")))
    assert [row["aqi"] for row in aqi_rows] == list(cases.values())


def test_latency_is_never_negative(spark):
    readings_df = make_readings_df(
        spark, [make_message(0, arrives=1.2509), make_message(60, arrives=2)]
    )
    assert values(readings_df, "message_id", "processing_latency_ms") == [
        (1, 1250),
        (2, 0),
    ]


def test_alert_reports_aqi_metric_regardless_of_cause(spark):
    alerts_df = alert_records(make_readings_df(spark, [make_message(0, co2=1300)]))
    assert values(alerts_df, "message", "metric", "metric_value", "threshold") == [
        ("Air quality WARNING: AQI 34, CO2 1300.0 ppm", "AQI", 34.0, 101.0)
    ]


def test_non_alerting_correction_does_not_retract_alert(spark):
    readings_df = make_readings_df(
        spark, [make_message(0, **CRIT), make_message(0), make_message(0, **BROKEN)]
    )
    assert alert_records(readings_df).filter(col("threshold") == 151).count() == 1
