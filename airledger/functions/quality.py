"""Validation, scoring and alerting expressions over a reading's signal columns.

Expressions are built as SQL strings, which takes one JVM call instead of one per operator.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, when

from airledger.rules import (
    CRITICAL,
    DATA_QUALITY,
    DEFAULT_RULES,
    DUST_AT_INDEX_100,
    INVALID,
    NORMAL,
    WARNING,
    Rules,
)


def in_range(rules: Rules = DEFAULT_RULES) -> Column:
    """Check that every signal is within its valid range. Null and NaN signals never pass."""
    return expr(" AND ".join(_build_range_checks(rules).values()))


def failed_signals(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the names of the signals that are null, NaN or out of range."""
    names = (
        f"IF({check}, NULL, '{signal}')"
        for signal, check in _build_range_checks(rules).items()
    )
    return expr(f"array_compact(array({', '.join(names)}))")


def anomaly_score(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the largest scaled deviation of any signal from its baseline, to three decimals.

    Null signals are skipped, and a NaN makes the score NaN.
    """
    deviations = (
        f"abs({signal} - {baseline}D) / {scale}D"
        for signal, (baseline, scale) in rules.baselines.items()
    )
    return expr(f"round(greatest({', '.join(deviations)}, NULL), 3)")


def alert_level(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a reading's alert level. Requires ``quality_status`` and ``anomaly_score``."""
    cases = " ".join(
        f"WHEN {' OR '.join(conditions.values())} THEN '{level}'"
        for level, conditions in _build_alert_conditions(rules).items()
    )
    return expr(
        f"CASE WHEN quality_status = '{INVALID}' THEN '{DATA_QUALITY}' {cases} ELSE '{NORMAL}' END"
    )


def alert_cause(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the rules that triggered the reading's ``alert_level``, e.g. ``AQI+CO2``."""
    cases = []
    for level, conditions in _build_alert_conditions(rules).items():
        names = ", ".join(
            f"IF({sql}, '{name}', NULL)" for name, sql in conditions.items()
        )
        cases.append(f"WHEN '{level}' THEN concat_ws('+', {names})")
    return expr(f"CASE alert_level {' '.join(cases)} END")


def is_alerting() -> Column:
    """Check whether ``alert_level`` is warning or critical."""
    return expr(f"alert_level IN ('{WARNING}', '{CRITICAL}')")


def worst_level(any_critical: Column, any_warning: Column) -> Column:
    """Return the most severe alert level present in a group."""
    return when(any_critical, CRITICAL).when(any_warning, WARNING).otherwise(NORMAL)


def derive_aqi() -> Column:
    """Derive the AQI (1 to 500) from the PM values, or return null if any is null or NaN."""
    sub_indices = ", ".join(
        f"{pm} / {reference}D * 100" for pm, reference in DUST_AT_INDEX_100.items()
    )
    has_pm = " AND ".join(
        f"{pm} IS NOT NULL AND NOT isnan({pm})" for pm in DUST_AT_INDEX_100
    )
    return when(
        expr(has_pm), round_half_up(expr(f"least(greatest({sub_indices}, 1), 500)"))
    )


def round_half_up(value: Column, result_type: str = "int") -> Column:
    """Round to the nearest integer, with ties rounded towards positive infinity."""
    return floor(value + 0.5).cast(result_type)


def _build_range_checks(rules: Rules) -> dict[str, str]:
    return {
        name: f"{name} BETWEEN {low} AND {high}"
        for name, (low, high) in rules.ranges.items()
    }


def _build_alert_conditions(rules: Rules) -> dict[str, dict[str, str]]:
    """Map each alert level, most severe first, to its SQL conditions keyed by rule name."""
    return {
        CRITICAL: {
            "AQI": f"aqi >= {rules.critical_aqi}",
            "CO2": f"co2 >= {rules.critical_co2}",
        },
        WARNING: {
            "AQI": f"aqi >= {rules.warning_aqi}",
            "CO2": f"co2 >= {rules.warning_co2}",
            "SCORE": f"anomaly_score >= {rules.warning_score}",
        },
    }
