"""Row-level validation and enrichment of batch or streaming readings, with no shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from airledger.functions import quality
from airledger.operators.messages import decode_readings
from airledger.rules import DEFAULT_RULES, INVALID, VALID, Rules
from airledger.schemas import ENRICHMENT


def validate_ranges(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``quality_status``: valid if every signal lies in its plausible range."""
    status = when(quality.in_range(rules), VALID).otherwise(INVALID)
    return readings.withColumn("quality_status", status)


def score_anomaly(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``anomaly_score`` to all readings, including invalid ones."""
    return readings.withColumn("anomaly_score", quality.anomaly_score(rules))


def classify_alerts(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``alert_level`` to validated and scored readings."""
    return readings.withColumn("alert_level", quality.alert_level(rules))


def assess_readings(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validate, score and classify readings."""
    return classify_alerts(
        score_anomaly(validate_ranges(readings, rules), rules), rules
    )


def with_latency(readings: DataFrame, clock: Column) -> DataFrame:
    """Add ``processed_at`` and the latency since ``ts``, clamped to 0 for future-dated readings."""
    latency_ms = expr("greatest(unix_millis(processed_at) - unix_millis(ts), 0)")
    return readings.withColumn("processed_at", clock).withColumn(
        "processing_latency_ms", latency_ms
    )


def enrich_messages(
    messages: DataFrame, rules: Rules = DEFAULT_RULES, clock: Column | None = None
) -> DataFrame:
    """Decode and assess messages, keeping invalid readings and duplicates.

    The processing time defaults to each message's arrival time, so replays are deterministic.
    Live jobs pass ``current_timestamp()`` as ``clock``.
    """
    clock = col("received_at") if clock is None else clock
    readings = decode_readings(messages)
    enriched = with_latency(assess_readings(readings, rules), clock)
    return enriched.selectExpr(*readings.columns, *ENRICHMENT).drop("received_at")


def valid_readings(readings: DataFrame) -> DataFrame:
    """Return the assessed readings that passed validation."""
    return readings.filter(f"quality_status = '{VALID}'")


def filter_valid_ranges(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return raw readings that would pass validation, pushing range predicates down to the scan."""
    return readings.filter(quality.in_range(rules))
