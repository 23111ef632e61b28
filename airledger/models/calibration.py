"""Linear calibration of each PM2.5 sensor against the other sensors at its station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from airledger.analytics.sensors import STATION_HOUR_KEYS, compute_device_hourly_means
from airledger.functions.quality import derive_aqi
from airledger.operators.joins import skew_aware_join
from airledger.operators.ordering import split_into_ranges, with_running_aggregates
from airledger.rules import PLAUSIBLE_RANGES
from airledger.session import materialize

# A sensor's hourly means must span more than this, in µg/m³, for the regression to be meaningful.
MIN_SPAN = 0.01


def fit_corrections(readings: DataFrame, min_pairs: int) -> DataFrame:
    """Fit a least-squares line per device that maps its hourly PM2.5 to the median of its peers."""

    def residual_var(target: str) -> str:
        return f"var_pop({target}) - try_divide(pow(covar_pop(x, {target}), 2), var_pop(x))"

    # Regressing y or y - x on x gives the same residuals. Using the lower-variance target keeps
    # the subtraction numerically stable both for a perfect sensor and for a stuck peer.
    mse_expr = (
        f"IF(var_pop(y) < var_pop(y - x), {residual_var('y')}, {residual_var('y - x')})"
    )
    return (
        _with_leave_one_out_median(
            compute_device_hourly_means(readings, ["pm25"]).withColumnRenamed(
                "pm25", "x"
            )
        )
        .groupBy("device_id")
        .agg(
            expr("count(*) AS pair_count"),
            expr("regr_slope(y, x) AS gain"),
            expr("regr_intercept(y, x) AS intercept"),
            expr("sqrt(var_pop(y - x) + pow(avg(y - x), 2)) AS rmse_before"),
            expr(f"sqrt(greatest({mse_expr}, 0)) AS rmse_after"),
            expr("max(x) - min(x) AS span"),
        )
        .filter(f"pair_count >= {min_pairs:d} AND span > {MIN_SPAN}D")
        .drop("span")
    )


def apply_corrections(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Correct ``pm25`` and ``aqi`` in valid readings whose device is ``calibrated``.

    PM2.5 is clamped to its plausible range. Original values are kept in ``reported_`` columns.
    """
    low, high = PLAUSIBLE_RANGES["pm25"]
    corrected_expr = f"least(greatest(gain * pm25 + intercept, {low}), {high})"
    return (
        readings.join(
            corrections.select("device_id", "gain", "intercept"), "device_id", "left"
        )
        .selectExpr("*", "pm25 AS reported_pm25", "aqi AS reported_aqi")
        .withColumn("calibrated", isnotnull("gain"))
        .withColumn("pm25", expr(f"IF(calibrated, {corrected_expr}, pm25)"))
        .withColumn("aqi", when(col("calibrated"), derive_aqi()).otherwise(col("aqi")))
        .drop("gain", "intercept")
    )


def _with_leave_one_out_median(hourly_means: DataFrame) -> DataFrame:
    """Add ``y``, the median ``x`` of the other devices in the same station and hour.

    Excluding one value shifts the median by at most one rank. Each station-hour is therefore ranked
    once, across range partitions, and every device's median is derived from the middle three values.
    """
    # Materialize first: a recomputed mean could differ in its last digit and land in another range.
    partitioned, range_id = split_into_ranges(
        materialize(hourly_means), [*STATION_HOUR_KEYS, "x", "device_id"]
    )
    device_counts = (
        partitioned.groupBy(*STATION_HOUR_KEYS)
        .agg(expr("count(*) AS devices"))
        .filter("devices > 1")
    )
    ranked = with_running_aggregates(
        partitioned, STATION_HOUR_KEYS, ["x"], range_id, {"place": (F.sum, lit(1))}
    )
    middle_values = (
        skew_aware_join(ranked, device_counts, STATION_HOUR_KEYS)
        .groupBy(*STATION_HOUR_KEYS, "devices")
        .agg(
            expr("max(x) FILTER (WHERE place = devices DIV 2) AS below"),
            expr("max(x) FILTER (WHERE place = devices DIV 2 + 1) AS middle"),
            expr("max(x) FILTER (WHERE place = devices DIV 2 + 2) AS above"),
        )
    )
    peer_median_expr = """CASE
        WHEN devices % 2 = 0 THEN IF(x <= below, middle, below)
        WHEN x < middle THEN (middle + above) / 2
        WHEN x > middle THEN (below + middle) / 2
        ELSE (below + above) / 2 END"""
    return skew_aware_join(partitioned, middle_values, STATION_HOUR_KEYS).withColumn(
        "y", expr(peer_median_expr)
    )
