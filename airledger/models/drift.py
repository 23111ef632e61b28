"""Sensor drift rates relative to the other sensors at the same station.

The rate is the Theil-Sen slope of the daily bias: the median slope over all pairs of days, which
is robust to a few outlier days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    size,
    sort_array,
    struct,
)

from airledger.analytics.sensors import STATION_HOUR_KEYS, compute_device_hourly_means
from airledger.functions.times import DAY, HOUR
from airledger.operators.joins import skew_aware_join
from airledger.schemas import MEASURES

# Pairwise slopes of ``biases`` over ``days``, in ascending order. Slopes are never null; coalesce
# only marks them non-nullable so that Spark can sort them as primitives.
_PAIRWISE_SLOPES_SQL = """sort_array(flatten(transform(days, (late, j) -> transform(
    slice(days, 1, j), (early, i) -> coalesce((biases[j] - biases[i]) / (late - early), 0)))))"""


def compute_daily_bias(readings: DataFrame) -> DataFrame:
    """Compute each measure's mean hourly difference from station peers, per device and ``day``.

    The peer mean is derived from the station total minus the device's own value, which avoids a
    pairwise self-join.
    """
    hourly_means = compute_device_hourly_means(readings, MEASURES)
    station_totals = hourly_means.groupBy(*STATION_HOUR_KEYS).agg(
        expr("count(*) - 1 AS others"),
        *(F.sum(name).alias(f"all_{name}") for name in MEASURES),
    )
    bias_exprs = (
        f"avg({name} - (all_{name} - {name}) / others) AS {name}" for name in MEASURES
    )
    return (
        skew_aware_join(
            hourly_means, station_totals.filter("others > 0"), STATION_HOUR_KEYS
        )
        .groupBy("device_id", floor(col("hour") / (DAY // HOUR)).alias("day"))
        .agg(*map(expr, bias_exprs))
    )


def estimate_drift_rates(daily_biases: DataFrame, min_days: int) -> DataFrame:
    """Return the drift per day and latest bias for each device and measure with enough days.

    A device has one bias per day regardless of reading volume, so series length is bounded by the
    input's date range. Slopes are held in memory one series at a time: 0.5 MB for a year of data.
    """
    return (
        daily_biases.groupBy("device_id")
        .agg(sort_array(collect_list(struct("day", *MEASURES))).alias("entries"))
        .filter(size("entries") >= max(min_days, 2))
        .selectExpr(
            "device_id",
            "entries.day AS days",
            *(f"entries.{name}" for name in MEASURES),
        )
        .unpivot(["device_id", "days"], list(MEASURES), "signal_name", "biases")
        .withColumn("slopes", expr(_PAIRWISE_SLOPES_SQL))
        .selectExpr(
            "device_id",
            "signal_name",
            "size(days) AS day_count",
            "(slopes[(size(slopes) - 1) DIV 2] + slopes[size(slopes) DIV 2]) / 2 AS drift_per_day",
            "element_at(biases, -1) AS last_bias",
        )
    )
