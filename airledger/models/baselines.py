"""Baseline mean and standard deviation per device and signal, using iterative sigma clipping."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airledger.schemas import MEASURES
from airledger.session import materialize, scratch

# A value is an outlier if it is more than this many standard deviations, plus the tolerance, from
# the mean. The tolerance prevents rounding errors from clipping values in a constant series.
CLIP_DEVIATIONS = 3
CLIP_TOLERANCE = 1e-9

_SERIES_KEYS = ["device_id", "signal_name"]
_BASELINE_COLUMNS = ["centre", "spread", "kept_count", "removed_count", "rounds"]


def compute_sigma_clipped_baselines(readings: DataFrame) -> DataFrame:
    """Compute the sigma-clipped mean and population standard deviation per device and measure.

    Clipping always retains a contiguous range, so a histogram is built once and each iteration
    aggregates the in-bounds values of the unconverged series. No task holds an entire series.
    """
    with scratch(readings.sparkSession) as store:
        histogram = store(
            readings.unpivot("device_id", list(MEASURES), "signal_name", "value")
            .groupBy(*_SERIES_KEYS, "value")
            .agg(expr("count(*) AS times"))
        )
        unconverged = histogram.groupBy(*_SERIES_KEYS).agg(
            expr("sum(times) AS total"),
            expr("0 AS rounds"),
            expr("sum(times * value) / sum(times) AS pivot"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
        iteration_stats = []
        while not iteration_stats or not unconverged.isEmpty():
            iteration_stats.append(
                store(_compute_clipped_stats(histogram, unconverged))
            )
            unconverged = iteration_stats[-1].filter("NOT settled")
            unconverged = unconverged.selectExpr(
                *_SERIES_KEYS,
                "total",
                "rounds + 1 AS rounds",
                "centre AS pivot",
                "low",
                "high",
            )
        converged = reduce(DataFrame.union, iteration_stats).filter("settled")
        return materialize(converged.select(*_SERIES_KEYS, *_BASELINE_COLUMNS))


def _compute_clipped_stats(histogram: DataFrame, bounds: DataFrame) -> DataFrame:
    """Run one iteration, centring moments on the previous mean to avoid numerical cancellation."""
    return (
        histogram.join(bounds, _SERIES_KEYS)
        .filter("value BETWEEN low AND high")
        .groupBy(*_SERIES_KEYS, "total", "rounds", "pivot")
        .agg(
            expr("sum(times) AS kept_count"),
            expr("sum(times * (value - pivot)) / sum(times) AS moved"),
            expr("sum(times * pow(value - pivot, 2)) / sum(times) AS mean_square"),
            expr("min(value) AS smallest"),
            expr("max(value) AS largest"),
        )
        .selectExpr(
            "*",
            "total - kept_count AS removed_count",
            "pivot + moved AS centre",
            "sqrt(greatest(mean_square - moved * moved, 0)) AS spread",
            f"{CLIP_DEVIATIONS} * spread + {CLIP_TOLERANCE}D AS allowed",
            "greatest(smallest, centre - allowed) AS low",
            "least(largest, centre + allowed) AS high",
            "low = smallest AND high = largest AS settled",
        )
    )
