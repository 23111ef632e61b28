"""Gaps-and-islands operators that group consecutive rows or overlapping intervals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lead, lit

from airledger.functions.times import duration, period_number
from airledger.operators.ordering import RunningAggregate


def compute_device_runs(
    readings: DataFrame,
    state: Column,
    totals: Mapping[str, RunningAggregate],
    keep: Column,
    slice_seconds: int,
    max_gap_seconds: int | None = None,
) -> DataFrame:
    """Return one row per run of consecutive device readings with the same ``state``.

    Ties on ``ts`` are broken by state. A run also ends at a gap of more than
    ``max_gap_seconds``. The result has ``device_id``, ``state``, ``started_at``, ``ended_at``
    and the aggregates in ``totals``, filtered by the ``keep`` predicate.

    Runs are first computed per time slice to spread skewed devices across tasks. Only the first
    and last run of a slice can cross its boundary, so only those are then merged per device.
    The partition count is fixed because AQE would coalesce partitions by their compressed size,
    which is a fraction of the memory needed to sort and aggregate them.
    """
    num_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    totals = {
        "started_at": (F.min, col("ts")),
        "ended_at": (F.max, col("ts")),
        **totals,
    }

    def merge_adjacent_runs(
        df: DataFrame, can_merge: Column, keep_boundaries: bool
    ) -> DataFrame:
        window = Window.partitionBy("device_id", "_slice").orderBy(
            "started_at", "state"
        )
        continues_run = can_merge & (lag("state").over(window) == col("state"))
        if max_gap_seconds is not None:
            gap_cutoff = lag("ended_at").over(window) + duration(max_gap_seconds)
            continues_run &= col("started_at") <= gap_cutoff
        run_id = col("_run")
        prev_run_id = lag(run_id).over(window)
        next_run_id = lead(run_id).over(window)
        flag_columns = {
            "_shared": run_id.eqNullSafe(prev_run_id) | run_id.eqNullSafe(next_run_id),
            "_at_edge": lit(keep_boundaries) & ((run_id == 1) | next_run_id.isNull()),
        }
        agg_exprs = [
            agg_func(name).alias(name) for name, (agg_func, _) in totals.items()
        ]
        return (
            df.repartition(num_partitions, "device_id", "_slice")
            .withColumn("_continues", continues_run)
            .withColumn("_run", expr("count_if(_continues IS NOT TRUE)").over(window))
            .withColumns(flag_columns)
            # Filter complete single-row runs early to save memory in the aggregation.
            .filter(col("_shared") | col("_at_edge") | keep)
            .groupBy("device_id", "_slice", "_run", "state")
            .agg(*agg_exprs, F.max("_at_edge").alias("_at_edge"))
            .filter(col("_at_edge") | keep)
        )

    single_reading_runs = readings.select(
        "device_id",
        period_number("ts", slice_seconds).alias("_slice"),
        state.alias("state"),
        *(value.alias(name) for name, (_, value) in totals.items()),
    )
    slice_runs = merge_adjacent_runs(
        single_reading_runs, lit(True), keep_boundaries=True
    )
    # Co-locate boundary runs under a null slice key. Interior runs are final and keep their key.
    rekeyed_runs = slice_runs.withColumn("_slice", expr("IF(_at_edge, NULL, _slice)"))
    runs = merge_adjacent_runs(rekeyed_runs, expr("_run = 1"), keep_boundaries=False)
    return runs.drop("_slice", "_run", "_at_edge")


def merge_intervals(
    intervals: DataFrame, key_columns: Sequence[str], max_gap_seconds: int = 0
) -> DataFrame:
    """Add a ``stretch`` group ID for a key's intervals that overlap or are within the maximum gap.

    Intervals span ``started_at`` to ``ended_at``. All intervals for a key are sorted in one
    task, so callers should pre-aggregate them to a row count bounded by the time range.
    """
    window = Window.partitionBy(*key_columns).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_group = col("started_at") > prev_max_end + duration(max_gap_seconds)
    return (
        intervals.withColumn("_opens", starts_group)
        .withColumn("stretch", count_if("_opens").over(window))
        .drop("_opens")
    )
