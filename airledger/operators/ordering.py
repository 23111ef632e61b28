"""Running aggregates and row numbers over groups that may be too large for one task.

A window over a whole group sorts that group in a single task. This module splits each group into
consecutive *slices* that are processed in parallel. Only one summary row per slice is shuffled
together to compute each slice's starting value from the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, spark_partition_id

from airledger.session import materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
RunningAggregate = tuple[Callable[[str], Column], Column]

RANGE_NO = "range_no"


def split_into_ranges(
    df: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, Column]:
    """Range-partition rows into evenly sized slices when the sort order has no natural buckets.

    Returns the DataFrame with the slice number in ``range_no``, and that column. Range boundaries
    are sampled, so the result is materialized to keep slice assignments stable across task retries.
    """
    partitioned = df.repartitionByRange(*order)
    return materialize(partitioned.withColumn(RANGE_NO, spark_partition_id())), col(
        RANGE_NO
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    slice_no: Column,
    totals: Mapping[str, RunningAggregate],
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates per key, in the given order.

    ``slice_no`` must be non-decreasing in that order. The input is scanned twice, so cache or
    materialize it if it is expensive to compute.
    """

    def aggregate_over(window) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window) for name, (agg_func, _) in totals.items()
        }

    start = Window.unboundedPreceding
    end = 0 if include_current else -1
    df = df.withColumns({name: value for name, (_, value) in totals.items()})
    df = df.withColumns({"_slice": slice_no, "_own": lit(True)})
    preceding_slices = Window.partitionBy(*key).orderBy("_slice").rowsBetween(start, -1)
    prefix_totals = (
        df.groupBy(*key, "_slice")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in totals.items()))
        .withColumns(aggregate_over(preceding_slices))
    )
    # The prefix total row has a null _own, so it sorts before the slice's data rows.
    by_slice = (
        Window.partitionBy(*key, "_slice")
        .orderBy("_own", *order)
        .rowsBetween(start, end)
    )
    return (
        df.unionByName(prefix_totals, allowMissingColumns=True)
        .withColumns(aggregate_over(by_slice))
        .filter("_own")
        .drop("_slice", "_own")
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[str], partition_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add 1-based row numbers in the given order, which must have no ties.

    ``partition_keys`` maps each output column to the key it is numbered within. An empty key
    numbers rows globally.
    """
    partitioned, slice_no = split_into_ranges(df, order)
    numbered = partitioned
    for name, key in partition_keys.items():
        if key:
            numbered = with_running_aggregates(
                numbered, key, order, slice_no, {name: (F.sum, lit(1))}
            )
        else:
            local_row_number = row_number().over(
                Window.partitionBy(RANGE_NO).orderBy(*order)
            )
            offset = _range_offset(partitioned)
            numbered = numbered.withColumn(
                name, local_row_number.cast("bigint") + offset
            )
    return numbered.drop(RANGE_NO)


def _range_offset(partitioned: DataFrame) -> Column:
    """Look up each range's row offset in a literal array with one entry per shuffle partition."""
    sizes = dict(partitioned.groupBy(RANGE_NO).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[{RANGE_NO}]")
