"""Sessionize device readings by inactivity gap.

A session can span many days and is partitioned by the day whose number has the most trailing zero
bits. All sessions overlapping a day are therefore in that day's partition or in one of its few
ancestors, as in a relational interval tree (Kriegel, Pötke and Seidl, 2000).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    length,
    row_number,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from airledger.functions.quality import is_alerting
from airledger.functions.times import duration, period_number
from airledger.operators.runs import merge_intervals
from airledger.schemas import SESSION

# Day numbers are offset to start before year 1 and fit in _DAY_BITS bits.
_EPOCH_DAY_NO, _DAY_BITS = 2**20, 22


def build_partial_sessions(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate readings into one partial session per device and ``gap_seconds`` time bucket.

    Readings in one bucket cannot be further apart than the gap, so a plain aggregation combines
    them before the shuffle. Even a heavily skewed device produces at most one row per bucket.
    """
    return (
        readings.groupBy("device_id", period_number("ts", gap_seconds))
        .agg(
            expr("min(ts) AS started_at"),
            expr("max(ts) AS ended_at"),
            expr("count(*) AS reading_count"),
            count_if(is_alerting()).alias("alert_count"),
        )
        .select(*SESSION)
    )


def get_candidate_partition_days(
    partial_sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the ``utc_day`` partitions whose sessions may merge with the partial sessions."""
    gap = duration(gap_seconds)
    affected_days = sequence(
        _to_day_number(col("started_at") - gap), _to_day_number(col("ended_at") + gap)
    )
    return (
        partial_sessions.select(explode(affected_days).alias("day"))
        .distinct()
        .selectExpr("day", f"explode(sequence(1, {_DAY_BITS})) AS bits")
        .selectExpr("*", "shiftleft(shiftright(day, bits), bits) AS block")
        .filter("day > block")
        .select(_from_day_number(expr("block + shiftleft(1, bits - 1)")))
    )


def build_session_upserts(
    partial_sessions: DataFrame, stored_sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the upserts that merge new partial sessions into the stored sessions.

    Includes new and extended sessions, plus tombstones (flagged ``absorbed``) for stored sessions
    that were merged into one with a different start time or partition day.
    """
    existing = stored_sessions.join(
        partial_sessions, "device_id", "left_semi"
    ).selectExpr(*SESSION, "false AS is_new")
    combined = partial_sessions.selectExpr(*SESSION, "true AS is_new").union(existing)
    session_window = Window.partitionBy("device_id", "stretch")
    session_key = struct(_partition_day(), "started_at")
    merged = merge_intervals(combined, ["device_id"], gap_seconds).select(
        "device_id",
        F.min("started_at").over(session_window).alias("started_at"),
        F.max("ended_at").over(session_window).alias("ended_at"),
        F.sum("reading_count").over(session_window).alias("reading_count"),
        F.sum("alert_count").over(session_window).alias("alert_count"),
        row_number().over(session_window.orderBy("started_at")).alias("place"),
        F.max("is_new").over(session_window).alias("changed"),
        when(~col("is_new"), session_key).alias("old_key"),
    )
    upsert_keys_sql = (
        "array_compact(array(IF(place = 1, new_key, NULL), nullif(old_key, new_key)))"
    )
    return (
        merged.filter("changed")
        .withColumn("new_key", session_key)
        .selectExpr("* EXCEPT (started_at)", f"explode({upsert_keys_sql}) AS key")
        .selectExpr("*", "key.*", "key != new_key AS absorbed")
        .select(*SESSION, "utc_day", "absorbed")
    )


def get_current_sessions(stored_sessions: DataFrame) -> DataFrame:
    """Return the stored sessions, excluding those merged into another session."""
    return stored_sessions.filter("NOT absorbed").select(*SESSION)


def _partition_day() -> Column:
    start_day = _to_day_number(col("started_at"))
    end_day = _to_day_number(col("ended_at"))
    trailing_zeros = length(F.bin((start_day - 1).bitwiseXOR(end_day))) - 1
    return _from_day_number(end_day - end_day % F.pow(2, trailing_zeros).cast("int"))


def _to_day_number(ts: Column) -> Column:
    return unix_date(to_date(ts)) + _EPOCH_DAY_NO


def _from_day_number(day_number: Column) -> Column:
    return date_from_unix_date(day_number - _EPOCH_DAY_NO).alias("utc_day")
