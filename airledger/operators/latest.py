"""Selection and update logic for each device's latest reading."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct

from airledger.operators.history import ARRIVAL_ORDER, union_with_origin
from airledger.operators.joins import skew_aware_join
from airledger.operators.keyed import last_per_key

EMPTY = "EMPTY"
RECENCY_ORDER = ("ts", "message_id")
# On timestamp ties, a submission is treated as newer than a message.
COMBINED_RECENCY_ORDER = ("ts", "submission_id", "message_id")


def latest_per_device(readings: DataFrame) -> DataFrame:
    """Return each device's latest reading by ``ts``, keeping the last to arrive on ties."""
    return last_per_key(readings, ["device_id"], RECENCY_ORDER)


def drop_stale_candidates(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop candidates that are older than their device's existing reading."""
    watermarks = existing.select(
        expr("device_id AS held_device"), struct(*RECENCY_ORDER).alias("held_mark")
    )
    is_stale = expr("device_id = held_device") & (
        struct(*RECENCY_ORDER) < col("held_mark")
    )
    return candidates.join(watermarks, is_stale, "left_anti")


def get_heartbeat_updates(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new ``last_seen_at`` and ``updated_at`` for devices with no later stored heartbeat."""
    return (
        latest.join(stored.select("device_id", "last_seen_at"), "device_id", "left")
        .filter("last_seen_at IS NULL OR last_seen_at <= ts")
        .selectExpr("device_id", "ts AS last_seen_at", "processed_at AS updated_at")
    )


def merge_latest(
    existing: DataFrame, candidates: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return each device's latest existing reading or timestamped submission, with its ``origin``.

    Candidates take precedence on ties. A registered device with neither gets a placeholder row.
    """
    placeholders = devices.select("device_id", lit(EMPTY).alias("origin"))
    combined = union_with_origin(existing, candidates).unionByName(
        placeholders, allowMissingColumns=True
    )
    return last_per_key(combined, ["device_id"], COMBINED_RECENCY_ORDER)


def compact_latest_writes(writes: DataFrame, stored: DataFrame) -> DataFrame:
    """Compact writes to the net upserts for a latest-reading table, as if applied in order.

    A submission always overwrites its device's row, while a message does so unless it is older.
    Only the last submission and subsequent messages are therefore considered. If a device has no
    submission, all of its messages and its stored row are considered.
    """
    arrival = struct(*ARRIVAL_ORDER)
    submissions = writes.filter("submission_id IS NOT NULL")
    last_submissions = submissions.groupBy("device_id").agg(
        F.max(arrival).alias("reset")
    )
    combined = writes.unionByName(stored, allowMissingColumns=True)
    candidates = skew_aware_join(
        combined, last_submissions, ["device_id"], "left"
    ).filter(isnull("reset") | (arrival >= col("reset")))
    return last_per_key(candidates, ["device_id"], ["ts", *ARRIVAL_ORDER]).filter(
        "received_at IS NOT NULL"
    )


def simulate_batch_overwrites(readings: DataFrame) -> DataFrame:
    """Simulate a latest-reading table that every ``batch_id`` upserts into unconditionally.

    Adds the device's true ``newest_ts`` and a ``moved_back`` flag, set if a late batch overwrote
    that reading with an older one.
    """
    per_batch = last_per_key(readings, ["device_id", "batch_id"], RECENCY_ORDER)
    by_device = Window.partitionBy("device_id")
    max_cols = {
        "newest_ts": F.max("ts").over(by_device),
        "_last": F.max("batch_id").over(by_device),
    }
    return (
        per_batch.withColumns(max_cols)
        .filter("batch_id = _last")
        .withColumn("moved_back", expr("ts < newest_ts"))
        .drop("_last")
    )
