"""History tables, deduplicated to one version of each reading across all ingestion paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from airledger.functions.times import truncate_to_millis
from airledger.operators.enrichment import assess_readings, valid_readings, with_latency
from airledger.operators.keyed import (
    conform_schema,
    repartition_by_key_range,
    last_per_key,
    top_n_per_key,
)
from airledger.schemas import ENRICHMENT, MESSAGE_ID, RAW_READING, READING

# utc_day is derived from ts. It is included in the keys to enable predicate pushdown.
DEVICE_KEY = ("utc_day", "device_id", "ts")
LOCATION_KEY = ("utc_day", "location_id", "ts", "device_id")

HELD, CANDIDATE = "HELD", "CANDIDATE"

# A direct submission is a deliberate correction, so its ID takes precedence over every message.
DIRECT_MESSAGE_ID = 2**63 - 1

# The order in which messages and submissions reach a store. Messages sort first on ties.
ARRIVAL_ORDER = ("received_at", "submission_id", "message_id")


def with_utc_day(readings: DataFrame) -> DataFrame:
    """Derive ``utc_day`` from ``ts``, overwriting any existing value."""
    return readings.withColumn("utc_day", to_date("ts"))


def device_history(readings: DataFrame, arrival: str = "message_id") -> DataFrame:
    """Deduplicate readings by device and timestamp, keeping the last to arrive."""
    return last_per_key(readings, DEVICE_KEY, [arrival])


def location_history(readings: DataFrame, arrival: str = "message_id") -> DataFrame:
    """Deduplicate readings by station, device and timestamp, keeping the last to arrive.

    A correction with a different station does not replace the original station's row.
    """
    return last_per_key(readings, LOCATION_KEY, [arrival])


def with_submission_time(submissions: DataFrame) -> DataFrame:
    """Set ``ts`` and ``utc_day`` on direct submissions, defaulting ``ts`` to ``received_at``."""
    return with_utc_day(
        submissions.withColumn("ts", truncate_to_millis(coalesce("ts", "received_at")))
    )


def submissions_to_readings(submissions: DataFrame, enrich: bool = False) -> DataFrame:
    """Convert timestamped submissions to full readings, whose nulls overwrite earlier scores.

    If ``enrich`` is set, score the submissions and keep only the valid ones.
    """
    if enrich:
        submissions = valid_readings(
            with_latency(assess_readings(submissions), col("received_at"))
        )
    with_message_id = submissions.withColumn("message_id", lit(DIRECT_MESSAGE_ID))
    return conform_schema(
        with_message_id, {"submission_id": "bigint"} | READING | MESSAGE_ID
    )


def combine_history(
    archive: DataFrame, readings: DataFrame, stored: bool = False
) -> DataFrame:
    """Merge archived and streamed readings under the current schema, preferring streamed ones.

    Set ``stored`` if the readings are persisted and cheap to scan twice, to reduce shuffle size.
    """
    schema = READING | MESSAGE_ID
    key = ["device_id", "ts"]
    old, new = (conform_schema(df, schema) for df in (archive, readings))
    combined = old.withColumn("is_new", lit(False)).union(
        new.withColumn("is_new", lit(True))
    )
    if stored:
        combined = repartition_by_key_range(combined, key)
    return last_per_key(combined, key, ["is_new", "message_id"]).drop("is_new")


def filter_newer_than_stored(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep readings whose (device, timestamp) key is new or stored only from an earlier message."""
    existing = stored.selectExpr(
        "device_id AS known_id", "ts AS known_ts", "message_id AS known_from"
    )
    already_stored = (
        "device_id = known_id AND ts = known_ts AND message_id <= known_from"
    )
    return readings.join(existing, expr(already_stored), "left_anti")


def union_writes(readings: DataFrame, submissions: DataFrame) -> DataFrame:
    """Union enriched readings and timestamped submissions into one table or stream of writes."""
    reading_writes = readings.withColumn("received_at", col("processed_at"))
    return reading_writes.unionByName(submissions, allowMissingColumns=True)


def compact_history_writes(
    writes: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compact writes to one row per key, as if upserted in arrival order.

    Submissions do not overwrite existing scores.
    """
    write_order = struct("is_new", *ARRIVAL_ORDER)
    scores = struct(*ENRICHMENT)
    raw_values = struct(*(name for name in RAW_READING if name not in key))
    # Treat a stored row as the earliest version of its key if it has values to carry forward.
    preserved_cols = [*ENRICHMENT, "message_id"]
    any_non_null = " OR ".join(f"{name} IS NOT NULL" for name in preserved_cols)
    existing = stored.select(*key, *preserved_cols).filter(any_non_null)
    versions = writes.withColumn("is_new", lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    return (
        repartition_by_key_range(versions, key)
        .groupBy(*key)
        .agg(
            max_by(raw_values, write_order).alias("measured"),
            max_by(scores, when(isnull("submission_id"), write_order)).alias("scores"),
            F.max("message_id").alias("message_id"),
            F.max("is_new").alias("is_new"),
        )
        .filter("is_new")
        .select(*key, "measured.*", "scores.*", "message_id")
    )


def merge_archive_and_submissions(
    archive: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Return a restored archive with timestamped submissions upserted in submission order."""
    writes = with_utc_day(archive).unionByName(submissions, allowMissingColumns=True)
    return device_history(
        repartition_by_key_range(writes, DEVICE_KEY), "submission_id"
    ).select(*RAW_READING)


def union_with_origin(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union streamed readings and timestamped submissions, tagging each row with its ``origin``.

    Ordering by ``submission_id`` and then ``message_id`` puts candidates after existing readings.
    """
    return existing.withColumn("origin", lit(HELD)).unionByName(
        candidates.withColumn("origin", lit(CANDIDATE)), allowMissingColumns=True
    )


def merge_history(existing: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """Keep each device's latest ``limit`` distinct timestamps, preferring candidates on ties."""
    combined = union_with_origin(existing, candidates)
    return get_recent_device_history(
        last_per_key(combined, DEVICE_KEY, ["submission_id", "message_id"]), limit
    )


def get_recent_device_history(df: DataFrame, limit: int) -> DataFrame:
    """Return each device's latest ``limit`` rows, numbered oldest first for charting.

    On timestamp ties, the smaller ``location_id`` is treated as newer.
    """
    recent = top_n_per_key(df, ["device_id"], [desc("ts"), "location_id"], limit)
    row_count = F.max("row_no").over(Window.partitionBy("device_id"))
    return recent.withColumn("row_no", row_count + 1 - col("row_no"))
