"""Queries backed by Spark's state store: windowed aggregates, minute metrics and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.times import DAY, duration
from airledger.operators import aggregates
from airledger.operators.enrichment import valid_readings
from airledger.operators.keyed import conform_schema
from airledger.rules import DEFAULT_WINDOWING, Windowing
from airledger.schemas import MEASURES, UNIQUE_READING
from airledger.session import cached
from airledger.sources import layouts
from airledger.sources.tables import FolderTable, Table, collect_distinct_days
from airledger.streaming.runner import MicroBatch, Run, Sink

_SECONDS_FROM_YEAR_ZERO_TO_EPOCH = 1970 * 366 * DAY


def start_aggregates(
    readings_df: DataFrame,
    table: Table,
    run: Run,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> StreamingQuery:
    """Start a query that upserts a window's aggregates whenever it receives valid readings.

    A window closes once the watermark (the maximum event time of earlier batches minus the allowed
    lateness) reaches its end. A late reading still counts toward any of its windows that are open.
    """
    eligible_df = valid_readings(readings_df)
    if windowing.max_clock_lead_seconds is not None:
        eligible_df = eligible_df.filter(
            ~aggregates.is_future_dated(windowing.max_clock_lead_seconds)
        )
    # The watermark starts at the Unix epoch, so readings from a clock reset to just before it would
    # be late from the outset. To avoid that, shift event time forward by whole slide intervals.
    num_steps = _SECONDS_FROM_YEAR_ZERO_TO_EPOCH // windowing.step_seconds
    shift = duration(num_steps * windowing.step_seconds)
    shifted_df = eligible_df.withColumn("ts", col("ts") + shift)
    watermarked_df = shifted_df.withWatermark(
        "ts", f"{windowing.lateness_seconds} seconds"
    )
    windows_df = (
        aggregates.aggregate_windows(aggregates.with_windows(watermarked_df, windowing))
        .withColumns(
            {bound: col(bound) - shift for bound in ("window_start", "window_end")}
        )
        .withColumn("utc_day", to_date("window_start"))
    )
    return run.start(windows_df, _window_sink(table), "update")


def start_minute_metrics(
    readings_df: DataFrame, table: Table, run: Run
) -> StreamingQuery:
    """Maintain one metrics row per arrival minute, regardless of micro-batch boundaries.

    The state is only one small row per minute, so it is never evicted.
    """
    metrics_df = aggregates.compute_batch_metrics(
        aggregates.with_minute_batch_id(readings_df)
    )
    return run.start(
        metrics_df, lambda batch: table.upsert(batch.rows, batch.label), "update"
    )


def start_deduplicated_readings(
    readings_df: DataFrame, feed: FolderTable, run: Run, resend_horizon: str
) -> StreamingQuery:
    """Append valid readings, dropping duplicates within ``resend_horizon`` (e.g. ``"1 day"``).

    The watermark uses arrival time, so device clock skew cannot evict state early.
    """
    # Adding zero normalizes -0.0 to 0.0. The state store would treat them as different keys.
    normalized_measures = {name: expr(f"{name} + 0D") for name in MEASURES}
    valid_df = valid_readings(readings_df).withColumns(normalized_measures)
    watermarked_df = valid_df.withWatermark("processed_at", resend_horizon)
    deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(list(UNIQUE_READING))
    return run.start(
        deduplicated_df, lambda batch: feed.append(batch.rows, batch.label)
    )


def _window_sink(table: Table) -> Sink:
    """Return a sink that merges in other queries' aggregates, which this query's state lacks.

    The day partitions written by other queries are looked up once, and only those are read back.
    """
    shared_days = None

    def write_batch(batch: MicroBatch) -> None:
        nonlocal shared_days
        writer_id = lit(batch.query_id)
        if shared_days is None:
            shared_days = collect_distinct_days(
                table.read().filter(~writer_id.eqNullSafe(col("writer")))
            )
        windows_df = conform_schema(
            batch.rows.withColumn("writer", writer_id), layouts.AGGREGATES.schema
        )
        if not shared_days:
            table.upsert(windows_df, batch.label)
            return
        with cached(windows_df):
            existing_df = table.read(
                batch.label, shared_days & collect_distinct_days(windows_df)
            )
            table.upsert(
                aggregates.merge_partial_aggregates(windows_df, existing_df),
                batch.label,
            )

    return write_batch
