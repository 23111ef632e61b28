"""Sinks that write a micro-batch of enriched readings to each output table.

Every sink is idempotent: replaying a batch leaves its table unchanged. For tables partitioned by
day, a sink reads only the partitions that the batch affects.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airledger.operators import history, sessions
from airledger.operators.aggregates import (
    compute_batch_metrics,
    merge_batch_metrics,
    is_future_dated,
    with_minute_batch_id,
)
from airledger.operators.alerts import alert_records
from airledger.operators.enrichment import valid_readings
from airledger.operators.latest import (
    get_heartbeat_updates,
    latest_per_device,
    compact_latest_writes,
    drop_stale_candidates,
)
from airledger.registry.metadata import drop_pre_retirement_rows
from airledger.rules import DEFAULT_RULES, Rules
from airledger.session import cached, run_concurrently
from airledger.sources.tables import FolderTable, Table, collect_distinct_days
from airledger.streaming.runner import MicroBatch, Sink


def store_device_history(table: Table, batch: MicroBatch) -> None:
    """Upsert valid readings, keyed by device and timestamp."""
    table.upsert(history.device_history(valid_readings(batch.rows)), batch.label)


def store_location_history(table: Table, batch: MicroBatch) -> None:
    """Upsert valid readings, keyed by station, timestamp and device."""
    table.upsert(history.location_history(valid_readings(batch.rows)), batch.label)


def store_alerts(table: Table, batch: MicroBatch, rules: Rules = DEFAULT_RULES) -> None:
    """Upsert an alert for every reading at warning or critical level."""
    table.upsert(alert_records(batch.rows, rules), batch.label)


def store_premature(table: Table, batch: MicroBatch, max_lead_seconds: int) -> None:
    """Append valid readings dated too far in the future to be included in any window."""
    table.upsert(
        valid_readings(batch.rows).filter(is_future_dated(max_lead_seconds)),
        batch.label,
    )


def store_latest(table: Table, batch: MicroBatch) -> None:
    """Upsert each device's latest reading. Late readings never overwrite newer ones."""
    _upsert_latest_readings(
        table, latest_per_device(valid_readings(batch.rows)), batch.label
    )


def store_heartbeats(table: Table, batch: MicroBatch) -> None:
    """Update each device's last-seen time, preserving any other columns of the table."""
    _upsert_heartbeats(
        table, latest_per_device(valid_readings(batch.rows)), batch.label
    )


def store_newest(latest: Table, heartbeats: Sequence[Table], batch: MicroBatch) -> None:
    """Upsert latest readings and heartbeats, computing each device's latest reading only once."""
    with cached(latest_per_device(valid_readings(batch.rows))) as newest:
        run_concurrently(
            newest.sparkSession,
            partial(_upsert_latest_readings, latest, newest, batch.label),
            *(
                partial(_upsert_heartbeats, table, newest, batch.label)
                for table in heartbeats
            ),
        )


def store_heartbeats_since(retired: DataFrame, table: Table, batch: MicroBatch) -> None:
    """Upsert heartbeats, ignoring rows from retired devices up to their retirement time."""
    eligible_df = drop_pre_retirement_rows(
        valid_readings(batch.rows), retired, "processed_at"
    )
    existing_df = drop_pre_retirement_rows(
        table.read(before=batch.label), retired, "updated_at"
    )
    table.upsert(
        get_heartbeat_updates(latest_per_device(eligible_df), existing_df), batch.label
    )


def sequenced_metrics_sink(table: Table) -> Sink:
    """Return a sink that writes metrics per non-empty batch, continuing the stored ID sequence.

    The query's own batch IDs cannot be used directly because they reset with a new checkpoint.
    """
    offset = None

    def write_batch(batch: MicroBatch) -> None:
        nonlocal offset
        if offset is None:
            replayed_id_expr = f"max(batch_id) FILTER (WHERE label = '{batch.label}')"
            next_id_df = table.read().selectExpr(
                f"coalesce({replayed_id_expr}, max(batch_id) + 1, 0)"
            )
            offset = next_id_df.first()[0] - batch.number
        sequenced_df = batch.rows.withColumn(
            "batch_id", lit(offset + batch.number).cast("bigint")
        )
        table.upsert(
            compute_batch_metrics(sequenced_df).withColumn("label", lit(batch.label)),
            batch.label,
        )

    return write_batch


def store_minute_metrics(table: FolderTable, batch: MicroBatch) -> None:
    """Merge the batch's metrics into the stored totals for each arrival minute it covers."""
    with cached(compute_batch_metrics(with_minute_batch_id(batch.rows))) as metrics_df:
        totals_df = merge_batch_metrics(metrics_df, table.read(before=batch.label))
        table.upsert(totals_df.withColumn("label", lit(batch.label)), batch.label)


def store_sessions(table: FolderTable, batch: MicroBatch, gap_seconds: int) -> None:
    """Create, extend and merge sessions. All state is in the table, so no late data is dropped."""
    with cached(
        sessions.build_partial_sessions(valid_readings(batch.rows), gap_seconds)
    ) as partials_df:
        days = collect_distinct_days(
            sessions.get_candidate_partition_days(partials_df, gap_seconds)
        )
        existing_df = sessions.get_current_sessions(table.read(batch.label, days))
        table.upsert(
            sessions.build_session_upserts(partials_df, existing_df, gap_seconds),
            batch.label,
        )


def store_in_arrival_order(
    histories: Sequence[FolderTable],
    latest: FolderTable,
    feed: FolderTable,
    batch: MicroBatch,
) -> None:
    """Write messages and submissions as if sequentially. Append each submission to the feed once."""
    with cached(batch.rows) as batch_df:
        label = batch.label
        days = collect_distinct_days(batch_df)
        submissions_df = batch_df.filter("submission_id IS NOT NULL")
        with cached(
            deduplicate_against_feed(submissions_df, feed, label, ["submission_id"])
        ) as new_submissions_df:
            writes_df = batch_df.filter("submission_id IS NULL").unionByName(
                new_submissions_df
            )

            def store_history(table: FolderTable) -> None:
                existing_df = table.read(label, days)
                table.upsert(
                    history.compact_history_writes(
                        writes_df, existing_df, table.layout.key
                    ),
                    label,
                )

            run_concurrently(
                batch_df.sparkSession,
                *(partial(store_history, table) for table in histories),
                lambda: latest.upsert(
                    compact_latest_writes(writes_df, latest.read(before=label)), label
                ),
                lambda: feed.append(new_submissions_df, label),
            )


def deduplicate_against_feed(
    df: DataFrame, feed: FolderTable, label: str, key_columns: Sequence[str]
) -> DataFrame:
    """Return distinct rows whose key is not in the daily feed before ``label``. Reads ``df`` twice."""
    existing_df = feed.read(label, collect_distinct_days(df))
    return df.distinct().join(existing_df, list(key_columns), "left_anti")


def _upsert_latest_readings(table: Table, newest: DataFrame, label: str) -> None:
    table.upsert(drop_stale_candidates(newest, table.read(before=label)), label)


def _upsert_heartbeats(table: Table, newest: DataFrame, label: str) -> None:
    table.upsert(get_heartbeat_updates(newest, table.read(before=label)), label)
