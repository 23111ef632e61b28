"""The ingest job: one stream of messages keeps seven tables up to date."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.operators.enrichment import enrich_messages
from airledger.rules import DEFAULT_RULES, DEFAULT_WINDOWING, Rules, Windowing
from airledger.session import cached, run_concurrently
from airledger.sources import layouts
from airledger.sources.retention import RetainedHistory
from airledger.sources.tables import Layout, Table
from airledger.sources.topics import Topic
from airledger.sources.workspace import Workspace
from airledger.streaming import sinks
from airledger.streaming.runner import MicroBatch, Run
from airledger.streaming.stateful import start_aggregates


@dataclass(frozen=True)
class IngestTables:
    """The output tables of the ingest job.

    Attributes:
        sensor_metadata: Optional table that also receives heartbeat updates.
        premature: Optional table for readings timestamped too far in the future to be windowed.
    """

    device_history: Table
    location_history: Table
    latest: Table
    heartbeat: Table
    alerts: Table
    aggregates: Table
    metrics: Table
    sensor_metadata: Table | None = None
    premature: Table | None = None

    @classmethod
    def open(cls, open_table: Callable[[Layout], Table]) -> "IngestTables":
        """Open the seven tables in the storage backend provided by ``open_table``."""
        return cls(
            device_history=open_table(layouts.DEVICE_HISTORY),
            location_history=open_table(layouts.LOCATION_HISTORY),
            latest=open_table(layouts.LATEST),
            heartbeat=open_table(layouts.HEARTBEAT),
            alerts=open_table(layouts.ALERTS),
            aggregates=open_table(layouts.AGGREGATES),
            metrics=open_table(layouts.METRICS),
        )

    @classmethod
    def of(cls, workspace: Workspace) -> "IngestTables":
        """Open a workspace's tables, with its retention policy and any sensor metadata."""
        metadata = workspace.table(layouts.SENSOR_METADATA)
        return replace(
            cls.open(workspace.table),
            device_history=RetainedHistory(workspace),
            sensor_metadata=metadata if metadata.exists() else None,
        )

    def control_totals(self) -> DataFrame:
        """Return each table's row count, device count, latest timestamp and reconciliation total.

        The metrics table reports only its total, as the rest depends on how the input was batched.
        """

        def summarize(
            name: str, row_count: str, device_count: str, max_ts: str, total: str
        ) -> DataFrame:
            table: Table = getattr(self, name)
            return table.read().selectExpr(
                f"'{name}' AS table_name",
                f"bigint({row_count}) AS row_count",
                f"bigint({device_count}) AS device_count",
                f"timestamp({max_ts}) AS newest",
                f"bigint({total}) AS control_total",
            )

        counts = ("count(*)", "count(DISTINCT device_id)")
        summaries = [
            summarize("device_history", *counts, "max(ts)", "zeroifnull(sum(aqi))"),
            summarize("location_history", *counts, "max(ts)", "zeroifnull(sum(aqi))"),
            summarize("latest", *counts, "max(ts)", "zeroifnull(sum(aqi))"),
            summarize("alerts", *counts, "max(ts)", "zeroifnull(sum(metric_value))"),
            summarize(
                "aggregates",
                *counts,
                "max(window_start)",
                "zeroifnull(sum(sample_count))",
            ),
            summarize("heartbeat", *counts, "max(last_seen_at)", "NULL"),
            summarize(
                "metrics", "NULL", "NULL", "NULL", "zeroifnull(sum(records_processed))"
            ),
        ]
        return reduce(DataFrame.union, summaries)


def start_ingest(
    topic: Topic,
    tables: IngestTables,
    run: Run,
    rules: Rules = DEFAULT_RULES,
    windowing: Windowing = DEFAULT_WINDOWING,
    clock: Column | None = None,
    metrics_by_minute: bool = False,
) -> list[StreamingQuery]:
    """Start the job's two queries. Pass them to ``await_all`` so that they fail together.

    Aggregates use a separate query and checkpoint, because their watermark must not drop late
    readings from the other tables. They also read the backlog in a single micro-batch, so that
    none of it is treated as late data.
    """
    readings = enrich_messages(topic.read_stream(), rules, clock)
    backlog = enrich_messages(topic.read_stream(at_once=True), rules, clock)
    fanout_query = start_fanout(
        readings, tables, run.branch("readings"), rules, windowing, metrics_by_minute
    )
    try:
        agg_query = start_aggregates(
            backlog, tables.aggregates, run.branch("aggregates"), windowing
        )
    except BaseException:
        fanout_query.stop()
        raise
    return [fanout_query, agg_query]


def start_fanout(
    readings: DataFrame,
    tables: IngestTables,
    run: Run,
    rules: Rules = DEFAULT_RULES,
    windowing: Windowing = DEFAULT_WINDOWING,
    metrics_by_minute: bool = False,
) -> StreamingQuery:
    """Parse each micro-batch once and write it to all tables except the aggregates.

    Writes are not atomic across tables. After a crash the batch is replayed, and any tables that
    missed it catch up. Metrics have one row per micro-batch, or optionally per minute of arrival.
    """
    heartbeat_tables = [
        table for table in (tables.heartbeat, tables.sensor_metadata) if table
    ]
    minute_metrics_sink = partial(sinks.store_minute_metrics, tables.metrics)
    writers = [
        partial(sinks.store_device_history, tables.device_history),
        partial(sinks.store_location_history, tables.location_history),
        partial(sinks.store_newest, tables.latest, heartbeat_tables),
        partial(sinks.store_alerts, tables.alerts, rules=rules),
        (
            minute_metrics_sink
            if metrics_by_minute
            else sinks.sequenced_metrics_sink(tables.metrics)
        ),
    ]
    if tables.premature and (max_lead := windowing.max_clock_lead_seconds) is not None:
        writers.append(
            partial(sinks.store_premature, tables.premature, max_lead_seconds=max_lead)
        )

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as df:
            cached_batch = replace(batch, rows=df)
            run_concurrently(
                df.sparkSession, *(partial(write, cached_batch) for write in writers)
            )

    return run.start(readings, write_batch)
