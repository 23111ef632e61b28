"""Helpers for starting and awaiting streaming queries."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airledger.sources.tables import FolderTable, Layout

# A query captures these settings when it starts.
_QUERY_SETTINGS = {
    # Detect late data using the watermark from all earlier batches. To support chained stateful
    # operators, Spark by default uses a watermark that is one batch older.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # No output depends on the watermark advancing, so state eviction can wait for new data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # An isolated query gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch. Its label stays the same when the batch is replayed."""

    rows: DataFrame
    query_id: str
    number: int

    @property
    def label(self) -> str:
        """The idempotency key for writes. A new checkpoint resets numbers under a new query id."""
        return f"{self.query_id}_{self.number}"


Sink = Callable[[MicroBatch], None]


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        progress_dir: A checkpoint folder on shared storage. A restarted query resumes from it.
        interval: The trigger interval, e.g. ``"10 seconds"``, for a query that runs indefinitely.
            If omitted, the query processes the available data and stops.
    """

    progress_dir: str
    interval: str | None = None

    def branch(self, name: str) -> "Run":
        """Return a run with a separate checkpoint subfolder for one of a job's queries."""
        return replace(self, progress_dir=f"{self.progress_dir}/{name}")

    def memory(self, spark: SparkSession, layout: Layout) -> FolderTable:
        """Open a state table that persists across micro-batches."""
        return FolderTable(spark, f"{self.progress_dir}/{layout.name}", layout)

    def start(
        self, stream: DataFrame, sink: Sink, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes every micro-batch to ``sink``."""
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            sink(MicroBatch(batch_df, query_id.replace("-", ""), batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).outputMode(output_mode)
        with _SETTINGS_LOCK, _override_spark_conf(spark, _QUERY_SETTINGS):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.progress_dir}/query"
            )


def await_all(*queries: StreamingQuery, until_caught_up: bool = False) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    With ``until_caught_up``, long-running queries stop once all available input is processed.
    """
    with ThreadPoolExecutor(max_workers=len(queries)) as pool:
        futures = [
            pool.submit(
                query.processAllAvailable if until_caught_up else query.awaitTermination
            )
            for query in queries
        ]
        try:
            done, _ = wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            for query in queries:
                if query.isActive:
                    query.stop()
    for future in done:
        future.result()


@contextmanager
def _override_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
