"""Access to a job's input and output folders."""

import time
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airledger.functions.times import timestamp_literal
from airledger.operators.enrichment import (
    enrich_messages,
    valid_readings,
    filter_valid_ranges,
)
from airledger.schemas import INPUT_TABLES, ddl
from airledger.session import configure, get_shared_folder
from airledger.sources.folders import children, exists
from airledger.sources.tables import FolderTable, Layout
from airledger.sources.topics import FolderTopic, read_file_stream

_MESSAGE_LOG = "sensor_messages.parquet"


class Workspace:
    """Input tables under ``data_dir``, each as ``NAME.parquet``, and outputs under ``output_dir``.

    Jobs that are given the same output folder resume from the state stored there. Without one,
    a job writes to a new folder under the session's ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self._chosen_output_dir = output_dir
        self._job_id = uuid.uuid4().hex

    @property
    def output_dir(self) -> str:
        """The folder that holds output tables, models and checkpoints."""
        return (
            self._chosen_output_dir
            or f"{get_shared_folder(self.spark)}/job-{self._job_id}"
        )

    @property
    def is_resumable(self) -> bool:
        """Whether the output folder was set explicitly, so that a later job can resume from it."""
        return bool(self._chosen_output_dir)

    @property
    def topic(self) -> FolderTopic:
        """The log of sensor messages."""
        return FolderTopic(self.spark, f"{self.data_dir}/{_MESSAGE_LOG}")

    @property
    def outgoing_topic(self) -> FolderTopic:
        """A message log in the output folder, which lets that folder serve as ingest input."""
        return FolderTopic(self.spark, f"{self.output_dir}/{_MESSAGE_LOG}")

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(ddl(INPUT_TABLES[name])).parquet(
            self._input_path(name)
        )

    def read_stream(self, name: str) -> DataFrame:
        """Stream an input table, reading all new files in a single micro-batch."""
        return read_file_stream(self.spark, self._input_path(name), INPUT_TABLES[name])

    def readings(self) -> DataFrame:
        """Return the message log's enriched readings, including invalid rows and duplicates."""
        return enrich_messages(self.topic.read())

    def valid_readings(self) -> DataFrame:
        """Return the message log's valid enriched readings, including duplicates."""
        return valid_readings(self.readings())

    def reading_stream(self, at_once: bool = False) -> DataFrame:
        """Stream the same rows as ``readings``, in size-limited micro-batches or all at once."""
        return enrich_messages(self.topic.read_stream(at_once))

    def valid_archive(self) -> DataFrame:
        """Return the archived readings whose signals are all within their valid ranges."""
        return filter_valid_ranges(self.read("archived_readings"))

    def table(self, layout: Layout) -> FolderTable:
        """Open a table in the output folder."""
        return FolderTable(self.spark, f"{self.output_dir}/{layout.name}", layout)

    def current(self, layout: Layout, before: str | None = None) -> DataFrame:
        """Read a stored registry, falling back to the input table until a job has written it."""
        table = self.table(layout)
        return (
            table.read(before)
            if table.manifest(before).version
            else self.read(layout.name)
        )

    def save(
        self, name: str, rows: DataFrame, file_format: str = "parquet", **options: str
    ) -> FolderTable:
        """Overwrite the named output with ``rows``. Options are passed to Spark's file writer."""
        layout = Layout(
            name, dict(rows.dtypes), file_format=file_format, write_options=options
        )
        table = self.table(layout)
        table.replace(rows)
        return table

    def saved(self, name: str) -> DataFrame:
        """Read the latest version of the named Parquet output."""
        columns = self.table(Layout(name, schema={})).manifest().columns
        if not columns:
            raise FileNotFoundError(
                f"nothing has been saved as {name} in {self.output_dir}"
            )
        return self.table(Layout(name, columns)).read()

    def new_folder(self, name: str) -> str:
        """Generate a unique path under the named output. Paths sort by generation time."""
        return f"{self.output_dir}/{name}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def newest_folder(self, name: str) -> str:
        """Return the latest ``new_folder`` path that was written to, e.g. with a trained model."""
        names = children(self.spark, f"{self.output_dir}/{name}")
        if not names:
            raise FileNotFoundError(
                f"nothing has been saved as {name} in {self.output_dir}"
            )
        return f"{self.output_dir}/{name}/{names[-1]}"

    def replay(
        self, messages: DataFrame, cutoffs: Sequence[datetime]
    ) -> Iterator[FolderTopic]:
        """Copy messages to a topic in batches split by arrival time, yielding it after each batch.

        The topic is stored in the output folder. Batches written by an earlier run are skipped.
        """
        topic = FolderTopic(self.spark, f"{self.output_dir}/deliveries")
        is_resuming = exists(self.spark, topic.path)
        cutoff_filters = [
            col("received_at") >= timestamp_literal(ts) for ts in sorted(cutoffs)
        ]
        for after_start, after_end in pairwise(
            [lit(True), *cutoff_filters, lit(False)]
        ):
            if (
                not is_resuming
                or topic.read().filter(after_start & ~after_end).isEmpty()
            ):
                topic.deliver(messages.filter(after_start & ~after_end))
            yield topic

    def progress_dir(self, stream_name: str) -> str:
        """Return the folder for the named stream's checkpoint and state tables."""
        return f"{self.output_dir}/progress/{stream_name}"

    def _input_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
