"""Message topics backed by Kafka or by an equivalent log of Parquet files.

Both provide ``message_id``, ``received_at``, ``message_key`` and ``payload``.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, monotonically_increasing_id

from airledger.schemas import MESSAGE, Schema, ddl
from airledger.sources import folders

DEFAULT_TOPIC = "sensor-readings"

# A message id holds the Kafka partition number in this many low bits, and the offset above them.
_PARTITION_BITS = 16

# One task decodes a whole row group. At Parquet's default 128 MB, most cores would sit idle.
_ROW_GROUP_BYTES = 4 * 2**20


class Topic(Protocol):
    """The topic interface required by streaming jobs."""

    def read_stream(self, at_once: bool = False) -> DataFrame:
        """Stream the messages. With ``at_once``, read the backlog in a single micro-batch."""


def parse_options(settings: Iterable[str]) -> dict[str, str]:
    """Parse ``name=value`` strings into connector options."""
    return dict(setting.split("=", 1) for setting in settings)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or growing folder, with an optional soft limit on micro-batch size."""
    # By default, a file that is moved in with a modification time over a week old is skipped.
    reader = spark.readStream.schema(ddl(schema)).option("maxFileAge", "36500d")
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # File streams reject the path of a single file, but accept a glob that matches it.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


@dataclass(frozen=True)
class FolderTopic:
    """A message log in one Parquet file or a folder of them.

    Attributes:
        delivery_bytes: Soft limit on the bytes read per micro-batch. This bounds what a batch
            caches and shuffles, and how much work is lost in a crash.
    """

    spark: SparkSession
    path: str
    delivery_bytes: int = 512 * 2**30

    def read(self) -> DataFrame:
        """Read all messages."""
        return self.spark.read.schema(ddl(MESSAGE)).parquet(self.path)

    def read_stream(self, at_once: bool = False) -> DataFrame:
        """Stream the messages. With ``at_once``, read all new files in a single micro-batch."""
        return read_file_stream(
            self.spark, self.path, MESSAGE, None if at_once else self.delivery_bytes
        )

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have their ids and arrival times."""
        writer = messages.select(*MESSAGE).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.mode("append").parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append keyed payloads with ids above the existing maximum and the current timestamp."""
        last_id = None
        if folders.exists(self.spark, self.path):
            last_id = self.read().agg(F.max("message_id")).first()[0]
        message_id = monotonically_increasing_id() + (
            0 if last_id is None else last_id + 1
        )
        metadata_columns = {
            "message_id": message_id,
            "received_at": current_timestamp(),
        }
        self.deliver(messages.withColumns(metadata_columns))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic keyed by device. Spark's Kafka connector must be on the classpath."""

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_stream(self, at_once: bool = False) -> DataFrame:
        """Stream the messages, starting from the latest offsets unless a checkpoint exists.

        Message ids are unique in the topic and increase within a partition, and so per device.
        """
        options = {
            "subscribe": self.name,
            "startingOffsets": "latest",
            **self._connection(),
        }
        if at_once:
            options.pop("maxOffsetsPerTrigger", None)
        return self.spark.readStream.load(format="kafka", **options).selectExpr(
            f"shiftleft(`offset`, {_PARTITION_BITS}) + `partition` AS message_id",
            "`timestamp` AS received_at",
            "string(key) AS message_key",
            "string(value) AS payload",
        )

    def publish(self, messages: DataFrame) -> None:
        """Send keyed payloads to the topic."""
        records = messages.selectExpr("message_key AS key", "payload AS value")
        records.write.save(
            format="kafka", mode="append", topic=self.name, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **self.options}
