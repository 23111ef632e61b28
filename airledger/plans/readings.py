"""Jobs that decode, enrich, publish and aggregate readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from airledger.functions.quality import derive_aqi
from airledger.operators import aggregates
from airledger.operators.enrichment import enrich_messages
from airledger.operators.messages import (
    decode_readings,
    encode_readings,
    get_rejected_messages,
)
from airledger.operators.salvage import salvage_readings
from airledger.rules import DEFAULT_WINDOWING, Windowing
from airledger.session import materialize
from airledger.sources import layouts
from airledger.sources.ingested import ingested
from airledger.sources.topics import DEFAULT_TOPIC, KafkaTopic, parse_options
from airledger.sources.workspace import Workspace


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the message log into typed readings.

    Messages without a device, a location or a parseable timestamp are dropped. Duplicates are kept.
    """
    return decode_readings(Workspace(spark, data_dir).topic.read()).drop("received_at")


def enrich_readings(
    spark: SparkSession, data_dir: str, *, wall_clock: bool = False
) -> DataFrame:
    """Validate, score and classify every reading, and compute its latency.

    Processing time is the message's arrival time, or the current time if ``wall_clock`` is set.
    """
    clock = current_timestamp() if wall_clock else None
    return enrich_messages(Workspace(spark, data_dir).topic.read(), clock=clock)


def quarantine_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that yield no valid reading, so that none is silently dropped.

    Returns one row per message with its raw payload, the first failed check and, for range check
    failures, the out-of-range signals.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.save(
        "quarantine", get_rejected_messages(workspace.topic.read())
    ).read()


def salvage_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover valid readings from messages rejected only because of their formatting.

    Publishes them as well-formed messages to a log in the output directory for reingestion.
    Messages recovered by an earlier run in that directory are returned but not republished.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    readings = materialize(
        salvage_readings(get_rejected_messages(workspace.topic.read()))
    )
    salvaged_table = workspace.table(layouts.SALVAGED_MESSAGES)
    unpublished = readings.join(salvaged_table.read(), "message_id", "left_anti")
    workspace.outgoing_topic.publish(encode_readings(unpublished))
    salvaged_table.append(unpublished)
    return readings


def publish_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    brokers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    kafka_options: Sequence[str] = (),
) -> DataFrame:
    """Republish archived readings as messages so they can be ingested like live traffic.

    Returns one keyed JSON payload per archived reading. Publishes to the Kafka topic if
    ``brokers`` is set. Otherwise, writes a message log to the output directory, which can then be
    used as another job's input directory.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    messages = materialize(encode_readings(workspace.read("archived_readings")))
    options = parse_options(kafka_options)
    target = (
        KafkaTopic(spark, brokers, topic, options)
        if brokers
        else workspace.outgoing_topic
    )
    target.publish(messages)
    return messages


def recompute_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archived reading's reported AQI with the AQI derived from its particulates.

    Ingest only range-checks AQI, so this job is needed to detect devices using the wrong formula.
    ``differs`` is null if either AQI is null.
    """
    archive = Workspace(spark, data_dir).read("archived_readings")
    return archive.withColumn("derived_aqi", derive_aqi()).selectExpr(
        "device_id",
        "ts",
        "aqi AS reported_aqi",
        "derived_aqi",
        "aqi != derived_aqi AS differs",
    )


def rolling_aggregates(
    spark: SparkSession,
    data_dir: str,
    *,
    length_seconds: int = DEFAULT_WINDOWING.length_seconds,
    step_seconds: int = DEFAULT_WINDOWING.step_seconds,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute each device's sliding-window means and peak AQI from its history.

    Returns one row per device, station and non-empty window. Unlike in the streaming job, resent
    and corrected readings are deduplicated, and late data is never dropped.
    """
    history = ingested(spark, data_dir, warehouse_dir, layouts.DEVICE_HISTORY)
    return aggregates.rolling_aggregates(
        history, Windowing(length_seconds, step_seconds)
    )
