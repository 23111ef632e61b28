"""Tests for the Kafka and keyed-database adapters, using file-backed fake connectors.

These cover the options and columns that the library passes to a connector and expects from it,
not the connectors themselves. The broker address and keyspace are placeholders.
"""

from dataclasses import replace

from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from airledger.operators.messages import encode_readings
from airledger.plans import ingest
from airledger.plans.ingest import live_broker_ingest
from airledger.plans.readings import publish_readings
from airledger.schemas import RAW_READING
from airledger.sources import layouts
from airledger.sources.tables import ConnectorTable, FolderTable
from airledger.sources.topics import KafkaTopic
from airledger.streaming.ingest import IngestTables, start_ingest
from airledger.streaming.runner import Run, await_all
from tests.builders import CRIT, make_archive_row, timestamp_at, make_df, write_tables
from tests.compare import values

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


class FakeConnectors:
    """Intercept reads and writes in the "kafka" and "keyed" formats and record their options."""

    def __init__(self, spark, base_dir, monkeypatch):
        self.spark = spark
        self.folder = base_dir
        self.calls = []
        self.layouts = {}
        self._intercept(monkeypatch, DataStreamReader, "load", {"kafka": self._consume})
        self._intercept(monkeypatch, DataFrameReader, "load", {"keyed": self._select})
        write_handlers = {"kafka": self._produce, "keyed": self._insert}
        self._intercept(monkeypatch, DataFrameWriter, "save", write_handlers)

    def open_table(self, layout):
        self.layouts[layout.name] = layout
        return ConnectorTable(self.spark, "keyed", layout, {"keyspace": "air"})

    def _intercept(self, monkeypatch, target_class, method_name, handlers):
        original_method = getattr(target_class, method_name)

        def dispatch(instance, *args, **options):
            if options.get("format") not in handlers:
                return original_method(instance, *args, **options)
            self.calls.append(options)
            return handlers[options["format"]](instance, options)

        monkeypatch.setattr(target_class, method_name, dispatch)

    def _consume(self, reader, options):
        return reader.schema(KAFKA_RECORD_SCHEMA).parquet(
            str(self.folder / options["subscribe"])
        )

    def _produce(self, writer, options):
        metadata_exprs = [
            "int(monotonically_increasing_id())",
            f"{len(self.calls)}L",
            "now()",
        ]
        records_df = writer._df.coalesce(1).selectExpr(
            "binary(key)", "binary(value)", *metadata_exprs
        )
        kafka_df = records_df.toDF("key", "value", "partition", "offset", "timestamp")
        kafka_df.write.mode("append").parquet(str(self.folder / options["topic"]))

    def _table(self, options):
        last_write_wins_layout = replace(self.layouts[options["table"]], precedence=())
        path = self.folder / options["keyspace"] / options["table"]
        return FolderTable(self.spark, str(path), last_write_wins_layout)

    def _select(self, reader, options):
        return self._table(options).read()

    def _insert(self, writer, options):
        self._table(options).upsert(writer._df)


def test_ingests_from_kafka_into_keyed_database(spark, tmp_path, monkeypatch):
    connectors = FakeConnectors(spark, tmp_path, monkeypatch)
    topic = KafkaTopic(spark, "broker:9092", "readings")
    tables = IngestTables.open(connectors.open_table)
    initial_rows = [make_archive_row(10, **CRIT), make_archive_row(10, "d2")]
    late_and_corrected_rows = [make_archive_row(5), make_archive_row(10, "d2", aqi=7)]
    for rows in (initial_rows, late_and_corrected_rows):
        topic.publish(encode_readings(make_df(spark, RAW_READING, rows)))
        await_all(*start_ingest(topic, tables, Run(str(tmp_path / "progress"))))

    assert values(tables.latest.read(), "device_id", "ts", "aqi") == [
        ("d1", timestamp_at(10), 200),
        ("d2", timestamp_at(10), 7),
    ]
    assert values(tables.heartbeat.read(), "last_seen_at") == [
        timestamp_at(10),
        timestamp_at(10),
    ]
    assert len(set(values(tables.device_history.read(), "message_id"))) == 3
    assert {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "readings",
        "startingOffsets": "latest",
    } in connectors.calls


def test_publishes_archive_to_kafka_and_consumes_with_rate_limit(
    spark, tmp_path, monkeypatch
):
    connectors = FakeConnectors(spark, tmp_path, monkeypatch)
    monkeypatch.setattr(
        ingest,
        "await_all",
        lambda *queries, **_: await_all(*queries, until_caught_up=True),
    )
    data_dir = write_tables(
        tmp_path / "in",
        archived_readings=[make_archive_row(0), make_archive_row(1, **CRIT)],
    )
    kafka_config = {"brokers": "broker:9092", "topic": "replay"}
    publish_readings(spark, data_dir, kafka_options=["kafka.acks=all"], **kafka_config)
    row_counts_df = live_broker_ingest(
        spark, data_dir, kafka_options=["maxOffsetsPerTrigger=5"], **kafka_config
    )

    assert dict(values(row_counts_df, "table_name", "row_count"))["device_history"] == 2
    producer_options, consumer_options, *_ = connectors.calls
    assert (producer_options["topic"], producer_options["kafka.acks"]) == (
        "replay",
        "all",
    )
    assert (
        consumer_options["subscribe"],
        consumer_options["maxOffsetsPerTrigger"],
    ) == ("replay", "5")
