"""Builders for small test input tables. All IDs, names and readings are synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airledger.operators.enrichment import enrich_messages
from airledger.schemas import INPUT_TABLES, MESSAGE, Schema

NOON = datetime(2025, 11, 10, 12, tzinfo=UTC)
MIDNIGHT_OFFSET_SECONDS = 12 * 3600

# Baseline signals that score zero, and overrides that trigger each of the other levels.
BASELINE_SIGNALS = {
    "pm25": 12,
    "pm10": 25,
    "co2": 420,
    "temperature": 20,
    "humidity": 50,
    "aqi": 34,
}
WARN = {"aqi": 120}
CRIT = {"aqi": 200}
BROKEN = {"humidity": 145}

_AUDIT_TIMES = {
    "created_at": NOON - timedelta(days=9),
    "updated_at": NOON - timedelta(days=1),
}
_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def make_message(
    ts: float | str, device="d1", station="s1", arrives: float | None = None, **signals
):
    """Build a message without an ID. Arrival time defaults to event time."""
    ts_text = ts if isinstance(ts, str) else timestamp_at(ts).isoformat()
    payload = (
        {"deviceId": device, "locationId": station, "timestamp": ts_text}
        | BASELINE_SIGNALS
        | signals
    )
    return {
        "received_at": timestamp_at(ts if arrives is None else arrives),
        "payload": json.dumps(payload),
    }


def assign_ids(
    rows: Iterable[dict], id_column: str = "message_id", start: int = 1
) -> list[dict]:
    """Return the rows with sequential IDs added."""
    return [{id_column: row_id} | row for row_id, row in enumerate(rows, start)]


def make_archive_row(ts: float, device="d1", station="s1", **signals) -> dict:
    """Build an archived reading."""
    metadata = {
        "device_id": device,
        "ts": timestamp_at(ts),
        "utc_day": timestamp_at(ts).date(),
        "location_id": station,
    }
    return metadata | BASELINE_SIGNALS | signals


def make_submission(
    ts: float | None, device="d1", station="s1", arrives: float = 0, **signals
) -> dict:
    """Build a direct submission without an ID."""
    timestamps = {
        "received_at": timestamp_at(arrives),
        "ts": None if ts is None else timestamp_at(ts),
    }
    return (
        timestamps
        | {"device_id": device, "location_id": station}
        | BASELINE_SIGNALS
        | signals
    )


def location(location_id: str, **fields) -> dict:
    """Build a registry row for a station."""
    defaults = {
        "location_name": f"Station {location_id}",
        "latitude": 42.0,
        "longitude": 21.0,
    }
    return {"location_id": location_id} | _AUDIT_TIMES | defaults | fields


def make_device(device_id: str, station: str | None = "s1", **fields) -> dict:
    """Build a registry row for a device."""
    return {
        "device_id": device_id,
        "device_name": f"Sensor {device_id}",
        "external_id": f"x-{device_id}",
        "location_id": station,
        "status": "ACTIVE",
        "metrics": ["PM25", "AQI"],
        **_AUDIT_TIMES,
    } | fields


def make_change_log(requests: Iterable[dict]) -> list[dict]:
    """Add sequential IDs and timestamps to requests. ``set_fields`` defaults to the request's keys."""
    return [
        {
            "change_id": change_id,
            "changed_at": timestamp_at(change_id),
            "set_fields": list(request),
        }
        | request
        for change_id, request in enumerate(requests, 1)
    ]


def make_arrow_table(schema: Schema, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given schema. Missing columns are null."""
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the given schema. Missing columns are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_readings_df(spark: SparkSession, messages: Iterable[dict]) -> DataFrame:
    """Assign sequential IDs to the messages and return their enriched readings."""
    return enrich_messages(make_df(spark, MESSAGE, assign_ids(messages)))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for table_name in INPUT_TABLES:
        append_rows(data_dir, table_name, tables.pop(table_name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def append_rows(data_dir: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    part_path = table_dir / f"part-{part_index:03d}.parquet"
    pq.write_table(make_arrow_table(INPUT_TABLES[table_name], rows), part_path)
    # The streaming file source orders files by modification time, so each needs a distinct one.
    os.utime(part_path, (timestamp_at(part_index).timestamp(),) * 2)


def read_table(data_dir: Path | str, table_name: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
