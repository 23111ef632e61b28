"""Jobs that serve API lookup and list requests in batch."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import serving
from airledger.registry import lookups
from airledger.schemas import ENRICHMENT, SIGNALS
from airledger.session import cached
from airledger.sources import layouts
from airledger.sources.ingested import ingested
from airledger.sources.tables import Layout
from airledger.sources.workspace import Workspace


def serve_device_readings(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return readings for each requested device and day, newest first (default limit 100).

    One row per request and reading. Requests with no matches produce no rows.
    """
    listing = serving.READINGS_BY_DEVICE
    return _serve_list_endpoint(
        spark, data_dir, warehouse_dir, layouts.DEVICE_HISTORY, listing
    )


def serve_location_readings(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return readings for each requested station and day, newest first (default limit 100).

    One row per request and reading. Readings with the same timestamp are ordered by device.
    """
    listing = serving.READINGS_BY_LOCATION
    return _serve_list_endpoint(
        spark, data_dir, warehouse_dir, layouts.LOCATION_HISTORY, listing
    )


def serve_device_alerts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return alerts for each requested device and day, newest first (default limit 20)."""
    listing = serving.ALERTS_BY_DEVICE
    return _serve_list_endpoint(spark, data_dir, warehouse_dir, layouts.ALERTS, listing)


def serve_device_aggregates(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return rolling aggregates per requested device and day, newest first (default limit 30)."""
    listing = serving.AGGREGATES_BY_DEVICE
    return _serve_list_endpoint(
        spark, data_dir, warehouse_dir, layouts.AGGREGATES, listing
    )


def serve_latest_readings(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per request with the device's latest reading, or nulls if it has none."""
    latest = ingested(spark, data_dir, warehouse_dir, layouts.LATEST)
    requests = Workspace(spark, data_dir).read("api_requests")
    responses = serving.serve_latest_requests(
        serving.filter_by_endpoint(requests, "latest_reading"), latest
    )
    return responses.select(
        "request_id", "target_id", "found", "location_id", "ts", *SIGNALS, *ENRICHMENT
    )


def lookup_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each device, external id or station lookup to an entity id and name.

    One row per request. Ids must match exactly, and ``found`` indicates a match.
    """
    read = Workspace(spark, data_dir).read
    return lookups.serve_lookup_requests(
        read("api_requests"), read("devices"), read("locations")
    )


def list_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank devices by name, both fleet-wide and within each station.

    Names sort by code point with nulls first, and ids break ties, so pagination is stable.
    """
    return lookups.rank_devices_by_name(Workspace(spark, data_dir).read("devices"))


def list_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by name (code point order, nulls first), breaking ties by id."""
    return lookups.rank_locations_by_name(Workspace(spark, data_dir).read("locations"))


def _serve_list_endpoint(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    layout: Layout,
    listing: serving.ListEndpoint,
) -> DataFrame:
    requests = Workspace(spark, data_dir).read("api_requests")
    requested_keys = serving.parse_list_requests(requests, listing).select(
        listing.id_column, "utc_day"
    )
    records = ingested(spark, data_dir, warehouse_dir, layout, requested_keys).select(
        *listing.columns
    )
    # Cache only when parsing from the log; warehouse tables are cheap to read twice.
    with nullcontext(records) if warehouse_dir else cached(records):
        responses = serving.serve_list_requests(requests, records, listing)
    leading_columns = ["request_id", "row_no", "device_id", "location_id"]
    return responses.select(
        *leading_columns, *responses.drop(*leading_columns, "utc_day").columns
    )
