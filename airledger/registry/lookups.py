"""Read-only queries against the registries."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airledger.operators.ordering import with_row_numbers
from airledger.operators.serving import filter_by_endpoint
from airledger.registry.devices import METRICS
from airledger.schemas import LOCATION_FIELDS

# Minimum number of stations and devices required for a fleet to go live.
MIN_LOCATIONS = 3
MIN_DEVICES = 3


def rank_devices_by_name(devices: DataFrame) -> DataFrame:
    """Rank devices by name, both fleet-wide and within each station."""
    projected = devices.select(
        "device_id", "device_name", "external_id", "location_id", "status"
    )
    rank_partitions = {"fleet_position": [], "station_position": ["location_id"]}
    return with_row_numbers(projected, ["device_name", "device_id"], rank_partitions)


def get_devices_by_location(devices: DataFrame, location_id: str) -> DataFrame:
    """Return the devices at the given station, sorted by name."""
    return devices.filter(col("location_id") == location_id).orderBy(
        "device_name", "device_id"
    )


def rank_locations_by_name(locations: DataFrame) -> DataFrame:
    """Rank stations by name."""
    projected = locations.select("location_id", *LOCATION_FIELDS)
    return with_row_numbers(
        projected, ["location_name", "location_id"], {"list_position": []}
    )


def serve_lookup_requests(
    requests: DataFrame, devices: DataFrame, locations: DataFrame
) -> DataFrame:
    """Look up devices by id or external id and stations by id, keeping unmatched requests."""
    tables_by_endpoint = {
        "device": devices.select("device_id", "device_id", "device_name"),
        "external_id": devices.select("external_id", "device_id", "device_name"),
        "location": locations.select("location_id", "location_id", "location_name"),
    }
    entries = (
        table.toDF("target_id", "entity_id", "entity_name").withColumn(
            "endpoint", lit(endpoint)
        )
        for endpoint, table in tables_by_endpoint.items()
    )
    responses = filter_by_endpoint(requests, *tables_by_endpoint).join(
        reduce(DataFrame.union, entries), ["endpoint", "target_id"], "left"
    )
    return responses.selectExpr(
        "request_id",
        "endpoint",
        "entity_id IS NOT NULL AS found",
        "entity_id",
        "entity_name",
    )


def check_readiness(devices: DataFrame, locations: DataFrame) -> DataFrame:
    """Return a one-row check of minimum station and device counts and full metric coverage."""
    counts = devices.selectExpr(
        "count(*) AS device_count",
        f"count_if(metrics IS NULL OR size(metrics) < {len(METRICS)}) AS incomplete_devices",
    )
    location_count = locations.selectExpr("count(*)").scalar().alias("location_count")
    return counts.select(location_count, "*").selectExpr(
        "*",
        f"location_count >= {MIN_LOCATIONS} AS enough_locations",
        f"device_count >= {MIN_DEVICES} AS enough_devices",
        "incomplete_devices = 0 AS metrics_complete",
        "enough_locations AND enough_devices AND metrics_complete AS ready",
    )
