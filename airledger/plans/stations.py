"""Jobs that report on air quality by station and region, from the valid archived readings."""

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import stations
from airledger.analytics.events import group_into_events
from airledger.operators.neighbours import find_nearest_neighbours
from airledger.session import materialize
from airledger.sources.workspace import Workspace


def station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal means, peak AQI and counts for each station-hour with readings."""
    return stations.compute_hourly_means(Workspace(spark, data_dir).valid_archive())


def station_exposure_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM and warning hours over a trailing 24-hour window for each station-hour.

    Health limits for PM apply to 24-hour means. Missing hours are excluded, and
    ``hours_covered`` counts the hours with data.
    """
    return stations.compute_rolling_exposure(station_hourly(spark, data_dir), hours=24)


def region_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily readings, devices, alerts and PM at four levels, from station to fleet."""
    workspace = Workspace(spark, data_dir)
    return stations.compute_daily_rollup(
        workspace.valid_archive(), workspace.read("locations")
    )


def worst_stations(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """List the stations with the highest mean AQI for each country and day."""
    workspace = Workspace(spark, data_dir)
    return stations.rank_most_polluted_stations(
        workspace.valid_archive(), workspace.read("locations"), count
    )


def city_pm25_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 98th percentiles of PM2.5 for each city and day."""
    workspace = Workspace(spark, data_dir)
    return stations.compute_city_quantiles(
        workspace.valid_archive(), workspace.read("locations")
    )


def nearest_stations(
    spark: SparkSession, data_dir: str, *, radius_km: float = 10.0, count: int = 3
) -> DataFrame:
    """List each station's nearest neighbours within the radius, by great-circle distance.

    Stations without valid coordinates are excluded, and ties are broken by id.
    """
    return find_nearest_neighbours(
        Workspace(spark, data_dir).read("locations"), radius_km, count
    )


def estimate_station_outages(
    spark: SparkSession, data_dir: str, *, radius_km: float = 10.0, count: int = 3
) -> DataFrame:
    """Impute PM2.5 for each station's missing hours from its nearest neighbours."""
    hourly = station_hourly(spark, data_dir).select(
        "location_id", "hour_start", "avg_pm25"
    )
    neighbours = nearest_stations(spark, data_dir, radius_km=radius_km, count=count)
    return stations.impute_missing_hours(materialize(hourly), neighbours)


def pollution_events(
    spark: SparkSession, data_dir: str, *, radius_km: float = 2.0
) -> DataFrame:
    """Cluster polluted station-hours into events to separate regional pollution from local spikes.

    One row per station-hour at warning level, with the event's start time, origin and the number
    of hours and stations it covers.
    """
    locations = Workspace(spark, data_dir).read("locations")
    return group_into_events(station_hourly(spark, data_dir), locations, radius_km)
