"""Spatiotemporal clustering of polluted station-hours into pollution events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct

from airledger.functions.geo import valid_geo_point
from airledger.functions.times import HOUR, duration
from airledger.operators.graph import connected_components, relabel
from airledger.operators.joins import skew_aware_join
from airledger.operators.proximity import point_to_patch, find_connected_patches
from airledger.rules import DEFAULT_RULES, Rules
from airledger.session import Materializer, materialize, scratch


def group_into_events(
    hourly: DataFrame,
    locations: DataFrame,
    radius_km: float,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Label each station-hour at or above the warning AQI with its event's origin and size.

    Events are connected components. Edges link a station's consecutive hours, and stations within
    ``radius_km`` in the same hour. An event is identified by its first hour and the smallest
    station ID in that hour.
    """
    points = locations.select("location_id", valid_geo_point().alias("point"))
    polluted = hourly.filter(col("avg_aqi") >= rules.warning_aqi)
    cells = materialize(
        _with_session_ids(polluted.select("location_id", "hour_start"))
        .join(points, "location_id", "left")
        .withColumn("patch", point_to_patch("point", radius_km))
    )
    with scratch(hourly.sparkSession) as materializer:
        components = connected_components(
            _build_session_edges(cells, radius_km, materializer), materializer
        )
        sessions = cells.selectExpr("location_id", "hour_start", "spell AS event")
        labelled = materialize(relabel(sessions, "event", components))
    event_stats = labelled.groupBy("event").agg(
        expr("min(struct(hour_start, location_id)) AS origin"),
        expr("count(*) AS event_cells"),
        expr("count(DISTINCT location_id) AS event_stations"),
    )
    return skew_aware_join(labelled, event_stats, ["event"]).selectExpr(
        "location_id",
        "hour_start",
        "origin.hour_start AS event_start",
        "origin.location_id AS event_location_id",
        "event_cells",
        "event_stations",
    )


def _with_session_ids(cells: DataFrame) -> DataFrame:
    """Sessionize each station's consecutive hours as ``spell``, so no temporal edges are needed."""
    window = Window.partitionBy("location_id").orderBy("hour_start")
    is_consecutive = lag("hour_start").over(window) + duration(HOUR) == col(
        "hour_start"
    )
    session_start = (
        F.max(expr("IF(follows, NULL, hour_start)")).over(window).alias("began")
    )
    session_id = struct("location_id", session_start)
    return (
        cells.withColumn("follows", is_consecutive)
        .withColumn("spell", session_id)
        .drop("follows")
    )


def _build_session_edges(
    cells: DataFrame, radius_km: float, materializer: Materializer
) -> DataFrame:
    """Build the spatial edges between sessions.

    Each session links to one representative per patch and hour, and the representatives of
    connected patches link to each other.
    """
    patch_keys = ["hour_start", "patch"]
    geolocated = cells.filter("patch IS NOT NULL")
    representatives = geolocated.groupBy(*patch_keys).agg(expr("min(spell) AS one"))
    other_representatives = representatives.selectExpr(
        "hour_start", "patch AS other_patch", "one AS other"
    )
    intra_patch_edges = skew_aware_join(
        geolocated.selectExpr(*patch_keys, "spell AS other"),
        representatives,
        patch_keys,
    )
    inter_patch_edges = (
        find_connected_patches(geolocated, "hour_start", radius_km, materializer)
        .join(representatives, patch_keys)
        .join(other_representatives, ["hour_start", "other_patch"])
    )
    return intra_patch_edges.select("one", "other").union(
        inter_patch_edges.select("one", "other")
    )
