"""Air quality by station and region. All functions expect validated readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    percentile_approx,
    to_date,
)

from airledger.functions.quality import is_alerting
from airledger.functions.text import null_if_empty
from airledger.functions.times import HOUR, period_number, period_start
from airledger.operators.aggregates import signal_agg_exprs
from airledger.operators.enrichment import assess_readings
from airledger.operators.keyed import top_n_per_key
from airledger.rules import DEFAULT_RULES, Rules

UNKNOWN = "Unknown"
_REGION_COLUMNS = ("country", "city")

# Minimum distance for inverse distance weighting, so co-located stations get a finite weight.
_SAME_SITE_KM = 0.05

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute counts, signal means and peak AQI for each station-hour with readings."""
    return (
        readings.filter("location_id IS NOT NULL")
        .groupBy("location_id", period_start("ts", HOUR).alias("hour_start"))
        .agg(
            expr("count(*) AS reading_count"),
            expr("count(DISTINCT device_id) AS device_count"),
            *signal_agg_exprs(),
        )
    )


def compute_rolling_exposure(
    hourly: DataFrame, hours: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute PM and warning metrics per station-hour over the trailing ``hours`` clock hours."""
    window = (
        Window.partitionBy("location_id")
        .orderBy(period_number("hour_start", HOUR))
        .rangeBetween(1 - hours, 0)
    )
    at_warning_level = col("avg_aqi") >= rules.warning_aqi
    return hourly.select(
        "location_id",
        "hour_start",
        count("*").over(window).cast("int").alias("hours_covered"),
        avg("avg_pm25").over(window).alias("mean_pm25"),
        avg("avg_pm10").over(window).alias("mean_pm10"),
        F.max("max_aqi").over(window).alias("peak_aqi"),
        count_if(at_warning_level).over(window).cast("int").alias("warning_hours"),
    )


def impute_missing_hours(hourly: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Impute PM2.5 for missing hours between each station's first and last reported hour.

    The estimate is the inverse-distance-weighted mean of the ``neighbours`` that reported in that
    hour, or null if none did. Scans ``hourly`` three times.
    """
    hour_range = expr(
        "sequence(min(hour_start), max(hour_start), INTERVAL 1 HOUR) AS hours"
    )
    missing_hours = (
        hourly.groupBy("location_id")
        .agg(hour_range)
        .selectExpr("location_id", "explode(hours) AS hour_start")
        .join(hourly, ["location_id", "hour_start"], "left_anti")
    )
    neighbour_means = hourly.selectExpr(
        "location_id AS neighbour_id", "hour_start", "avg_pm25"
    )
    return (
        missing_hours.join(neighbours, "location_id", "left")
        .join(neighbour_means, ["neighbour_id", "hour_start"], "left")
        .selectExpr("*", "nvl2(avg_pm25, distance_km, NULL) AS km")
        .withColumn(
            "weight", expr(f"1 / IF(km < {_SAME_SITE_KM}D, {_SAME_SITE_KM}D, km)")
        )
        .groupBy("location_id", "hour_start")
        .agg(
            expr("sum(weight * avg_pm25) / sum(weight) AS estimated_pm25"),
            expr("count(km) AS neighbour_count"),
            expr("min(km) AS nearest_km"),
        )
    )


def get_station_regions(locations: DataFrame) -> DataFrame:
    """Return each station's name, country and city, defaulting missing regions to ``UNKNOWN``."""
    regions = (
        coalesce(null_if_empty(name), lit(UNKNOWN)).alias(name)
        for name in _REGION_COLUMNS
    )
    return locations.select("location_id", "location_name", *regions)


def compute_daily_rollup(
    readings: DataFrame, locations: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up daily metrics by station, city, country and fleet, with ``*`` in rolled-up columns.

    Readings are pre-aggregated by device-day before the registry join and the four grouping sets.
    """
    device_days = (
        assess_readings(readings, rules)
        .groupBy(to_date("ts").alias("utc_day"), "location_id", "device_id")
        .agg(
            expr("count(*) AS readings"),
            count_if(is_alerting()).alias("alerts"),
            expr("sum(pm25) AS pm25"),
            expr("sum(aqi) AS aqi"),
            expr("max(aqi) AS max_aqi"),
        )
    )
    levels = [*_REGION_COLUMNS, "location_id"]
    grouping_sets = [["utc_day", *levels[:depth]] for depth in range(len(levels) + 1)]
    metrics = {
        "reading_count": "sum(readings)",
        "device_count": "count(DISTINCT device_id)",
        "alert_count": "sum(alerts)",
        "avg_pm25": "sum(pm25) / sum(readings)",
        "avg_aqi": "sum(aqi) / sum(readings)",
        "max_aqi": "max(max_aqi)",
    }
    return (
        device_days.join(get_station_regions(locations), "location_id")
        .groupingSets(grouping_sets, "utc_day", *levels)
        .agg(*(expr(sql).alias(name) for name, sql in metrics.items()))
        .selectExpr(
            "utc_day",
            """CASE WHEN country IS NULL THEN 'FLEET' WHEN city IS NULL THEN 'COUNTRY'
                WHEN location_id IS NULL THEN 'CITY' ELSE 'STATION' END AS scope""",
            *(f"coalesce({level}, '*') AS {level}" for level in levels),
            *metrics,
        )
    )


def rank_most_polluted_stations(
    readings: DataFrame, locations: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` stations by mean AQI for each country and day."""
    station_days = readings.groupBy("location_id", to_date("ts").alias("utc_day")).agg(
        expr("count(*) AS reading_count"), expr("sum(aqi) / count(*) AS avg_aqi")
    )
    enriched = station_days.join(get_station_regions(locations), "location_id")
    ranked = top_n_per_key(
        enriched, ["country", "utc_day"], [desc("avg_aqi"), "location_id"], top_n
    )
    return ranked.select(
        "country",
        "utc_day",
        "row_no",
        "location_id",
        "location_name",
        "reading_count",
        "avg_aqi",
    )


def compute_city_quantiles(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p98 of PM2.5 for each city and day."""
    return (
        readings.join(get_station_regions(locations), "location_id")
        .groupBy(*_REGION_COLUMNS, to_date("ts").alias("utc_day"))
        .agg(
            expr("count(*) AS reading_count"),
            percentile_approx("pm25", [0.5, 0.9, 0.98], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_pm25",
            "quantiles[1] AS p90_pm25",
            "quantiles[2] AS p98_pm25",
        )
    )
