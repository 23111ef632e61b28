"""Hour-ahead PM2.5 forecasts from the previous hour's level and the station's typical change.

PM2.5 has a daily seasonality that varies by station. The model is the mean log change (``step``)
into each hour of the day, per station, shrunk towards the fleet mean when history is sparse.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, expr, hour, lag, struct

from airledger.functions.times import HOUR, duration
from airledger.rules import PLAUSIBLE_RANGES

# Steps are clipped to this magnitude in training so that one spike is not learned as seasonality.
MAX_STEP = 0.4

# Weight of the fleet prior, in equivalent days of station history.
FLEET_WEIGHT = 1


def pair_consecutive_hours(hourly: DataFrame) -> DataFrame:
    """Return station-hours that directly follow another, with current and previous PM2.5."""
    station_window = Window.partitionBy("location_id").orderBy("hour_start")
    return (
        hourly.withColumn(
            "before", lag(struct("hour_start", "avg_pm25")).over(station_window)
        )
        .filter(col("before.hour_start") + duration(HOUR) == col("hour_start"))
        .selectExpr(
            "location_id",
            "hour_start",
            "avg_pm25 AS actual_pm25",
            "before.avg_pm25 AS previous_pm25",
        )
    )


def fit_steps(hour_pairs: DataFrame) -> DataFrame:
    """Fit the ``step`` per station and ``hour_of_day``. Fleet rows have a null ``location_id``."""
    log_change = "log1p(actual_pm25) - log1p(previous_pm25)"
    clipped_step = f"least(greatest({log_change}, -{MAX_STEP}), {MAX_STEP})"
    # Decimal sums do not depend on row order, which makes the fit deterministic.
    station_totals = hour_pairs.groupBy(
        "location_id", hour("hour_start").alias("hour_of_day")
    ).agg(
        expr(f"sum(CAST({clipped_step} AS DECIMAL(7, 6))) AS total"),
        expr("count(*) AS days"),
    )
    fleet_steps = station_totals.groupBy("hour_of_day").agg(
        expr("double(sum(total)) / sum(days) AS step")
    )
    # Safe to broadcast: the fleet has only one row per hour of the day.
    smoothed_steps = station_totals.join(
        broadcast(fleet_steps), "hour_of_day"
    ).selectExpr(
        "location_id",
        "hour_of_day",
        f"(double(total) + {FLEET_WEIGHT} * step) / (days + {FLEET_WEIGHT}) AS step",
    )
    return smoothed_steps.unionByName(fleet_steps, allowMissingColumns=True)


def with_forecasts(hour_pairs: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``forecast_pm25``, which depends only on the model and on ``previous_pm25``."""
    fleet_steps = steps.filter("location_id IS NULL").selectExpr(
        "hour_of_day", "step AS fleet_step"
    )
    low, high = PLAUSIBLE_RANGES["pm25"]
    forecast = "expm1(log1p(previous_pm25) + coalesce(step, fleet_step, 0))"
    return (
        hour_pairs.withColumn("hour_of_day", hour("hour_start"))
        .join(steps, ["location_id", "hour_of_day"], "left")
        .join(broadcast(fleet_steps), "hour_of_day", "left")
        .selectExpr(
            *hour_pairs.columns,
            f"least(greatest({forecast}, {low}), {high}) AS forecast_pm25",
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecasts and a persistence baseline."""
    return forecasts.selectExpr(
        "count(*) AS hours",
        "avg(abs(forecast_pm25 - actual_pm25)) AS forecast_error",
        "avg(abs(previous_pm25 - actual_pm25)) AS persistence_error",
    )
