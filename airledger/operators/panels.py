"""Chart and list panels for the device dashboard, computed for all devices at once."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    date_format,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from airledger.functions.quality import round_half_up
from airledger.operators.history import get_recent_device_history
from airledger.operators.keyed import conform_schema, top_n_per_key

PANEL_ROW = {
    "device_id": "string",
    "panel": "string",
    "row_no": "int",
    "ts": "timestamp",
    "location_id": "string",
    "caption": "string",
    "aqi": "int",
    "max_aqi": "int",
    "pm25": "double",
    "co2_tens": "int",
}

# Maps each list on a device card to its source panel and column.
PANEL_LISTS = {
    "reading_trend": ("READING", "aqi"),
    "window_trend": ("WINDOW", "aqi"),
    "alert_messages": ("ALERT", "caption"),
}


def build_reading_series(history: DataFrame, limit: int) -> DataFrame:
    """Return the latest readings, oldest first. CO2 is divided by 10 to share an axis with AQI."""
    return get_recent_device_history(history, limit).withColumns(
        {
            "caption": date_format("ts", "HH:mm:ss"),
            "co2_tens": round_half_up(col("co2") / 10),
        }
    )


def build_aggregate_series(aggregates: DataFrame, limit: int) -> DataFrame:
    """Return the latest rolling windows, oldest first, with mean AQI rounded to an integer."""
    return get_recent_device_history(
        aggregates.withColumnRenamed("window_start", "ts"), limit
    ).withColumns(
        {"caption": date_format("ts", "HH:mm"), "aqi": round_half_up(col("avg_aqi"))}
    )


def build_alert_list(alerts: DataFrame, limit: int) -> DataFrame:
    """Return the latest alerts, newest first."""
    recent = top_n_per_key(alerts, ["device_id"], [desc("ts")], limit)
    return recent.withColumnRenamed("message", "caption")


def build_device_panels(
    history: DataFrame, aggregates: DataFrame, alerts: DataFrame, limit: int
) -> DataFrame:
    """Union the reading, window and alert panels. Columns that a panel does not use are null."""
    panels = {
        "READING": build_reading_series(history, limit),
        "WINDOW": build_aggregate_series(aggregates, limit),
        "ALERT": build_alert_list(alerts, limit),
    }
    tagged = (df.withColumn("panel", lit(name)) for name, df in panels.items())
    return reduce(DataFrame.union, (conform_schema(df, PANEL_ROW) for df in tagged))


def collect_panel_lists(panels: DataFrame) -> DataFrame:
    """Return one row per device with both AQI trends and the alert messages in display order."""

    def collect_ordered(panel: str, column: str) -> Column:
        entry = when(col("panel") == panel, struct("row_no", column))
        return sort_array(collect_list(entry))[column]

    list_cols = (
        collect_ordered(*source).alias(name) for name, source in PANEL_LISTS.items()
    )
    return panels.groupBy("device_id").agg(*list_cols)
