"""Projection of stored rows to the API response schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from airledger.functions.times import format_iso_timestamp
from airledger.schemas import Schema


def to_api_name(column: str) -> str:
    """Convert a column name to its camelCase API name. ``ts`` maps to ``timestamp``."""
    first, *rest = column.split("_")
    return "timestamp" if column == "ts" else first + "".join(map(str.capitalize, rest))


def project_to_api_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Project readings, alerts, aggregates or metrics to API field names, dropping ``utc_day``.

    Timestamps are formatted as UTC strings with millisecond precision so that rows from different
    feeds compare equal. Latency defaults to 0 for unprocessed readings.
    """

    def format_column(column: str) -> Column:
        if schema[column] == "timestamp":
            return format_iso_timestamp(column)
        if column == "processing_latency_ms":
            return coalesce(column, lit(0))
        return col(column)

    ordered_columns = sorted(schema, key=lambda name: not name.endswith("_id"))
    return df.select(
        *(format_column(name).alias(to_api_name(name)) for name in ordered_columns)
    ).drop("utcDay")
