"""Read-only access to the ingest job's output tables for downstream jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airledger.operators.aggregates import rolling_aggregates
from airledger.operators.alerts import alert_records
from airledger.operators.history import device_history, location_history
from airledger.operators.joins import skew_aware_join
from airledger.operators.keyed import conform_schema
from airledger.operators.latest import latest_per_device
from airledger.sources import layouts
from airledger.sources.tables import Layout, collect_distinct_days
from airledger.sources.workspace import Workspace

# Transformations that derive each table from valid readings, matching a backlog ingest's output.
_DERIVATIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    layouts.DEVICE_HISTORY.name: device_history,
    layouts.LOCATION_HISTORY.name: location_history,
    layouts.LATEST.name: latest_per_device,
    layouts.ALERTS.name: alert_records,
    layouts.AGGREGATES.name: rolling_aggregates,
}


def ingested(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    layout: Layout,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Read an ingest table from ``warehouse_dir``, or derive it from the message log if unset.

    Scheduled jobs should read the stored table, which is far cheaper than reparsing the log.
    ``wanted`` is an optional pruning hint of (ID, ``utc_day``) pairs: other day partitions may be
    skipped when reading, and other IDs when deriving.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    if warehouse_dir is None:
        readings = workspace.valid_readings()
        if wanted is not None:
            ids = wanted.drop("utc_day").distinct()
            readings = skew_aware_join(readings, ids, ids.columns, "left_semi")
        return conform_schema(_DERIVATIONS[layout.name](readings), layout.schema)
    table = workspace.table(layout)
    if not table.exists():
        raise FileNotFoundError(f"{warehouse_dir} has no table {layout.name}")
    return table.read(
        days=None if wanted is None else collect_distinct_days(wanted.dropna())
    )
