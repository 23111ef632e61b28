"""Retention policy that bounds the size of the device history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from airledger.functions.quality import in_range
from airledger.operators.aggregates import signal_agg_exprs
from airledger.schemas import SIGNALS
from airledger.session import cached
from airledger.sources import layouts
from airledger.sources.tables import Days, collect_distinct_days
from airledger.sources.workspace import Workspace

_DEVICE_DAY_KEY = ["device_id", "utc_day"]


def compute_daily_summaries(readings: DataFrame) -> DataFrame:
    """Count readings per device and day, with the count, means and max AQI of the valid ones."""
    valid_signals = {signal: when(in_range(), col(signal)) for signal in SIGNALS}
    counts = expr("count(*) AS reading_count"), expr("count(aqi) AS valid_count")
    return (
        readings.withColumns(valid_signals)
        .groupBy(*_DEVICE_DAY_KEY)
        .agg(*counts, *signal_agg_exprs())
    )


class RetainedHistory:
    """A workspace's device history, with days before the retention cutoff kept only as summaries.

    The cutoff is stored in the table manifest. Late readings for an expired day are quarantined,
    since they would recreate a partial partition that could not be merged with its summary.
    """

    def __init__(self, workspace: Workspace):
        self._readings = workspace.table(layouts.DEVICE_HISTORY)
        self._summaries = workspace.table(layouts.DAILY_SUMMARIES)
        self._belated = workspace.table(layouts.LATE_READINGS)

    def first_kept_day(self) -> date | None:
        """Return the retention cutoff date, or None if nothing has been expired yet."""
        stored_cutoff = self._readings.manifest().notes.get("first_kept_day")
        return date.fromisoformat(stored_cutoff) if stored_cutoff else None

    def read(self, before: str | None = None, days: Days = None) -> DataFrame:
        """Return the retained readings."""
        return self._readings.read(before, days)

    def upsert(self, readings: DataFrame, label: str = "") -> None:
        """Upsert readings, quarantining those for expired days. Input keys must be unique."""
        cutoff = self.first_kept_day()
        if cutoff is None:
            self._readings.upsert(readings, label)
            return
        with cached(readings):
            self._belated.upsert(readings.filter(col("utc_day") < cutoff), label)
            self._readings.upsert(readings.filter(col("utc_day") >= cutoff), label)

    def expire(self, before: date) -> None:
        """Write summaries for the days earlier than ``before``, then drop those partitions.

        Files in other partitions are not modified. The cutoff never moves backwards.
        """
        cutoff = self.first_kept_day()
        if cutoff and before <= cutoff:
            return
        expiring = self._readings.read().filter(col("utc_day") < before)
        days = collect_distinct_days(expiring)
        if cutoff:
            # A bulk load may have written directly to partitions that are already summarised.
            self._belated.upsert(expiring.filter(col("utc_day") < cutoff))
            expiring = expiring.filter(col("utc_day") >= cutoff)
        self._summaries.upsert(compute_daily_summaries(expiring))
        self._readings.replace(None, days=days, first_kept_day=before.isoformat())

    def figures(self) -> DataFrame:
        """Return the summary and late reading count per device and day, including expired days."""
        count_cols = ["reading_count", "valid_count", "late_count"]
        late_counts = (
            self._belated.read()
            .groupBy(*_DEVICE_DAY_KEY)
            .agg(expr("count(*) AS late_count"))
        )
        summaries = self._summaries.read().unionByName(
            compute_daily_summaries(self._readings.read())
        )
        is_expired = col("utc_day") < (self.first_kept_day() or date.min)
        stat_cols = summaries.drop(*_DEVICE_DAY_KEY, *count_cols).columns
        return (
            summaries.join(late_counts, _DEVICE_DAY_KEY, "full")
            .fillna(0, count_cols)
            .select(
                *_DEVICE_DAY_KEY, is_expired.alias("expired"), *count_cols, *stat_cols
            )
        )
