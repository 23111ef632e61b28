"""Per-device alert cooldown that decides which notices trigger a page and which are suppressed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, timestamp_millis

from airledger.functions.times import period_number
from airledger.operators.runs import merge_intervals
from airledger.rules import CRITICAL
from airledger.schemas import COOLDOWN, NOTICE_HEADER, ddl


def apply_cooldown(
    notices: DataFrame, cooldown_state: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Return notices that trigger a page: a device's first, any after cooldown, and escalations.

    Each row includes its ``suppressed_before`` count and the device's state just before the next
    page. ``cooldown_state`` holds that state from earlier notices. For devices with new notices,
    the state row is returned updated, with a null ``ts``.

    Each decision depends on the previous one, but a notice always pages after a gap of at least the
    cooldown. Sessions between such gaps are therefore scanned in parallel. The notices are read
    three times.
    """
    events = notices.selectExpr(
        *NOTICE_HEADER,
        "unix_millis(ts) AS paged_at_ms",
        f"alert_level = '{CRITICAL}' AS paged_critical",
        "0L AS suppressed",
    )
    prior_state = cooldown_state.join(
        notices.select("device_id").distinct(), "device_id", "left_semi"
    )
    event_time = timestamp_millis("paged_at_ms")
    events = events.unionByName(prior_state, allowMissingColumns=True)
    events = events.withColumn(
        "period", period_number(event_time, max(cooldown_seconds, 1))
    )
    join_keys = ["device_id", "period"]
    intervals = events.groupBy(*join_keys).agg(
        F.min(event_time).alias("started_at"), F.max(event_time).alias("ended_at")
    )
    sorted_events = (
        events.join(
            merge_intervals(intervals, ["device_id"], cooldown_seconds), join_keys
        )
        .repartition("device_id", "stretch")
        .select(*NOTICE_HEADER, *COOLDOWN)
        .sortWithinPartitions("device_id", "paged_at_ms")
    )
    device_window = Window.partitionBy("device_id").orderBy("paged_at_ms")
    suppressed_before = lag("suppressed", default=0).over(device_window)
    return _scan_with_cooldown(sorted_events, cooldown_seconds * 1000).withColumn(
        "suppressed_before", suppressed_before
    )


def _scan_with_cooldown(sorted_events: DataFrame, cooldown_ms: int) -> DataFrame:
    def throttle_notices(notices: pa.Table) -> pa.Table:
        """Find the next page index for each notice, then follow those links across all sessions."""
        times_ms, is_critical, suppressed = (
            notices[name].to_numpy() for name in COOLDOWN
        )
        device_ids = notices["device_id"]
        row_indices = np.arange(len(notices))
        gaps_ms = np.where(
            pc.equal(device_ids[1:], device_ids[:-1]).to_numpy(),
            np.diff(times_ms),
            cooldown_ms,
        )
        elapsed_ms = np.cumsum(np.append(0, gaps_ms))
        next_after_cooldown = np.maximum(
            np.searchsorted(elapsed_ms, elapsed_ms + cooldown_ms), row_indices + 1
        )
        next_critical = np.append(row_indices[is_critical], len(notices))[
            np.cumsum(is_critical)
        ]
        next_page = np.where(
            is_critical,
            next_after_cooldown,
            np.minimum(next_after_cooldown, next_critical),
        )

        is_page = np.concatenate([[True], gaps_ms >= cooldown_ms, [True]])
        frontier = next_page[is_page[:-1]]
        while len(frontier := frontier[~is_page[frontier]]):
            is_page[frontier] = True
            frontier = next_page[frontier]
        page_indices = row_indices[is_page[:-1]]
        suppressed_counts = np.add.reduceat(suppressed + 1, page_indices) - 1
        pages = notices.drop_columns("suppressed").take(page_indices)
        return pages.append_column("suppressed", [suppressed_counts])

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_page = []
        for batch in batches:
            pages = throttle_notices(pa.Table.from_batches([*last_page, batch])).cast(
                batch.schema
            )
            yield from pages[:-1].to_batches()
            last_page = pages[-1:].to_batches()
        yield from last_page

    return sorted_events.mapInArrow(scan_partition, ddl(NOTICE_HEADER | COOLDOWN))
