"""Poll a stream of readings at fixed intervals of arrival time.

Polls must be processed whole and in arrival order, but a poll may span micro-batches and backlog
files can arrive out of order. Micro-batches therefore only append their readings to a buffer table.
The buffer is then processed in time ranges, and progress is checkpointed after each range.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, timestamp_seconds

from airledger.functions.times import MINUTE, period_number
from airledger.operators.feed import change_feed, get_poll_candidates
from airledger.operators.latest import (
    RECENCY_ORDER,
    latest_per_device,
    drop_stale_candidates,
)
from airledger.session import cached, run_concurrently
from airledger.sources import layouts
from airledger.sources.tables import Layout
from airledger.streaming.runner import MicroBatch, Run, await_all

# Approximate number of readings processed at once. Bounds cache size and the work lost in a crash.
READINGS_PER_RANGE = 2_000_000_000


@dataclass(frozen=True)
class PollBatch:
    """A range of completed polls: each device's candidate per poll, and its previous state."""

    candidates: DataFrame
    heard: DataFrame
    label: str

    def announcements(self) -> DataFrame:
        """Return change events: the candidates that advance their device's latest event time."""
        return change_feed(self.candidates, self.heard)


@dataclass(frozen=True)
class PolledStream:
    """A stream of readings that is polled for change events.

    Attributes:
        flush: Whether to close the latest poll when the input ends. Otherwise it stays open until
            a later one begins, which makes the feeds independent of run boundaries.
        newest: Ordering columns used to select each device's candidate within a poll.
    """

    readings: DataFrame
    run: Run
    flush: bool = False
    newest: Sequence[str] = RECENCY_ORDER

    def follow(
        self,
        poll_seconds: int,
        columns: list[str],
        handler: Callable[[PollBatch], None],
    ) -> None:
        """Pass completed polls to ``handler`` until the run ends. Candidates keep ``columns``."""
        required_columns = [
            *layouts.LATEST_SEEN.schema,
            *self.newest,
            "processed_at",
            *columns,
        ]
        readings = self.readings.select(*dict.fromkeys(required_columns))
        buffer_layout = Layout("waiting", dict(readings.dtypes), short_lived=True)
        buffer = _PollBuffer(self, buffer_layout, poll_seconds, handler)

        def buffer_batch(batch: MicroBatch) -> None:
            buffer.add(batch)
            if self.run.interval:
                buffer.close_polls(flush=False)

        buffer.work_off()
        await_all(self.run.start(readings, buffer_batch))
        buffer.close_polls(self.flush)


class _PollBuffer:
    """Buffers readings until their poll is processed. The table's notes track pending ranges."""

    def __init__(
        self,
        stream: PolledStream,
        layout: Layout,
        poll_seconds: int,
        handler: Callable[[PollBatch], None],
    ):
        self._spark = stream.readings.sparkSession
        self._waiting = stream.run.memory(self._spark, layout)
        self._heard = stream.run.memory(self._spark, layouts.LATEST_SEEN)
        self._poll_seconds = poll_seconds
        self._newest = stream.newest
        self._handle = handler

    def add(self, batch: MicroBatch) -> None:
        """Buffer a batch, sorted by arrival time to enable data skipping on range reads."""
        self._waiting.append(
            batch.rows.sortWithinPartitions("processed_at"), batch.label
        )

    def close_polls(self, flush: bool) -> None:
        """Split the buffered polls into ranges of whole minutes and process them."""
        poll_start = (
            period_number("processed_at", self._poll_seconds) * self._poll_seconds
        )
        by_minute = self._waiting.read().groupBy(floor(poll_start / MINUTE))
        minute_stats = by_minute.agg(
            F.min(poll_start), F.max(poll_start), count("*")
        ).collect()
        bounds, capacity, end = [], 0, None
        for _, first_poll, last_poll, row_count in sorted(minute_stats):
            if capacity <= 0:
                bounds, capacity = [*bounds, first_poll], READINGS_PER_RANGE
            capacity, end = capacity - row_count, last_poll + flush * self._poll_seconds
        if bounds := [start for start in bounds if start < end]:
            self._waiting.note(
                bounds=[*bounds, end], name=uuid.uuid4().hex, flush=flush
            )
            self.work_off()

    def work_off(self) -> None:
        """Process the pending ranges. After a crash, this runs before new data is buffered."""
        notes = self._waiting.manifest().notes
        if not (bounds := notes.get("bounds")):
            return
        buffer_df = self._waiting.read()
        while len(bounds) > 1:
            range_df = buffer_df.filter(
                _processed_since(bounds[0]) & ~_processed_since(bounds[1])
            )
            self._poll(range_df, label=f"{notes['name']}_{len(bounds)}")
            bounds = bounds[1:]
            self._waiting.note(bounds=bounds)
        self._waiting.replace(
            None if notes["flush"] else buffer_df.filter(_processed_since(*bounds)),
            bounds=[],
        )

    def _poll(self, readings: DataFrame, label: str) -> None:
        last_seen = self._heard.read(before=label)
        with cached(
            get_poll_candidates(readings, self._poll_seconds, self._newest)
        ) as candidates:
            run_concurrently(
                self._spark,
                lambda: self._handle(PollBatch(candidates, last_seen, label)),
                lambda: self._heard.upsert(
                    drop_stale_candidates(latest_per_device(candidates), last_seen),
                    label,
                ),
            )


def _processed_since(epoch_seconds: int) -> Column:
    return col("processed_at") >= timestamp_seconds(lit(epoch_seconds))
