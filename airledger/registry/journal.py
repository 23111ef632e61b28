"""Write-ahead log of validated registry requests, which makes change log replay idempotent."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airledger.registry import changes
from airledger.registry.changes import CREATE, DELETE
from airledger.sources.tables import FolderTable

# Applies changes, given the validated requests, their operation (None for any) and a write label.
ApplyChangesFn = Callable[[DataFrame, str | None, str], None]


@dataclass(frozen=True)
class WriteAheadLog:
    """Persists validated requests before any other write and marks them pending until applied.

    If a job fails between table writes, the next run completes it using the same outcomes.
    """

    table: FolderTable
    id_column: str
    effects: ApplyChangesFn

    def verdicts(self, only: str | None = None) -> DataFrame:
        """Return the logged requests with their ``outcome``, optionally filtered by operation."""
        return changes.filter_by_operation(self.table.read(), only).drop("run_no")

    def process(
        self, requests: DataFrame, only: str | None, validate: Callable[..., DataFrame]
    ) -> None:
        """Validate and apply the requests that no earlier run has processed."""
        processed = self.verdicts()
        join_keys = ["change_id", "changed_at", "operation", self.id_column]
        new_requests = changes.filter_by_operation(requests, only).join(
            processed, join_keys, "left_anti"
        )
        run_no = self.table.manifest().version
        if run_no and new_requests.isEmpty():
            return
        creates_and_deletes = processed.filter(changes.is_operation(CREATE)).union(
            changes.filter_applied(processed, DELETE)
        )
        validated = validate(
            new_requests, used_ids=creates_and_deletes.select(self.id_column).distinct()
        )
        log_entries = validated.withColumn("run_no", lit(run_no).cast("bigint"))
        self.table.append(log_entries, pending=[run_no, only])
        self.catch_up()

    def catch_up(self) -> None:
        """Apply any pending changes and clear the pending marker."""
        if pending := self.table.manifest().notes.get("pending"):
            run_no, only = pending
            validated = self.table.read().filter(col("run_no") == run_no).drop("run_no")
            self.effects(validated, only, f"{self.table.layout.name}_{run_no}")
            self.table.note(pending=None)
