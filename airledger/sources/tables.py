"""Tables that support upserts, backed by plain files or a database with primary keys."""

import re
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airledger.operators.keyed import (
    conform_schema,
    fill_missing_columns,
    repartition_by_key_range,
    last_per_key,
)
from airledger.schemas import Schema, ddl
from airledger.session import cached
from airledger.sources import folders, manifests
from airledger.sources.manifests import Manifest, Parts

DAY_COLUMN = "utc_day"

# Compact the latest writes of a partition (or unpartitioned table) once it exceeds this many.
WRITES_BETWEEN_COMPACTIONS = 16

# Day partition values as Spark formats them, e.g. "2025-11-10". None selects all days.
Days = Collection[str] | None


@dataclass(frozen=True)
class Layout:
    """The schema and storage settings of a table.

    Attributes:
        key: Primary key columns. If empty, the table is an append-only feed.
        precedence: Ordering columns used to deduplicate by key: the greatest values win and
            nulls rank lowest. Ties go to the later write.
        by_day: Whether files are partitioned by ``utc_day``. If so, any key starts with that
            column, so that filtering by day prunes files.
        short_lived: Whether to skip automatic compaction because rows are soon replaced.
        write_options: Options for Spark's file writer, such as ``compression``.
    """

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    by_day: bool = False
    short_lived: bool = False
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)


class Table(Protocol):
    """The table interface required by the ingest job."""

    def read(self, before: str | None = None, days: Days = None) -> DataFrame:
        """Read the given days, excluding the write labelled ``before`` where supported."""

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Upsert rows with unique keys. Omitted columns keep their stored values."""


def collect_distinct_days(rows: DataFrame) -> set[str]:
    """Collect the distinct ``utc_day`` values. Low cardinality makes this safe for the driver."""
    days_df = rows.select(DAY_COLUMN).distinct().selectExpr(f"string({DAY_COLUMN})")
    return {day for (day,) in days_df.collect()}


@dataclass(frozen=True)
class FolderTable:
    """A merge-on-read table: each write adds a subfolder, and reads deduplicate by key.

    A write becomes visible once it is committed to the manifest, so failed writes are never read.
    Write cost depends only on the rows written and read cost only on the days requested,
    regardless of table age. No data is overwritten or deleted. A labelled write is committed at
    most once, which makes micro-batch replays idempotent. A write's extra keyword arguments are
    committed atomically with it as the table's ``notes``. Only one writer at a time is supported.
    """

    spark: SparkSession
    path: str
    layout: Layout

    def manifest(self, before: str | None = None) -> Manifest:
        """Load the current manifest, or the one preceding the write labelled ``before``."""
        return manifests.load(self.spark, self.path, before)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.manifest().version > 0

    def read(self, before: str | None = None, days: Days = None) -> DataFrame:
        """Read the given days, optionally as they were prior to the write labelled ``before``."""
        parts = self.manifest(before).parts
        if days is not None:
            parts = {
                part: parts[part] for part in _partition_paths(days) if part in parts
            }
        return self._merge(parts)

    def append(self, rows: DataFrame, label: str = "", **notes) -> None:
        """Append rows that contain every column of the schema."""
        written = self._write(rows, label, (), notes)
        if self.layout.short_lived:
            return
        to_compact = (
            part for part in written if len(written[part]) > WRITES_BETWEEN_COMPACTIONS
        )
        self._compact(
            {part: self._worth_merging(part, written[part]) for part in to_compact}
        )

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Upsert rows with unique keys. Omitted columns are preserved; explicit nulls overwrite."""
        if set(self.layout.schema) <= set(rows.columns):
            self.append(rows, label)
            return
        with cached(rows):
            stored_df = self.read(
                days=collect_distinct_days(rows) if self.layout.by_day else None
            )
            self.append(fill_missing_columns(rows, stored_df, self.layout.key), label)

    def replace(
        self, rows: DataFrame | None, label: str = "", days: Days = None, **notes
    ) -> None:
        """Atomically replace the given days with ``rows``, or clear them if ``rows`` is None."""
        self._write(rows, label, days, notes)

    def note(self, **notes) -> None:
        """Store small metadata values in the table's manifest."""
        self._write(None, "", (), notes)

    def widen(self) -> list[str]:
        """Add missing layout columns as nulls without rewriting files, and return their names."""
        stored_columns = self.manifest().columns
        missing_columns = [
            name for name in self.layout.schema if name not in stored_columns
        ]
        if missing_columns:
            self._write(None, "", (), {})
        return missing_columns

    def compact(self) -> None:
        """Compact partitions with multiple writes so that reads no longer need to merge them.

        The output replaces only the writes it includes, so compaction can run concurrently with
        the table's writer. Later writes still apply on top of the compacted data.
        """
        self._compact(
            {
                part: writes
                for part, writes in self.manifest().parts.items()
                if len(writes) > 1
            }
        )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Repartition rows to produce few, evenly sized files with non-overlapping key ranges."""
        key = self.layout.key
        partition_columns = [DAY_COLUMN] if self.layout.by_day else []
        return (
            rows.repartitionByRange(*key)
            if key
            else rows.hint("rebalance", *partition_columns)
        )

    def live_folders(self) -> list[str]:
        """List the subfolders referenced by the current manifest."""
        return self._folders(self.manifest().parts)

    def obsolete_folders(self) -> list[str]:
        """List subfolders no longer needed for new reads or a replay of the last labelled write.

        They are left for a retention policy to expire once in-flight reads have finished.
        """
        latest = self.manifest()
        previous = self.manifest(before=next(reversed(latest.labels), None))
        history = manifests.history(self.spark, self.path, latest.version)
        candidates = {
            folder for manifest in history for folder in self._folders(manifest.parts)
        }
        unused = candidates.difference(
            self._folders(latest.parts), self._folders(previous.parts)
        )
        return sorted(folder for folder in unused if folders.exists(self.spark, folder))

    def _folders(self, parts: Parts) -> list[str]:
        return [
            f"{self.path}/{write}{part}"
            for part, writes in parts.items()
            for write in writes
        ]

    def _merge(self, parts: Parts) -> DataFrame:
        """Read and deduplicate by key, shuffling only the partitions with multiple writes."""
        layout = self.layout

        def scan(selected_parts: Parts) -> DataFrame:
            return self.spark.read.load(
                self._folders(selected_parts),
                format=layout.file_format,
                schema=ddl({**layout.schema, "write_id": "string"}),
                basePath=self.path,
            )

        to_merge = {
            part: writes
            for part, writes in parts.items()
            if layout.key and len(writes) > 1
        }
        passthrough = {
            part: writes for part, writes in parts.items() if part not in to_merge
        }
        scans = [scan(passthrough)] if passthrough else []
        if to_merge:
            order_by = [*layout.precedence, "write_id"]
            versions_df = scan(to_merge)
            if layout.by_day:
                versions_df = repartition_by_key_range(versions_df, layout.key)
            scans.append(last_per_key(versions_df, layout.key, order_by))
        if not scans:
            return conform_schema(self.spark.range(0).drop("id"), layout.schema).limit(
                0
            )
        return reduce(DataFrame.union, (df.selectExpr(*layout.schema) for df in scans))

    def _write(
        self, rows: DataFrame | None, label: str, replaced_days: Days, notes: dict
    ) -> Parts:
        """Commit rows, replacing ``replaced_days``, and return each written partition's writes."""
        if not re.fullmatch(r"\w*", label):
            raise ValueError(
                f"a label takes only letters, digits and underscores: {label!r}"
            )
        current = self.manifest()
        if label in current.labels:
            if rows is not None:
                # Force evaluation: a stateful stream saves state only when its batch is computed.
                rows.write.save(format="noop", mode="append")
            return {}
        name = f"write_id={current.version:010d}-{label}-{uuid.uuid4().hex[:8]}"
        written_parts = [] if rows is None else self._save(rows, name)

        def update_manifest(old: Manifest) -> Manifest:
            dropped = (
                old.parts
                if replaced_days is None
                else set(_partition_paths(replaced_days))
            )
            parts = {
                part: writes
                for part, writes in old.parts.items()
                if part not in dropped
            }
            parts |= {part: [*parts.get(part, []), name] for part in written_parts}
            return old.followed_by(parts, self.layout.schema, label, notes)

        parts = manifests.commit(self.spark, self.path, update_manifest).parts
        return {part: parts[part] for part in written_parts}

    def _save(self, rows: DataFrame, name: str) -> list[str]:
        """Write rows to a new subfolder and return its partition paths."""
        layout, path = self.layout, f"{self.path}/{name}"
        rows = rows.selectExpr(*layout.schema)
        if layout.key:
            rows = rows.sortWithinPartitions(*layout.key)
        rows.write.options(**layout.write_options).save(
            path,
            format=layout.file_format,
            partitionBy=DAY_COLUMN if layout.by_day else None,
            ignoreNullFields=False,
        )
        if not layout.by_day:
            return [""]
        return [
            f"/{child}" for child in folders.children(self.spark, path) if "=" in child
        ]

    def _worth_merging(self, part: str, writes: list[str]) -> list[str]:
        """Select writes to compact, starting at the first no larger than all later ones combined.

        This rewrites each row a logarithmic number of times instead of every few batches.
        """
        sizes = [
            folders.size(self.spark, folder) for folder in self._folders({part: writes})
        ]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return writes[min(next(start_indices, len(writes)), len(writes) - 2) :]

    def _compact(self, to_compact: Parts) -> None:
        if not to_compact:
            return
        # Writes are ordered by version, so reuse the version of the latest write being compacted.
        version_prefix = max(writes[-1] for writes in to_compact.values()).partition(
            "-"
        )[0]
        name = f"{version_prefix}-merged-{uuid.uuid4().hex[:8]}"
        self._save(self.clustered(self._merge(to_compact)), name)

        def update_manifest(old: Manifest) -> Manifest:
            parts = {
                part: sorted({name, *writes}.difference(to_compact[part]))
                for part, writes in old.parts.items()
                if part in to_compact and set(to_compact[part]) <= set(writes)
            }
            return old.followed_by(old.parts | parts, self.layout.schema)

        manifests.commit(self.spark, self.path, update_manifest)


@dataclass(frozen=True)
class ConnectorTable:
    """A table in a database whose Spark connector turns appends into upserts by primary key.

    Cassandra is one such database. The table must exist, with the layout's columns and key. The
    last write wins, which is correct as long as each device's messages arrive in order.
    """

    spark: SparkSession
    connector: str
    layout: Layout
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, before: str | None = None, days: Days = None) -> DataFrame:
        """Read the current rows. ``before`` is ignored because the database keeps no history."""
        df = self.spark.read.load(
            format=self.connector, table=self.layout.name, **self.options
        )
        if days is not None:
            df = df.filter(
                col(DAY_COLUMN).isin([lit(day).cast("date") for day in days])
            )
        return df.select(
            *(col(name).cast(dtype) for name, dtype in self.layout.schema.items())
        )

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Upsert the supplied columns. The write is idempotent, so no label is needed."""
        supplied_columns = [name for name in self.layout.schema if name in rows.columns]
        rows.select(*supplied_columns).write.save(
            format=self.connector, mode="append", table=self.layout.name, **self.options
        )


def _partition_paths(days: Iterable[str]) -> list[str]:
    return [f"/{DAY_COLUMN}={day}" for day in sorted(days)]
