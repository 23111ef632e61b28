"""Partition a corpus into bounded-size shards that multiple passes can reuse after one shuffle."""

import math
from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from airledger.llm.arrays import to_binary_array, from_binary_array, find_runs
from airledger.llm.texts import ROW_BYTES, Columns, table_builder, sanitize_text

# Each shard runs as one task. Above this limit, a task processes several shards sequentially.
_MAX_TASKS = 2**18
_MAX_COUNT = 2**32 - 1


class Keyed(Protocol):
    """Items extracted from a shard, such as n-grams, with uniformly distributed uint64 keys."""

    keys: np.ndarray


Found = TypeVar("Found", bound=Keyed)


class Shards:
    """Documents hash-partitioned by ``doc_id``, so that sources and duplicates are spread evenly.

    Each shard is passed to Python as an Arrow table of ``shard``, ``doc_id``, ``text`` (never null)
    and, if ``carry`` is given, a ``carried`` struct of those columns. Rows are sorted by ``doc_id``
    (nulls last) and then by text, so row positions are stable across passes and retries, regardless
    of input partitioning. Passes within one query reuse the same shuffle of the texts.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int, carry: list | None = None):
        total_bytes = (
            docs.agg(F.sum(octet_length(sanitize_text()) + ROW_BYTES)).first()[0] or 1
        )
        self.count = math.ceil(total_bytes / shard_bytes)
        doc_id = col("doc_id").cast("long")
        self.rows = docs.select(
            pmod(xxhash64(doc_id), lit(self.count)).cast("int").alias("shard"),
            doc_id,
            sanitize_text(),
            *([struct(*carry).alias("carried")] if carry else []),
        )

    def apply(self, func: Callable[[pa.Table], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each shard and return the resulting rows."""
        return self.apply_by(
            self.rows, "shard", lambda shard: func(_sort_shard(shard)), schema
        )

    def apply_by(
        self,
        df: DataFrame,
        group_col: str,
        func: Callable[[pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to ``df`` grouped by ``group_col``, an id below the shard count."""
        to_table = table_builder(schema)
        return self._grouped(df, group_col).applyInArrow(
            lambda group: to_table(func(group)), schema
        )

    def apply_with(
        self,
        side_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the shards with ``side_df`` on ``shard`` and apply ``func`` to each pair."""
        to_table = table_builder(schema)
        cogrouped = self._grouped(self.rows, "shard").cogroup(
            self._grouped(side_df, "shard")
        )
        return cogrouped.applyInArrow(
            lambda shard, side: to_table(func(_sort_shard(shard), side)), schema
        )

    def apply_with_counts(
        self,
        extract: Callable[[pa.Table], Found],
        func: Callable[[pa.Table, Found, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each shard, its ``extract`` result and each key's corpus-wide count.

        Each shard pre-aggregates its counts, packed into one row per key range, and receives totals
        in the same order. A key is therefore shuffled once per shard, regardless of its frequency.
        Keys within a range are compared on 32 bits, so a rare hash collision can overcount but
        never undercount. Every shard sees the same total for a key.
        """
        n_ranges = self.count

        def count_local_keys(shard: pa.Table) -> Columns:
            keys, counts = np.unique(extract(shard).keys, return_counts=True)
            key_ranges = (keys >> 32) * np.uint64(n_ranges) >> 32
            starts, lengths = find_runs(key_ranges)
            return {
                "shard": np.full(len(starts), get_shard_id(shard)),
                "key_range": key_ranges[starts],
                "keys": to_binary_array(keys.astype(np.uint32), lengths),
                "counts": to_binary_array(counts.astype(np.uint32), lengths),
            }

        def process_shard(shard: pa.Table, global_counts: pa.Table) -> Columns:
            items = extract(shard)
            totals, _ = from_binary_array(
                global_counts.sort_by("key_range")["counts"], np.uint32
            )
            _, key_indices = np.unique(items.keys, return_inverse=True)
            return func(shard, items, totals[key_indices].astype(np.int64))

        id_schema = "shard int, key_range int"
        counts_df = self.apply(
            count_local_keys, f"{id_schema}, keys binary, counts binary"
        )
        totals_df = self.apply_by(
            counts_df, "key_range", _sum_key_counts, f"{id_schema}, counts binary"
        )
        return self.apply_with(totals_df, process_shard, schema)

    def _grouped(self, df: DataFrame, group_col: str) -> GroupedData:
        return df.repartitionById(min(self.count, _MAX_TASKS), group_col).groupBy(
            group_col
        )


def get_shard_id(shard: pa.Table) -> int:
    """Return the shard's id."""
    return shard["shard"][0].as_py()


def quoted_columns(df: DataFrame) -> list:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]


def _sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()


def _sum_key_counts(sent: pa.Table) -> Columns:
    keys, lengths = from_binary_array(sent["keys"], np.uint32)
    counts, _ = from_binary_array(sent["counts"], np.uint32)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.minimum(np.bincount(key_indices, counts), _MAX_COUNT).astype(np.uint32)
    packed_totals = to_binary_array(totals[key_indices], lengths)
    return {
        "shard": sent["shard"],
        "key_range": sent["key_range"],
        "counts": packed_totals,
    }
