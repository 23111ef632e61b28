"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents that are longer than a sequence are split (Ding et al., "Fewer truncations improve
language modeling", 2024).
"""

import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, lit, rpad, when
from tokenizers import Tokenizer

from airledger.llm.arrays import to_binary_array, lengths_to_row_indices, ranges
from airledger.llm.shards import Shards, get_shard_id
from airledger.llm.texts import Columns
from airledger.llm.tokenizing import ID_TYPE, tokenize

_CHUNK_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary
"""


class FreeCapacityTree:
    """Segment tree that indexes partially filled sequences by their free capacity.

    Leaf r represents the sequences with exactly r free slots. Each node stores the maximum free
    capacity of any sequence in its subtree, so a lookup takes one step per level.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._by_room: dict[int, list[int]] = {}

    def add(self, sequence_id: int, free_slots: int) -> None:
        """Register a sequence with the given number of free slots."""
        self._by_room.setdefault(free_slots, []).append(sequence_id)
        self._set_leaf(free_slots, free_slots)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence and return its id and free slots, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_slots = node - self._first_leaf
        sequence_id = self._by_room[free_slots].pop()
        if not self._by_room[free_slots]:
            self._set_leaf(free_slots, 0)
        return sequence_id, free_slots

    def _set_leaf(self, free_slots: int, value: int) -> None:
        node = self._first_leaf + free_slots
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    shard_bytes: int = 2**24,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the resulting chunks into sequences.

    Each document is split into full chunks of ``capacity`` tokens plus a remainder. Returns one row
    per chunk: its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``,
    its ``sequence_id``, its ``offset`` in that sequence (chunks are contiguous), and its ``ids`` as
    little-endian uint32 values. Shards of about ``shard_bytes`` of text are packed independently,
    which wastes less than one sequence per shard. Sequence ids are unique but not consecutive.

    A null or empty text yields only the end id. Chunks of equal length are ordered by document id
    and text, so the result does not depend on input partitioning. Every row is packed, even if its
    id is null or duplicated. Empty input yields no chunks, and other columns are ignored. The
    tokenizer file is read on the driver and need not exist on the executors.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pack = partial(_pack_shard, tokenizer=tokenizer, end_id=end_id, capacity=capacity)
    return Shards(docs, shard_bytes).apply(pack, _CHUNK_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Combine chunks into one row per ``sequence_id``, with ``doc_ids``, ``offsets`` and ``ids``.

    The ids are padded to ``capacity``, unless ``n_tokens`` is a power of two.
    """
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    ids = expr("aggregate(pieces.ids, X'', (before, more) -> concat(before, more))")
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(
            expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
                "ids"
            ),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks by best fit, longest first, and return each chunk's sequence id and offset."""
    sequence_ids, offsets = np.zeros((2, len(lengths)), dtype=np.int64)
    open_sequences = FreeCapacityTree(capacity)
    n_sequences = 0
    order = np.argsort(-lengths, kind="stable")
    for chunk_idx, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, free_slots = open_sequences.take_tightest(length) or (
            n_sequences,
            capacity,
        )
        n_sequences = max(n_sequences, sequence_id + 1)
        sequence_ids[chunk_idx], offsets[chunk_idx] = sequence_id, capacity - free_slots
        if free_slots > length:
            open_sequences.add(sequence_id, free_slots - length)
    return sequence_ids, offsets


def _pack_shard(
    shard: pa.Table, tokenizer: Tokenizer, end_id: int, capacity: int
) -> Columns:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids, doc_lengths = tokenize(shard["text"].combine_chunks(), tokenizer)
    ids = np.insert(ids, np.cumsum(doc_lengths), end_id)
    doc_lengths = doc_lengths + 1

    n_chunks = -(-doc_lengths // capacity)
    row_indices = lengths_to_row_indices(n_chunks)
    starts = ranges(np.zeros_like(n_chunks), n_chunks) * capacity
    lengths = np.minimum(doc_lengths[row_indices] - starts, capacity)
    sequence_ids, offsets = best_fit_decreasing(lengths, capacity)
    return {
        "doc_id": shard["doc_id"].take(row_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_lengths[row_indices],
        "sequence_id": get_shard_id(shard) << 32 | sequence_ids,
        "offset": offsets,
        "ids": to_binary_array(ids, lengths),
    }
